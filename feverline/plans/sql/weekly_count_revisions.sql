SELECT
    health_region,
    week_end,
    count(*) FILTER (side = 'before') AS cases_before,
    count(*) FILTER (side = 'after') AS cases_after,
    cases_after - cases_before AS revision
FROM (SELECT 'before' AS side, * FROM monitored UNION ALL SELECT 'after', * FROM after_republishing)
WHERE week_end IS NOT NULL
GROUP BY health_region, week_end
HAVING revision <> 0
