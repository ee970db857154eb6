WITH scoped AS (
    SELECT health_region, unnest([municipality, 'ALL']) AS scope, notified_on
    FROM monitored WHERE source_year BETWEEN 2019 AND 2023
),
totals AS (SELECT health_region, scope, count(*) AS total FROM scoped GROUP BY ALL),
weeks AS (
    SELECT health_region, 'ALL' AS scope, strftime(week_end, '%Y-%m-%d') AS label, cases FROM history
    UNION ALL
    SELECT health_region, place, strftime(week_end, '%Y-%m-%d'), cases
    FROM series JOIN municipalities ON place = municipality
    WHERE extracts = 'history' AND grain = 'municipality'
)
SELECT health_region, scope, 'total' AS panel, 'all' AS label, CAST(total AS DOUBLE) AS figure FROM totals
UNION ALL
SELECT health_region, scope, 'week', label, cases FROM weeks
UNION ALL
SELECT health_region, scope, 'peak', first(label ORDER BY cases DESC, label), max(cases) FROM weeks GROUP BY 1, 2
UNION ALL
SELECT health_region, scope, 'mean', 'all', avg(cases) FROM weeks GROUP BY 1, 2
UNION ALL
SELECT health_region, scope, 'month', strftime(notified_on, '%m'), count(*)
FROM scoped WHERE notified_on IS NOT NULL GROUP BY 1, 2, 4
UNION ALL
SELECT health_region, scope, 'picklist', 'all', row_number() OVER (PARTITION BY health_region ORDER BY scope)
FROM totals WHERE scope <> 'ALL'
