-- recent holds the last four values, newest first.
WITH RECURSIVE steps AS (
    SELECT health_region, week_end, 0 AS horizon, cases, recent
    FROM (
        SELECT
            *,
            list_reverse(list(CAST(cases AS DOUBLE)) OVER (w ROWS 3 PRECEDING)) AS recent,
            row_number() OVER w AS week_no
        FROM history
        WINDOW w AS (PARTITION BY health_region ORDER BY week_end)
    )
    WHERE week_no >= 8 AND year(week_end) = 2023
    UNION ALL
    SELECT h.health_region, h.week_end, horizon + 1, h.cases, list_prepend(list_avg(recent), recent[1:3])
    FROM steps JOIN history AS h ON h.health_region = steps.health_region AND h.week_end = steps.week_end + 7
    WHERE year(h.week_end) < 2024
)
SELECT
    health_region, horizon, count(*) AS forecasts,
    avg(abs(cases - recent[1])) AS mae, sqrt(avg((cases - recent[1]) ** 2)) AS rmse
FROM steps
WHERE horizon > 0
GROUP BY ALL
