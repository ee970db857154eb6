WITH numbered AS (
    SELECT
        health_region, week_end, year(week_end) < 2024 AS trains,
        row_number() OVER (PARTITION BY health_region, year(week_end) < 2024 ORDER BY week_end DESC) AS back
    FROM regional_climate_rows
),
needed AS (
    SELECT health_region, week_end - lag(week_end) OVER (PARTITION BY health_region ORDER BY week_end) AS stride
    FROM numbered WHERE NOT trains OR back <= 8
)
SELECT
    health_region,
    count(*) FILTER (trains) AS training_weeks,
    count(*) FILTER (NOT trains) AS future_weeks,
    max(week_end) FILTER (trains) AS last_training_week,
    CASE
        WHEN training_weeks < 8 THEN 'short_history'
        WHEN future_weeks = 0 THEN 'no_future'
        WHEN health_region IN (SELECT health_region FROM needed WHERE stride > 7) THEN 'not_consecutive'
        ELSE 'ready'
    END AS status
FROM (SELECT DISTINCT health_region FROM municipalities)
LEFT JOIN numbered USING (health_region)
GROUP BY health_region
