SELECT
    health_region,
    count(*) AS shared_weeks,
    CAST(sum(cases) AS BIGINT) AS actual_total,
    sum(prediction) AS forecast_total,
    actual_total - forecast_total AS gap
FROM actual JOIN filed_forecasts USING (health_region, week_end)
WHERE model = 'v1'
GROUP BY health_region
