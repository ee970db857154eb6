SELECT *
FROM (
    SELECT health_region, count(*) AS actual_weeks, CAST(sum(cases) AS BIGINT) AS actual_total
    FROM actual GROUP BY ALL
)
JOIN (
    SELECT health_region, count(*) AS forecast_weeks, sum(prediction) AS forecast_total
    FROM filed_forecasts WHERE model = 'v1' GROUP BY ALL
) USING (health_region)
