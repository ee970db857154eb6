SELECT health_region, week_end, false AS is_forecast, CAST(cases AS DOUBLE) AS cases
FROM history WHERE year(week_end) < 2024
UNION ALL
SELECT health_region, week_end, true, prediction FROM filed_forecasts WHERE model = 'v1'
