SELECT
    health_region, week_end, cases, prediction,
    prediction - cases AS averted,
    sum(prediction - cases) OVER (PARTITION BY health_region ORDER BY week_end) AS averted_to_date
FROM actual JOIN filed_forecasts USING (health_region, week_end)
WHERE model = 'v2' AND year(week_end) = 2024
