SELECT health_region, model, week_end, cases, prediction, cases - prediction AS excess
FROM actual JOIN filed_forecasts USING (health_region, week_end)
WHERE cases > prediction
