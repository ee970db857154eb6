SELECT health_region, week_end, cases, v1.prediction AS v1_prediction, v2.prediction AS v2_prediction
FROM actual
LEFT JOIN (SELECT * FROM filed_forecasts WHERE model = 'v1') AS v1 USING (health_region, week_end)
LEFT JOIN (SELECT * FROM filed_forecasts WHERE model = 'v2') AS v2 USING (health_region, week_end)
WHERE year(week_end) = 2024
