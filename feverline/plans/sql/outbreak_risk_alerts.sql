SELECT
    f.health_region, f.week_end, f.prediction,
    quantile_cont(h.cases, 0.75) AS threshold, count(*) AS history_weeks
FROM filed_forecasts AS f
JOIN history AS h ON h.health_region = f.health_region AND weekofyear(h.week_end) = weekofyear(f.week_end)
WHERE model = 'v2'
GROUP BY ALL
HAVING f.prediction > threshold
