SELECT *, CAST((actual_peak_week - forecast_peak_week) // 7 AS INTEGER) AS weeks_early
FROM (
    SELECT DISTINCT ON (health_region, model)
        health_region, model, prediction AS forecast_peak, week_end AS forecast_peak_week
    FROM filed_forecasts ORDER BY prediction DESC, week_end
)
LEFT JOIN (
    SELECT DISTINCT ON (health_region) health_region, cases AS actual_peak, week_end AS actual_peak_week
    FROM actual ORDER BY cases DESC, week_end
) USING (health_region)
