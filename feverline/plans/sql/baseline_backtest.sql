SELECT
    health_region, baseline, count(*) AS test_weeks,
    avg(abs(cases - prediction)) AS mae, sqrt(avg((cases - prediction) ** 2)) AS rmse
FROM (
    SELECT
        health_region,
        cases,
        unnest(['last_week', 'mean_4', 'mean_8']) AS baseline,
        unnest([cases_lag_1, cases_mean_4, cases_mean_8]) AS prediction
    FROM history_rows
    WHERE year(week_end) >= 2023
)
GROUP BY ALL
