SELECT *, CAST(row_number() OVER (PARTITION BY health_region ORDER BY mae, model) AS INTEGER) AS model_rank
FROM (
    SELECT
        health_region, model, count(*) AS shared_weeks, avg(cases) AS mean_cases,
        avg(abs(cases - prediction)) AS mae, sqrt(avg((cases - prediction) ** 2)) AS rmse
    FROM actual JOIN filed_forecasts USING (health_region, week_end)
    GROUP BY ALL
)
