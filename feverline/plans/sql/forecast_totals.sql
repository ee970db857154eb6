SELECT
    health_region,
    model,
    count(*) AS week_count,
    min(week_end) AS first_week,
    max(week_end) AS last_week,
    sum(prediction) AS total,
    printf('%.0f', sum(prediction)) AS total_text
FROM filed_forecasts
GROUP BY ALL
