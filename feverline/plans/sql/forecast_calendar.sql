SELECT
    health_region,
    step,
    last_week,
    last_week + 7 * step AS week_end,
    CAST(weekofyear(week_end) AS INTEGER) AS iso_week,
    CAST(month(week_end) AS INTEGER) AS month,
    sin(2 * pi() * iso_week / 53) AS week_sin,
    cos(2 * pi() * iso_week / 53) AS week_cos
FROM (
    SELECT health_region, max(week_end) AS last_week, CAST(unnest(generate_series(1, 53)) AS INTEGER) AS step
    FROM history WHERE year(week_end) < 2024 GROUP BY health_region
)
