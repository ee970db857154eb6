WITH weeks AS (SELECT *, weekofyear(week_end) AS iso_week FROM weather_weeks WHERE grain = 'region'),
normals AS (
    SELECT place, iso_week, avg(temp_mean) AS temp_normal, avg(rain_mm) AS rain_normal
    FROM weeks WHERE year(week_end) BETWEEN 2019 AND 2023 GROUP BY ALL
)
SELECT
    place AS health_region, week_end,
    temp_mean, temp_normal, temp_mean - temp_normal AS temp_anomaly,
    rain_mm, rain_normal, rain_mm - rain_normal AS rain_anomaly
FROM weeks LEFT JOIN normals USING (place, iso_week)
WHERE year(week_end) = 2024
