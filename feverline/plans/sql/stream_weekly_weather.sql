SELECT place AS health_region, * EXCLUDE (grain, place) REPLACE (coalesce(rain_mm, 0) AS rain_mm)
FROM weather_weeks
WHERE grain = 'region'
