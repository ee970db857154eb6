WITH pairs AS (
    UNPIVOT (SELECT * FROM regional_climate_rows WHERE year(week_end) < 2024)
    ON COLUMNS('^(rain_mm|temp_mean|humidity)_lag_') INTO NAME feature VALUE reading
)
SELECT
    health_region,
    split_part(feature, '_lag_', 1) AS measure,
    CAST(split_part(feature, '_lag_', 2) AS INTEGER) AS lag_weeks,
    count(*) AS week_count,
    CASE WHEN max(cases) > min(cases) AND max(reading) - min(reading) >= 1e-9 THEN corr(cases, reading) END
        AS correlation
FROM pairs
GROUP BY ALL
