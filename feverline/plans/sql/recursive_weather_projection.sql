-- recent holds a step's prediction and then the eight values before it, newest first.
WITH RECURSIVE future AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY health_region ORDER BY week_end) AS INTEGER) AS step
    FROM regional_climate_rows WHERE year(week_end) >= 2024
),
steps AS (
    SELECT
        health_region, max(week_end) AS week_end, 0 AS step,
        list(CAST(cases AS DOUBLE) ORDER BY week_end DESC)[1:8] AS recent
    FROM regional_climate_rows
    WHERE year(week_end) < 2024
    GROUP BY health_region
    HAVING count(*) >= 8
    UNION ALL
    SELECT f.health_region, f.week_end, f.step, list_prepend(
        greatest(
            0,
            0.5 * recent[1] + 0.2 * recent[2] + 0.1 * recent[4] - 0.05 * recent[8]
                + 0.3 * f.rain_mm_lag_4 + 2 * (f.temp_mean_lag_3 - 26)
        ),
        recent[1:8]
    )
    FROM steps JOIN future AS f ON f.health_region = steps.health_region AND f.step = steps.step + 1
)
SELECT
    health_region, week_end, step,
    recent[2] AS cases_lag_1, recent[3] AS cases_lag_2, recent[5] AS cases_lag_4, recent[9] AS cases_lag_8,
    recent[1] AS prediction
FROM steps
WHERE step > 0
