WITH covered AS (
    SELECT municipality, obs_date FROM readings
    WHERE year(obs_date) BETWEEN 2019 AND 2024 AND COLUMNS(*) IS NOT NULL
    UNION
    SELECT municipality, unnest([DATE '2018-12-31', DATE '2025-01-01']) FROM municipalities
),
between_days AS (
    SELECT
        municipality,
        obs_date + 1 AS first_day,
        lead(obs_date) OVER (PARTITION BY municipality ORDER BY obs_date) - 1 AS last_day
    FROM covered
)
SELECT municipality, first_day, last_day, CAST(last_day - first_day + 1 AS INTEGER) AS gap_days, lat, lon
FROM between_days JOIN municipalities USING (municipality)
WHERE first_day <= last_day
