SELECT health_region, CAST(month(notified_on) AS INTEGER) AS month, count(*) AS total_cases
FROM case_rows
WHERE source_year BETWEEN 2019 AND 2023
GROUP BY ALL
