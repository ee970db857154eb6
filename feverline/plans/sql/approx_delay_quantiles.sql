SELECT
    health_region,
    source_year,
    count(*) AS delay_count,
    quantile_disc(delay, 0.5) AS p50,
    quantile_disc(delay, 0.9) AS p90,
    quantile_disc(delay, 0.99) AS p99
FROM (SELECT *, CAST(entered_on - notified_on AS INTEGER) AS delay FROM case_rows)
WHERE delay >= 0
GROUP BY ALL
