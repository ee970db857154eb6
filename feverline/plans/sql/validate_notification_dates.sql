SELECT
    source_year,
    CASE
        WHEN dt_notific IS NULL OR regexp_full_match(dt_notific, '[\t-\r\x{85}\pZ]*') THEN 'missing'
        WHEN notified_on IS NULL THEN 'malformed'
        WHEN length(dt_notific) = 10 THEN 'iso'
        ELSE 'compact'
    END AS status,
    count(*) AS row_count,
    min(notified_on) AS first_date,
    max(notified_on) AS last_date
FROM parsed
GROUP BY ALL
