SELECT
    municipality AS id_mn_resi, health_region, source_year, dt_notific, notified_on,
    if(notified_on IS NULL AND regexp_matches(dt_notific, '[^\t-\r\x{85}\pZ]'), 'quarantined', 'loaded') AS outcome
FROM monitored
WHERE source_year BETWEEN 2019 AND 2023
