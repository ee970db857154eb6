SELECT source_year, municipality, health_region, dt_notific AS notified_on
FROM archived_notifications
JOIN municipalities ON municipality =
    regexp_replace(coalesce(id_mn_resi, mun_resid), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
WHERE disease = 'DENG' AND source_year BETWEEN 2015 AND 2018
