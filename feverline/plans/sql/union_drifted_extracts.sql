SELECT
    'archived' AS layout,
    source_year,
    regexp_replace(coalesce(id_mn_resi, mun_resid), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
        AS id_mn_resi,
    dt_notific AS notified_on,
    CAST(sem_not AS VARCHAR) AS sem_not,
    cs_sexo,
    CAST(nu_idade_n AS VARCHAR) AS nu_idade_n,
    CAST(NULL AS VARCHAR) AS classi_fin,
    cs_zona
FROM archived_notifications
WHERE disease = 'DENG'
UNION ALL
SELECT 'current', source_year, municipality, notified_on, sem_not, cs_sexo, nu_idade_n, classi_fin, NULL
FROM parsed
