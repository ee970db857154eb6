SELECT
    source_year,
    count(*) AS total_rows,
    count(*) FILTER (municipality IS NULL OR municipality = '') AS no_code_rows,
    count(*) FILTER (municipality <> '' AND health_region IS NULL) AS unlisted_rows,
    count(*) FILTER (health_region IS NOT NULL AND notified_on IS NULL) AS undated_rows,
    count(*) FILTER (is_case) AS case_rows,
    count(*) FILTER (is_case AND year(notified_on) <> source_year) AS other_year_rows,
    count(*) FILTER (is_case) - count(DISTINCT (
        id_mn_resi, dt_notific, sem_not, dt_sin_pri, dt_digita, id_unidade, cs_sexo, nu_idade_n, classi_fin, ds_obs
    )) FILTER (is_case) AS repeated_rows
FROM (SELECT *, health_region IS NOT NULL AND notified_on IS NOT NULL AS is_case FROM parsed)
GROUP BY source_year
