SELECT
    municipality AS id_mn_resi, health_region, source_year, dt_notific, sem_not, dt_sin_pri, dt_digita,
    id_unidade, cs_sexo, nu_idade_n, classi_fin, ds_obs
FROM monitored
WHERE source_year BETWEEN 2019 AND 2023
