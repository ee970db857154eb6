SELECT
    source_year,
    CAST(sum(n) AS BIGINT) AS rows,
    CAST(coalesce(sum(n) FILTER (id_mn_resi IS NOT NULL), 0) AS BIGINT) AS coded_rows,
    array_to_string(
        (list('''' || id_mn_resi || '''' ORDER BY n DESC, id_mn_resi) FILTER (id_mn_resi IS NOT NULL))[1:5], ', '
    ) AS sample_codes
FROM (SELECT source_year, id_mn_resi, count(*) AS n FROM notifications GROUP BY ALL)
GROUP BY source_year
