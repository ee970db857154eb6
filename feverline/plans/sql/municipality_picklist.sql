SELECT
    health_region, municipality, municipality_name,
    CAST(row_number() OVER (PARTITION BY health_region ORDER BY municipality) AS INTEGER) AS list_position
FROM municipalities
WHERE municipality IN (SELECT municipality FROM monitored WHERE source_year BETWEEN 2019 AND 2023)
