SELECT health_region, CAST(row_number() OVER w AS INTEGER) AS row_no, notified_on, municipality, source_year
FROM case_rows
WINDOW w AS (PARTITION BY health_region ORDER BY notified_on, municipality, source_year)
QUALIFY row_no <= 5
