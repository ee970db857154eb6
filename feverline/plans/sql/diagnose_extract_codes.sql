WITH codes AS (SELECT source_year, municipality AS code, count(*) AS n FROM parsed GROUP BY ALL),
extracts AS (SELECT source_year, count(*) AS extract_rows FROM notifications GROUP BY ALL),
due AS (SELECT municipality, unnest((SELECT list(source_year) FROM extracts)) AS source_year FROM municipalities)
SELECT
    due.source_year,
    municipality,
    extract_rows,
    coalesce(six.n, 0) AS six_digit_rows,
    CAST(coalesce(seven.n, 0) AS BIGINT) AS seven_digit_rows,
    coalesce(point.n, 0) AS decimal_rows
FROM due
JOIN extracts USING (source_year)
LEFT JOIN codes AS six ON six.source_year = due.source_year AND six.code = municipality
LEFT JOIN codes AS point ON point.source_year = due.source_year AND point.code = municipality || '.0'
LEFT JOIN (
    SELECT source_year, left(code, 6) AS stem, sum(n) AS n
    FROM codes WHERE regexp_full_match(code, '[0-9]{7}') GROUP BY ALL
) AS seven ON seven.source_year = due.source_year AND seven.stem = municipality
