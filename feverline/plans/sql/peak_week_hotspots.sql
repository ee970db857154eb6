WITH peaks AS (
    SELECT health_region, week_end, count(*) AS region_cases
    FROM case_rows
    GROUP BY health_region, week_end
    QUALIFY row_number() OVER (PARTITION BY health_region, year(week_end) ORDER BY count(*) DESC, week_end) = 1
)
SELECT
    health_region,
    CAST(year(week_end) AS INTEGER) AS season,
    CAST(row_number() OVER w AS INTEGER) AS place,
    week_end AS peak_week,
    municipality,
    cases,
    cases / region_cases AS share
FROM (SELECT health_region, week_end, municipality, count(*) AS cases FROM case_rows GROUP BY ALL)
JOIN peaks USING (health_region, week_end)
WINDOW w AS (PARTITION BY health_region, week_end ORDER BY cases DESC, municipality)
QUALIFY place <= 3
