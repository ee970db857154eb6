SELECT
    health_region,
    DATE '2024-04-28' - 7 * age_weeks AS week_end,
    age_weeks,
    count(*) FILTER (own_age = age_weeks) AS known_cases,
    count(*) FILTER (own_age >= 26 AND entered_on <= own_week + 7 * age_weeks)
        / count(*) FILTER (own_age >= 26) AS completeness,
    known_cases / nullif(completeness, 0) AS estimate
FROM (
    SELECT
        health_region, entered_on, week_end AS own_week,
        (DATE '2024-04-28' - week_end) // 7 AS own_age,
        unnest([0, 1, 2, 3, 4, 5, 6, 7]) AS age_weeks
    FROM case_rows
    WHERE entered_on BETWEEN notified_on AND DATE '2024-04-28'
)
GROUP BY health_region, age_weeks
HAVING max(own_age) >= 26
