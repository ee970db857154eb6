SELECT
    place AS municipality,
    CAST(sum(cases) AS BIGINT) AS total,
    min(week_end) AS first_week,
    max(week_end) AS last_week,
    avg(cases) AS mean_cases,
    max(cases) AS peak_cases,
    first(week_end ORDER BY cases DESC, week_end) AS peak_week
FROM series
WHERE extracts = 'all' AND grain = 'municipality'
GROUP BY ALL
