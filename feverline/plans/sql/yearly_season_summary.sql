SELECT *, lag(total) OVER (PARTITION BY health_region ORDER BY season) AS previous_total
FROM (
    SELECT
        place AS health_region,
        CAST(year(week_end) AS INTEGER) AS season,
        count(*) AS week_count,
        CAST(sum(cases) AS BIGINT) AS total,
        avg(cases) AS mean_cases,
        max(cases) AS peak_cases,
        first(week_end ORDER BY cases DESC, week_end) AS peak_week
    FROM series
    WHERE extracts = 'all' AND grain = 'region'
    GROUP BY ALL
)
