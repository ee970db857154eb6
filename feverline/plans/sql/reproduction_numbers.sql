SELECT
    *,
    (cases + 1) / (pressure + 0.2) AS reproduction,
    reproduction * pow(1 - 1 / (9 * (cases + 1)) - 1.96 / sqrt(9 * (cases + 1)), 3) AS lower,
    reproduction * pow(1 - 1 / (9 * (cases + 1)) + 1.96 / sqrt(9 * (cases + 1)), 3) AS upper
FROM (
    SELECT
        place AS health_region,
        week_end,
        cases,
        (lag(cases, 1) OVER w + 4 * lag(cases, 2) OVER w + 4 * lag(cases, 3) OVER w + lag(cases, 4) OVER w) / 10
            AS pressure
    FROM series
    WHERE extracts = 'all' AND grain = 'region'
    WINDOW w AS (PARTITION BY place ORDER BY week_end)
)
WHERE pressure > 0
