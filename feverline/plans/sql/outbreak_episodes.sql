WITH flagged AS (
    SELECT place, week_end, cases, cases * count(*) OVER w > sum(cases) OVER w AS is_high
    FROM series
    WHERE extracts = 'all' AND grain = 'municipality'
    WINDOW w AS (PARTITION BY place)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT is_high) OVER (PARTITION BY place ORDER BY week_end) AS low_weeks_so_far
    FROM flagged
)
SELECT
    place AS municipality,
    min(week_end) AS first_week,
    max(week_end) AS last_week,
    count(*) AS week_count,
    CAST(sum(cases) AS BIGINT) AS total,
    max(cases) AS peak_cases,
    first(week_end ORDER BY cases DESC, week_end) AS peak_week
FROM numbered
WHERE is_high
GROUP BY place, low_weeks_so_far
