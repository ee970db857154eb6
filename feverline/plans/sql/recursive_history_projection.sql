-- recent holds the last eight values, newest first.
WITH RECURSIVE steps AS (
    SELECT
        place AS municipality, 0 AS step, max(week_end) AS week_end,
        list(CAST(cases AS DOUBLE) ORDER BY week_end DESC)[1:8] AS recent
    FROM series
    WHERE extracts = 'history' AND grain = 'municipality' AND year(week_end) < 2024
    GROUP BY place
    HAVING count(*) >= 8
    UNION ALL
    SELECT municipality, step + 1, week_end + 7, list_prepend(
        greatest(
            0,
            0.5 * recent[1] + 0.4 * list_avg(recent[1:4]) + 0.2 * list_avg(recent) - 0.15 * recent[8]
                + 0.5 * sin(2 * pi() * weekofyear(week_end + 7) / 53)
        ),
        recent[1:7]
    )
    FROM steps
    WHERE step < 53
)
SELECT municipality, step, week_end, recent[1] AS prediction FROM steps WHERE step > 0
