SELECT municipality, week_end, cases, baseline, threshold
FROM (
    SELECT
        place AS municipality,
        week_end,
        cases,
        count(*) OVER w AS weeks,
        avg(cases) OVER w AS baseline,
        baseline + 3 * sqrt(greatest(var_samp(cases) OVER w, baseline, 1)) AS threshold
    FROM series
    WHERE extracts = 'all' AND grain = 'municipality'
    WINDOW w AS (PARTITION BY place ORDER BY week_end ROWS BETWEEN 9 PRECEDING AND 3 PRECEDING)
)
WHERE weeks = 7 AND cases > threshold + 1e-9
