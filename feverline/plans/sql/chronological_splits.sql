SELECT
    health_region,
    week_end,
    CASE WHEN year(week_end) < 2023 THEN 'train' ELSE 'test' END AS holdout_role,
    CASE WHEN year(week_end) < 2022 THEN 'train' WHEN year(week_end) = 2023 THEN 'test' ELSE 'unused' END
        AS gap_role,
    CASE
        WHEN year(week_end) >= 2024 THEN 'unused'
        WHEN 10 * row_number() OVER (w ORDER BY week_end) <= 9 * count(*) OVER w THEN 'fit'
        ELSE 'validate'
    END AS final_role
FROM history_rows
WINDOW w AS (PARTITION BY health_region, year(week_end) >= 2024)
