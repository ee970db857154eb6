SELECT
    health_region,
    week_end,
    count(*) FILTER (entered_on IS NULL OR entered_on <= week_end + 28) AS on_time_cases,
    count(*) FILTER (entered_on > week_end + 28) AS late_cases
FROM case_rows
GROUP BY health_region, week_end
