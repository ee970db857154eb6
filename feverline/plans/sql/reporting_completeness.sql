SELECT
    health_region,
    week_end,
    count(*) AS cases,
    count(*) FILTER (entered_on BETWEEN notified_on AND week_end) AS known_0,
    count(*) FILTER (entered_on BETWEEN notified_on AND week_end + 7) AS known_1,
    count(*) FILTER (entered_on BETWEEN notified_on AND week_end + 14) AS known_2,
    count(*) FILTER (entered_on BETWEEN notified_on AND week_end + 28) AS known_4,
    count(*) FILTER (entered_on BETWEEN notified_on AND week_end + 56) AS known_8,
    count(*) FILTER (entered_on IS NULL OR entered_on < notified_on) AS no_entry_day
FROM case_rows
GROUP BY health_region, week_end
