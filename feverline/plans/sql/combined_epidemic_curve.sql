SELECT week_end, count(notified_on) AS cases, avg(count(notified_on)) OVER () AS period_mean
FROM (
    SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
    FROM case_rows
)
LEFT JOIN case_rows USING (week_end)
GROUP BY week_end
