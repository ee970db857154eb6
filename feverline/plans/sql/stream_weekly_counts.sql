SELECT municipality, week_end, count(*) AS cases FROM case_rows GROUP BY ALL
