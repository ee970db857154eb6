SELECT *, CAST(row_number() OVER (PARTITION BY health_region ORDER BY week_end DESC) AS INTEGER) AS weeks_back
FROM history
WHERE week_end < DATE '2024-01-01'
QUALIFY weeks_back <= 10
