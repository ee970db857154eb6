SELECT health_region, source_year, count(*) AS kept_rows FROM monitored GROUP BY ALL
UNION ALL
SELECT health_region, NULL, count(*) FROM monitored GROUP BY health_region
