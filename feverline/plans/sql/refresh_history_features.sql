WITH due AS (SELECT * EXCLUDE (extracts) FROM feature_rows WHERE extracts = 'revised')
SELECT
    due.*,
    CASE WHEN earlier.cases IS NULL THEN 'added' WHEN earlier = due THEN 'same' ELSE 'changed' END AS status
FROM due
LEFT JOIN history_rows AS earlier ON earlier.health_region = due.health_region AND earlier.week_end = due.week_end
