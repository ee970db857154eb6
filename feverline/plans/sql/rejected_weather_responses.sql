SELECT
    response_id,
    municipality,
    start_epoch,
    end_epoch,
    CASE
        WHEN municipality NOT IN (SELECT municipality FROM municipalities) THEN 'unlisted_municipality'
        WHEN step_seconds <> 86400 THEN 'step_not_daily'
        WHEN end_epoch <= start_epoch THEN 'empty_time_axis'
        WHEN len(temp_max) + len(temp_min) + len(temp_mean) + len(rain_mm) + len(humidity) IS NULL THEN 'missing_list'
        ELSE 'wrong_list_length'
    END AS reason
FROM weather_responses
WHERE response_id NOT IN (SELECT response_id FROM fetched_days)
