SELECT municipality, obs_date, temp_max, temp_min, temp_mean, rain_mm, humidity, response_id FROM latest_fetches
UNION ALL
SELECT *, NULL FROM stored_weather ANTI JOIN latest_fetches USING (municipality, obs_date)
