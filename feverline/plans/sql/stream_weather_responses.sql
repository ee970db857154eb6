SELECT municipality, obs_date, response_id, temp_max, temp_min, temp_mean, rain_mm, humidity FROM latest_fetches
