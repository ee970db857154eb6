SELECT place AS health_region, * EXCLUDE (grain, place) FROM weather_days WHERE grain = 'region'
