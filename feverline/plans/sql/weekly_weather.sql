SELECT place AS health_region, * EXCLUDE (grain, place) FROM weather_series WHERE grain = 'region'
