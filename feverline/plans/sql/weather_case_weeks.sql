SELECT place AS health_region, * EXCLUDE (grain, place) FROM joined_weeks WHERE grain = 'region'
