SELECT place AS municipality, * EXCLUDE (grain, place) FROM climate_rows WHERE grain = 'municipality'
