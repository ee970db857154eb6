SELECT * FROM regional_climate_rows
