"""Column names shared across modules."""

from collections.abc import Sequence

# Key columns that identify a time series. An empty list treats the whole table as one series.
Keys = Sequence[str]

REGION_KEYS = ("health_region",)
MUNICIPALITY_KEYS = ("municipality",)

# Daily weather measures: three temperatures in degrees Celsius, rainfall in millimetres, humidity in percent.
WEATHER_MEASURES = ("temp_max", "temp_min", "temp_mean", "rain_mm", "humidity")

# Values of the ``model`` column for the two forecast types.
HISTORY_LABEL = "v1"
CLIMATE_LABEL = "v2"
