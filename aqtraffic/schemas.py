"""Names and constants shared by the jobs."""

# The five pollutants, in the spelling the study writes them.
INDICATORS = ["PM2.5", "NO2", "Ozone", "CO", "SO2"]

# Column name used for each pollutant in wide tables (a dot breaks column references).
INDICATOR_COLUMNS = {"PM2.5": "pm25", "NO2": "no2", "Ozone": "ozone", "CO": "co", "SO2": "so2"}

# Wide pollutant columns in the order of the hourly profile and daily pivot.
POLLUTANT_COLUMNS = ["pm25", "no2", "ozone", "co", "so2"]

# Model inputs in the study's order; the label is scaled PM2.5.
FEATURES = ["hour", "traffic_count", "no2", "ozone", "co", "so2"]
LABEL = "pm25"
SCALED_COLUMNS = ["hour", "traffic_count", "no2", "ozone", "co", "so2", "pm25"]

# Columns a traffic frame carries besides its key and time.
FRAME_VALUE_COLUMNS = ["image_idx", "latitude", "longitude", "altitude"]

# The date the study gives every traffic time of day.
TRAFFIC_BASE_DATE = "1900-01-01"

# The day the study uses for single-day reading queries.
STUDY_DAY = "2019-07-11"

# Required columns of an uploaded readings file.
UPLOAD_REQUIRED = ["date", "time", "location", "indicator", "value"]
