"""Fixed vocabularies, thresholds and model settings of the delay pipeline.

Everything that must stay equal across ingest, warehouse, feature and model
code lives here, so a deployment can change it in one place.
"""

from __future__ import annotations

# Measure codes a current category dimension holds, in alphabetical order.
CATEGORY_CODES = ("PTY", "REH", "RN1", "T1H", "UUU", "VEC", "VVV", "WSD")

# Default category dimension: code, description, unit.
CATEGORY_LOOKUP = (
    ("T1H", "Temperature", "Celsius"),
    ("RN1", "1HourRainfall", "mm"),
    ("REH", "Humidity", "%"),
    ("PTY", "RainType", "0no1rain2rainSnow3snow5rainDrop6blowRainSnow7blowSnow"),
    ("WSD", "WindSpeed", "m/s"),
    ("UUU", "WindSpeedEastWest", "m/s"),
    ("VVV", "WindSpeedSouthNorth", "m/s"),
    ("VEC", "WindDirection", "deg"),
)

# Measures that must appear in a city's rows before its series can be built;
# they are the ones stored as features.
REQUIRED_MEASURES = ("PTY", "REH", "RN1", "T1H", "WSD")

# Measures interpolated linearly in time (pty is a code and is imputed instead).
INTERPOLATED_MEASURES = ("reh", "rn1", "t1h", "uuu", "vec", "vvv", "wsd")

# Text stored for attributes of a grid cell that has no configured location.
UNKNOWN = "UNKNOWN"

# Weekday names in alphabetical order; a weekday's code is its position.
WEEKDAY_VOCABULARY = ("Friday", "Monday", "Saturday", "Sunday", "Thursday", "Tuesday", "Wednesday")
WEEKEND_DAYS = ("Saturday", "Sunday")

# Delay rule: hours added per condition, and the cap on the sum.
DELAY_RAIN_TYPE = 0.5      # pty >= 1
DELAY_RAINFALL = 0.25      # rn1 >= 1
DELAY_WIND = 0.25          # wsd >= 7
DELAY_TEMPERATURE = 0.5    # t1h < 0 or t1h > 30
DELAY_CAP = 3.0
WIND_LIMIT = 7.0
COLD_LIMIT = 0.0
HEAT_LIMIT = 30.0

# Repeatable label noise: seed and half-width of the uniform interval.
NOISE_SEED = 42
NOISE_AMPLITUDE = 0.2

# Column order of a stored feature row.
FEATURE_TABLE_COLUMNS = (
    "timestamp", "city", "day", "hour", "sin_hour", "cos_hour", "is_weekend",
    "day_of_week_encoded", "pty", "reh", "rn1", "t1h", "wsd", "pty_lag1", "pty_lag2",
    "delay_hours_lag1", "delay_hours_lag2", "delay_hours",
)

# Model inputs, in the order the feature vector holds them.
MODEL_FEATURES = (
    "pty", "reh", "rn1", "t1h", "wsd", "day", "hour", "sin_hour", "cos_hour",
    "is_weekend", "day_of_week_encoded", "pty_lag1", "pty_lag2",
    "delay_hours_lag1", "delay_hours_lag2",
)
LABEL = "delay_hours"

# Random-forest settings of the delay model.
FOREST_TREES = 339
FOREST_DEPTH = 17
FOREST_MIN_ROWS_PER_LEAF = 1
FOREST_FEATURES_PER_SPLIT = "3"
FOREST_SEED = 42
HOLDOUT_FRACTION = 0.2
RMSE_LIMIT_HOURS = 0.5

DEFAULT_CITY = "Saebyeol"
DEFAULT_MIN_TRAINING_ROWS = 100

# Local zone of observation times: a fixed nine-hour offset, no daylight saving.
DEFAULT_ZONE = "+09:00"
TRAILING_HOURS = 3
