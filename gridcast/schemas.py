"""Declared schemas of every table and JSON document the pipeline touches.

Reading with a declared schema keeps types fixed at each boundary and lets
Spark skip schema inference on large inputs.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_SH, _B, _DT, _TS = T.ShortType(), T.BooleanType(), T.DateType(), T.TimestampNTZType()
MEASURE = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STAGING_WEATHER = _struct(
    ("staging_id", _L), ("raw_json", _S), ("base_date", _DT), ("base_time", _S),
    ("nx", _I), ("ny", _I), ("load_timestamp", _TS), ("processed", _B),
)

WEATHER_RESPONSES = _struct(
    ("response_id", _L), ("nx", _I), ("ny", _I), ("base_date", _S), ("base_time", _S),
    ("fetched_at", _TS), ("http_status", _I), ("body", _S),
)

DIM_DATE = _struct(
    ("date_id", _L), ("base_date", _DT), ("year", _I), ("month", _SH), ("day", _SH),
    ("day_of_week", _S), ("is_holiday", _S),
)

DIM_TIME = _struct(("time_id", _L), ("base_time", _S), ("hour", _SH))

DIM_LOCATION = _struct(
    ("location_id", _L), ("nx", _I), ("ny", _I), ("admin_district_code", _S), ("city", _S),
    ("sub_address", _S), ("effective_date", _DT), ("expiration_date", _DT), ("is_current", _B),
)

DIM_CATEGORY = _struct(
    ("category_id", _L), ("category_code", _S), ("category_description", _S), ("unit", _S),
    ("effective_date", _DT), ("expiration_date", _DT), ("is_current", _B),
)

FACT_WEATHER_MEASUREMENT = _struct(
    ("date_id", _L), ("time_id", _L), ("location_id", _L), ("category_id", _L),
    ("measurement_value", MEASURE),
)

HOLIDAY_CALENDAR = _struct(("holiday_date", _DT), ("holiday_name", _S))

FEATURE_DELAYS = _struct(
    ("timestamp", _TS), ("city", _S), ("day", _I), ("hour", _I), ("sin_hour", _D),
    ("cos_hour", _D), ("is_weekend", _I), ("day_of_week_encoded", _SH),
    ("pty", _D), ("reh", _D), ("rn1", _D), ("t1h", _D), ("wsd", _D),
    ("pty_lag1", _D), ("pty_lag2", _D), ("delay_hours_lag1", _D), ("delay_hours_lag2", _D),
    ("delay_hours", _D),
)

SCORING_REQUESTS = _struct(
    ("request_id", _L), ("received_at", _TS), ("content_type", _S), ("payload", _S),
)

TABLES: dict[str, T.StructType] = {
    "staging_weather": STAGING_WEATHER,
    "weather_responses": WEATHER_RESPONSES,
    "dim_date": DIM_DATE,
    "dim_time": DIM_TIME,
    "dim_location": DIM_LOCATION,
    "dim_category": DIM_CATEGORY,
    "fact_weather_measurement": FACT_WEATHER_MEASUREMENT,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "feature_delays": FEATURE_DELAYS,
    "scoring_requests": SCORING_REQUESTS,
}

# One observation item of an API response, every field kept as text so that a
# type surprise in one field never hides the others.
ITEM_TEXT = _struct(
    ("baseDate", _S), ("baseTime", _S), ("category", _S), ("nx", _S), ("ny", _S),
    ("obsrValue", _S),
)

# The grid cell an item names, read as JSON numbers; a quoted value reads as null.
ITEM_CELL = _struct(("nx", _I), ("ny", _I))

# The API envelope: response.header and response.body.items.item[]. Items
# stay JSON text, so each keeps exactly the keys and values it was sent with;
# numbers in the envelope stay text, so a type surprise never hides the rest.
RESPONSE_ENVELOPE = _struct(
    ("response", _struct(
        ("header", _struct(("resultCode", _S), ("resultMsg", _S))),
        ("body", _struct(
            ("dataType", _S),
            ("items", _struct(("item", T.ArrayType(_S)))),
            ("pageNo", _S), ("numOfRows", _S), ("totalCount", _S),
        )),
    )),
)

# A logged scoring payload: {columns, data}, its index is not needed; cells stay JSON text so a
# number and a numeric string read alike.
SCORING_PAYLOAD = _struct(
    ("columns", T.ArrayType(_S)),
    ("data", T.ArrayType(T.ArrayType(_S))),
)
