"""Column expressions shared by the ingest, warehouse and feature jobs.

Every helper returns a built-in Spark expression, so it runs inside
whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

import math
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast import config
from gridcast.schemas import MEASURE

_EPOCH = "1970-01-01 00:00:00"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def padded_time(c: str | Column) -> Column:
    """Zero-pad a time of day to four characters ("900" -> "0900"); longer text is kept."""
    c = col_(c)
    return F.when(F.length(c) >= 4, c).otherwise(F.lpad(c, 4, "0"))


def valid_hhmm(c: str | Column) -> Column:
    """True when a padded time reads as HHmm with hour 00-23 and minute 00-59."""
    c = col_(c)
    return (
        c.rlike("^[0-9]{4}$")
        & (F.substring(c, 1, 2).cast("int") < 24)
        & (F.substring(c, 3, 2).cast("int") < 60)
    )


def obs_time(date_col: str | Column, time_col: str | Column) -> Column:
    """Local observation time: a date plus a zero-padded HHmm text; null when unreadable."""
    d = col_(date_col)
    t = padded_time(time_col)
    return F.when(
        d.isNotNull() & valid_hhmm(t),
        F.make_timestamp_ntz(
            F.year(d), F.month(d), F.dayofmonth(d),
            F.substring(t, 1, 2).cast("int"), F.substring(t, 3, 2).cast("int"), F.lit(0),
        ),
    )


def measure_value(text: str | Column) -> Column:
    """Parse an observed value: trimmed, finite, rounded half away from zero to decimal(10,2)."""
    return F.trim(col_(text)).try_cast(MEASURE)


def hours_since_epoch(ts: str | Column) -> Column:
    """Whole hours from 1970-01-01 to a local timestamp; a dense integer index of the hour."""
    return F.timestamp_diff("HOUR", F.lit(_EPOCH).cast("timestamp_ntz"), col_(ts))


def hour_start(ts: str | Column) -> Column:
    """Truncate a local timestamp to its hour from its own fields, independent of any session zone."""
    ts = col_(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Elapsed hours between two local timestamps, as a double."""
    return F.timestamp_diff("SECOND", col_(earlier), col_(later)).cast("double") / 3600.0


def is_number(c: str | Column) -> Column:
    """True when a double is neither null nor NaN."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into null, since NaN compares as the largest double in Spark."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def delay_rule(pty: str | Column, rn1: str | Column, wsd: str | Column, t1h: str | Column) -> Column:
    """Synthetic delay in hours from one observation's raw measures; a missing measure adds nothing."""
    pty, rn1, wsd, t1h = (nan_to_null(col_(c).cast("double")) for c in (pty, rn1, wsd, t1h))
    rule = (
        F.when(pty >= 1, config.DELAY_RAIN_TYPE).otherwise(0.0)
        + F.when(rn1 >= 1, config.DELAY_RAINFALL).otherwise(0.0)
        + F.when(wsd >= config.WIND_LIMIT, config.DELAY_WIND).otherwise(0.0)
        + F.when((t1h < config.COLD_LIMIT) | (t1h > config.HEAT_LIMIT), config.DELAY_TEMPERATURE).otherwise(0.0)
    )
    return F.least(rule, F.lit(config.DELAY_CAP))


def delay_noise(city: str | Column, ts: str | Column, seed: int = config.NOISE_SEED,
                amplitude: float = config.NOISE_AMPLITUDE) -> Column:
    """Repeatable uniform noise in [-amplitude, amplitude) hashed from seed, city and hour.

    The MD5 hex digest of "seed|city|yyyy-MM-dd HH" gives an unsigned 32-bit
    integer h from its first eight hex digits; noise = (h / 2^32 * 2 - 1) * amplitude.
    """
    text = F.concat_ws("|", F.lit(str(seed)), col_(city), F.format_string(
        "%04d-%02d-%02d %02d", F.year(col_(ts)), F.month(col_(ts)), F.dayofmonth(col_(ts)), F.hour(col_(ts))))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    noise = (h / float(2 ** 32) * 2.0 - 1.0) * float(amplitude)
    return F.when(col_(city).isNotNull() & col_(ts).isNotNull(), noise)


def json_object(text: str | Column, schema: T.StructType) -> Column:
    """The text as one JSON object, or null when it is anything else.

    Reading it as the only element of an array also rejects text after the
    closing brace, which a plain read passes over.
    """
    found = F.from_json(F.concat(F.lit("["), col_(text), F.lit("]")), T.ArrayType(schema))
    return F.when((F.size(found) == 1) & F.rtrim(col_(text)).rlike(r"\}\s*$"), found[0])


def weekday_name(ts: str | Column) -> Column:
    """English weekday name with an initial capital, e.g. Monday."""
    return F.date_format(col_(ts), "EEEE")


def weekday_code(ts: str | Column) -> Column:
    """Zero-based position of the weekday in the alphabetical full-week list."""
    vocab = F.array(*[F.lit(d) for d in config.WEEKDAY_VOCABULARY])
    return (F.array_position(vocab, weekday_name(ts)) - 1).cast("short")


def weekend_flag(ts: str | Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return weekday_name(ts).isin(*config.WEEKEND_DAYS).cast("int")


def sin_hour(hour: str | Column, period: float = 24.0) -> Column:
    return F.sin(2.0 * math.pi * col_(hour).cast("double") / period)


def cos_hour(hour: str | Column, period: float = 24.0) -> Column:
    return F.cos(2.0 * math.pi * col_(hour).cast("double") / period)
