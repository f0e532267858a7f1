"""Hourly delay-feature series built from star rows.

A *series* is identified by ``keys``: ``["city"]`` for a city's whole history,
or ``["city", "window_end"]`` for the trailing window of one scheduled hour.
The steps, in order: quarantine, pivot to one row per observation time, label,
resample to the first non-null value per hour, lay a complete hourly grid,
interpolate measures and the label in time, back-fill location context,
impute rain type with the series mode, derive calendar features, add lags,
and back-fill whatever is still missing.

Scale: the raw star rows are reduced by grouped aggregates (partial
aggregation before any shuffle), so a hot city is combined map-side. After
the pivot a series holds at most one row per observation time; every later
step runs in windows partitioned by the series keys, all sharing that one
hash partitioning, so the fills, lags and back-fills add sorts but no
shuffles. Frames never end at unboundedFollowing: look-ahead fills use a
running frame over descending time instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config
from gridcast.functions.columns import (
    cos_hour, delay_noise, delay_rule, hour_start, hours_since_epoch, obs_time, sin_hour,
    weekday_name,
)

MEASURES = tuple(c.lower() for c in config.CATEGORY_CODES)
CONTEXT = ("nx", "ny", "admin_district_code")


@dataclass(frozen=True)
class SeriesOptions:
    """Choices where the default differs from the original application's literal behaviour.

    fill: "time" interpolates measures linearly in elapsed time; "bfill" back-fills
      them from the next observed hour (the label is interpolated either way).
    calendar: "timestamp" derives hour, day and weekday from each grid timestamp;
      "filled" interpolates the hour as a number and back-fills day and weekday
      from the next observed hour.
    vocabulary: "full" codes weekdays by their place in the alphabetical week;
      "observed" codes them among the weekday names the series holds.
    """
    fill: str = "time"
    calendar: str = "timestamp"
    vocabulary: str = "full"


DEFAULT_OPTIONS = SeriesOptions()


def _past(keys: Sequence[str], order: str = "timestamp") -> Window:
    return Window.partitionBy(*keys).orderBy(F.col(order).asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)


def _future(keys: Sequence[str], order: str = "timestamp") -> Window:
    return Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)


def _ordered(keys: Sequence[str], order: str = "timestamp") -> Window:
    return Window.partitionBy(*keys).orderBy(F.col(order).asc())


def backfill(c: str, keys: Sequence[str], order: str = "timestamp") -> Column:
    """A null takes the next later non-null value of the same series; trailing nulls stay."""
    return F.coalesce(F.col(c), F.last(F.col(c), ignorenulls=True).over(_future(keys, order)))


def star_series_rows(star: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Long rows for series building: city, local timestamp, code, value as double, context."""
    return (
        star.select(
            "city",
            obs_time("base_date", "base_time").alias("timestamp"),
            "category_code",
            F.col("measurement_value").cast("double").alias("value"),
            *CONTEXT,
            *extra,
        )
        .where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    )


def cell_values(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series, observation time and code: how many rows share it, its value, its context.

    The grouping key includes the observation time, so this first reduction is
    spread evenly however many rows one city holds, and Spark combines it
    map-side before the shuffle.
    """
    return rows.groupBy(*keys, "timestamp", "category_code").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("value").alias("value"),
        *[F.min(c).alias(c) for c in CONTEXT],
    )


def _rejected(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    has = [F.max((F.col("category_code") == F.lit(code)).cast("int")).alias(f"_has_{code}")
           for code in config.REQUIRED_MEASURES]
    summary = cells.groupBy(*keys).agg(F.max("_n").alias("_max_n"), *has)
    missing = F.lit(False)
    for code in config.REQUIRED_MEASURES:
        missing = missing | (F.coalesce(F.col(f"_has_{code}"), F.lit(0)) == 0)
    reason = F.when(F.col("_max_n") >= 2, F.lit("duplicate_cell")).when(missing, F.lit("missing_measure"))
    return summary.select(*keys, reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Series that cannot be built, with the first reason that applies.

    duplicate_cell: some (timestamp, code) holds two or more rows, as when
    several cells share one city text. missing_measure: one of the stored
    measures never appears in the series.
    """
    return _rejected(cell_values(rows, keys), keys)


def rejected_cells(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Quarantined series computed from already reduced cell values."""
    return _rejected(cells, keys)


def accepted_cells(rows: DataFrame, keys: Sequence[str], cells: DataFrame | None = None) -> DataFrame:
    """Cell values of the series that pass quarantine.

    Both sides of the anti-join are grouped by the series keys, so the cells
    are hash-partitioned by series once here, and the pivot, resample and
    every window after it reuse that partitioning without another shuffle.
    Pass ``cells`` when they are already computed (and persisted) for a report.
    """
    cells = cell_values(rows, keys) if cells is None else cells
    return cells.join(_rejected(cells, keys).select(*keys), list(keys), "left_anti")


def pivot_wide(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series and observation time, one double column per category code.

    Conditional aggregates over a fixed code list fix the schema without a
    separate job to discover pivot values, and carry the location context.
    """
    codes = [F.max(F.when(F.col("category_code") == F.lit(code), F.col("value"))).alias(code.lower())
             for code in config.CATEGORY_CODES]
    ctx = [F.min(c).alias(c) for c in CONTEXT]
    return cells.groupBy(*keys, "timestamp").agg(*codes, *ctx)


def with_delay_label(wide: DataFrame, seed: int = config.NOISE_SEED,
                     amplitude: float = config.NOISE_AMPLITUDE) -> DataFrame:
    """Add the rule, its repeatable noise and the label delay_hours = max(0, rule + noise)."""
    return (
        wide.withColumn("rule", delay_rule("pty", "rn1", "wsd", "t1h"))
        .withColumn("noise", delay_noise("city", "timestamp", seed, amplitude))
        .withColumn("delay_hours", F.greatest(F.lit(0.0), F.col("rule") + F.col("noise")))
    )


def resample_first(labelled: DataFrame, keys: Sequence[str],
                   columns: Sequence[str] = MEASURES + ("delay_hours",) + CONTEXT) -> DataFrame:
    """One row per series and hour: each column's earliest non-null value within the hour."""
    firsts = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("timestamp"))).alias(c) for c in columns]
    return (
        labelled.withColumn("hour_start", hour_start("timestamp"))
        .groupBy(*keys, "hour_start")
        .agg(*firsts)
    )


def hourly_grid(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand each series to every hour from its first to its last observed hour.

    Each observed hour expands itself and the missing hours up to the next
    observed one, found with ``lead``, so no calendar table or join is needed.
    Unobserved hours carry nulls and ``observed = false``.
    """
    value_cols = [c for c in hourly.columns if c not in (*keys, "hour_start")]
    nxt = F.lead("hour_start").over(_ordered(keys, "hour_start"))
    last_hour = F.coalesce(nxt - F.expr("INTERVAL 1 HOUR"), F.col("hour_start"))
    spans = hourly.withColumn(
        "_hours", F.sequence(F.col("hour_start"), last_hour, F.expr("INTERVAL 1 HOUR")))
    exploded = spans.select(*keys, *value_cols, F.posexplode("_hours").alias("_pos", "timestamp"))
    observed = F.col("_pos") == 0
    return exploded.select(
        *keys, "timestamp", observed.alias("observed"),
        *[F.when(observed, F.col(c)).alias(c) for c in value_cols],
    )


def interpolate(grid: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Linear fill in elapsed time between the previous and next non-null value of each column.

    Leading nulls stay null; trailing nulls take the last value. All columns
    share two window specs (running past, running future), so Spark sorts
    each series twice however many columns are filled.
    """
    t = hours_since_epoch("timestamp").cast("double")
    g = grid.withColumn("_t", t)
    past, future = _past(keys), _future(keys)
    out = []
    for c in columns:
        known_t = F.when(F.col(c).isNotNull(), F.col("_t"))
        v0 = F.last(F.col(c), ignorenulls=True).over(past)
        t0 = F.last(known_t, ignorenulls=True).over(past)
        v1 = F.last(F.col(c), ignorenulls=True).over(future)
        t1 = F.last(known_t, ignorenulls=True).over(future)
        line = v0 + (v1 - v0) * (F.col("_t") - t0) / (t1 - t0)
        out.append(F.coalesce(F.col(c), line, v0).alias(c))
    others = [c for c in g.columns if c not in columns and c != "_t"]
    return g.select(*others, *out)


def impute_mode(grid: DataFrame, keys: Sequence[str], column: str = "pty") -> DataFrame:
    """Fill nulls with the series' most frequent value, ties to the smallest."""
    mode = F.mode(F.col(column), True).over(Window.partitionBy(*keys))
    return grid.withColumn(column, F.coalesce(F.col(column), mode))


def with_calendar(grid: DataFrame, keys: Sequence[str] = (), options: SeriesOptions = DEFAULT_OPTIONS) -> DataFrame:
    """Calendar and cyclical features, from the grid timestamp by default (never interpolated)."""
    if options.calendar == "filled":
        hour, day, weekday = F.col("_hour"), F.col("_day"), F.col("_weekday")
    else:
        hour, day, weekday = F.hour("timestamp"), F.dayofmonth("timestamp"), weekday_name("timestamp")
    if options.vocabulary == "observed":
        code = F.dense_rank().over(Window.partitionBy(*keys).orderBy(weekday)) - 1
    else:
        vocab = F.array(*[F.lit(d) for d in config.WEEKDAY_VOCABULARY])
        code = F.array_position(vocab, weekday) - 1
    out = (
        grid.withColumn("hour", hour)
        .withColumn("day", day)
        .withColumn("sin_hour", sin_hour("hour"))
        .withColumn("cos_hour", cos_hour("hour"))
        .withColumn("is_weekend", weekday.isin(*config.WEEKEND_DAYS).cast("int"))
        .withColumn("day_of_week_encoded", code.cast("short"))
    )
    return out.drop("_hour", "_day", "_weekday")


def with_holiday_flag(grid: DataFrame, holidays: DataFrame) -> DataFrame:
    """is_holiday = 1 when the grid date is a listed holiday; the calendar is small and broadcast."""
    days = F.broadcast(holidays.select(F.col("holiday_date").alias("_hd")).distinct())
    return (
        grid.join(days, F.to_date("timestamp") == F.col("_hd"), "left")
        .withColumn("is_holiday", F.col("_hd").isNotNull().cast("int"))
        .drop("_hd")
    )


def with_lags(grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One- and two-hour lags of rain type and label, then back-filled from later rows."""
    w = _ordered(keys)
    lagged = (
        grid.withColumn("pty_lag1", F.lag("pty", 1).over(w))
        .withColumn("pty_lag2", F.lag("pty", 2).over(w))
        .withColumn("delay_hours_lag1", F.lag("delay_hours", 1).over(w))
        .withColumn("delay_hours_lag2", F.lag("delay_hours", 2).over(w))
    )
    lag_cols = ("pty_lag1", "pty_lag2", "delay_hours_lag1", "delay_hours_lag2")
    others = [c for c in lagged.columns if c not in lag_cols]
    return lagged.select(*others, *[backfill(c, keys).alias(c) for c in lag_cols])


def filled_grid(rows: DataFrame, keys: Sequence[str], seed: int = config.NOISE_SEED,
                amplitude: float = config.NOISE_AMPLITUDE, options: SeriesOptions = DEFAULT_OPTIONS,
                cells: DataFrame | None = None) -> DataFrame:
    """Accepted series on their hourly grid with measures interpolated, context back-filled,
    rain type imputed, calendar features and lags; before the final back-fill."""
    ok = accepted_cells(rows, keys, cells)
    hourly = resample_first(with_delay_label(pivot_wide(ok, keys), seed, amplitude), keys)
    calendar_filled = options.calendar == "filled"
    if calendar_filled:
        hourly = (hourly.withColumn("_hour", F.hour("hour_start").cast("double"))
                  .withColumn("_day", F.dayofmonth("hour_start"))
                  .withColumn("_weekday", weekday_name("hour_start")))
    grid = hourly_grid(hourly, keys)
    interpolated = ["delay_hours"] + (list(config.INTERPOLATED_MEASURES) if options.fill == "time" else [])
    interpolated += ["_hour"] if calendar_filled else []
    filled = interpolate(grid, keys, interpolated)
    back = list(CONTEXT) + (list(config.INTERPOLATED_MEASURES) if options.fill == "bfill" else [])
    back += ["_day", "_weekday"] if calendar_filled else []
    filled = filled.select(*[c for c in filled.columns if c not in back], *[backfill(c, keys).alias(c) for c in back])
    return with_lags(with_calendar(impute_mode(filled, keys), keys, options), keys)


def feature_rows(rows: DataFrame, keys: Sequence[str], seed: int = config.NOISE_SEED,
                 amplitude: float = config.NOISE_AMPLITUDE, options: SeriesOptions = DEFAULT_OPTIONS,
                 cells: DataFrame | None = None) -> DataFrame:
    """Stored-feature rows (18 columns plus any extra keys) for every accepted series."""
    grid = filled_grid(rows, keys, seed, amplitude, options, cells)
    extra = [k for k in keys if k != "city"]
    value_cols = [c for c in config.FEATURE_TABLE_COLUMNS if c not in ("timestamp", "city")]
    final = grid.select(
        "timestamp", "city", *extra,
        *[backfill(c, keys).alias(c) for c in value_cols],
    )
    return final.select(
        F.col("timestamp"), F.col("city"),
        F.col("day").cast("int"), F.col("hour").cast("int"),
        F.col("sin_hour").cast("double"), F.col("cos_hour").cast("double"),
        F.col("is_weekend").cast("int"), F.col("day_of_week_encoded").cast("short"),
        *[F.col(c).cast("double") for c in (
            "pty", "reh", "rn1", "t1h", "wsd", "pty_lag1", "pty_lag2",
            "delay_hours_lag1", "delay_hours_lag2", "delay_hours")],
        *extra,
    )


def latest_per_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each series' last row by timestamp."""
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("timestamp").desc()))
    return df.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn")
