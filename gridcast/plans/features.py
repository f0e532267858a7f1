"""Hourly delay features: whole history, the latest trailing window, and replays.

The history job builds one series per city. The hourly job builds, for a
scheduled hour H, one series per city from the star rows observed between
H - 2h and H, and keeps each city's latest row. A replay of many hours is
the same computation with the window end as part of the series key: every
star row is copied into the (at most three) windows that contain it, so all
hours are built in one distributed plan instead of one job per hour. Each
window series is tiny, so a hot city spreads over many tasks.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast import config, schemas
from gridcast.functions.columns import hour_start, obs_time
from gridcast.operators import series as ser
from gridcast.operators import warehouse as wh
from gridcast.plans.warehouse import new_warehouse
from gridcast.session import path_exists
from gridcast.sources.tables import Warehouse

CITY = ["city"]
WINDOW = ["city", "window_end"]
FEATURE_COLUMNS = list(config.FEATURE_TABLE_COLUMNS)
INSERTED = T.StructType([*schemas.FEATURE_DELAYS.fields, T.StructField("run", T.StringType())])
REPLAYED = "replay string, first_hour timestamp_ntz, last_hour timestamp_ntz, done timestamp_ntz"


def _hour():
    return F.expr("INTERVAL 1 HOUR")


def star_rows(w: Warehouse, first_date=None, last_date=None) -> DataFrame:
    """Denormalised star rows in long form for series building.

    With a date range, only the facts of those dates are read.
    """
    dim_date = w.read("dim_date")
    if first_date is None and last_date is None:
        facts = w.read("fact_weather_measurement")
    else:
        dim_date = dim_date.where(F.col("base_date").between(F.lit(first_date or date.min), F.lit(last_date or date.max)))
        facts = w.facts_of(dim_date.select("base_date"))
    star = wh.denormalize(facts, dim_date, w.read("dim_time"), w.read("dim_location"), w.read("dim_category"))
    return ser.star_series_rows(star)


def window_dates(first_hour: datetime, last_hour: datetime,
                 hours: int = config.TRAILING_HOURS) -> tuple:
    """Dates whose observations can fall in trailing windows ending from first_hour to last_hour."""
    return (first_hour - timedelta(hours=hours - 1)).date(), last_hour.date()


def observed_hour(w: Warehouse, latest: bool = True) -> datetime | None:
    """The latest (or earliest) observed hour of the star, None when it has no usable observation.

    Looks at the outermost stored day first, and at all days only when no row of it counts.
    """
    end = F.max if latest else F.min
    day = w.read("fact_weather_measurement").select("date_id").distinct().join(w.read("dim_date"), "date_id").agg(
        end("base_date")).first()[0]
    if day is None:
        return None
    hours = (rows.agg(end(hour_start("timestamp"))).first()[0] for rows in (star_rows(w, day, day), star_rows(w)))
    return next((h for h in hours if h is not None), None)


def _as_ts(value: str | datetime) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(str(value))


def local_hour(as_of_utc: str | datetime, zone: str = config.DEFAULT_ZONE) -> datetime:
    """The local wall-clock hour of a UTC instant in a zone ("+09:00" or a region name)."""
    instant = _as_ts(as_of_utc)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    if zone[:1] in "+-":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = zone[1:].split(":")
        tz = timezone(sign * timedelta(hours=int(hh), minutes=int(mm)))
    else:
        tz = ZoneInfo(zone)
    local = instant.astimezone(tz).replace(tzinfo=None)
    return local.replace(minute=0, second=0, microsecond=0)


def _with_window_end(rows: DataFrame, as_of: str | datetime | None) -> DataFrame:
    """Tag rows with window_end = H: the given local hour, or the latest observed hour."""
    if as_of is not None:
        h = _as_ts(as_of).replace(minute=0, second=0, microsecond=0)
        return rows.withColumn("window_end", F.lit(h.isoformat(sep=" ")).cast("timestamp_ntz"))
    latest = rows.agg(F.max(hour_start("timestamp"))).scalar()
    return rows.withColumn("window_end", latest)


def trailing_rows(rows: DataFrame, as_of: str | datetime | None = None,
                  hours: int = config.TRAILING_HOURS) -> DataFrame:
    """Rows observed from H - (hours - 1) to H inclusive, tagged with window_end = H."""
    tagged = _with_window_end(rows, as_of)
    lo = F.col("window_end") - F.make_dt_interval(F.lit(0), F.lit(hours - 1))
    return tagged.where((F.col("timestamp") >= lo) & (F.col("timestamp") <= F.col("window_end")))


def windowed_rows(rows: DataFrame, hours: int = config.TRAILING_HOURS) -> DataFrame:
    """Every row copied into each scheduled hour H whose trailing window holds it."""
    start = hour_start("timestamp")
    first = F.when(F.col("timestamp") == start, start).otherwise(start + _hour())
    last = start + F.make_dt_interval(F.lit(0), F.lit(hours - 1))
    return rows.withColumn("window_end", F.explode(F.sequence(first, last, _hour())))


def hourly_features(rows: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Each accepted city's latest row from the trailing window ending at as_of."""
    feats = ser.feature_rows(trailing_rows(rows, as_of), WINDOW)
    return ser.latest_per_series(feats, WINDOW).select(*FEATURE_COLUMNS)


def replay_features(rows: DataFrame, start: str | datetime | None = None,
                    end: str | datetime | None = None) -> DataFrame:
    """What running the hourly job for every hour from start to end, in order, would write:
    for each (timestamp, city) the row from the earliest hour that emitted it."""
    win = windowed_rows(rows)
    if start is not None:
        win = win.where(F.col("window_end") >= F.lit(_as_ts(start).isoformat(sep=" ")).cast("timestamp_ntz"))
    if end is not None:
        win = win.where(F.col("window_end") <= F.lit(_as_ts(end).isoformat(sep=" ")).cast("timestamp_ntz"))
    else:
        # The schedule never ran past the latest observed hour.
        last = rows.agg(F.max(hour_start("timestamp"))).scalar()
        win = win.where(F.col("window_end") <= last)
    return first_emitted(win)


def first_emitted(windows: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """For each (timestamp, city), the feature row of the earliest window that emits it."""
    latest = ser.latest_per_series(ser.feature_rows(windows, WINDOW, cells=cells), WINDOW)
    others = [c for c in FEATURE_COLUMNS if c not in ("timestamp", "city")]
    first = F.min_by(F.struct(*others), F.col("window_end"))
    return (
        latest.groupBy("timestamp", "city").agg(first.alias("_r"))
        .select("timestamp", "city", *[F.col(f"_r.{c}").alias(c) for c in others])
    )


def insert_absent_features(w: Warehouse, computed: DataFrame, run: str) -> dict[str, DataFrame]:
    """Append computed rows whose (timestamp, city) is not stored; stored rows never change.

    Returns the computed rows, the inserted rows and a one-row count report,
    each read from written rows, so later reads do not recompute.
    """
    computed = w.write_result(f"features-{run}", computed.select(*FEATURE_COLUMNS))
    stored_keys = w.read("feature_delays").select("timestamp", "city")
    span = computed.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    if span is not None and span["lo"] is not None:
        # Only stored rows in the computed time range can collide; the range filter reaches the scan.
        lo = F.lit(span["lo"].isoformat(sep=" ")).cast("timestamp_ntz")
        hi = F.lit(span["hi"].isoformat(sep=" ")).cast("timestamp_ntz")
        stored_keys = stored_keys.where(F.col("timestamp").between(lo, hi))
    absent = computed.join(stored_keys.distinct(), ["timestamp", "city"], "left_anti")
    # Appended rows carry their run, so they are their own record of what it inserted.
    w.append("feature_delays", absent.withColumn("run", F.lit(run)), lineage=("run",))
    inserted = w.appended("feature_delays", INSERTED).where(F.col("run") == run).select(*FEATURE_COLUMNS)
    total = w.read("feature_delays").agg(F.count(F.lit(1))).scalar()
    counts = computed.agg(F.count(F.lit(1)).alias("offered")).select(
        "offered", inserted.agg(F.count(F.lit(1))).scalar().alias("inserted"), total.alias("total"))
    return {"computed": computed, "inserted": inserted, "counts": counts}


def cells_with_rejects(w: Warehouse, rows: DataFrame, keys: list[str], run: str) -> DataFrame:
    """Reduced cells of all series, recording the rejected series as a side output.

    The cells feed both the reject report and the build, so they are
    persisted (memory, then local disk) for the two uses instead of scanning
    the star twice; losing a cached block only means recomputing it. Unpersist
    them once the features are written.
    """
    cells = ser.cell_values(rows, keys).persist(StorageLevel.MEMORY_AND_DISK)
    ser.rejected_cells(cells, keys).withColumn("run", F.lit(run)).write.mode("append").parquet(
        f"{w.root}/feature_rejects")
    return cells


def run_build_features(w: Warehouse) -> dict[str, DataFrame]:
    """Features for every city over all stored facts; absent rows are appended."""
    run = uuid.uuid4().hex[:12]
    rows = star_rows(w)
    cells = cells_with_rejects(w, rows, CITY, run)
    try:
        return insert_absent_features(w, ser.feature_rows(rows, CITY, cells=cells), run)
    finally:
        cells.unpersist()


def run_hourly_features(w: Warehouse, as_of: str | datetime | None = None) -> dict[str, DataFrame]:
    """The latest hour's features per city from the trailing window; absent rows are appended."""
    run = uuid.uuid4().hex[:12]
    h = observed_hour(w) if as_of is None else _as_ts(as_of).replace(minute=0, second=0, microsecond=0)
    rows = trailing_rows(star_rows(w, *window_dates(h, h)) if h else star_rows(w), h)
    cells = cells_with_rejects(w, rows, WINDOW, run)
    try:
        return insert_absent_features(w, ser.latest_per_series(ser.feature_rows(rows, WINDOW, cells=cells), WINDOW), run)
    finally:
        cells.unpersist()


def run_replay(w: Warehouse, start: str | datetime | None = None, end: str | datetime | None = None,
               block_days: int = 90) -> DataFrame:
    """Replay the hourly job for every hour from start to end, both included; returns the rows written.

    Without start or end, the range begins or ends with the observed hours.
    Blocks of days are built one after another, each from the facts of its
    own dates, and recorded once their rows are stored: after a stop, the
    same replay goes on with the first block not recorded.
    """
    start, end = (_as_ts(t).replace(minute=0, second=0, microsecond=0) if t is not None else observed_hour(w, latest)
                  for t, latest in ((start, False), (end, True)))
    written = w.spark.createDataFrame([], schemas.FEATURE_DELAYS)
    if start is None or end is None:
        return written
    replay, first = _stopped_replay(w, start, end) or (uuid.uuid4().hex[:12], start)
    while first <= end:
        last = min(end, first + timedelta(days=block_days, hours=-1))
        run = f"{replay}-{first:%Y%m%d%H}"
        windows = windowed_rows(star_rows(w, *window_dates(first, last))).where(
            F.col("window_end").between(*[F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (first, last)]))
        cells = cells_with_rejects(w, windows, WINDOW, run)
        try:
            written = written.unionByName(insert_absent_features(w, first_emitted(windows, cells), run)["inserted"])
        finally:
            cells.unpersist()
        w.spark.createDataFrame([(replay, start, end, last)], REPLAYED).write.mode("append").parquet(f"{w.root}/replayed_blocks")
        first = last + timedelta(hours=1)
    return written


def _stopped_replay(w: Warehouse, start: datetime, end: datetime) -> tuple[str, datetime] | None:
    """A replay of the same range that stopped half-way, and its first hour not done."""
    if not path_exists(w.spark, f"{w.root}/replayed_blocks"):
        return None
    blocks = w.spark.read.schema(REPLAYED).parquet(f"{w.root}/replayed_blocks")
    done = blocks.groupBy("replay", "first_hour", "last_hour").agg(F.max("done").alias("done")).where("done < last_hour")
    found = next((r for r in done.collect() if (r.first_hour, r.last_hour) == (start, end)), None)
    return (found.replay, found.done + timedelta(hours=1)) if found else None


# ---- jobs over (spark, data folder) ---------------------------------------

def compute_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly delay features for every accepted city over all stored facts, without writing."""
    return ser.feature_rows(star_rows(Warehouse(spark, data_dir)), CITY).select(*FEATURE_COLUMNS)


def build_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly delay features for every city over all stored facts (absent rows are stored)."""
    return run_build_features(new_warehouse(spark, data_dir, "features"))["computed"]


def features_insert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offered, inserted and resulting total rows of an insert-if-absent of computed features."""
    return run_build_features(new_warehouse(spark, data_dir, "features"))["counts"]


def hourly_delay_features(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None) -> DataFrame:
    """Each city's latest-hour features from the trailing three hours (latest observed hour by default)."""
    return run_hourly_features(new_warehouse(spark, data_dir, "hourly-features"), as_of)["computed"]


def replay_hourly_features(spark: SparkSession, data_dir: str, start: str | datetime | None = None,
                           end: str | datetime | None = None) -> DataFrame:
    """Rows a replay of the hourly job writes, over every observed hour by default."""
    return run_replay(new_warehouse(spark, data_dir, "replay"), start, end)


def replay_hourly_features_range(spark: SparkSession, data_dir: str, start: str | datetime | None = None,
                                 end: str | datetime | None = None) -> DataFrame:
    """Rows that replaying the hourly job from start to end writes, both hours included.

    A row's timestamp lies at most two hours before start. An empty range
    writes nothing.
    """
    return replay_hourly_features(spark, data_dir, start, end)


def trailing_window_filter(spark: SparkSession, data_dir: str, as_of: str | datetime | None = None,
                           zone: str = config.DEFAULT_ZONE) -> DataFrame:
    """Star rows of the three local hours ending at the hour of a UTC run time.

    Without as_of, the window ends at the latest observed hour.
    """
    w = Warehouse(spark, data_dir)
    star = wh.denormalize(w.read("fact_weather_measurement"), w.read("dim_date"), w.read("dim_time"),
                          w.read("dim_location"), w.read("dim_category"))
    timed = star.withColumn("timestamp", obs_time("base_date", "base_time")).where(
        F.col("timestamp").isNotNull())
    h = local_hour(as_of, zone) if as_of is not None else None
    if h is not None:
        # A plain date predicate lets Spark prune dates before the star joins.
        lo_date, hi_date = (h - timedelta(hours=config.TRAILING_HOURS - 1)).date(), h.date()
        timed = timed.where(F.col("base_date").between(F.lit(lo_date), F.lit(hi_date)))
    return trailing_rows(timed, h).select(
        "date_id", "time_id", "location_id", "category_id", "timestamp", "city")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_rows(Warehouse(spark, data_dir))


def city_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities whose series cannot be built, with the first reason that applies."""
    return ser.quarantine(_rows(spark, data_dir), CITY)


def pivot_measures_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per accepted city and observation time, one column per category."""
    wide = ser.pivot_wide(ser.accepted_cells(_rows(spark, data_dir), CITY), CITY)
    return wide.select("city", "timestamp", *ser.MEASURES)


def delay_label(spark: SparkSession, data_dir: str, seed: int = config.NOISE_SEED,
                amplitude: float = config.NOISE_AMPLITUDE) -> DataFrame:
    """The synthetic delay label of each wide row, before any filling."""
    wide = ser.pivot_wide(ser.accepted_cells(_rows(spark, data_dir), CITY), CITY)
    return ser.with_delay_label(wide, seed, amplitude).select("city", "timestamp", "rule", "noise", "delay_hours")


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = ser.pivot_wide(ser.accepted_cells(_rows(spark, data_dir), CITY), CITY)
    return ser.resample_first(ser.with_delay_label(wide), CITY)


def resample_hour_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city and hour with each column's earliest non-null value in the hour."""
    return _hourly(spark, data_dir).select("city", "hour_start", *ser.MEASURES, "delay_hours")


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return ser.hourly_grid(_hourly(spark, data_dir), CITY)


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour from each accepted city's first to last observed hour, flagged if observed."""
    return _grid(spark, data_dir).select("city", "timestamp", "observed")


def interpolate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and label filled linearly in elapsed time along each city's grid."""
    cols = config.INTERPOLATED_MEASURES + ("delay_hours",)
    return ser.interpolate(_grid(spark, data_dir), CITY, cols).select("city", "timestamp", *cols)


def backfill_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location context per grid hour, back-filled from the next observed hour."""
    g = _grid(spark, data_dir)
    return g.select("city", "timestamp", *[ser.backfill(c, CITY).alias(c) for c in ser.CONTEXT])


def impute_pty_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain type per grid hour, nulls filled with the city's most frequent code."""
    return ser.impute_mode(_grid(spark, data_dir), CITY).select("city", "timestamp", "pty")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, cyclical-hour and holiday features of every grid hour."""
    w = Warehouse(spark, data_dir)
    g = ser.with_holiday_flag(ser.with_calendar(_grid(spark, data_dir), CITY), w.read("holiday_calendar"))
    return g.select("city", "timestamp", "day", "hour", "sin_hour", "cos_hour", "is_weekend",
                    "day_of_week_encoded", "is_holiday")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One- and two-hour lags of imputed rain type and interpolated label, back-filled."""
    g = ser.filled_grid(_rows(spark, data_dir), CITY)
    return g.select("city", "timestamp", "pty_lag1", "pty_lag2", "delay_hours_lag1", "delay_hours_lag2")
