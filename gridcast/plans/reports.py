"""Monitoring and quality reports over the star schema and the stored features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast import config, schemas
from gridcast.functions.columns import hour_start, weekend_flag
from gridcast.operators import warehouse as wh
from gridcast.plans.features import star_rows
from gridcast.session import new_work_dir, path_exists
from gridcast.sources.tables import Warehouse

FEATURE_VALUES = [c for c in config.FEATURE_TABLE_COLUMNS if c not in ("timestamp", "city")]
_INT_FEATURES = ("day", "hour", "is_weekend", "day_of_week_encoded")


def latest_features_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's most recent stored feature row, unchanged."""
    feats = Warehouse(spark, data_dir).read("feature_delays")
    others = [c for c in config.FEATURE_TABLE_COLUMNS if c != "city"]
    # A partial aggregate: each task keeps its latest row per city before the shuffle.
    latest = feats.groupBy("city").agg(F.max_by(F.struct(*others), F.col("timestamp")).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) if c != "city" else F.col("city")
                           for c in config.FEATURE_TABLE_COLUMNS])


def _missing(c: str):
    if c in _INT_FEATURES:
        return F.col(c).isNull()
    return F.col(c).isNull() | F.isnan(F.col(c))


def _fails(cond):
    """A check fails only when its comparison is true; null comparisons pass."""
    return F.coalesce(cond, F.lit(False))


def feature_row_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feature rows breaking the stored-feature rules, with every reason that applies."""
    f = Warehouse(spark, data_dir).read("feature_delays")
    second = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("timestamp"))
    hour_before = Window.partitionBy("city").orderBy(second).rangeBetween(-3600, -3600)
    f = f.withColumns({"_prev_pty": F.first("pty").over(hour_before), "_prev_delay": F.first("delay_hours").over(hour_before)})
    missing = reduce(lambda a, b: a | b, [_missing(c) for c in FEATURE_VALUES])
    out_of_range = (
        _fails((F.col("hour") < 0) | (F.col("hour") > 23))
        | _fails((F.col("day") < 1) | (F.col("day") > 31))
        | _fails(~F.col("is_weekend").isin(0, 1))
        | _fails((F.col("day_of_week_encoded") < 0) | (F.col("day_of_week_encoded") > 6))
        | _fails(F.col("delay_hours") < 0)
    )
    calendar = (
        _fails(F.col("hour") != F.hour("timestamp"))
        | _fails(F.col("day") != F.dayofmonth("timestamp"))
        | _fails(F.col("is_weekend") != weekend_flag("timestamp"))
    )
    lags = _fails(F.col("pty_lag1") != F.col("_prev_pty")) | _fails(F.col("delay_hours_lag1") != F.col("_prev_delay"))
    reasons = F.filter(
        F.array(
            F.when(missing, F.lit("missing")),
            F.when(out_of_range, F.lit("range")),
            F.when(calendar, F.lit("calendar")),
            F.when(lags, F.lit("lags")),
        ),
        lambda r: r.isNotNull(),
    )
    return f.select("timestamp", "city", reasons.alias("reasons")).where(F.size("reasons") > 0)


def feature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of whole hours missing from each city's stored feature series."""
    f = Warehouse(spark, data_dir).read("feature_delays")
    hours = f.select("city", hour_start("timestamp").alias("h")).distinct()
    nxt = F.lead("h").over(Window.partitionBy("city").orderBy("h"))
    gap = F.timestamp_diff("HOUR", F.col("h"), nxt) - 1
    return (
        hours.withColumn("_gap", gap)
        .where(F.col("_gap") > 0)
        .select("city", (F.col("h") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                F.col("_gap").cast("long").alias("gap_hours"))
    )


def delay_by_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored delay label by city, hour of day and weekend flag."""
    f = Warehouse(spark, data_dir).read("feature_delays")
    f = f.where(F.col("delay_hours").isNotNull() & ~F.isnan("delay_hours"))
    return f.groupBy("city", "hour", "is_weekend").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("delay_hours").alias("avg_delay"),
        F.avg((F.col("delay_hours") >= 0.5).cast("double")).alias("share_delayed"),
    )


def _star(spark: SparkSession, data_dir: str) -> DataFrame:
    w = Warehouse(spark, data_dir)
    return wh.denormalize(w.read("fact_weather_measurement"), w.read("dim_date"), w.read("dim_time"),
                          w.read("dim_location"), w.read("dim_category"))


def daily_city_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and day: temperature range and mean, rainfall, strongest wind, rain hours."""
    s = _star(spark, data_dir)
    v = F.col("measurement_value")
    code = F.col("category_code")
    hourly = s.groupBy("location_id", "base_date", "hour").agg(
        F.max("city").alias("city"),
        F.min(F.when(code == "T1H", v)).alias("min_t1h"),
        F.max(F.when(code == "T1H", v)).alias("max_t1h"),
        F.sum(F.when(code == "T1H", v)).alias("sum_t1h"),
        F.count(F.when(code == "T1H", v)).alias("n_t1h"),
        F.sum(F.when(code == "RN1", v)).alias("rain_mm"),
        F.max(F.when(code == "WSD", v)).alias("max_wsd"),
        F.max((code == "PTY") & (v >= 1)).alias("precip"),
    )
    return hourly.groupBy("location_id", "base_date").agg(
        F.max("city").alias("city"),
        F.min("min_t1h").alias("min_t1h"),
        F.max("max_t1h").alias("max_t1h"),
        (F.sum("sum_t1h").cast("double") / F.nullif(F.sum("n_t1h"), F.lit(0))).alias("avg_t1h"),
        F.sum("rain_mm").cast("decimal(20,2)").alias("rain_mm"),
        F.max("max_wsd").alias("max_wsd"),
        F.count_if(F.col("precip") & F.col("hour").isNotNull()).alias("precip_hours"),
        F.count("hour").alias("hours_observed"),
    )


def observation_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and day: hours observed, hours carrying all eight measures, and fact count."""
    s = _star(spark, data_dir)
    has = [F.max((F.col("category_code") == F.lit(c)).cast("int")).alias(f"_{c}") for c in config.CATEGORY_CODES]
    per_hour = s.groupBy("location_id", "base_date", "hour").agg(F.count(F.lit(1)).alias("_facts"), *has)
    complete = reduce(lambda a, b: a & b, [F.col(f"_{c}") == 1 for c in config.CATEGORY_CODES])
    return per_hour.groupBy("location_id", "base_date").agg(
        F.count(F.col("hour")).alias("hours_observed"),
        F.count_if(F.col("hour").isNotNull() & complete).alias("complete_hours"),
        (F.lit(24) - F.count(F.col("hour"))).alias("missing_hours"),
        F.sum("_facts").alias("facts"),
    )


_PRIMARY_KEYS = {
    "staging_weather": ["staging_id"],
    "dim_date": ["date_id"],
    "dim_time": ["time_id"],
    "dim_location": ["location_id"],
    "dim_category": ["category_id"],
    "fact_weather_measurement": ["date_id", "time_id", "location_id", "category_id"],
    "feature_delays": ["timestamp", "city"],
}
_NOT_NULL = {
    "staging_weather": ["raw_json"],
    "dim_date": ["base_date"],
    "dim_time": ["base_time"],
    "dim_location": ["nx", "ny", "effective_date", "is_current"],
    "dim_category": ["category_code", "effective_date", "is_current"],
    "fact_weather_measurement": ["measurement_value"],
    "feature_delays": ["timestamp", "city"],
}
_FOREIGN_KEYS = {"fk_date": ("dim_date", "date_id"), "fk_time": ("dim_time", "time_id"),
                 "fk_location": ("dim_location", "location_id"), "fk_category": ("dim_category", "category_id")}


def constraint_violations(w: Warehouse) -> DataFrame:
    """Not-null, primary-key, foreign-key and non-empty violations of every warehouse table."""
    spark = w.spark
    parts = []
    for table, pk in _PRIMARY_KEYS.items():
        df = w.staging() if table == "staging_weather" else w.read(table)
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in pk])
        checks = [F.count_if(any_null).alias("pk_null")]
        if table in _NOT_NULL:
            nn = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in _NOT_NULL[table]])
            checks.append(F.count_if(nn).alias("not_null"))
        checks.append(F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("empty"))
        flagged = df
        if table == "fact_weather_measurement":
            for name, (dim, key) in _FOREIGN_KEYS.items():
                flagged = flagged.join(w.read(dim).select(key).distinct().withColumn(f"_{name}", F.lit(True)), key, "left")
                checks.append(F.count_if(F.col(f"_{name}").isNull()).alias(name))
        base = flagged.agg(*checks)
        dup = (
            df.where(~any_null).groupBy(*pk).agg(F.count(F.lit(1)).alias("_n"))
            .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long"))
        )
        row = base.select("*", dup.scalar().alias("pk_duplicate"))
        names = [c for c in row.columns]
        stacked = row.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations")) for n in names
        ])).alias("_c")).select(F.lit(table).alias("table_name"), "_c.check_name", "_c.violations")
        parts.append(stacked)
    return reduce(lambda a, b: a.unionByName(b), parts)


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the warehouse's integrity rules, one row per table and check."""
    return constraint_violations(Warehouse(spark, data_dir))


def ensure_tables(w: Warehouse) -> DataFrame:
    """Create every declared table that exists neither in the base nor the root, empty, with its schema.

    Returns one row per table: whether it existed, whether it was created,
    its declared columns, and its current row count.
    """
    spark = w.spark
    report = []
    for name, schema in schemas.TABLES.items():
        existed = bool((w.base and path_exists(spark, f"{w.base}/{name}.parquet"))
                       or (w.root and path_exists(spark, f"{w.root}/{name}")))
        if not existed:
            spark.createDataFrame([], schema).write.mode("append").parquet(f"{w.root}/{name}")
        rows = w.read(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        report.append(rows.select(
            "table_name", F.lit(existed).alias("existed"), F.lit(not existed).alias("created"),
            F.array(*[F.lit(f"{f.name} {f.dataType.simpleString()}") for f in schema.fields]).alias("columns"),
            "rows"))
    return reduce(lambda a, b: a.unionByName(b), report)


def create_missing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the pipeline's tables with their declared schemas where they do not exist yet."""
    return ensure_tables(Warehouse(spark, data_dir, new_work_dir(spark, "tables")))


def feature_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: the latest observed hour in the star, the latest stored feature row, and the lag between.

    A growing lag means the hourly feature job has stopped keeping up. Both
    sides are one-row-per-city aggregates, so the outer join is tiny.
    """
    w = Warehouse(spark, data_dir)
    observed = star_rows(w).groupBy("city").agg(F.max(hour_start("timestamp")).alias("latest_observation"))
    stored = w.read("feature_delays").groupBy("city").agg(F.max("timestamp").alias("latest_feature"))
    joined = observed.join(stored, "city", "full")
    return joined.select(
        "city", "latest_observation", "latest_feature",
        F.timestamp_diff("HOUR", F.col("latest_feature"), F.col("latest_observation")).alias("lag_hours"),
    )
