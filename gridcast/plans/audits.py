"""Audits across tables: what to fetch again, and where facts or features no longer match their source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import hour_start, nan_to_null, obs_time, padded_time, valid_hhmm
from gridcast.operators import observations as obs
from gridcast.operators import series as ser
from gridcast.operators import warehouse as wh
from gridcast.plans.features import CITY, star_rows
from gridcast.sources import responses as resp
from gridcast.sources.tables import Warehouse

COMPARED_FEATURES = ("pty", "reh", "rn1", "t1h", "wsd", "pty_lag1", "pty_lag2",
                     "delay_hours_lag1", "delay_hours_lag2", "delay_hours")
LEAST_DIFFERENCE = 0.000001


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-hours to request again: no usable response landed and nothing is staged for them.

    Covers every hour between a cell's first and last response, requested or
    not, with the number of attempts and the outcome of the last one.
    """
    w = Warehouse(spark, data_dir)
    hour = hour_start(obs_time(F.try_to_date("base_date", "yyyyMMdd"), "base_time"))
    requested = (
        resp.with_status(w.read("weather_responses")).withColumn("hour_start", hour).where("hour_start is not null")
        .groupBy("nx", "ny", "hour_start")
        .agg(F.count("*").alias("attempts"), F.max(F.col("status") == "ok").alias("_ok"),
             F.max_by("status", F.struct("fetched_at", "response_id")).alias("last_status"))
    )
    # Each requested hour also stands for the hours up to the cell's next one.
    one = F.expr("interval 1 hour")
    following = F.lead("hour_start").over(Window.partitionBy("nx", "ny").orderBy("hour_start"))
    hours = requested.withColumn("_until", F.coalesce(following - one, "hour_start")).select(
        "*", F.explode(F.sequence("hour_start", "_until", one)).alias("_hour"))
    asked = F.col("_hour") == F.col("hour_start")
    open_hours = hours.where(~(asked & F.col("_ok"))).select(
        "nx", "ny", F.col("_hour").alias("hour_start"), F.when(asked, F.col("attempts")).otherwise(0).alias("attempts"),
        F.when(asked, F.col("last_status")).alias("last_status"))
    staged = w.staging().select("nx", "ny", hour_start(obs_time("base_date", "base_time")).alias("hour_start")).distinct()
    return open_hours.join(staged, ["nx", "ny", "hour_start"], "left_anti")


def reconcile_facts_with_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation keys whose stored facts do not agree with the staging rows marked as loaded.

    The problem is the first that applies: duplicate (several facts), lost (a
    loaded row without a fact), changed (another value) or orphan (a fact
    without any staged source). Keys still waiting to be loaded are no problem.
    """
    w = Warehouse(spark, data_dir)
    usable = F.col("nx").isNotNull() & F.col("ny").isNotNull() & valid_hhmm("base_time")
    loaded = F.when(F.col("processed") == F.lit(True), obs.arrival_order())
    staged = obs.candidates(w.staging(), w.read("dim_category")).where(usable).groupBy(*obs.NATURAL_KEY).agg(
        F.min_by("measurement_value", loaded).alias("staged_value"), F.lit(True).alias("_staged"))
    stored = (
        wh.stored_natural_keys(w.read("fact_weather_measurement"), w.read("dim_date"), w.read("dim_time"),
                               w.read("dim_location"), w.read("dim_category"), "measurement_value")
        .withColumn("base_time", padded_time("base_time"))
        .groupBy(*obs.NATURAL_KEY).agg(F.count("*").alias("facts"), F.max("measurement_value").alias("stored_value"))
    )
    both = staged.join(stored, list(obs.NATURAL_KEY), "full").withColumn("facts", F.coalesce("facts", F.lit(0)))
    problem = (
        F.when(F.col("facts") > 1, "duplicate")
        .when((F.col("facts") == 0) & F.col("staged_value").isNotNull(), "lost")
        .when(F.col("staged_value") != F.col("stored_value"), "changed")
        .when((F.col("facts") == 1) & F.col("_staged").isNull(), "orphan")
    )
    return both.select(*obs.NATURAL_KEY, problem.alias("problem"), "staged_value",
                       F.when(F.col("facts") == 1, F.col("stored_value")).alias("stored_value"), "facts").where(
        "problem is not null")


def differs(column: str) -> Column:
    """Whether a feature of the rows "stored" and "current" differs; missing values are equal."""
    stored, current = (nan_to_null(F.col(f"{side}.{column}")) for side in ("stored", "current"))
    return (stored.isNull() != current.isNull()) | F.coalesce(F.abs(stored - current) > LEAST_DIFFERENCE, F.lit(False))


def stale_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored feature rows that differ from what all present facts give, with the columns that changed."""
    w = Warehouse(spark, data_dir)
    stored = w.read("feature_delays").dropDuplicates(["timestamp", "city"]).alias("stored")
    current = ser.feature_rows(star_rows(w), CITY).alias("current")
    changed = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in COMPARED_FEATURES]))
    return stored.join(current, ["timestamp", "city"]).select(
        "timestamp", "city", changed.alias("changed"), nan_to_null("stored.delay_hours").alias("stored_delay"),
        nan_to_null("current.delay_hours").alias("current_delay")).where(F.size("changed") > 0)
