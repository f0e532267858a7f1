"""Staged observations: parsing, candidate rules, first-arrival deduplication.

A staging row becomes a candidate fact when its item JSON parses, it has a
date, its category is a current code (exact text) and its value is a finite
decimal that fits decimal(10,2). Candidates sharing a natural key
(date, padded time, cell, code) keep the first arrival: the lowest
(load_timestamp, staging_id), a row with an unknown load time ranking last. All reductions here are algebraic aggregates,
so Spark combines them map-side before the shuffle and a hot cell never
lands in one task unreduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import json_object, measure_value, obs_time, padded_time
from gridcast.schemas import ITEM_CELL, ITEM_TEXT

NATURAL_KEY = ("base_date", "base_time", "nx", "ny", "category_code")


def current_categories(dim_category: DataFrame) -> DataFrame:
    """One row per current category code with its id (largest id if a code repeats)."""
    return (
        dim_category.where(F.col("is_current") & F.col("category_code").isNotNull())
        .groupBy("category_code")
        .agg(F.max("category_id").alias("category_id"))
    )


def parse_items(staging: DataFrame) -> DataFrame:
    """Every staging row without its JSON text, but with what the text says.

    Adds: parsed (the text is one JSON object), category (item text as given),
    measurement_value and obs_time; base_time is padded.
    """
    return (
        staging.withColumn("_item", json_object("raw_json", ITEM_TEXT))
        .withColumn("parsed", F.col("_item").isNotNull())
        .withColumn("category", F.col("_item.category"))
        .withColumn("measurement_value", measure_value("_item.obsrValue"))
        .withColumn("obs_time", obs_time("base_date", "base_time"))
        .withColumn("base_time", padded_time("base_time"))
        .drop("_item", "raw_json")
    )


def judge_items(parsed: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Parsed staging rows with their category and reject reason.

    Adds category_id and category_code (of a current code, else null) and
    ``reason`` (null for a candidate, else bad_json, missing_date,
    unknown_category or bad_value). The category lookup is a fixed dimension
    of a few rows, so it is broadcast.
    """
    cats = F.broadcast(current_categories(dim_category).withColumnRenamed("category_code", "_code"))
    joined = parsed.join(cats, parsed["category"] == cats["_code"], "left")
    reason = (
        F.when(~F.col("parsed"), F.lit("bad_json"))
        .when(F.col("base_date").isNull(), F.lit("missing_date"))
        .when(F.col("category_id").isNull(), F.lit("unknown_category"))
        .when(F.col("measurement_value").isNull(), F.lit("bad_value"))
    )
    return (
        joined.withColumn("reason", reason)
        .withColumn("category_code", F.when(F.col("category_id").isNotNull(), F.col("_code")))
        .drop("parsed", "_code")
    )


def parse_staging(staging: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Every staging row with its category, typed value, local time and reject reason."""
    return judge_items(parse_items(staging), dim_category)


def candidates(staging: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Staging rows that can become facts, with their natural key and value."""
    return parse_staging(staging, dim_category).where(F.col("reason").isNull())


def arrival_order() -> Column:
    """Order in which staging rows arrived: by load time with unknown load times last, then by id."""
    return F.struct(F.col("load_timestamp").isNull().alias("_unknown"), "load_timestamp", "staging_id")


def first_arrivals(cands: DataFrame) -> DataFrame:
    """One row per natural key: the first arrival's value and id, plus how many rows share it."""
    first = F.min(F.struct(arrival_order().alias("_order"), "staging_id", "measurement_value"))
    return (
        cands.groupBy(*NATURAL_KEY)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(
            *NATURAL_KEY,
            F.col("_first.measurement_value").alias("measurement_value"),
            F.col("_first.staging_id").alias("staging_id"),
            "copies",
        )
    )


def value_corrections(cands: DataFrame) -> DataFrame:
    """Natural keys whose candidates disagree: the kept first value and the latest one."""
    order = arrival_order()
    return (
        cands.groupBy(*NATURAL_KEY)
        .agg(
            F.min_by("measurement_value", order).alias("first_value"),
            F.max_by("measurement_value", order).alias("last_value"),
            F.countDistinct("measurement_value").alias("distinct_values"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("distinct_values") >= 2)
    )


def replayed_rows(staging: DataFrame) -> DataFrame:
    """Groups of staging rows with identical text, date, time and cell landed more than once."""
    keys = ("raw_json", "base_date", "base_time", "nx", "ny")
    return (
        staging.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("staging_id").alias("first_staging_id"),
            F.max("staging_id").alias("last_staging_id"),
            F.min("load_timestamp").alias("first_load"),
            F.max("load_timestamp").alias("last_load"),
            F.count_if(F.col("processed") == F.lit(True)).alias("processed_rows"),
        )
        .where(F.col("copies") >= 2)
    )


def item_cell_mismatch(staging: DataFrame) -> DataFrame:
    """Staged items naming another grid cell than the request they were stored under."""
    cell = json_object("raw_json", ITEM_CELL)
    return (
        staging.select("staging_id", "nx", "ny", cell.alias("_cell"))
        .select("staging_id", "nx", "ny",
                F.col("_cell.nx").alias("item_nx"), F.col("_cell.ny").alias("item_ny"))
        .where(F.col("item_nx").isNotNull() & F.col("item_ny").isNotNull())
        .where(~F.col("item_nx").eqNullSafe(F.col("nx")) | ~F.col("item_ny").eqNullSafe(F.col("ny")))
    )


def category_resolution(staging: DataFrame, dim_category: DataFrame) -> DataFrame:
    """How each category text in staging resolves against the current category codes."""
    item = json_object("raw_json", ITEM_TEXT)
    texts = (
        staging.select(item.alias("_i"))
        .select(F.col("_i.category").alias("category"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    cats = F.broadcast(current_categories(dim_category))
    return (
        texts.join(cats, texts["category"] == cats["category_code"], "left")
        .select("category", "rows", "category_id", F.col("category_id").isNotNull().alias("known"))
    )


def unprocessed(staging: DataFrame) -> DataFrame:
    """Staging rows whose processed flag is exactly false."""
    return staging.where(F.col("processed") == F.lit(False))


def backlog(staging: DataFrame) -> DataFrame:
    """Rows waiting to be loaded (processed false or null), summarised per observation date."""
    waiting = staging.where(~F.coalesce(F.col("processed"), F.lit(False)))
    return waiting.groupBy("base_date").agg(
        F.count(F.lit(1)).alias("waiting_rows"),
        F.count_if(F.col("processed").isNull()).alias("null_flag_rows"),
        F.min("load_timestamp").alias("oldest_load"),
        F.max("load_timestamp").alias("newest_load"),
        F.count_distinct(F.struct("nx", "ny")).alias("cells"),
    )


def with_load_delay(staging: DataFrame) -> DataFrame:
    """Rows with a readable observation time, plus their landing delay in hours."""
    t = obs_time("base_date", "base_time")
    return (
        staging.withColumn("obs_time", t)
        .where(F.col("obs_time").isNotNull())
        .withColumn(
            "delay_hours",
            F.timestamp_diff("MICROSECOND", F.col("obs_time"), F.col("load_timestamp")).cast("double") / 3.6e9,
        )
    )


def late_arrivals(staging: DataFrame, max_delay_hours: float = 3.0) -> DataFrame:
    """Per cell and day: rows, rows landing later than the limit, early rows and the worst delay."""
    return (
        with_load_delay(staging)
        .groupBy("nx", "ny", "base_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay_hours") > F.lit(float(max_delay_hours))).alias("late_rows"),
            F.count_if(F.col("delay_hours") < F.lit(0.0)).alias("early_rows"),
            F.max("delay_hours").alias("max_delay_hours_seen"),
        )
    )
