"""Jobs over the staging table: what landed, what is waiting, what is wrong with it.

Each job takes a Spark session and the folder holding the tables, and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import config
from gridcast.functions.columns import hour_start, obs_time
from gridcast.operators import observations as obs
from gridcast.operators import warehouse as wh
from gridcast.sources.tables import Warehouse


def staging_unprocessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows not yet loaded into the star schema (processed exactly false)."""
    return Warehouse(spark, data_dir).unprocessed()


def parse_staging_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging row as a typed observation with its local time, or why it cannot be a fact."""
    w = Warehouse(spark, data_dir)
    return obs.parse_staging(w.staging(), w.read("dim_category")).select(
        "staging_id", "category", "obs_time", "measurement_value", "reason")


def dedupe_staging_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One observation per natural key over all staging rows, the first arrival winning."""
    w = Warehouse(spark, data_dir)
    return obs.first_arrivals(obs.candidates(w.staging(), w.read("dim_category")))


def staging_value_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation keys that arrived with conflicting values: the kept first and the latest value."""
    w = Warehouse(spark, data_dir)
    return obs.value_corrections(obs.candidates(w.staging(), w.read("dim_category")))


def staging_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows still waiting to be loaded, per observation date."""
    return obs.backlog(Warehouse(spark, data_dir).staging())


def late_arrival_report(spark: SparkSession, data_dir: str, max_delay_hours: float = 3.0) -> DataFrame:
    """How late observations land relative to their observation time, per cell and day."""
    return obs.late_arrivals(Warehouse(spark, data_dir).staging(), max_delay_hours)


def replayed_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows landed more than once with identical content."""
    return obs.replayed_rows(Warehouse(spark, data_dir).staging())


def item_cell_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged items whose JSON names another grid cell than their request."""
    return obs.item_cell_mismatch(Warehouse(spark, data_dir).staging())


def category_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each category text in staging resolves against the current category codes."""
    w = Warehouse(spark, data_dir)
    return obs.category_resolution(w.staging(), w.read("dim_category"))


def current_location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged grid cell resolved to its current location attributes, or UNKNOWN."""
    w = Warehouse(spark, data_dir)
    return wh.location_lookup(w.staging(), w.read("dim_location"))


def location_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid cells whose location dimension holds more than one version."""
    return wh.location_versions(Warehouse(spark, data_dir).read("dim_location"))


def cell_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per grid cell and hour straight from deduplicated staging.

    For each code, the value at the earliest observation time in the hour
    that holds that code. A single grouped aggregate: partial per-partition
    minima by time are merged after the shuffle, so a busy cell stays cheap.
    """
    w = Warehouse(spark, data_dir)
    dedup = obs.first_arrivals(obs.candidates(w.staging(), w.read("dim_category")))
    timed = (
        dedup.withColumn("obs_time", obs_time("base_date", "base_time"))
        .where(F.col("obs_time").isNotNull())
        .withColumn("hour_start", hour_start("obs_time"))
    )
    cols = [
        F.min_by(F.col("measurement_value"),
                 F.when(F.col("category_code") == F.lit(code), F.col("obs_time"))).alias(code.lower())
        for code in config.CATEGORY_CODES
    ]
    return timed.groupBy("nx", "ny", "hour_start").agg(*cols)


def approx_measure_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of each measure over deduplicated observations.

    percentile_approx keeps a mergeable quantile sketch per partition, so the
    per-code estimate is built map-side; relative rank error is 1/accuracy.
    """
    w = Warehouse(spark, data_dir)
    dedup = obs.first_arrivals(obs.candidates(w.staging(), w.read("dim_category")))
    v = F.col("measurement_value").cast("double")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return (
        dedup.groupBy("category_code")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("category_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                F.col("_q")[2].alias("p99"))
    )


def approx_load_delay_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per-day percentiles of how many hours observations take to land in staging."""
    timed = obs.with_load_delay(Warehouse(spark, data_dir).staging())
    q = F.percentile_approx("delay_hours", [0.5, 0.95, 0.99], accuracy)
    return (
        timed.groupBy("base_date")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("base_date", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                F.col("_q")[2].alias("p99"))
    )


def approx_distinct_cells_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reporting grid cells per observation day, with the day's row count.

    Distinct (day, cell) pairs are bounded by the calendar times the national
    grid, so the count is taken exactly in two grouped aggregates: the first
    collapses rows to (day, cell) map-side, the second counts cells per day.
    That is as cheap as a HyperLogLog sketch here and never off for small days.
    """
    staging = Warehouse(spark, data_dir).staging().where(F.col("base_date").isNotNull())
    per_cell = staging.groupBy("base_date", "nx", "ny").agg(F.count(F.lit(1)).alias("_rows"))
    return per_cell.groupBy("base_date").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("cells_estimate"),
    )
