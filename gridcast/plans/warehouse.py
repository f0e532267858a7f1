"""Loading staged observations into the star schema, and jobs over the star.

The load runs in a fixed order that makes every step safe to repeat:

1. parse the batch once, keep the parsed rows without their JSON text, and
   find new date, time, location and category members;
2. append the members, then reread the dimensions so ids are fixed on disk;
3. keep the first arrival per natural key, drop keys already stored
   (compared through the dimensions' natural values), resolve the ids and
   append the facts;
4. append rejected rows with their reason;
5. record every scanned staging id as processed, after the facts commit.

A stop between any two steps leaves a state from which a rerun converges:
members and facts are insert-if-absent, and processed ids are only marks.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast import schemas

from gridcast.operators import observations as obs
from gridcast.operators import warehouse as wh
from gridcast.session import new_work_dir
from gridcast.sources.tables import Warehouse

INSERTED_COLUMNS = ("base_date", "base_time", "nx", "ny", "category_code", "measurement_value", "staging_id")
# Natural key, winning staging row and load, stored beside each appended fact.
FACT_LINEAGE = ("base_date", "base_time", "nx", "ny", "category_code", "staging_id", "run")
INSERTED_SCHEMA = T.StructType([
    T.StructField("base_date", T.DateType()), T.StructField("base_time", T.StringType()),
    T.StructField("nx", T.IntegerType()), T.StructField("ny", T.IntegerType()),
    T.StructField("category_code", T.StringType()), T.StructField("measurement_value", schemas.MEASURE),
    T.StructField("staging_id", T.LongType()), T.StructField("run", T.StringType()),
    T.StructField("date_id", T.LongType()),
])


@dataclass
class NewMembers:
    dates: DataFrame
    times: DataFrame
    locations: DataFrame
    categories: DataFrame


def new_members(w: Warehouse, batch: DataFrame, locations: DataFrame | None = None) -> NewMembers:
    """Dimension members that parsed staging rows introduce (rejected rows included).

    ``locations`` can name the attributes of new grid cells.
    """
    return NewMembers(
        dates=wh.new_date_members(batch, w.read("dim_date"), w.read("holiday_calendar")),
        times=wh.new_time_members(batch, w.read("dim_time")),
        locations=wh.new_location_members(batch, w.read("dim_location"), locations),
        categories=wh.new_category_members(batch, w.read("dim_category")),
    )


def absent_first_arrivals(w: Warehouse, batch: DataFrame) -> DataFrame:
    """The parsed batch's first arrival per natural key, minus keys the fact table already holds."""
    dims = {n: w.read(n) for n in ("dim_date", "dim_time", "dim_location", "dim_category")}
    winners = obs.first_arrivals(obs.judge_items(batch, dims["dim_category"]).where("reason is null"))
    # Only stored facts of the batch's dates can collide, so no others are read.
    stored = wh.stored_natural_keys(w.facts_of(batch.select("base_date").distinct()), dims["dim_date"], dims["dim_time"],
                                    dims["dim_location"], dims["dim_category"])
    return winners.join(stored, list(obs.NATURAL_KEY), "left_anti")


def resolved_absent_facts(w: Warehouse, batch: DataFrame) -> DataFrame:
    """Absent first arrivals with their four ids and a resolved flag."""
    fresh = absent_first_arrivals(w, batch)
    return wh.resolve_keys(fresh, w.read("dim_date"), w.read("dim_time"),
                           w.read("dim_location"), w.read("dim_category"))


def load_batch(w: Warehouse, staging: DataFrame, locations: DataFrame | None = None, run: str | None = None) -> DataFrame:
    """Load staging rows into the star; returns the inserted facts (natural key, value, id).

    ``locations`` can name the attributes of new grid cells, and ``run`` the
    load that the facts are stored with.
    """
    run = run or uuid.uuid4().hex[:12]
    batch = w.write_result(f"parsed-{run}", obs.parse_items(staging))

    members = new_members(w, batch, locations)
    w.append("dim_date", members.dates)
    w.append("dim_time", members.times)
    w.append("dim_location", members.locations)
    w.append("dim_category", members.categories)

    facts = resolved_absent_facts(w, batch).where("resolved").withColumn("run", F.lit(run))
    w.append("fact_weather_measurement", facts, lineage=FACT_LINEAGE)

    judged = wh.resolve_keys(obs.judge_items(batch, w.read("dim_category")), w.read("dim_date"), w.read("dim_time"),
                             w.read("dim_location"), w.read("dim_category"))
    judged.select("staging_id", F.coalesce("reason", F.when(~F.col("resolved"), "unresolved_key")).alias("reason")).where(
        "reason is not null").write.mode("append").parquet(f"{w.root}/staging_rejects")

    w.mark_processed(batch.select("staging_id"))
    dates = w.read("dim_date").join(batch.select("base_date").distinct(), "base_date", "left_semi")
    return inserted_facts(w).where((F.col("run") == run) & F.col("date_id").isin([r.date_id for r in dates.collect()])).select(
        *INSERTED_COLUMNS)


def inserted_facts(w: Warehouse) -> DataFrame:
    """Every fact this warehouse's loads appended, with its natural key, winning staging id and load."""
    return w.appended("fact_weather_measurement", INSERTED_SCHEMA)


def new_warehouse(spark: SparkSession, data_dir: str, purpose: str) -> Warehouse:
    """A warehouse that reads the given tables and appends under a fresh shared folder."""
    return Warehouse(spark, data_dir, new_work_dir(spark, purpose))


def run_star_load(w: Warehouse) -> DataFrame:
    """Load every staging row whose processed flag is exactly false."""
    return load_batch(w, w.unprocessed())


def run_star_backfill(w: Warehouse, from_date: str | None = None, to_date: str | None = None) -> DataFrame:
    """Reload staging rows of a date range whatever their processed flag; only absent facts go in."""
    rows = w.staging()
    if from_date is not None:
        rows = rows.where(F.col("base_date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        rows = rows.where(F.col("base_date") <= F.lit(to_date).cast("date"))
    return load_batch(w, rows)


# ---- jobs over (spark, data folder) ---------------------------------------

def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unprocessed staging rows into the star; returns the facts inserted."""
    return run_star_load(new_warehouse(spark, data_dir, "star-load"))


def backfill_star_range(spark: SparkSession, data_dir: str, from_date: str | None = None,
                        to_date: str | None = None) -> DataFrame:
    """Reload a date range of staging (all dates by default); returns the facts inserted."""
    return run_star_backfill(new_warehouse(spark, data_dir, "star-backfill"), from_date, to_date)


def new_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a new, empty warehouse from all staging rows; returns every fact with its attributes.

    The given dim_location only names the attributes of grid cells.
    """
    empty = ("dim_date", "dim_time", "dim_location", "dim_category", "fact_weather_measurement")
    w = Warehouse(spark, data_dir, new_work_dir(spark, "new-warehouse"), own=empty)
    load_batch(w, w.staging(), locations=Warehouse(spark, data_dir).read("dim_location"))
    return wh.denormalize(w.read("fact_weather_measurement"), w.read("dim_date"), w.read("dim_time"),
                          w.read("dim_location"), w.read("dim_category")).select(
        "base_date", "base_time", "nx", "ny", "category_code", "measurement_value", "category_description", "unit",
        "admin_district_code", "city", "sub_address", "day_of_week", "is_holiday")


def mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed flags of every staging row after one star load."""
    w = new_warehouse(spark, data_dir, "star-load")
    run_star_load(w)
    return w.staging().select("staging_id", "processed")


def fact_table_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole fact table after one star load: stored facts plus first arrivals of new keys."""
    w = new_warehouse(spark, data_dir, "star-load")
    run_star_load(w)
    return w.read("fact_weather_measurement")


def dim_date_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """New date-dimension rows the unprocessed staging batch introduces."""
    w = Warehouse(spark, data_dir)
    return new_members(w, obs.parse_items(w.unprocessed())).dates


def dim_category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category rows that all staging rows introduce into a warehouse without categories."""
    staging = Warehouse(spark, data_dir).read("staging_weather")
    return wh.new_category_members(obs.parse_items(staging), spark.createDataFrame([], schemas.TABLES["dim_category"]))


def dim_time_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """New time-of-day dimension rows the unprocessed staging batch introduces."""
    w = Warehouse(spark, data_dir)
    return new_members(w, obs.parse_items(w.unprocessed())).times


def dim_location_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """New location-dimension rows for cells first seen in the unprocessed batch."""
    w = Warehouse(spark, data_dir)
    return new_members(w, obs.parse_items(w.unprocessed())).locations


def resolve_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate facts of the unprocessed batch with their four ids, or resolved = false."""
    w = Warehouse(spark, data_dir)
    batch = obs.parse_items(w.unprocessed())
    members = new_members(w, batch)
    dim_date = w.read("dim_date").unionByName(members.dates)
    dim_time = w.read("dim_time").unionByName(members.times)
    dim_location = w.read("dim_location").unionByName(members.locations)
    cands = obs.judge_items(batch, w.read("dim_category")).where("reason is null")
    r = wh.resolve_keys(cands, dim_date, dim_time, dim_location, w.read("dim_category"))
    ids = ("date_id", "time_id", "location_id", "category_id")
    return r.select(
        "staging_id",
        *[F.when(F.col("resolved"), F.col(c)).alias(c) for c in ids],
        "measurement_value", "resolved",
    )


def star_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact with its date, time, location and category attributes in one wide row."""
    w = Warehouse(spark, data_dir)
    return wh.denormalize(w.read("fact_weather_measurement"), w.read("dim_date"), w.read("dim_time"),
                          w.read("dim_location"), w.read("dim_category"))
