"""Star-schema operators: new dimension members, key resolution, insert-if-absent.

Dimension members are deduplicated on their natural key and given ids that
continue after the largest stored id, ranked by natural key, so a rerun over
the same input assigns the same ids. Dates, times and categories are bounded
by the calendar, the minutes of a day and the known codes, so each set is
ranked in one window. Grid cells grow with the data and are ranked column by
column of the grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config
from gridcast.functions.columns import padded_time, valid_hhmm

FACT_IDS = ("date_id", "time_id", "location_id", "category_id")


def next_ids(members: DataFrame, stored: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    """Give new members ids after the largest stored id, in natural-key order.

    Members with a key of several columns are ranked among those that share
    the first one, after the number of members with a smaller one, so that no
    task has to sort them all.
    """
    top = stored.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    first, *others = order
    if not others:
        return members.withColumn(id_col, top + F.row_number().over(Window.orderBy(first)))
    smaller = Window.orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
    before = members.groupBy(first).agg(F.count(F.lit(1)).alias("_n")).select(
        first, F.coalesce(F.sum("_n").over(smaller), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy(first).orderBy(*others))
    return members.join(before, first).withColumn(id_col, top + F.col("_before") + rank).drop("_before")


def new_date_members(batch: DataFrame, dim_date: DataFrame, holidays: DataFrame) -> DataFrame:
    """Dates a batch introduces, with calendar parts, holiday flag and fresh ids."""
    dates = (
        batch.where(F.col("base_date").isNotNull()).select("base_date").distinct()
        .join(dim_date.select("base_date"), "base_date", "left_anti")
    )
    holiday_dates = F.broadcast(
        holidays.select(F.col("holiday_date").alias("base_date")).distinct().withColumn("_h", F.lit(True)))
    rows = (
        dates.join(holiday_dates, "base_date", "left")
        .select(
            "base_date",
            F.year("base_date").alias("year"),
            F.month("base_date").cast("short").alias("month"),
            F.dayofmonth("base_date").cast("short").alias("day"),
            F.date_format("base_date", "EEEE").alias("day_of_week"),
            F.when(F.col("_h"), F.lit("TRUE")).otherwise(F.lit("FALSE")).alias("is_holiday"),
        )
    )
    return next_ids(rows, dim_date, "date_id", ["base_date"]).select(
        "date_id", "base_date", "year", "month", "day", "day_of_week", "is_holiday")


def new_category_members(batch: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Known measure codes that parsed staging rows introduce, from their first date on, with fresh ids.

    Only rows with a date count. A code that the dimension holds in any
    version is not new.
    """
    spark = batch.sparkSession
    known = spark.createDataFrame(config.CATEGORY_LOOKUP, "category_code string, category_description string, unit string")
    seen = (
        batch.where(F.col("base_date").isNotNull())
        .groupBy(F.col("category").alias("category_code"))
        .agg(F.min("base_date").alias("effective_date"))
    )
    rows = (seen.join(F.broadcast(known), "category_code")
            .join(dim_category.select("category_code"), "category_code", "left_anti"))
    return next_ids(rows, dim_category, "category_id", ["category_code"]).select(
        F.col("category_id").cast("long"), "category_code", "category_description", "unit", "effective_date",
        F.lit(None).cast("date").alias("expiration_date"), F.lit(True).alias("is_current"))


def new_time_members(batch: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Valid HHmm times a batch introduces, with their hour and fresh ids."""
    times = (
        batch.select(padded_time("base_time").alias("base_time"))
        .where(valid_hhmm("base_time"))
        .distinct()
        .join(dim_time.select("base_time"), "base_time", "left_anti")
        .withColumn("hour", F.substring("base_time", 1, 2).cast("short"))
    )
    return next_ids(times, dim_time, "time_id", ["base_time"]).select("time_id", "base_time", "hour")


def new_location_members(batch: DataFrame, dim_location: DataFrame, attributes: DataFrame | None = None) -> DataFrame:
    """Grid cells with no location row at all, as current members with fresh ids.

    ``attributes``, a table like dim_location, gives new cells their texts;
    a cell without a current row there, and every cell without the table,
    is UNKNOWN.
    """
    texts = ("admin_district_code", "city", "sub_address")
    cells = (
        batch.where(F.col("nx").isNotNull() & F.col("ny").isNotNull())
        .groupBy("nx", "ny")
        .agg(F.min("base_date").alias("effective_date"))
        .join(dim_location.select("nx", "ny").distinct(), ["nx", "ny"], "left_anti")
        .withColumn("expiration_date", F.lit(None).cast("date"))
        .withColumn("is_current", F.lit(True))
    )
    if attributes is None:
        cells = cells.select("*", *[F.lit(config.UNKNOWN).alias(c) for c in texts])
    else:
        known = current_locations(attributes).withColumnRenamed("location_id", "_known")
        cells = cells.join(known, ["nx", "ny"], "left").withColumns(
            {c: F.when(F.col("_known").isNull(), config.UNKNOWN).otherwise(F.col(c)) for c in texts})
    return next_ids(cells, dim_location, "location_id", ["nx", "ny"]).select(
        "location_id", "nx", "ny", "admin_district_code", "city", "sub_address",
        "effective_date", "expiration_date", "is_current")


def current_locations(dim_location: DataFrame) -> DataFrame:
    """One current row per cell: the latest effective_date, then the largest id."""
    pick = F.max_by(
        F.struct("location_id", "admin_district_code", "city", "sub_address"),
        F.struct("effective_date", "location_id"),
    )
    return (
        dim_location.where(F.col("is_current") == F.lit(True))
        .groupBy("nx", "ny")
        .agg(pick.alias("_c"))
        .select("nx", "ny", "_c.location_id", "_c.admin_district_code", "_c.city", "_c.sub_address")
    )


def location_lookup(staging: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Every staged cell with its current attributes, or UNKNOWN when no row is current."""
    cells = staging.groupBy("nx", "ny").agg(F.count(F.lit(1)).alias("rows"))
    cur = current_locations(dim_location)
    j = cells.join(cur, cells["nx"].eqNullSafe(cur["nx"]) & cells["ny"].eqNullSafe(cur["ny"]), "left")
    unknown = F.lit(config.UNKNOWN)
    return j.select(
        cells["nx"], cells["ny"], "location_id",
        F.when(F.col("location_id").isNull(), unknown).otherwise(F.col("admin_district_code")).alias("admin_district_code"),
        F.when(F.col("location_id").isNull(), unknown).otherwise(F.col("city")).alias("city"),
        F.when(F.col("location_id").isNull(), unknown).otherwise(F.col("sub_address")).alias("sub_address"),
        "rows",
    )


def location_versions(dim_location: DataFrame) -> DataFrame:
    """Cells whose location dimension holds more than one row, and how the rows differ."""
    current = F.col("is_current") == F.lit(True)
    return (
        dim_location.groupBy("nx", "ny")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(current).alias("current_rows"),
            F.max(F.when(current, F.col("location_id"))).alias("current_location_id"),
            F.array_sort(F.collect_set("city")).alias("cities"),
            F.min("effective_date").alias("first_effective"),
            F.max("effective_date").alias("last_effective"),
        )
        .where(F.col("versions") >= 2)
    )


def resolve_keys(cands: DataFrame, dim_date: DataFrame, dim_time: DataFrame,
                 dim_location: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Candidate facts with their four surrogate ids; unresolved rows keep null ids.

    Dates, times and categories are fixed, small dimensions and are broadcast.
    Locations grow with the grid; Spark broadcasts them only when their
    measured size is under the broadcast limit and shuffles otherwise.
    """
    dates = F.broadcast(dim_date.groupBy("base_date").agg(F.max("date_id").alias("date_id")))
    times = F.broadcast(dim_time.groupBy("base_time").agg(F.max("time_id").alias("time_id")))
    cats = F.broadcast(
        dim_category.where(F.col("is_current") == F.lit(True))
        .groupBy("category_code").agg(F.max("category_id").alias("_cat_id")))
    locs = current_locations(dim_location).select("nx", "ny", "location_id")
    out = (
        cands.drop("category_id")
        .join(dates, "base_date", "left")
        .join(times, "base_time", "left")
        .join(locs, ["nx", "ny"], "left")
        .join(cats, "category_code", "left")
        .withColumnRenamed("_cat_id", "category_id")
    )
    resolved = F.col("date_id").isNotNull() & F.col("time_id").isNotNull() \
        & F.col("location_id").isNotNull() & F.col("category_id").isNotNull()
    return out.withColumn("resolved", resolved)


def stored_natural_keys(facts: DataFrame, dim_date: DataFrame, dim_time: DataFrame,
                        dim_location: DataFrame, dim_category: DataFrame, *more: str) -> DataFrame:
    """Natural keys (date, time, cell, code) of stored facts, read through the dimensions, and more of their columns."""
    return (
        facts.select(*dict.fromkeys((*FACT_IDS, *more)))
        .join(F.broadcast(dim_date.select("date_id", "base_date")), "date_id")
        .join(F.broadcast(dim_time.select("time_id", "base_time")), "time_id")
        .join(dim_location.select("location_id", "nx", "ny"), "location_id")
        .join(F.broadcast(dim_category.select("category_id", "category_code")), "category_id")
        .select("base_date", "base_time", "nx", "ny", "category_code", *more)
    )


def denormalize(facts: DataFrame, dim_date: DataFrame, dim_time: DataFrame,
                dim_location: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Every fact left-joined by id to its four dimensions, whatever is_current says."""
    return (
        facts
        .join(F.broadcast(dim_date), "date_id", "left")
        .join(F.broadcast(dim_time), "time_id", "left")
        .join(dim_location.drop("effective_date", "expiration_date", "is_current"), "location_id", "left")
        .join(F.broadcast(dim_category.drop("effective_date", "expiration_date", "is_current")),
              "category_id", "left")
        .select(
            "date_id", "time_id", "location_id", "category_id", "measurement_value",
            "base_date", "year", "month", "day", "day_of_week", "is_holiday",
            "base_time", "hour", "category_code", "category_description", "unit",
            "nx", "ny", "admin_district_code", "city", "sub_address",
        )
    )
