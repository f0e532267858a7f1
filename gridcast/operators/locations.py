"""Location history: dated changes as new versions, and the version that each fact belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.warehouse import next_ids

TEXTS = ("admin_district_code", "city", "sub_address")
CELL = ("nx", "ny")


def apply_changes(dim_location: DataFrame, changes: DataFrame) -> DataFrame:
    """The location dimension after dated changes (nx, ny, effective_date and the three texts).

    Each cell's versions follow each other by effective_date: one ends on the
    day before the next begins, and only the last is current. Of rows with
    the same date the one with the largest id counts; the others stay, since
    facts may name them, but end before they begin. A change that the
    dimension already holds is passed over, so applying it again alters
    nothing.
    """
    day = Window.partitionBy(*CELL, "effective_date")
    counting = F.col("location_id") == F.max("location_id").over(day)
    held = dim_location.withColumn("_counts", counting).where("_counts").alias("held")
    same = [F.col(f"change.{c}").eqNullSafe(F.col(f"held.{c}")) for c in (*CELL, "effective_date", *TEXTS)]
    new = changes.select(*CELL, "effective_date", *TEXTS).distinct().alias("change").join(held, same, "left_anti")
    new = next_ids(new.withColumns({"expiration_date": F.lit(None).cast("date"), "is_current": F.lit(True)}),
                   dim_location, "location_id", [*CELL, "effective_date", *TEXTS])
    rows = dim_location.unionByName(new.select(*dim_location.columns)).withColumn("_counts", counting)
    later = Window.partitionBy(*CELL).orderBy(F.unix_date("effective_date")).rangeBetween(1, Window.unboundedFollowing)
    following = F.min("effective_date").over(later)
    return rows.withColumn("_next", following).select(*[
        {"expiration_date": F.date_sub(F.when(F.col("_counts"), F.col("_next")).otherwise(F.col("effective_date")), 1).alias("expiration_date"),
         "is_current": (F.col("_counts") & F.col("_next").isNull()).alias("is_current")}.get(c, F.col(c)) for c in dim_location.columns])


def versions(dim_location: DataFrame) -> DataFrame:
    """The versions that count, with the first day each applies to: a cell's first version also covers all days before it."""
    rows = dim_location.where("expiration_date is null or expiration_date >= effective_date")
    first = F.min("effective_date").over(Window.partitionBy(*CELL)) == F.col("effective_date")
    return rows.withColumn("valid_from", F.when(~first, F.col("effective_date")))


def valid_versions(facts: DataFrame, dim_date: DataFrame, dim_location: DataFrame) -> DataFrame:
    """For each location and day with facts: the version valid then, and the number of facts.

    Facts are counted by location and day before anything is joined, so a
    busy cell weighs no more than its days.
    """
    days = facts.groupBy("location_id", "date_id").agg(F.count("*").alias("facts"))
    cells = (days.join(F.broadcast(dim_date.select("date_id", "base_date")), "date_id")
             .join(dim_location.select("location_id", *CELL), "location_id"))
    own = versions(dim_location).select(*CELL, F.col("location_id").alias("version_id"), "city", "valid_from", "expiration_date")
    return cells.join(own, list(CELL)).where(
        "(valid_from is null or base_date >= valid_from) and (expiration_date is null or base_date <= expiration_date)"
    ).select("location_id", "date_id", "version_id", "city", "facts")
