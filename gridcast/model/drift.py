"""Feature drift, measured on daily summaries of each city's features.

A summary holds a quantile sketch of one city, feature and day. Sketches can
be merged, so two periods of any length are compared without reading their
feature rows again. Only the day in which the recent period begins belongs to
both, and its rows are read once more to divide it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.model.delay_model import test_rows, usable

FEATURES = ("pty", "reh", "rn1", "t1h", "wsd", "delay_hours")
# Sketches of this size keep all values of a few thousand rows, and beyond that err by about 0.002 in a share.
SKETCH_SIZE = 4096
# Shares at which the distributions are compared; values between two of them differ by at most 1 / STEPS.
STEPS = 500
KEY = ("city", "feature")


def _sketches(rows: DataFrame, *keys: str) -> DataFrame:
    """One sketch and row count for each key and feature."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), (F.col(c) + F.lit(0.0)).alias("value")) for c in FEATURES]))
    return rows.select(*keys, values.alias("_f")).select(*keys, "_f.*").groupBy(*keys, "feature").agg(
        F.count("*").alias("rows"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def daily_summaries(features: DataFrame) -> DataFrame:
    """A summary of each city's usable rows for each feature and day: the number of rows and a quantile sketch."""
    return _sketches(usable(features).withColumn("day", F.to_date("timestamp")), "city", "day")


def drift(summaries: DataFrame, features: DataFrame) -> DataFrame:
    """How far each feature's newest fifth of rows lies from the rows before, from 0 (alike) to 1 (apart).

    That is the largest difference between the two shares of values up to any
    number. `summaries` are the `daily_summaries` of `features`, of which only
    the day that both periods share is read. Cities with one row are left out.
    """
    newest_first = Window.partitionBy(*KEY).orderBy(F.desc("day"))
    counted = summaries.withColumn("_n", F.sum("rows").over(Window.partitionBy(*KEY))).where("_n >= 2")
    counted = counted.withColumn("_recent", test_rows(F.col("_n"))).withColumn("_seen", F.sum("rows").over(newest_first))
    newer = F.col("_seen") - F.col("rows")
    period = F.when(F.col("_seen") <= F.col("_recent"), "recent").when(newer >= F.col("_recent"), "earlier")
    counted = counted.withColumn("period", period).withColumn("_take", F.col("_recent") - newer)
    shared = counted.where("period is null and feature = 'pty'").select("city", "day", "_take")
    place = F.row_number().over(Window.partitionBy("city", "day").orderBy(F.desc("timestamp")))
    divided = (usable(features).withColumn("day", F.to_date("timestamp")).join(shared, ["city", "day"])
               .withColumn("period", F.when(place <= F.col("_take"), "recent").otherwise("earlier")))
    parts = counted.where("period is not null").select(*KEY, "period", "rows", "sketch").unionByName(_sketches(divided, "city", "period"))

    def of(name: str, column: str):
        return F.when(F.col("period") == name, F.col(column))

    both = parts.groupBy(*KEY).agg(*[
        merged for name in ("earlier", "recent") for merged in (
            F.sum(of(name, "rows")).alias(f"{name}_rows"),
            F.kll_merge_agg_double(of(name, "sketch"), F.lit(SKETCH_SIZE)).alias(name))])
    # Both periods' quantiles in one order: the shares up to a value differ by the quantiles seen so far of one and not of the other.
    shares = F.array(*[F.lit(i / STEPS) for i in range(1, STEPS + 1)])
    marks = [F.transform(F.kll_sketch_get_quantile_double(F.col(name), shares), _mark(sign)) for name, sign in (("earlier", 1), ("recent", -1))]
    start = F.struct(F.lit(None).cast("double").alias("at"), F.lit(0).alias("apart"), F.lit(0).alias("most"))
    widest = F.aggregate(F.array_sort(F.concat(*marks)), start, _next_mark, lambda s: s["most"] / F.lit(float(STEPS)))
    return both.select(*KEY, "earlier_rows", "recent_rows", widest.alias("drift"))


def _mark(sign: int):
    return lambda v: F.struct(v.alias("value"), F.lit(sign).alias("sign"))


def _next_mark(seen, mark):
    """Only between different values does the difference count, since a share includes all equal ones."""
    passed = F.when(mark["value"] != seen["at"], F.greatest(seen["most"], F.abs(seen["apart"]))).otherwise(seen["most"])
    return F.struct(mark["value"].alias("at"), (seen["apart"] + mark["sign"]).alias("apart"), passed.alias("most"))
