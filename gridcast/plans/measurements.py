"""Jobs over stored measurements: outliers, silent cells, weather spells and the history of locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.columns import hour_start, hours_since_epoch, obs_time
from gridcast.operators import locations as loc
from gridcast.plans.warehouse import new_warehouse
from gridcast.sources.tables import Warehouse, write_by

FACT_KEY = ("date_id", "time_id", "location_id", "category_id")
SMOOTH_MEASURES = ("REH", "T1H", "UUU", "VVV", "WSD")
# Measures that change gradually from place to place; codes and directions can't be averaged.
SPATIAL_MEASURES = ("REH", "RN1", "T1H", "UUU", "VVV", "WSD")


def timed_facts(w: Warehouse, facts: DataFrame | None = None) -> DataFrame:
    """Facts with their observation time and category code."""
    facts = w.read("fact_weather_measurement") if facts is None else facts
    return (facts.join(F.broadcast(w.read("dim_date").select("date_id", "base_date")), "date_id")
            .join(F.broadcast(w.read("dim_time").select("time_id", "base_time")), "time_id")
            .join(F.broadcast(w.read("dim_category").select("category_id", "category_code")), "category_id")
            .withColumn("timestamp", obs_time("base_date", "base_time")).drop("base_date", "base_time"))


def outliers(facts: DataFrame, hours: int = 6, limit: int = 5, least_values: int = 5) -> DataFrame:
    """Facts that differ from the median of the hours around them by more than `limit` times its median deviation.

    `facts` are `timed_facts`. A front moves all values around it and so
    isn't an outlier; a spike stands alone. Adds median and deviation. The
    comparison is exact, in whole hundredths. Series are cut into days, with
    the hours before and after each, so that no long series falls to one task.
    """
    reach = hours * 60
    minute = F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "timestamp")
    rows = facts.where("timestamp is not null").withColumn("_minute", minute).withColumn("_value", (F.col("measurement_value") * 100).cast("long"))
    first, own, last = (F.floor((F.col("_minute") + shift) / 1440) for shift in (-reach, 0, reach))
    rows = rows.withColumn("_own", own).withColumn("_day", F.explode(F.sequence(first, last)))
    near = Window.partitionBy("location_id", "category_code", "_day").orderBy("_minute").rangeBetween(-reach, reach)

    def middle(values):
        """Twice the median of a sorted array of whole numbers."""
        size = F.size(values)
        return F.get(values, F.floor((size - 1) / 2).cast("int")) + F.get(values, F.floor(size / 2).cast("int"))

    rows = rows.withColumn("_near", F.array_sort(F.collect_list("_value").over(near))).where("_day = _own")
    rows = rows.where(F.size("_near") >= least_values).withColumn("_median", middle(F.col("_near")))
    apart = F.array_sort(F.transform("_near", lambda v: F.abs(2 * v - F.col("_median"))))
    rows = rows.withColumn("_apart", apart).withColumn("_deviation", middle(F.col("_apart")))
    found = rows.where(2 * F.abs(2 * F.col("_value") - F.col("_median")) > limit * F.col("_deviation"))
    return found.select(*facts.columns, (F.col("_median") / 200.0).alias("median"), (F.col("_deviation") / 400.0).alias("deviation"))


def run_clean_outliers(w: Warehouse, cleaned: Warehouse) -> DataFrame:
    """Write all facts of ``w`` to ``cleaned`` with each outlier replaced by its median; returns the outliers.

    ``cleaned`` must read facts from its root only; feature jobs that run on
    it use the cleaned measurements. The facts of ``w`` don't change.
    """
    facts = w.read("fact_weather_measurement")
    smooth = timed_facts(w, facts).where(F.col("category_code").isin(*SMOOTH_MEASURES))
    found = cleaned.write_result("outliers", outliers(smooth).select(
        *FACT_KEY, "timestamp", "category_code", "measurement_value", "median", "deviation"))
    better = found.select(*FACT_KEY, F.col("median").cast("decimal(10,2)").alias("_better")).distinct()
    copy = facts.join(better, list(FACT_KEY), "left").withColumn("measurement_value", F.coalesce("_better", "measurement_value"))
    write_by(copy.select(*facts.columns), "date_id").mode("overwrite").parquet(f"{cleaned.root}/fact_weather_measurement")
    return found


def clean_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements that stand out from the hours around them; a cleaned copy of all facts is written."""
    root = new_warehouse(spark, data_dir, "clean-outliers").root
    return run_clean_outliers(Warehouse(spark, data_dir), Warehouse(spark, data_dir, root, own=("fact_weather_measurement",)))


def neighbour_estimates(facts: DataFrame, radius: int = 80) -> DataFrame:
    """Estimates for the hours in which a cell has no value for a measure, from the cells around it.

    `facts` are `timed_facts` with their cell (nx, ny). An estimate is the
    mean of the values that cells up to `radius` grid steps away have in the
    same hour, weighted by 1 / distance squared; without any, the gap stays.
    Facts become one row for each cell and hour first. Values and gaps then
    meet by hour, measure and tile of the grid, so only cells of adjoining
    tiles are compared.
    """
    def mean(code):
        value = F.when(F.col("category_code") == code, F.col("measurement_value"))
        return (F.sum(value).cast("double") / F.count(value)).alias(code)

    hours = facts.where("timestamp is not null").groupBy("nx", "ny", hour_start("timestamp").alias("hour_start")).agg(
        *[mean(code) for code in SPATIAL_MEASURES])
    measures = F.explode(F.array(*[F.struct(F.lit(code).alias("category_code"), F.col(code).alias("value")) for code in SPATIAL_MEASURES]))
    values = hours.select("nx", "ny", "hour_start", measures.alias("_m")).select("nx", "ny", "hour_start", "_m.*").where("value is not null")
    # Each hour with facts also stands for the silent ones up to the cell's next.
    one = F.expr("interval 1 hour")
    following = F.lead("hour_start").over(Window.partitionBy("nx", "ny").orderBy("hour_start"))
    missing = F.filter(F.array(*[F.when(F.col(code).isNull(), F.lit(code)) for code in SPATIAL_MEASURES]), lambda c: c.isNotNull())
    spans = hours.select("nx", "ny", "hour_start", missing.alias("_missing"), (F.coalesce(following - one, "hour_start")).alias("_until"))
    gaps = spans.select("nx", "ny", F.col("hour_start").alias("_from"), "_missing", F.explode(F.sequence("hour_start", "_until", one)).alias("hour_start"))
    silent = F.when(F.col("hour_start") == F.col("_from"), F.col("_missing")).otherwise(F.array(*map(F.lit, SPATIAL_MEASURES)))
    gaps = gaps.select("nx", "ny", "hour_start", F.explode(silent).alias("category_code"))

    def tiles(column):
        return F.explode(F.sequence(F.floor((F.col(column) - radius) / radius), F.floor((F.col(column) + radius) / radius)))

    gaps = gaps.withColumn("_tx", tiles("nx")).withColumn("_ty", tiles("ny"))
    around = values.select(F.col("nx").alias("_nx"), F.col("ny").alias("_ny"), "hour_start", "category_code", "value",
                           F.floor(F.col("nx") / radius).alias("_tx"), F.floor(F.col("ny") / radius).alias("_ty"))
    across, along = (F.col(c).cast("long") - F.col(f"_{c}") for c in ("nx", "ny"))
    pairs = gaps.join(around, ["hour_start", "category_code", "_tx", "_ty"]).withColumn("_square", across * across + along * along)
    weight = 1 / F.col("_square")
    # A cell has no value where it has a gap, so it never meets itself.
    return pairs.where(F.col("_square") <= radius * radius).groupBy("nx", "ny", "hour_start", "category_code").agg(
        (F.sum(F.col("value") * weight) / F.sum(weight)).alias("value"), F.count("*").alias("neighbours"))


def fill_gaps_from_neighbours(spark: SparkSession, data_dir: str, radius: int = 80) -> DataFrame:
    """Measures of cells that went silent, estimated from the cells around them; stored facts don't change."""
    w = Warehouse(spark, data_dir)
    return neighbour_estimates(timed_facts(w).join(w.read("dim_location").select("location_id", "nx", "ny"), "location_id"), radius)


def spells(facts: DataFrame, max_gap: int = 2) -> DataFrame:
    """Runs of hours with rain, wind, frost or heat at each location, from `timed_facts`.

    Hours count if one of their values does; a spell ends after more than
    `max_gap` hours without one.
    """
    value = F.col("measurement_value")
    kind = (F.when((F.col("category_code") == "RN1") & (value >= 1), "rain").when((F.col("category_code") == "WSD") & (value >= 7), "wind")
            .when((F.col("category_code") == "T1H") & (value < 0), "frost").when((F.col("category_code") == "T1H") & (value > 30), "heat"))
    hours = (facts.withColumn("kind", kind).where("kind is not null and timestamp is not null")
             .groupBy("location_id", "kind", hour_start("timestamp").alias("hour")).agg(
                 F.min("measurement_value").alias("least"), F.max("measurement_value").alias("most")))
    order = Window.partitionBy("location_id", "kind").orderBy("hour")
    number = hours_since_epoch("hour")
    starts = F.coalesce((number - F.lag(number).over(order) > max_gap).cast("int"), F.lit(1))
    runs = hours.withColumn("_starts", starts).withColumn("_spell", F.sum("_starts").over(order))
    peak = F.when(F.col("kind") == "frost", F.min("least")).otherwise(F.max("most"))
    return runs.groupBy("location_id", "kind", "_spell").agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"), F.count("*").alias("hours"), peak.alias("peak")).drop("_spell")


def weather_spells(spark: SparkSession, data_dir: str, max_gap: int = 2) -> DataFrame:
    """Each location's spells of rain, wind, frost and heat, to explain runs of delays."""
    return spells(timed_facts(Warehouse(spark, data_dir)), max_gap)


def run_location_changes(w: Warehouse, changes: DataFrame, changed: Warehouse) -> DataFrame:
    """Apply dated location changes and place every fact in the version valid on its day.

    The new dimension goes to ``changed``, which must read dim_location from
    its root only; so does a table of all facts with their version and its
    city. Facts and dimension of ``w`` don't change. Returns one row for each
    version, with the number of its facts.
    """
    dim_location = loc.apply_changes(w.read("dim_location"), changes)
    dim_location.write.mode("overwrite").parquet(f"{changed.root}/dim_location")
    dim_location = changed.read("dim_location")
    facts = w.read("fact_weather_measurement")
    placed = changed.write_result("valid-versions", loc.valid_versions(facts, w.read("dim_date"), dim_location))
    with_city = facts.join(placed.drop("facts"), ["location_id", "date_id"])
    write_by(with_city, "date_id").mode("overwrite").parquet(f"{changed.root}/facts_with_city")
    counts = placed.groupBy(F.col("version_id").alias("location_id")).agg(F.sum("facts").alias("facts"))
    return loc.versions(dim_location).join(counts, "location_id", "left").select(
        "nx", "ny", "effective_date", "expiration_date", "is_current", "city", F.coalesce("facts", F.lit(0)).alias("facts"))
