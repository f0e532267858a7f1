"""Letting corrected observations revise what is stored.

The star load keeps the first arrival of each observation. This job applies
the later corrections to the facts and then brings the stored features in line
with them. Each step compares what is stored with what it should be, so a run
after a stop does what is left, and a second run finds nothing to do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.columns import padded_time
from gridcast.operators import observations as obs
from gridcast.operators import series as ser
from gridcast.operators import warehouse as wh
from gridcast.plans.audits import COMPARED_FEATURES, differs
from gridcast.plans.features import CITY, FEATURE_COLUMNS, cells_with_rejects, star_rows
from gridcast.plans.warehouse import new_warehouse
from gridcast.sources.tables import Warehouse


def corrected_facts(w: Warehouse) -> DataFrame:
    """Stored facts whose latest staged value is another: their ids, the new value and the old one."""
    latest = F.struct("load_timestamp", "staging_id")  # an unknown load time ranks lowest
    newest = obs.candidates(w.staging(), w.read("dim_category")).groupBy(*obs.NATURAL_KEY).agg(
        F.max_by("measurement_value", latest).alias("_newest"))
    stored = wh.stored_natural_keys(w.read("fact_weather_measurement"), w.read("dim_date"), w.read("dim_time"), w.read("dim_location"),
                                    w.read("dim_category"), *wh.FACT_IDS, "measurement_value")
    return stored.withColumn("base_time", padded_time("base_time")).join(newest, list(obs.NATURAL_KEY)).where(
        "_newest != measurement_value").select(
        *wh.FACT_IDS, F.col("_newest").alias("measurement_value"), F.col("measurement_value").alias("old_value"))


def run_revision(w: Warehouse) -> DataFrame:
    """Revise facts, then insert or replace the feature rows that they change; returns those rows with their action.

    Each fact's old value is kept beside its new one in the facts' revisions.
    Cities whose series can't be built are recorded with the reason.
    """
    run = uuid.uuid4().hex[:12]
    changes = w.write_result(f"corrected-{run}", corrected_facts(w))
    if not changes.isEmpty():
        w.revise("fact_weather_measurement", changes, lineage=("old_value",))
    rows = star_rows(w)
    cells = cells_with_rejects(w, rows, CITY, run)
    try:
        current = ser.feature_rows(rows, CITY, cells=cells).select(*FEATURE_COLUMNS).alias("current")
        stored = w.read("feature_delays").dropDuplicates(["timestamp", "city"]).withColumn("_stored", F.lit(True)).alias("stored")
        changed = F.exists(F.array(*[differs(c) for c in COMPARED_FEATURES]), lambda c: c)
        action = F.when(F.col("_stored").isNull(), "inserted").when(changed, "replaced")
        revised = w.write_result(f"revised-{run}", current.join(stored, ["timestamp", "city"], "left").select(
            "timestamp", "city", action.alias("action"), *[f"current.{c}" for c in FEATURE_COLUMNS if c not in ("timestamp", "city")]
        ).where("action is not null"))
    finally:
        cells.unpersist()
    w.revise("feature_delays", revised.where("action = 'replaced'"))
    w.append("feature_delays", revised.where("action = 'inserted'"))
    return revised


def revise_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply staged corrections to the facts and rebuild the feature rows that they change or that are missing."""
    return run_revision(new_warehouse(spark, data_dir, "revision"))
