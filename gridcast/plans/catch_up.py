"""Bringing a warehouse up to date after an outage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.functions.columns import hour_start, obs_time
from gridcast.plans.features import run_replay
from gridcast.plans.ingest import run_ingest
from gridcast.plans.warehouse import inserted_facts, load_batch, new_warehouse
from gridcast.session import path_exists
from gridcast.sources.tables import Warehouse

STEPS = "run string, finished boolean"


def run_catch_up(w: Warehouse) -> DataFrame:
    """Load waiting rows, stage and load landed responses, then build the missed hours' features.

    Rows that already wait are loaded before the responses are staged, so
    they win over a landed value of the same observation. The loads are named
    before they start and ticked off once their features are stored; facts of
    a run that stopped in between are therefore picked up by the next one.
    Returns the feature rows written.
    """
    log, catch_up = f"{w.root}/catch_ups", uuid.uuid4().hex[:12]
    loads = [f"{catch_up}-waiting", f"{catch_up}-landed"]

    def note(runs: list[str], finished: bool) -> None:
        w.spark.createDataFrame([(r, finished) for r in runs], STEPS).coalesce(1).write.mode("append").parquet(log)

    if path_exists(w.spark, log):
        steps = w.spark.read.schema(STEPS).parquet(log).groupBy("run").agg(F.max("finished").alias("finished"))
        open_runs = [r.run for r in steps.where("not finished").collect()]
    else:
        open_runs = []
    note(loads, False)
    load_batch(w, w.unprocessed(), run=loads[0])
    run_ingest(w)
    load_batch(w, w.unprocessed(), run=loads[1])

    hour = hour_start(obs_time("base_date", "base_time"))
    span = inserted_facts(w).where(F.col("run").isin(open_runs + loads)).agg(
        F.min(hour).alias("first"), F.max(hour).alias("last")).first()
    if span["first"] is None:
        written = w.spark.createDataFrame([], schemas.FEATURE_DELAYS)
    else:
        written = run_replay(w, span["first"], span["last"])
    note(open_runs + loads, True)
    return written


def catch_up_after_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage landed responses, load every waiting row and build the missed hours; returns the feature rows written."""
    return run_catch_up(new_warehouse(spark, data_dir, "catch-up"))
