"""Landing API responses into staging: fetch monitoring, item unnesting, the ingest job."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.plans.warehouse import new_warehouse
from gridcast.session import path_exists
from gridcast.sources import fetch as api
from gridcast.sources import responses as resp
from gridcast.sources.tables import Warehouse

INGESTED = T.StructType([T.StructField("response_id", T.LongType(), True)])


def response_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed fetch classified by outcome, with its item count."""
    return resp.fetch_status(Warehouse(spark, data_dir).read("weather_responses"))


def flatten_response_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per observation item of every usable response, fields exactly as sent."""
    return resp.items(Warehouse(spark, data_dir).read("weather_responses")).select(
        "response_id", "item_index", "nx", "ny", "item_nx", "item_ny",
        "base_date", "base_time", "category", "obsr_value")


def not_staged(w: Warehouse, responses: DataFrame, first_id: int | None = None, last_id: int | None = None) -> DataFrame:
    """Responses without rows in staging; these name their response, so one that a stopped run staged is not staged again.

    With the range of the responses' ids, only the staged rows of that range are read.
    """
    staged = w.appended("staging_weather", INGESTED)
    if first_id is not None:
        staged = staged.where(F.col("response_id").between(first_id, last_id))
    return responses.join(staged.distinct(), "response_id", "left_anti")


def new_responses(w: Warehouse) -> DataFrame:
    """Responses not yet ingested by an earlier run."""
    landed = w.read("weather_responses")
    done_path = f"{w.root}/ingested_responses"
    if w.root and path_exists(w.spark, done_path):
        done = w.spark.read.schema(INGESTED).parquet(done_path)
        landed = landed.join(done, "response_id", "left_anti")
    return not_staged(w, landed)


def run_ingest(w: Warehouse, load_timestamp: datetime | None = None) -> DataFrame:
    """Append one staging row per item of every new usable response; returns the appended rows.

    Unusable responses are recorded with their reason; every response of
    the increment is marked ingested after its rows are appended, and the rows
    carry their response's id in the same commit, so a rerun appends nothing
    twice wherever the run before it stopped. An empty increment appends nothing.
    """
    if load_timestamp is None:
        load_timestamp = api.local_now()
    run = uuid.uuid4().hex[:12]
    increment = w.write_result(f"responses-{run}", new_responses(w))
    top_id = w.read("staging_weather").agg(F.coalesce(F.max("staging_id"), F.lit(0))).scalar()
    rows = w.write_result(f"staged-{run}", resp.staging_rows(increment, load_timestamp.isoformat(sep=" "), top_id))
    if not rows.isEmpty():
        w.append("staging_weather", rows, lineage=("response_id",))
    resp.unusable(increment).write.mode("append").parquet(f"{w.root}/response_rejects")
    increment.select("response_id").write.mode("append").parquet(f"{w.root}/ingested_responses")
    return rows


def run_fetch_and_stage(w: Warehouse, cells: DataFrame, base_date: str, base_time: str, client: api.Fetch,
                        load_timestamp: datetime | None = None) -> DataFrame:
    """Fetch one hour for every grid cell, land the responses, then stage their items.

    The fetches run on the executors; the landed responses are appended to
    weather_responses before staging, so a failed staging step can be rerun
    from what was landed without calling the API again.
    """
    top = w.read("weather_responses").agg(F.coalesce(F.max("response_id"), F.lit(0)).alias("top")).first()["top"]
    requests = api.hour_requests(cells, base_date, base_time, first_id=int(top) + 1)
    fetched = w.write_result(f"fetched-{uuid.uuid4().hex[:12]}", api.fetch_responses(requests, client))
    w.append("weather_responses", fetched)
    return run_ingest(w, load_timestamp)


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every item of every usable landed response (appended to staging_weather)."""
    return run_ingest(new_warehouse(spark, data_dir, "ingest"))
