"""Polling the observation API for the whole grid, hour after hour, with every answer landed once."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.schemas import WEATHER_RESPONSES
from gridcast.session import path_exists
from gridcast.sources.grid_api import ANSWERS, HOUR, Client, hour_source
from gridcast.sources.tables import Warehouse

# Hours of one micro-batch. A stopped batch is planned again with the same hours, so this isn't a parameter.
BATCH = timedelta(days=1)
LANDED = "until timestamp_ntz"


def poll_grid(w: Warehouse, client: Client, cells: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """Request every cell (nx, ny) for every hour from `first` to `last` and land the answers in weather_responses.

    Goes on at the first hour that no earlier call on ``w`` landed, so a
    schedule calls it each hour with the present one as `last`. Returns what
    each request came to, earlier ones included: one row per cell and hour.
    The cells are the configured grid, some ten thousand at most.
    """
    grid = sorted((r.nx, r.ny) for r in cells.select("nx", "ny").distinct().collect())
    requests, progress = f"{w.root}/grid_requests", f"{w.root}/_polled"

    def land(batch: DataFrame, batch_id: int) -> None:
        # A batch that was landed but not yet recorded by the stream isn't requested again.
        if path_exists(w.spark, f"{progress}/batch={batch_id}/_SUCCESS"):
            return
        # The API is asked while this is written, and only then.
        batch.write.mode("overwrite").parquet(f"{requests}/batch={batch_id}")
        asked = w.spark.read.schema(ANSWERS).parquet(f"{requests}/batch={batch_id}")
        asked.where("response_id is not null").select(*WEATHER_RESPONSES.fieldNames()).write.mode("overwrite").parquet(
            f"{w.root}/weather_responses/batch={batch_id}")
        asked.agg((F.max("hour_start") + F.expr("interval 1 hour")).alias("until")).write.mode("overwrite").parquet(
            f"{progress}/batch={batch_id}")

    start = _next_hour(w, progress, first)
    while grid and start <= last:
        until = min(start + BATCH, last + HOUR)
        w.spark.dataSource.register(hour_source(client, grid, first, until))
        stream = w.spark.readStream.format("observation_grid").load()
        stream.writeStream.foreachBatch(land).option("checkpointLocation", f"{w.root}/_polling").trigger(
            availableNow=True).start().awaitTermination()
        start = _next_hour(w, progress, first)
    return w.appended("grid_requests", w.spark.createDataFrame([], ANSWERS).schema)


def _next_hour(w: Warehouse, progress: str, first: datetime) -> datetime:
    if not path_exists(w.spark, progress):
        return first
    return w.spark.read.schema(LANDED).parquet(progress).agg(F.max("until")).first()[0] or first
