"""Fetching API responses for a grid of cells, spread over executors.

The HTTP client is the caller's: ``fetch(nx, ny, base_date, base_time)``
returns ``(http_status, body)``, or ``(None, None)`` when the request timed
out. Requests are partitioned like any DataFrame, each task calls the API for
its own cells, and the responses come back as ``weather_responses`` rows
ready to be landed and ingested. Any other error from the client fails the
task, so Spark retries it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast import config
from gridcast.schemas import WEATHER_RESPONSES

Fetch = Callable[[int, int, str, str], tuple[int | None, str | None]]


def local_now(zone: str = config.DEFAULT_ZONE) -> datetime:
    """The present wall-clock time in a zone such as "+09:00", wherever the code runs."""
    hours, minutes = map(int, zone[1:].split(":"))
    offset = timedelta(hours=hours, minutes=minutes)
    return datetime.now(timezone(-offset if zone[0] == "-" else offset)).replace(tzinfo=None)


def hour_requests(cells: DataFrame, base_date: str, base_time: str, first_id: int = 1) -> DataFrame:
    """One request per grid cell for one observation hour (yyyyMMdd, HHmm), with response ids.

    The cells are the configured grid, a few thousand at most, so ranking
    them in one window is bounded.
    """
    return (
        cells.select("nx", "ny").distinct()
        .withColumn("base_date", F.lit(base_date))
        .withColumn("base_time", F.lit(base_time))
        .withColumn("response_id", F.lit(first_id - 1).cast("long")
                    + F.dense_rank().over(Window.orderBy("nx", "ny")))
    )


def fetch_responses(requests: DataFrame, fetch: Fetch, partitions: int | None = None) -> DataFrame:
    """Call the API for every request row on the executors; returns weather_responses rows.

    Requests are spread over `partitions` tasks, by default one for each core.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for nx, ny, d, t in zip(pdf["nx"], pdf["ny"], pdf["base_date"], pdf["base_time"]):
                status, body = fetch(int(nx), int(ny), str(d), str(t))
                statuses.append(status)
                bodies.append(body)
                times.append(local_now())
            yield pd.DataFrame({
                "response_id": pdf["response_id"].astype("int64"),
                "nx": pdf["nx"].astype("int32"), "ny": pdf["ny"].astype("int32"),
                "base_date": pdf["base_date"], "base_time": pdf["base_time"],
                "fetched_at": pd.Series(times, dtype="datetime64[us]"),
                "http_status": pd.Series(statuses, dtype="Int32"),
                "body": pd.Series(bodies, dtype="object"),
            })

    src = requests.select("response_id", "nx", "ny", "base_date", "base_time")
    spread = src.repartition(partitions or src.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(run, schema=WEATHER_RESPONSES)
