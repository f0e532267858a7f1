"""The observation API as a Spark data source: a stream of hours, each asked for every grid cell.

The client is the caller's: ``client(nx, ny, hour, attempt)`` returns
``(response_id, http_status, body)``, or None when no answer came. An OSError,
such as a refused connection, counts as no answer too, so one failing cell
never stops the others; any other error fails the task, and Spark repeats it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from gridcast.sources.fetch import local_now

Client = Callable[[int, int, datetime, int], tuple[int, int | None, str | None] | None]

RETRIED = (None, 500, 502, 503, 504)
MOST_ATTEMPTS = 4
REQUESTS_PER_TASK = 500
HOUR = timedelta(hours=1)
ANSWERS = ("nx int, ny int, hour_start timestamp_ntz, attempts int, response_id long, base_date string, "
           "base_time string, fetched_at timestamp_ntz, http_status int, body string")


def ask(client: Client, nx: int, ny: int, hour: datetime) -> tuple:
    """Request one cell and hour until an answer is final or the attempts are used up; keeps the last answer."""
    last, fetched_at = (None, None, None), None
    for attempt in range(1, MOST_ATTEMPTS + 1):
        try:
            answer = client(nx, ny, hour, attempt)
        except OSError:
            answer = None
        if answer is not None:
            last, fetched_at = answer, local_now()
            if answer[1] not in RETRIED:
                break
    response_id, status, body = last
    return nx, ny, hour, attempt, response_id, f"{hour:%Y%m%d}", f"{hour:%H%M}", fetched_at, status, body


class HourReader(DataSourceStreamReader):
    """Offsets are hours: a batch from one to another asks for the first and not for the last."""

    def __init__(self, client: Client, cells: list[tuple[int, int]], first: datetime, until: datetime):
        self.client, self.cells, self.first, self.until = client, cells, first, until

    def initialOffset(self) -> dict:
        return {"hour": self.first.isoformat()}

    def latestOffset(self) -> dict:
        return {"hour": self.until.isoformat()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        hour, end_hour = (datetime.fromisoformat(offset["hour"]) for offset in (start, end))
        parts, at_once = [], max(1, REQUESTS_PER_TASK // len(self.cells))
        while hour < end_hour:
            hours = [hour + i * HOUR for i in range(min(at_once, (end_hour - hour) // HOUR))]
            parts += [InputPartition((hours, self.cells[i:i + REQUESTS_PER_TASK]))
                      for i in range(0, len(self.cells), REQUESTS_PER_TASK)]
            hour = hours[-1] + HOUR
        return parts

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        hours, cells = partition.value
        return (ask(self.client, nx, ny, hour) for hour in hours for nx, ny in cells)


def hour_source(client: Client, cells: list[tuple[int, int]], first: datetime, until: datetime) -> type[DataSource]:
    """A data source to register, whose stream asks for all cells for each hour from `first` to before `until`."""

    class ObservationGrid(DataSource):
        @classmethod
        def name(cls) -> str:
            return "observation_grid"

        def schema(self) -> str:
            return ANSWERS

        def streamReader(self, schema) -> DataSourceStreamReader:
            return HourReader(client, cells, first, until)

    return ObservationGrid
