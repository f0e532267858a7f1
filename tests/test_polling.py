"""The grid is asked hour by hour; answers land once, whatever fails or stops."""

from __future__ import annotations

import uuid
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gridcast.session import shared_dir
from gridcast.sources.grid_api import ask
from gridcast.sources.tables import Warehouse
from gridcast.streaming.polling import poll_grid

FIRST = datetime(2025, 3, 1)


class MadeUpApi:
    """Answers made up for the test. Notes each request as a file, and breaks down at one hour."""

    def __init__(self, notes: Path, breaks_at: datetime | None = None):
        self.notes, self.breaks_at = notes, breaks_at

    def __call__(self, nx, ny, hour, attempt):
        if hour == self.breaks_at:
            raise ValueError("stopped by the test")
        (self.notes / f"{nx}_{hour:%d%H}_{attempt}_{uuid.uuid4().hex}").touch()
        if nx == 2:
            raise ConnectionError("this cell never answers")
        return hour.day * 10_000 + hour.hour * 100 + nx, 503 if attempt == 1 and hour.hour == 5 else 200, "{}"


def test_attempts_end_with_a_final_answer():
    def api(*statuses):
        return lambda nx, ny, hour, attempt: (attempt, statuses[attempt - 1], "") if attempt <= len(statuses) else None

    outcome = {s: (ask(api(*s), 1, 1, FIRST)[3], *ask(api(*s), 1, 1, FIRST)[4:9:4]) for s in [
        (200,), (429, 200), (None, 500, 404), (500,), (), (500, 502, 503, 504, 200)]}
    assert outcome == {(200,): (1, 1, 200), (429, 200): (1, 1, 429), (None, 500, 404): (3, 3, 404), (500,): (4, 1, 500),
                       (): (4, None, None), (500, 502, 503, 504, 200): (4, 4, 504)}


def test_a_stopped_poll_goes_on_with_the_hours_not_landed(spark, tmp_path):
    w = Warehouse(spark, None, f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}")
    cells = spark.createDataFrame([(1, 1), (2, 1), (1, 1)], "nx int, ny int")
    last = FIRST + timedelta(hours=30)
    with pytest.raises(StreamingQueryException):
        poll_grid(w, MadeUpApi(tmp_path, breaks_at=FIRST + timedelta(hours=24)), cells, FIRST, last)
    rows = poll_grid(w, MadeUpApi(tmp_path), cells, FIRST, last).collect()
    hours = [FIRST + timedelta(hours=h) for h in range(31)]
    assert Counter((r.nx, r.hour_start) for r in rows) == Counter((nx, h) for nx in (1, 2) for h in hours)
    assert {(r.nx, r.hour_start.hour == 5, r.attempts, r.http_status) for r in rows} == {
        (1, False, 1, 200), (1, True, 2, 200), (2, False, 4, None), (2, True, 4, None)}
    assert sorted(r.response_id for r in w.read("weather_responses").collect()) == [h.day * 10_000 + h.hour * 100 + 1 for h in hours]
    asked = Counter(tuple(p.name.split("_")[:3]) for p in tmp_path.iterdir())
    assert set(asked.values()) == {1}
    # The next hour only asks for itself.
    later = poll_grid(w, MadeUpApi(tmp_path), cells, FIRST, last + timedelta(hours=1))
    assert later.count() == 64 and len(list(tmp_path.iterdir())) == sum(asked.values()) + 5
