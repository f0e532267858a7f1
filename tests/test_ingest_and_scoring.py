"""Dirty API responses and scoring payloads: classification, unnesting, rejects, typed rows."""

from __future__ import annotations

import json
import uuid
from datetime import datetime

from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.plans import ingest
from gridcast.plans.catch_up import run_catch_up
from gridcast.plans.warehouse import inserted_facts
from gridcast.session import shared_dir
from gridcast.sources import responses
from gridcast.sources.tables import Warehouse

# Made-up items of one cell and hour.
ITEMS = [{"baseDate": "20250217", "baseTime": "0000", "category": c, "nx": 12, "ny": 34, "obsrValue": v}
         for c, v in (("PTY", "0"), ("RN1", "0"), ("T1H", "3.7"))]


def envelope(code="00", items=ITEMS):
    return json.dumps({"response": {"header": {"resultCode": code, "resultMsg": "x"},
                                    "body": {"dataType": "JSON", "items": {"item": items},
                                             "pageNo": 1, "numOfRows": 1000, "totalCount": len(items)}}})


def response_table(spark):
    # Made-up fetches covering each outcome.
    ok = envelope()
    rows = [
        (1, 12, 34, "20250217", "0000", datetime(2025, 2, 17, 0, 10), 200, ok),
        (2, 12, 34, "20250217", "0000", datetime(2025, 2, 17, 0, 11), None, None),
        (3, 12, 34, "20250217", "0100", datetime(2025, 2, 17, 1, 10), 500, "<html>error</html>"),
        (4, 12, 34, "20250217", "0200", datetime(2025, 2, 17, 2, 10), 200, ok[:-20]),
        (5, 12, 34, "20250217", "0300", datetime(2025, 2, 17, 3, 10), 200, ok.replace("}]", "},]")),
        (6, 12, 34, "20250217", "0400", datetime(2025, 2, 17, 4, 10), 200, envelope("03", [])),
        (7, 12, 34, "20250217", "0500", datetime(2025, 2, 17, 5, 10), 200, envelope("99")),
        (8, 61, 127, "20250217", "0600", datetime(2025, 2, 17, 6, 10), 200, json.dumps(json.loads(ok), indent=2)),
    ]
    return spark.createDataFrame(rows, schemas.WEATHER_RESPONSES)


def test_fetch_status_classification(spark):
    got = {r.response_id: (r.status, r.item_count) for r in responses.fetch_status(response_table(spark)).collect()}
    assert got == {1: ("ok", 3), 2: ("timeout", None), 3: ("http_error", None), 4: ("malformed", None),
                   5: ("malformed", None), 6: ("no_data", 0), 7: ("api_error", 3), 8: ("ok", 3)}


def test_items_keep_request_cell_and_item_text(spark):
    items = responses.items(response_table(spark)).orderBy("response_id", "item_index").collect()
    assert [(r.response_id, r.item_index) for r in items] == [(1, 0), (1, 1), (1, 2), (8, 0), (8, 1), (8, 2)]
    last = items[-1]
    assert (last.nx, last.ny, last.item_nx, last.item_ny) == (61, 127, 12, 34)
    assert json.loads(last.raw_json) == ITEMS[2]


def test_ingest_appends_once(spark, tmp_path):
    root = f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"
    base = str(tmp_path / "base")
    response_table(spark).write.parquet(f"{base}/weather_responses.parquet")
    w = Warehouse(spark, base, root)
    first = ingest.run_ingest(w, datetime(2025, 2, 17, 7, 0))
    assert first.count() == 6
    ids = [r.staging_id for r in first.collect()]
    assert len(set(ids)) == 6 and min(ids) >= 1
    assert ingest.run_ingest(w, datetime(2025, 2, 17, 8, 0)).count() == 0
    assert w.read("staging_weather").count() == 6


def far_apart_responses(spark, folder):
    """The made-up responses with ids up to 4 * 10^18, as the base of a warehouse."""
    far = response_table(spark).withColumn("response_id", F.expr("(response_id - 4) * 1000000000000000000"))
    far.write.parquet(f"{folder}/weather_responses.parquet")
    return str(folder), f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"


def test_response_ids_may_be_far_apart(spark, tmp_path):
    staged = ingest.run_ingest(Warehouse(spark, *far_apart_responses(spark, tmp_path))).orderBy("staging_id").collect()
    assert [(r.response_id // 10 ** 18, r.item_index) for r in staged] == [(-3, 0), (-3, 1), (-3, 2), (4, 0), (4, 1), (4, 2)]


def test_catch_up_loads_responses_with_ids_far_apart(spark, tmp_path):
    w = Warehouse(spark, *far_apart_responses(spark, tmp_path))
    run_catch_up(w)
    assert inserted_facts(w).count() == 6


COLUMNS = ["timestamp", "city", "delay_hours", "pty", "reh", "rn1", "t1h", "wsd", "day", "hour", "sin_hour",
           "cos_hour", "is_weekend", "day_of_week_encoded", "pty_lag1", "pty_lag2", "delay_hours_lag1",
           "delay_hours_lag2"]


def payload(columns=COLUMNS, data=None):
    row = ["2025-03-27 01:00:00", "Saebyeol", 0.25, 0.0, 54.0, 0.0, -14.4, 2.3, 27, 1, 0.26, 0.97, 0, 0,
           0.0, 0.0, 0.07, 0.21]
    by_name = dict(zip(COLUMNS, row))
    data = data if data is not None else [[by_name[c] for c in columns]]
    return json.dumps({"columns": columns, "index": [str(i) for i in range(len(data))], "data": data})


def request_table(spark):
    # Made-up logged requests: numbers, numeric strings, shuffled columns, and broken ones.
    shuffled = list(reversed(COLUMNS))
    as_text = json.loads(payload())
    as_text["data"] = [[str(v) for v in as_text["data"][0]]]
    rows = [
        (1, datetime(2025, 3, 27, 2), "application/json", payload()),
        (1, datetime(2025, 3, 27, 2), "application/json", payload()),
        (2, datetime(2025, 3, 27, 2), "application/json", payload(shuffled)),
        (3, datetime(2025, 3, 27, 2), "application/json", json.dumps(as_text)),
        (4, datetime(2025, 3, 27, 2), "text/csv", payload()),
        (5, datetime(2025, 3, 27, 2), "application/json", payload()[:40]),
        (6, datetime(2025, 3, 27, 2), "application/json", payload([c for c in COLUMNS if c != "wsd"])),
        (7, datetime(2025, 3, 27, 2), "application/json", payload(data=[])),
        (8, datetime(2025, 3, 27, 2), "application/json", payload([c for c in COLUMNS if c != "delay_hours"])),
    ]
    return spark.createDataFrame(rows, schemas.SCORING_REQUESTS)


def test_fetch_runs_the_client_per_cell_and_keeps_timeouts(spark):
    from gridcast.sources import fetch

    def fake_client(nx, ny, base_date, base_time):
        # Made-up client: one cell times out, the others answer with one item.
        if nx == 2:
            return None, None
        item = {"baseDate": base_date, "baseTime": base_time, "category": "T1H", "nx": nx, "ny": ny,
                "obsrValue": "1.5"}
        return 200, envelope(items=[item])

    cells = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (3, 3)], "nx int, ny int")
    got = fetch.fetch_responses(fetch.hour_requests(cells, "20250217", "0100"), fake_client, partitions=2)
    rows = {r.nx: r for r in got.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[2].http_status is None and rows[2].body is None
    status = {r.nx: r.status for r in responses.fetch_status(got).collect()}
    assert status == {1: "ok", 2: "timeout", 3: "ok"}
    assert responses.items(got).count() == 2


def test_fetch_land_and_stage(spark, tmp_path):
    root = f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"
    base = str(tmp_path / "empty")
    w = Warehouse(spark, base, root)

    def fake_client(nx, ny, base_date, base_time):
        # Made-up client answering every cell with the three sample items.
        items = [dict(item, nx=nx, ny=ny) for item in ITEMS]
        return 200, envelope(items=items)

    cells = spark.createDataFrame([(61, 127), (12, 34)], "nx int, ny int")
    staged = ingest.run_fetch_and_stage(w, cells, "20250217", "0000", fake_client, datetime(2025, 2, 17, 0, 10))
    assert staged.count() == 6
    assert w.read("weather_responses").count() == 2
    again = ingest.run_fetch_and_stage(w, cells, "20250217", "0100", fake_client, datetime(2025, 2, 17, 1, 10))
    assert again.count() == 6 and w.read("staging_weather").count() == 12
    assert w.read("staging_weather").select("staging_id").distinct().count() == 12
