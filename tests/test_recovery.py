"""Jobs that stop half-way or start from nothing: no row is lost, repeated or served from old data."""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.functions.columns import delay_noise, json_object
from gridcast.plans import features as feat
from gridcast.plans import catch_up, ingest, staging
from gridcast.plans import warehouse as wp
from gridcast.session import shared_dir
from gridcast.sources.tables import Warehouse

MEASURES = {"PTY": 0, "REH": 50, "RN1": 0, "T1H": 4, "UUU": 1, "VEC": 90, "VVV": 1, "WSD": 2}


def new_root(spark):
    return f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"


def star_with_gaps(spark, root):
    """A made-up star of one city, observed at 09:00, 10:10 and 12:00; returns the facts by time."""
    categories = [(i, code, code, "-", date(2025, 1, 1), None, True) for i, code in enumerate(MEASURES, 1)]
    tables = {
        "dim_date": [(1, date(2025, 2, 3), 2025, 2, 3, "Monday", "FALSE")],
        "dim_time": [(1, "0900", 9), (2, "1010", 10), (3, "1200", 12)],
        "dim_location": [(1, 5, 7, "0000000001", "Testville", None, date(2025, 1, 1), None, True)],
        "dim_category": categories,
        "feature_delays": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{root}/base/{name}.parquet")
    facts = [(1, t, 1, c[0], t + MEASURES[c[1]]) for t in (1, 2, 3) for c in categories]
    table = spark.createDataFrame(facts, "date_id long, time_id long, location_id long, category_id long, v int").select(
        "date_id", "time_id", "location_id", "category_id", F.col("v").cast("decimal(10,2)").alias("measurement_value"))
    return {t: table.where(F.col("time_id") == t).coalesce(1) for t in (1, 2, 3)}


def staged(spark, root, codes=("T1H", "WSD", "t1h")):
    rows = [(i, json.dumps({"category": c, "obsrValue": "1"}), date(2025, 2, 3 + i), "0900", 5, 7, datetime(2025, 2, 9), False)
            for i, c in enumerate(codes)]
    spark.createDataFrame(rows, schemas.STAGING_WEATHER).write.parquet(f"{root}/staging_weather.parquet")


def test_empty_warehouse_gains_categories_and_facts(spark):
    root = new_root(spark)
    staged(spark, root)
    w = Warehouse(spark, root, f"{root}/wh")
    assert {r.category_code for r in wp.run_star_load(w).collect()} == {"T1H", "WSD"}
    found = [(r.category_id, r.category_code, r.unit, r.effective_date) for r in wp.dim_category_members(spark, root).collect()]
    assert sorted(found) == [(1, "T1H", "Celsius", date(2025, 2, 3)), (2, "WSD", "m/s", date(2025, 2, 4))]


def test_ingest_stopped_before_marking_adds_nothing_twice(spark, sf0001, monkeypatch):
    w = Warehouse(spark, sf0001, new_root(spark))
    before = w.read("staging_weather").count()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(ingest.resp, "unusable", stop)
        ingest.run_ingest(w)
    once = w.read("staging_weather").count()
    ingest.run_ingest(w)
    assert w.read("staging_weather").count() == once > before


def test_only_one_whole_object_is_json(spark):
    good = '{"category":"A","obsrValue":"1"}'
    texts = {good: "A", f" {good}\n": "A", f"{good} junk": None, f"{good}{good}": None, f"{good},{good}": None, f"{good}]": None,
             good[:-1]: None, f"[{good}]": None, "": None, "12": None, "null": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.c for r in rows.select("t", json_object("t", schemas.ITEM_TEXT)["category"].alias("c")).collect()} == texts


def test_noise_does_not_depend_on_the_session_zone(spark):
    row = spark.sql("select 'c' city, timestamp_ntz'2025-03-09 02:30:00' t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = set()
    for other in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", other)
        found.add(row.select(delay_noise("city", "t")).first()[0])
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(found) == 1


def hours(rows):
    return sorted(r.timestamp.hour for r in rows.collect())


def stored_star(spark):
    """A warehouse holding the made-up star with all its facts."""
    root = new_root(spark)
    w = Warehouse(spark, f"{root}/base", f"{root}/wh", own=("fact_weather_measurement",))
    for facts in star_with_gaps(spark, root).values():
        w.append("fact_weather_measurement", facts)
    return w


def test_replay_covers_exactly_its_range(spark):
    w = stored_star(spark)
    assert hours(feat.run_replay(w, "2025-02-03 11:00", "2025-02-03 11:00")) == [10]
    assert hours(feat.run_replay(w, "2025-02-03 12:00", "2025-02-03 11:00")) == []
    assert hours(feat.run_replay(w)) == [9, 12]
    assert hours(feat.run_replay(w)) == []


def test_stopped_replay_goes_on_with_the_first_open_block(spark, monkeypatch):
    whole, stopped = stored_star(spark), stored_star(spark)
    span = ("2025-02-02 12:00", "2025-02-03 12:00")
    feat.run_replay(whole, *span)
    insert, calls = feat.insert_absent_features, []

    def stop_at_second(w, computed, run):
        calls.append(run)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return insert(w, computed, run)

    monkeypatch.setattr(feat, "insert_absent_features", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        feat.run_replay(stopped, *span, block_days=1)
    assert hours(feat.run_replay(stopped, *span, block_days=1)) == [12] and len(calls) == 3
    one, other = (w.read("feature_delays") for w in (whole, stopped))
    assert one.count() == 3 and one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_hourly_job_reads_only_the_folders_of_its_dates(spark):
    w = stored_star(spark)
    plan = feat.star_rows(w, date(2025, 2, 3), date(2025, 2, 3))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date_id" in plan and "(date_id" in plan.split("PartitionFilters: ")[1]


def test_catch_up_finishes_what_a_stopped_run_left(spark, sf0001, monkeypatch):
    whole, stopped = (Warehouse(spark, sf0001, new_root(spark)) for _ in range(2))
    expected = catch_up.run_catch_up(whole)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(catch_up, "run_replay", stop)
        catch_up.run_catch_up(stopped)
    written = catch_up.run_catch_up(stopped)
    assert written.count() == expected.count() > 0 and written.exceptAll(expected).isEmpty()
    assert catch_up.run_catch_up(stopped).isEmpty()


def test_new_warehouse_holds_every_first_arrival_with_its_place(spark, sf0001):
    facts = wp.new_warehouse_load(spark, sf0001)
    key = ["base_date", "base_time", "nx", "ny", "category_code", "measurement_value"]
    expected = staging.dedupe_staging_observations(spark, sf0001).where(
        "nx is not null and ny is not null and base_time rlike '^([01][0-9]|2[0-3])[0-5][0-9]$'").select(*key)
    assert facts.select(*key).exceptAll(expected).isEmpty() and expected.exceptAll(facts.select(*key)).isEmpty()
    place = ["nx", "ny", "admin_district_code", "city", "sub_address"]
    places = staging.current_location_lookup(spark, sf0001).select(*place)
    assert facts.select(*place).distinct().exceptAll(places).isEmpty() and facts.where("city <> 'UNKNOWN'").count() > 0
