"""Outliers, their cleaned copy, and location history on small made-up stars."""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal

from gridcast import schemas
from gridcast.plans.measurements import outliers, run_clean_outliers, run_location_changes
from gridcast.session import shared_dir
from gridcast.sources.tables import Warehouse

FACTS = "location_id long, category_code string, timestamp timestamp_ntz, measurement_value decimal(10,2)"


def write_star(spark, facts, locations):
    """Facts (day of February, hour, location, value) of one measure, with their dimensions."""
    root = f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"
    tables = {
        "dim_date": [(d, date(2025, 2, d), 2025, 2, d, "Monday", "FALSE") for d in range(1, 29)],
        "dim_time": [(h, f"{h:02}00", h) for h in range(24)],
        "dim_category": [(1, "T1H", "-", "C", date(2025, 1, 1), None, True)],
        "dim_location": locations,
        "fact_weather_measurement": [(d, h, place, 1, Decimal(value)) for d, h, place, value in facts],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{root}/base/{name}.parquet")
    return root


def test_a_spike_is_an_outlier_and_a_front_is_not(spark):
    start = datetime(2025, 2, 1, 20)
    front = [(1, "T1H", start + timedelta(hours=i), Decimal(10 + i % 2 if i < 12 else -5 - i % 2)) for i in range(24)]
    spike = [(2, "T1H", t, Decimal(99) if i == 6 else v) for i, (_, _, t, v) in enumerate(front)]
    few = [(3, "T1H", t, Decimal(i * i * i)) for i, (_, _, t, _) in enumerate(front[:4])]
    found = outliers(spark.createDataFrame(front + spike + few, FACTS)).collect()
    assert [(r.location_id, r.timestamp, r.median, r.deviation) for r in found] == [(2, start + timedelta(hours=6), 11.0, 1.0)]


def test_cleaned_copy_replaces_only_outliers(spark):
    facts = [(3 + h // 24, h % 24, 1, 70 if h == 30 else h % 3) for h in range(48)]
    root = write_star(spark, facts, [(1, 5, 7, "1", "A", None, date(2025, 1, 1), None, True)])
    w, cleaned = Warehouse(spark, f"{root}/base"), Warehouse(spark, f"{root}/base", f"{root}/clean", own=("fact_weather_measurement",))
    assert [(r.date_id, r.time_id, r.median) for r in run_clean_outliers(w, cleaned).collect()] == [(4, 6, 1.0)]
    rows = {(r.date_id, r.time_id): r.measurement_value for r in cleaned.read("fact_weather_measurement").collect()}
    assert rows == {(d, h): 1 if (d, h) == (4, 6) else v for d, h, _, v in facts}


def test_facts_keep_the_city_of_their_day(spark):
    locations = [(1, 5, 7, "1", "Old", None, date(2025, 2, 3), date(2025, 2, 9), False), (2, 5, 7, "1", "New", None, date(2025, 2, 10), None, True),
                 (3, 5, 7, "1", "Newer", None, date(2025, 2, 10), None, True), (4, 6, 7, "2", "Still", None, date(2025, 2, 1), None, True)]
    facts = [(d, 0, place, 1) for d in range(1, 29) for place in (1, 2, 4)]
    root = write_star(spark, facts, locations)
    changes = spark.createDataFrame([(5, 7, date(2025, 2, 20), "1", "Moved", None)],
                                    "nx int, ny int, effective_date date, admin_district_code string, city string, sub_address string")

    def apply(base, folder):
        changed = Warehouse(spark, f"{root}/base", f"{root}/{folder}", own=("dim_location",))
        return changed, sorted(tuple(r) for r in run_location_changes(base, changes, changed).collect())

    changed, found = apply(Warehouse(spark, f"{root}/base"), "once")
    assert found == [
        (5, 7, date(2025, 2, 3), date(2025, 2, 9), False, "Old", 18), (5, 7, date(2025, 2, 10), date(2025, 2, 19), False, "Newer", 20),
        (5, 7, date(2025, 2, 20), None, True, "Moved", 18), (6, 7, date(2025, 2, 1), None, True, "Still", 28)]
    cities = {(r.date_id, r.location_id): r.city for r in spark.read.parquet(f"{changed.root}/facts_with_city").collect()}
    assert len(cities) == len(facts) and (cities[1, 1], cities[12, 1], cities[28, 2], cities[28, 4]) == ("Old", "Newer", "Moved", "Still")
    again, repeated = apply(changed, "twice")
    assert repeated == found
    one, other = (x.read("dim_location") for x in (changed, again))
    assert one.count() == 5 and one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()
