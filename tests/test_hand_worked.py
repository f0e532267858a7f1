"""Reports over small made-up tables, with the expected rows worked out by hand."""

from __future__ import annotations

import json
import random
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from gridcast import schemas
from gridcast.operators import warehouse as wh
from gridcast.plans import features, reports, staging
from gridcast.session import shared_dir

DAY, NEXT = date(2025, 1, 1), date(2025, 1, 2)
LOCATION = (1, 5, 7, "0000000001", "Testville", None, DAY, None, True)
CODES = {"PTY": 1, "REH": 2, "RN1": 3, "T1H": 4, "WSD": 5}
CATEGORIES = [(i, code, code, "-", DAY, None, True) for code, i in CODES.items()]


def data_folder(spark, **tables) -> str:
    folder = f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def feature_row(time: datetime, city: str | None, pty=0.0, t1h=5.0, pty_lag1=0.0, delay=0.1, delay_lag1=0.1):
    weekend = int(time.weekday() >= 5)
    return (time, city, time.day, time.hour, 0.0, 1.0, weekend, 0, pty, 50.0, 0.0, t1h, 2.0, pty_lag1, 0.0, delay_lag1, 0.1, delay)


@pytest.fixture(scope="module")
def star(spark):
    """One place, observed from 22:50 on the first day to 01:10 on the next."""
    facts = [(1, 1, "T1H", "1"), (1, 2, "T1H", "4"), (1, 1, "RN1", "0.25"), (1, 2, "RN1", "0.5"), (1, 2, "WSD", "3"),
             (1, 1, "PTY", "1"), (1, 2, "PTY", "0"), (2, 3, "WSD", "7"), (2, 4, "T1H", "2"), (2, 5, "T1H", "3")]
    return data_folder(
        spark, dim_location=[LOCATION], dim_category=CATEGORIES,
        dim_date=[(1, DAY, 2025, 1, 1, "Wednesday", "TRUE"), (2, NEXT, 2025, 1, 2, "Thursday", "FALSE")],
        dim_time=[(1, "2250", 22), (2, "2300", 23), (3, "0000", 0), (4, "0100", 1), (5, "0110", 1)],
        fact_weather_measurement=[(d, t, 1, CODES[code], Decimal(value)) for d, t, code, value in facts])


def test_trailing_window_crosses_midnight_and_holds_both_ends(spark, star):
    rows = features.trailing_window_filter(spark, star, "2025-01-01 16:10").collect()
    assert {r.city for r in rows} == {"Testville"}
    assert sorted((r.timestamp, r.category_id) for r in rows) == [
        *((datetime(2025, 1, 1, 23), CODES[c]) for c in ("PTY", "RN1", "T1H", "WSD")),
        (datetime(2025, 1, 2, 0), CODES["WSD"]), (datetime(2025, 1, 2, 1), CODES["T1H"])]


def test_daily_weather(spark, star):
    rows = sorted(reports.daily_city_weather(spark, star).collect(), key=lambda r: r.base_date)
    one, two, three, four, seven = map(Decimal, (1, 2, 3, 4, 7))
    columns = ("location_id", "base_date", "city", "min_t1h", "max_t1h", "avg_t1h", "rain_mm", "max_wsd", "precip_hours", "hours_observed")
    assert [tuple(r[c] for c in columns) for r in rows] == [
        (1, DAY, "Testville", one, four, 2.5, Decimal("0.75"), three, 1, 2),
        (1, NEXT, "Testville", two, three, 2.5, None, seven, 0, 2)]


@pytest.fixture(scope="module")
def staged(spark):
    """Staged items of two cells: one value arrives three times, and some can't be used."""
    items = [(5, "900", "T1H", "1.005"), (5, "0900", "T1H", "2"), (5, "0900", "T1H", "3"), (5, "0910", "WSD", "5"),
             (5, "0920", "WSD", " 6 "), (5, "0930", "T1H", "4"), (5, "0900", "t1h", "8"), (5, "0900", "REH", "x"),
             (6, "1000", "REH", "50"), (6, "1000", "REH", "50.001")]
    rows = [(i, json.dumps({"category": code, "obsrValue": value}), DAY, time, nx, 7, datetime(2025, 1, 1, 12, i), False)
            for i, (nx, time, code, value) in enumerate(items)]
    return data_folder(spark, staging_weather=rows, dim_category=CATEGORIES)


def test_corrections_keep_first_and_latest_value(spark, staged):
    assert [tuple(r) for r in staging.staging_value_corrections(spark, staged).collect()] == [
        (DAY, "0900", 5, 7, "T1H", Decimal("1.01"), Decimal(3), 3, 3)]


def test_cell_hours_take_the_earliest_value_of_each_measure(spark, staged):
    rows = {(r.nx, r.hour_start): r for r in staging.cell_hour_matrix(spark, staged).collect()}
    assert set(rows) == {(5, datetime(2025, 1, 1, 9)), (6, datetime(2025, 1, 1, 10))}
    found = {nx: {c: v for c, v in r.asDict().items() if c not in ("nx", "ny", "hour_start") and v is not None}
             for (nx, _), r in rows.items()}
    assert found == {5: {"t1h": Decimal("1.01"), "wsd": Decimal(5)}, 6: {"reh": Decimal(50)}}


def test_each_constraint_counts_its_own_violations(spark):
    landed = datetime(2025, 1, 1, 12)
    folder = data_folder(
        spark,
        staging_weather=[(i, text, DAY, "0900", 5, 7, landed, False) for i, text in ((1, "{}"), (1, None), (None, "{}"))],
        dim_date=[(1, DAY, 2025, 1, 1, "Wednesday", "TRUE")] * 2, dim_time=[], dim_location=[LOCATION],
        dim_category=[(1, None, "-", "-", DAY, None, True)],
        fact_weather_measurement=[(1, 9, 1, 1, Decimal(1))] * 2,
        feature_delays=[feature_row(landed, "Testville"), feature_row(landed, None)])
    rows = reports.constraint_report(spark, folder).collect()
    assert len(rows) == 7 * 4 + 4
    assert {(r.table_name, r.check_name): r.violations for r in rows if r.violations} == {
        ("staging_weather", "pk_null"): 1, ("staging_weather", "pk_duplicate"): 1, ("staging_weather", "not_null"): 1,
        ("dim_date", "pk_duplicate"): 1, ("dim_time", "empty"): 1, ("dim_category", "not_null"): 1,
        ("fact_weather_measurement", "pk_duplicate"): 1, ("fact_weather_measurement", "fk_time"): 2,
        ("feature_delays", "pk_null"): 1, ("feature_delays", "not_null"): 1}


def test_lags_are_checked_against_the_row_one_hour_earlier(spark):
    at = datetime(2025, 1, 1, 9)
    folder = data_folder(spark, feature_delays=[
        feature_row(at, "A", pty=1.0), feature_row(at + timedelta(minutes=30), "A", pty=5.0),
        feature_row(at + timedelta(hours=1), "A", pty_lag1=5.0),
        feature_row(at, "B", pty=1.0), feature_row(at + timedelta(hours=1), "B", pty_lag1=1.0),
        feature_row(at + timedelta(hours=3), "B", pty_lag1=9.0), feature_row(at + timedelta(hours=5), "B", delay=-1.0, t1h=None)])
    assert sorted(tuple(r) for r in reports.feature_row_validation(spark, folder).collect()) == [
        (at + timedelta(hours=1), "A", ["lags"]), (at + timedelta(hours=5), "B", ["missing", "range"])]


def test_new_cells_are_numbered_in_grid_order_after_the_largest_id(spark):
    cells = [(nx, ny) for nx in (9, 3, 5) for ny in (4, 1, 7)] + [(5, 8)]
    batch = spark.createDataFrame([(nx, ny, DAY) for nx, ny in cells * 2], "nx int, ny int, base_date date").repartition(3)
    known = spark.createDataFrame([(40, *LOCATION[1:])], schemas.DIM_LOCATION)
    found = {(r.nx, r.ny): r.location_id for r in wh.new_location_members(batch, known).collect()}
    assert found == {cell: 41 + i for i, cell in enumerate(sorted(set(cells) - {(5, 7)}))}
