"""Audit jobs against small made-up tables with rows worked out by hand."""

from __future__ import annotations

import json
from datetime import date, datetime

from gridcast import schemas
from gridcast.plans import audits
from test_recovery import MEASURES, new_root, star_with_gaps

DAY = date(2025, 2, 3)


def write(spark, root, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{root}/{name}.parquet")


def staged_row(i, code, value, processed, time="900"):
    return (i, json.dumps({"category": code, "obsrValue": value}), DAY, time, 5, 7, datetime(2025, 2, 4), processed)


def test_refetch_list_names_hours_without_data(spark):
    root = new_root(spark)
    good = json.dumps({"response": {"header": {"resultCode": "00"}, "body": {"items": {"item": [{"category": "T1H"}]}}}})
    calls = [("0000", 200, good), ("100", 500, "busy"), ("0100", None, None), ("0300", 500, "busy"), ("0400", 500, "busy"),
             ("0400", 200, good), ("0500", 200, "{"), ("0630", 200, good), ("9900", 500, "unreadable time")]
    write(spark, root, "weather_responses", [
        (i, 5, 7, "20250203", time, datetime(2025, 2, 3, 9, i), status, body) for i, (time, status, body) in enumerate(calls)])
    write(spark, root, "staging_weather", [staged_row(1, "any", "x", False, "310")])
    found = {(r.hour_start.hour, r.attempts, r.last_status) for r in audits.refetch_list(spark, root).collect()}
    assert found == {(1, 2, "timeout"), (2, 0, None), (5, 1, "malformed")}


def test_reconciliation_names_each_problem(spark):
    root = new_root(spark)
    star_with_gaps(spark, root)
    base, codes = f"{root}/base", {code: i for i, code in enumerate(MEASURES, 1)}
    write(spark, base, "staging_weather", [
        staged_row(1, "T1H", "1", True), staged_row(2, "WSD", "2", True), staged_row(3, "REH", "3", True),
        staged_row(4, "PTY", "0", True), staged_row(5, "UUU", "5", False), staged_row(6, "VVV", "5", None),
        staged_row(7, "T1H", "9", True)])
    facts = [("T1H", 1), ("REH", 4), ("RN1", 7), ("PTY", 0), ("PTY", 0), ("VVV", 6)]
    spark.createDataFrame([(1, 1, 1, codes[c], v) for c, v in facts], "date_id long, time_id long, location_id long, category_id long, v int").selectExpr(
        "date_id", "time_id", "location_id", "category_id", "cast(v as decimal(10,2)) measurement_value").write.parquet(
        f"{base}/fact_weather_measurement.parquet")
    found = {r.category_code: (r.problem, r.staged_value, r.stored_value, r.facts)
             for r in audits.reconcile_facts_with_staging(spark, base).collect()}
    assert found == {"WSD": ("lost", 2, None, 0), "REH": ("changed", 3, 4, 1), "RN1": ("orphan", None, 7, 1),
                     "PTY": ("duplicate", 0, None, 2)}
