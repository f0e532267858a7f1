"""Hourly series building: a hand-worked gap across midnight, fills, imputation and windows."""

from __future__ import annotations

from datetime import datetime

import pytest
from gridcast.operators import series as ser
from gridcast.plans import features as feat

MEASURES = {
    datetime(2025, 2, 28, 22): {"PTY": 0, "REH": 60, "RN1": 0, "T1H": 3, "WSD": 2},
    datetime(2025, 3, 1, 1): {"PTY": 1, "REH": 90, "RN1": 1.5, "T1H": -3, "WSD": 8},
    datetime(2025, 3, 1, 2): {"PTY": 1, "REH": 90, "RN1": 0.5, "T1H": 0, "WSD": 7},
}
ROW_SCHEMA = ("city string, timestamp timestamp_ntz, category_code string, value double, "
              "nx int, ny int, admin_district_code string")


def series_rows(spark, measures=MEASURES, city="Seoul"):
    rows = []
    for ts, values in measures.items():
        for code, v in {**values, "UUU": 0, "VVV": 0, "VEC": 0}.items():
            rows.append((city, ts, code, float(v), 5, 7, "0000000001"))
    return spark.createDataFrame(rows, ROW_SCHEMA)


EXPECTED = [
    # timestamp, pty, reh, rn1, t1h, wsd, day, hour, is_weekend, dow, pty_lag1, pty_lag2, dl1, dl2, delay
    (datetime(2025, 2, 28, 22), 0, 60, 0, 3, 2, 28, 22, 0, 0, 0, 0, 0, 0, 0),
    (datetime(2025, 2, 28, 23), 1, 70, 0.5, 1, 4, 28, 23, 0, 0, 0, 0, 0, 0, 0.5),
    (datetime(2025, 3, 1, 0), 1, 80, 1, -1, 6, 1, 0, 1, 2, 1, 0, 0.5, 0, 1),
    (datetime(2025, 3, 1, 1), 1, 90, 1.5, -3, 8, 1, 1, 1, 2, 1, 1, 1, 0.5, 1.5),
    (datetime(2025, 3, 1, 2), 1, 90, 0.5, 0, 7, 1, 2, 1, 2, 1, 1, 1.5, 1, 0.75),
]
COLS = ["timestamp", "pty", "reh", "rn1", "t1h", "wsd", "day", "hour", "is_weekend", "day_of_week_encoded",
        "pty_lag1", "pty_lag2", "delay_hours_lag1", "delay_hours_lag2", "delay_hours"]


def rounded(rows):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows]


def test_golden_gap_across_midnight(spark):
    out = ser.feature_rows(series_rows(spark), ["city"], amplitude=0.0).orderBy("timestamp")
    got = rounded([tuple(r[c] for c in COLS) for r in out.collect()])
    assert got == rounded([tuple(float(v) if isinstance(v, (int, float)) else v for v in e) for e in EXPECTED])


def test_result_ignores_partitioning(spark):
    rows = series_rows(spark)
    one = ser.feature_rows(rows.repartition(1), ["city"], amplitude=0.0).collect()
    many = ser.feature_rows(rows.repartition(7), ["city"], amplitude=0.0).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_hourly_window_keeps_lags_inside_the_window(spark):
    rows = series_rows(spark)
    out = ser.latest_per_series(
        ser.feature_rows(feat.trailing_rows(rows, datetime(2025, 3, 1, 2)), feat.WINDOW, amplitude=0.0),
        feat.WINDOW).collect()
    assert len(out) == 1
    r = out[0]
    assert r.timestamp == datetime(2025, 3, 1, 2)
    assert (r.pty_lag1, r.pty_lag2, r.delay_hours_lag1, r.delay_hours_lag2) == (1.0, None, 1.5, None)


def test_replay_takes_each_row_from_its_earliest_hour(spark):
    rows = series_rows(spark)
    replay = {r.timestamp: r for r in feat.replay_features(rows).collect()}
    assert sorted(replay) == [datetime(2025, 2, 28, 22), datetime(2025, 3, 1, 1), datetime(2025, 3, 1, 2)]
    for h in replay:
        single = ser.latest_per_series(
            ser.feature_rows(feat.trailing_rows(rows, h), feat.WINDOW), feat.WINDOW).collect()
        assert len(single) == 1 and single[0].timestamp == h
        assert rounded([tuple(single[0][c] for c in feat.FEATURE_COLUMNS)]) == \
            rounded([tuple(replay[h][c] for c in feat.FEATURE_COLUMNS)])


def test_interpolation_and_backfill(spark):
    xs = [None, 10.0, None, None, 16.0, None]
    grid = spark.createDataFrame(
        [("A", datetime(2025, 1, 1, i), x) for i, x in enumerate(xs)], "city string, timestamp timestamp_ntz, x double")
    filled = ser.interpolate(grid, ["city"], ["x"])
    assert [r.x for r in filled.orderBy("timestamp").collect()] == [None, 10.0, 12.0, 14.0, 16.0, 16.0]
    back = filled.select("timestamp", ser.backfill("x", ["city"]).alias("x")).orderBy("timestamp")
    assert [r.x for r in back.collect()] == [10.0, 10.0, 12.0, 14.0, 16.0, 16.0]


def test_mode_imputation_prefers_smallest_tie(spark):
    grid = spark.createDataFrame(
        [("A", datetime(2025, 1, 1, i), p) for i, p in enumerate([3.0, 1.0, 3.0, 1.0, None])],
        "city string, timestamp timestamp_ntz, pty double")
    got = [r.pty for r in ser.impute_mode(grid, ["city"]).orderBy("timestamp").collect()]
    assert got == [3.0, 1.0, 3.0, 1.0, 1.0]


def test_quarantine_reasons(spark):
    rows = series_rows(spark)
    dup = rows.unionByName(rows.limit(1))
    missing = series_rows(spark, {datetime(2025, 1, 1, 0): {"PTY": 0, "REH": 1, "RN1": 0, "T1H": 1}}, city="B")
    reasons = {r.city: r.reason for r in ser.quarantine(dup.unionByName(missing), ["city"]).collect()}
    assert reasons == {"Seoul": "duplicate_cell", "B": "missing_measure"}


def _column(out, name):
    return [r[name] for r in out.orderBy("timestamp").collect()]


def test_literal_calendar_option(spark):
    opts = ser.SeriesOptions(calendar="filled")
    out = ser.feature_rows(series_rows(spark), ["city"], amplitude=0.0, options=opts)
    assert _column(out, "hour") == [22, 15, 8, 1, 2]
    assert _column(out, "day") == [28, 1, 1, 1, 1]
    assert _column(out, "is_weekend") == [0, 1, 1, 1, 1]
    observed = ser.feature_rows(series_rows(spark), ["city"], amplitude=0.0,
                                options=ser.SeriesOptions(calendar="filled", vocabulary="observed"))
    assert _column(observed, "day_of_week_encoded") == [0, 1, 1, 1, 1]


def test_literal_backfill_option(spark):
    out = ser.feature_rows(series_rows(spark), ["city"], amplitude=0.0, options=ser.SeriesOptions(fill="bfill"))
    assert _column(out, "reh") == [60.0, 90.0, 90.0, 90.0, 90.0]
    assert [round(v, 9) for v in _column(out, "delay_hours")] == [0.0, 0.5, 1.0, 1.5, 0.75]


def test_hourly_job_with_as_of_prunes_dates_without_changing_rows(spark, sf001):
    import uuid

    from gridcast.session import shared_dir
    from gridcast.sources.tables import Warehouse

    w = Warehouse(spark, sf001, f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}")
    for h in (datetime(2025, 2, 10, 1), datetime(2025, 3, 1, 0), datetime(2025, 3, 19, 9)):
        pruned = feat.run_hourly_features(w, h)["computed"]
        full = feat.hourly_features(feat.star_rows(Warehouse(spark, sf001)), h)
        cols = feat.FEATURE_COLUMNS
        assert pruned.select(*cols).exceptAll(full.select(*cols)).count() == 0
        assert full.select(*cols).exceptAll(pruned.select(*cols)).count() == 0
