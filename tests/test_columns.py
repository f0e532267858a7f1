"""Column expressions: time padding, value parsing, the delay rule and its noise."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

from gridcast.functions import columns as C


def test_padded_time_and_obs_time(spark):
    df = spark.createDataFrame(
        [(date(2025, 1, 1), "0"), (date(2025, 1, 1), "900"), (date(2025, 1, 1), "1310"),
         (date(2025, 1, 1), "2460"), (date(2025, 1, 1), "ab"), (None, "0900"), (date(2025, 1, 1), None)],
        "d date, t string")
    rows = df.select(C.padded_time("t").alias("p"), C.obs_time("d", "t").alias("ts")).collect()
    assert [r.p for r in rows] == ["0000", "0900", "1310", "2460", "00ab", "0900", None]
    assert [r.ts for r in rows] == [
        datetime(2025, 1, 1, 0, 0), datetime(2025, 1, 1, 9, 0), datetime(2025, 1, 1, 13, 10),
        None, None, None, None]


def test_measure_value_rounds_half_away_from_zero(spark):
    texts = ["6.455", "-6.455", "x", "", " 7.2 ", "1e3", "NaN", "12,5", "Infinity", "99999999.999", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.m for r in df.select(C.measure_value("v").alias("m")).collect()]
    assert got == [Decimal("6.46"), Decimal("-6.46"), None, None, Decimal("7.20"), Decimal("1000.00"),
                   None, None, None, None, None]


def test_delay_rule_thresholds(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(1.0, 1.0, 7.0, 30.0), (0.0, 0.99, 6.99, 0.0), (None, None, None, None), (nan, nan, nan, nan),
         (3.0, 5.0, 9.0, -0.1), (0.0, 0.0, 0.0, 30.01)],
        "pty double, rn1 double, wsd double, t1h double")
    got = [r.r for r in df.select(C.delay_rule("pty", "rn1", "wsd", "t1h").alias("r")).collect()]
    assert got == [1.0, 0.0, 0.0, 0.0, 1.5, 0.5]


def test_noise_is_repeatable_md5_of_seed_city_hour(spark):
    df = spark.createDataFrame([("Seoul", datetime(2025, 1, 1, 0, 30))], "city string, ts timestamp_ntz")
    noise = df.select(C.delay_noise("city", "ts").alias("n")).first().n
    h = 650352189
    assert math.isclose(noise, (h / 2 ** 32 * 2 - 1) * 0.2, rel_tol=1e-12)
    zero = df.select(C.delay_noise("city", "ts", amplitude=0.0).alias("n")).first().n
    assert zero == 0.0


def test_weekday_codes_use_full_alphabetical_week(spark):
    start = datetime(2025, 3, 3)  # a Monday
    rows = [(datetime(2025, 3, 3 + i),) for i in range(7)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [(r.n, r.c, r.w) for r in df.select(C.weekday_name("ts").alias("n"), C.weekday_code("ts").alias("c"),
                                               C.weekend_flag("ts").alias("w")).collect()]
    assert start.weekday() == 0
    assert got == [("Monday", 1, 0), ("Tuesday", 5, 0), ("Wednesday", 6, 0), ("Thursday", 4, 0),
                   ("Friday", 0, 0), ("Saturday", 2, 1), ("Sunday", 3, 1)]


def test_hour_start_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(datetime(2025, 1, 1, 10, 50),)], "ts timestamp_ntz")
        assert df.select(C.hour_start("ts").alias("h")).first().h == datetime(2025, 1, 1, 10, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
