"""Drift from daily summaries stays within its bound of the exact one."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from gridcast import schemas
from gridcast.model import drift


def test_periods_apart_alike_and_divided_within_a_day(spark):
    # Twelve hours of one day: the newest three rows are recent, and only rain differs.
    fields = schemas.FEATURE_DELAYS.fieldNames()

    def row(city, i, n):
        values = dict.fromkeys(fields, 1) | {"timestamp": datetime(2025, 1, 1) + timedelta(hours=i), "city": city}
        values |= {f: float(values[f]) for f in fields[8:] + ["sin_hour", "cos_hour"]} | {"rn1": 5.0 if i >= n - 3 else 0.0}
        return tuple(values[f] for f in fields)

    feats = spark.createDataFrame([row("A", i, 12) for i in range(12)] + [row("single", 0, 9)], schemas.FEATURE_DELAYS)
    found = {r.feature: (r.earlier_rows, r.recent_rows, r.drift) for r in drift.drift(drift.daily_summaries(feats), feats).collect()}
    assert found == {f: (9, 3, 1.0 if f == "rn1" else 0.0) for f in drift.FEATURES}
