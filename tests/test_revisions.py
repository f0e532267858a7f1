"""Corrections reach facts and features once, and a second run finds nothing to do."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from compare import diff
from gridcast.plans import revisions
from gridcast.session import shared_dir
from gridcast.sources.tables import Warehouse

# Facts with the value that arrived last for the same observation, found from the parsed staging rows.
LATEST_VALUES = """
WITH parsed AS ({parsed}), latest AS (
    SELECT s.base_date, lpad(s.base_time, 4, '0') AS base_time, s.nx, s.ny, p.category AS category_code,
           last(p.measurement_value ORDER BY s.load_timestamp NULLS FIRST, s.staging_id) AS newest
    FROM parsed p JOIN staging_weather s USING (staging_id) WHERE p.reason IS NULL GROUP BY ALL
)
SELECT f.date_id, f.time_id, f.location_id, f.category_id, coalesce(newest, f.measurement_value) AS measurement_value
FROM fact_weather_measurement f JOIN dim_date d USING (date_id) JOIN dim_time t USING (time_id)
JOIN dim_location l USING (location_id) JOIN dim_category c USING (category_id)
LEFT JOIN latest s ON s.base_date = d.base_date AND s.base_time = lpad(t.base_time, 4, '0') AND s.nx = l.nx AND s.ny = l.ny
                  AND s.category_code = c.category_code
"""


@pytest.fixture(scope="module")
def revised(spark, sf001):
    w = Warehouse(spark, sf001, f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}")
    return w, revisions.run_revision(w)


def test_changed_features_are_stored_and_the_rest_stays(spark, sf001, revised):
    w, changes = revised
    before, after = Warehouse(spark, sf001).read("feature_delays"), w.read("feature_delays")
    counts = {r.action: r["count"] for r in changes.groupBy("action").count().collect()}
    assert set(counts) == {"inserted", "replaced"} and after.count() == before.count() + counts["inserted"]
    keys = changes.select("timestamp", "city")
    assert after.join(keys, ["timestamp", "city"], "left_semi").exceptAll(changes.drop("action").select(*after.columns)).isEmpty()
    untouched = [t.join(keys, ["timestamp", "city"], "left_anti").select(*after.columns) for t in (before, after)]
    assert untouched[0].exceptAll(untouched[1]).isEmpty()


def test_a_second_run_changes_nothing(revised):
    w, _ = revised
    assert revisions.corrected_facts(w).isEmpty() and revisions.run_revision(w).isEmpty()


def test_the_last_revision_counts(spark, sf001):
    w = Warehouse(spark, sf001, f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}")
    rows = w.read("feature_delays").where(F.col("city") == "Saebyeol").limit(1).cache()
    for pty in (7.0, 3.0):
        w.revise("feature_delays", rows.withColumn("pty", F.lit(pty)))
    key = rows.select("timestamp", "city")
    assert [r.pty for r in w.read("feature_delays").join(key, ["timestamp", "city"]).collect()] == [3.0]
