"""Star load: first arrivals win, reruns insert nothing, flags are set after facts commit."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from gridcast.operators import observations as obs
from gridcast.plans import reports
from gridcast.plans import warehouse as wp
from gridcast.session import shared_dir
from gridcast.sources.tables import Warehouse


def fresh(spark, data_dir):
    return Warehouse(spark, data_dir, f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}")


def test_second_load_inserts_nothing(spark, sf0001):
    w = fresh(spark, sf0001)
    first = wp.run_star_load(w).count()
    assert first > 0
    assert wp.run_star_load(w).count() == 0
    facts = w.read("fact_weather_measurement")
    assert facts.count() == facts.select("date_id", "time_id", "location_id", "category_id").distinct().count()
    flags = w.staging()
    assert flags.where(F.col("processed") == F.lit(False)).count() == 0


def test_rerun_after_stop_before_marking_converges(spark, sf0001):
    w = fresh(spark, sf0001)
    batch = obs.parse_items(obs.unprocessed(w.staging()))
    # Simulate a stop after the facts committed but before the ids were marked.
    members = wp.new_members(w, batch)
    w.append("dim_date", members.dates)
    w.append("dim_time", members.times)
    w.append("dim_location", members.locations)
    w.append("fact_weather_measurement", wp.resolved_absent_facts(w, batch).where("resolved").withColumn("run", F.lit("stopped")),
             lineage=wp.FACT_LINEAGE)
    facts_before = w.read("fact_weather_measurement").count()
    assert wp.run_star_load(w).count() == 0
    assert w.read("fact_weather_measurement").count() == facts_before
    for dim, key in (("dim_date", "base_date"), ("dim_time", "base_time"), ("dim_location", ["nx", "ny"])):
        d = w.read(dim)
        assert d.count() == d.select(key if isinstance(key, list) else [key]).distinct().count()


def test_corrected_values_never_replace_stored_facts(spark, sf001):
    w = fresh(spark, sf001)
    before = w.read("fact_weather_measurement")
    wp.run_star_backfill(w)
    after = w.read("fact_weather_measurement")
    joined = before.join(after.withColumnRenamed("measurement_value", "v2"),
                         ["date_id", "time_id", "location_id", "category_id"])
    assert joined.where(F.col("measurement_value") != F.col("v2")).count() == 0
    assert wp.run_star_backfill(w).count() == 0


def test_odd_tables_load_cleanly(spark, odd_dir):
    w = fresh(spark, odd_dir)
    wp.run_star_load(w)
    report = {(r.table_name, r.check_name): r.violations for r in reports.constraint_violations(w).collect()}
    assert report[("fact_weather_measurement", "pk_duplicate")] == 0
    assert report[("dim_date", "pk_duplicate")] == 0
    assert report[("dim_time", "pk_duplicate")] == 0


def test_inserted_facts_are_first_arrivals(spark, sf001):
    w = fresh(spark, sf001)
    inserted = wp.run_star_load(w)
    cands = obs.candidates(obs.unprocessed(Warehouse(spark, sf001).staging()), w.read("dim_category"))
    first = obs.first_arrivals(cands).select(*obs.NATURAL_KEY, "staging_id")
    missing = inserted.select(*obs.NATURAL_KEY, "staging_id").join(first, list(obs.NATURAL_KEY) + ["staging_id"],
                                                                   "left_anti")
    assert missing.count() == 0
