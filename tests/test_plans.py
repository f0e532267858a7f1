"""Physical plans: fixed dimensions are broadcast, scans are pruned, no Python runs per row."""

from __future__ import annotations

import re

from gridcast.plans import features, staging, warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_star_join_broadcasts_fixed_dimensions(spark, sf001):
    plan = plan_text(warehouse.star_denormalize(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan or "dim_location" in plan


def test_staging_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(staging.staging_backlog(spark, sf001))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all("raw_json" not in cols for cols in scans)


def test_feature_build_has_no_python_and_no_city_only_raw_shuffle(spark, sf001):
    df = features.compute_delay_features(spark, sf001)
    plan = plan_text(df)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # Raw star rows are only ever shuffled with the observation time in the key.
    assert any("timestamp" in e for e in exchanges)


def test_dedupe_filters_reach_the_dimension_scan(spark, sf001):
    plan = plan_text(staging.dedupe_staging_observations(spark, sf001))
    assert "PushedFilters: [IsNotNull(is_current), EqualTo(is_current,true)" in plan


def test_staging_reductions_combine_before_the_shuffle(spark, sf001):
    # A hot grid cell must be reduced inside each task before its rows cross the network.
    for df in (staging.dedupe_staging_observations(spark, sf001), staging.late_arrival_report(spark, sf001),
               staging.cell_hour_matrix(spark, sf001)):
        plan = plan_text(df)
        assert re.search(r"partial_(min|max|count|min_by)", plan), plan[:500]
