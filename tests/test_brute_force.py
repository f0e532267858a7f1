"""Queries without reference SQL, checked against direct computations on the same rows."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.operators import observations as obs
from gridcast.plans import reports, staging
from gridcast.session import shared_dir
from gridcast.sources.tables import Warehouse


def _within_rank_error(values: pd.Series, estimate: float, q: float, eps: float = 0.01) -> bool:
    n = len(values)
    below = int((values < estimate).sum())
    at_or_below = int((values <= estimate).sum())
    return below <= (q + eps) * n and at_or_below >= (q - eps) * n and estimate in set(values)


def test_measure_quantiles_within_rank_error(spark, sf001):
    w = Warehouse(spark, sf001)
    values = obs.first_arrivals(obs.candidates(w.staging(), w.read("dim_category"))).select(
        "category_code", F.col("measurement_value").cast("double").alias("v")).toPandas()
    for r in staging.approx_measure_quantiles(spark, sf001).collect():
        vs = values.loc[values.category_code == r.category_code, "v"]
        assert r.n == len(vs)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank_error(vs, est, q), (r.category_code, q, est)


def test_load_delay_percentiles_within_rank_error(spark, sf001):
    delays = obs.with_load_delay(Warehouse(spark, sf001).staging()).select("base_date", "delay_hours").toPandas()
    for r in staging.approx_load_delay_percentiles(spark, sf001).collect():
        vs = delays.loc[delays.base_date == r.base_date, "delay_hours"]
        assert r.rows == len(vs)
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _within_rank_error(vs, est, q), (r.base_date, q, est)


def test_missing_tables_are_created_with_declared_schemas(spark, tmp_path):
    root = f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"
    w = Warehouse(spark, str(tmp_path / "nothing"), root)
    report = {r.table_name: r for r in reports.ensure_tables(w).collect()}
    assert set(report) == set(schemas.TABLES)
    assert all(r.created and not r.existed and r.rows == 0 for r in report.values())
    for name, schema in schemas.TABLES.items():
        assert spark.read.parquet(f"{root}/{name}").schema.fieldNames() == schema.fieldNames()
    again = {r.table_name: r.created for r in reports.ensure_tables(w).collect()}
    assert not any(again.values())
