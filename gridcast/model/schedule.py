"""A city's model over time: it serves a period, is retrained on what is known then, and gives way to a better one."""

from __future__ import annotations

import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from gridcast import config
from gridcast.model import delay_model as dm
from gridcast.session import path_exists

OUTCOME = ("city string, period_start date, rows bigint, model_version int, served_rmse double, train_rows bigint, "
           "test_rows bigint, current_rmse double, candidate_rmse double, promoted boolean")
RECORD = f"{OUTCOME}, days int, path string"
CANDIDATE = "path string, rmse double, passed boolean"
CANDIDATES_AT_ONCE = 8
PARTITIONS = 12  # of each candidate's trees; other candidates fill the cluster


@dataclass(frozen=True)
class Period:
    """Some days of a city, with the number of rows in them and up to their end."""
    city: str
    start: date
    days: int
    rows: int
    known: int

    @property
    def test_rows(self) -> int:
        return dm.holdout_size(self.known)

    @property
    def name(self) -> str:
        return f"{uuid.uuid5(uuid.NAMESPACE_OID, self.city).hex}-{self.days}-{self.start}"


def retrain_by_period(features: DataFrame, registry: str, city: str = config.DEFAULT_CITY, days: int = 14,
                      settings: dm.ForestSettings | None = None) -> DataFrame:
    """Replay a city's retraining every `days` days over its stored features; one row for each period with rows.

    Periods follow each other from midnight of the first row's day. The model
    in use predicts a period's rows. Then a candidate is fitted on all rows up
    to the period's end but the newest fifth, which both models predict. The
    candidate serves from the next period on if it passes the error limit and
    is no worse. Candidates don't depend on the model in use, so those of the
    next periods are fitted side by side. `model_version` counts the promotions before a period; at 0
    nothing served. Errors are root mean squares in hours, null without a
    model or without rows to fit on.

    `registry` keeps every candidate with settings, training range and error,
    the promoted ones in order, the predictions and each period's outcome.
    After a stop, the same call goes on with the first period without an
    outcome. Take a new registry when the features have changed.
    """
    if days < 1:
        raise ValueError("a period has at least one day")
    spark, settings = features.sparkSession, settings or dm.ForestSettings()
    rows = _numbered(dm.training_set(features, city)).cache()
    try:
        first = rows.agg(F.min(F.to_date("timestamp")).alias("day")).first().day
        number = F.floor(F.datediff(F.to_date("timestamp"), F.lit(first)) / days)
        counts = rows.groupBy(number.alias("number")).count().orderBy("number").collect() if first else []
        periods = [Period(city, first + timedelta(days=r["number"] * days), days, r["count"], known)
                   for r, known in zip(counts, accumulate(r["count"] for r in counts))]
        done = {r.period_start: r for r in _outcomes(spark, registry, city, days).collect()}
        version, used, candidates = 0, None, {}
        with ThreadPoolExecutor(CANDIDATES_AT_ONCE) as pool:
            for i, period in enumerate(periods):
                for later in periods[i:i + CANDIDATES_AT_ONCE]:
                    if later.start not in done and later.start not in candidates:
                        candidates[later.start] = _start_candidate(pool, rows, registry, later, settings)
                outcome = done.get(period.start) or _live_through(rows, registry, period, version, used, candidates.pop(period.start))
                if outcome.promoted:
                    version, used = version + 1, outcome.path
                    # The outcome comes first, so a stop between the two is made good here.
                    if dm.model_in_use(spark, registry, city) != used and max(done, default=period.start) <= period.start:
                        dm.promote(spark, registry, city, used)
    finally:
        rows.unpersist()
    return _outcomes(spark, registry, city, days).drop("days", "path")


def _numbered(rows: DataFrame) -> DataFrame:
    """A city's rows with their place in time, from 1.

    Its hours of history bound them. The window has them in one partition
    anyway, so the empty ones are dropped.
    """
    return rows.withColumn("place", F.row_number().over(Window.partitionBy("city").orderBy("timestamp", "label", "features"))).coalesce(1)


def _outcomes(spark, registry: str, city: str, days: int) -> DataFrame:
    if not path_exists(spark, f"{registry}/periods"):
        return spark.createDataFrame([], RECORD)
    return spark.read.schema(RECORD).parquet(f"{registry}/periods").where((F.col("city") == city) & (F.col("days") == days))


def _split(rows: DataFrame, period: Period) -> DataFrame:
    """All rows up to the period's end, the newest fifth of them held out."""
    return rows.where(F.col("place") <= period.known).withColumn(
        "split", F.when(F.col("place") <= period.known - period.test_rows, "train").otherwise("test"))


def _start_candidate(pool: ThreadPoolExecutor, rows: DataFrame, registry: str, period: Period, settings: dm.ForestSettings) -> Future:
    """Let the pool fit and save the period's candidate; gives its folder, error and whether it passed, None without training rows.

    One that a stopped run has saved is taken as it is.
    """
    spark, note = rows.sparkSession, f"{registry}/fitted/{period.name}"
    if period.known == period.test_rows:
        return pool.submit(lambda: None)
    saved = spark.read.schema(CANDIDATE).parquet(note).first() if path_exists(spark, note) else None
    if saved:
        return pool.submit(lambda: saved)
    split = _split(rows, period)
    candidate = dm.TrainedModel(period.city, dm.fit(split.where("split = 'train'"), settings, PARTITIONS), f"{registry}/candidate-{uuid.uuid4().hex[:12]}")

    def save() -> Row:
        dm.evaluate_and_save(candidate, settings, split)
        found = dm.metrics(spark, candidate).first()
        saved = Row(path=candidate.path, rmse=found.rmse, passed=found.passed)
        spark.createDataFrame([saved], CANDIDATE).coalesce(1).write.mode("append").parquet(note)
        return saved

    return pool.submit(inheritable_thread_target(spark)(save))


def _live_through(rows: DataFrame, registry: str, period: Period, version: int, used: str | None, candidate: Future) -> Row:
    """Serve one period, compare its candidate with the model in use, and record the outcome."""
    spark = rows.sparkSession
    served_rmse = current_rmse = None
    if used:
        served, tested = F.col("place") > period.known - period.rows, F.col("split") == "test"
        predicted = dm.predict(dm.load(spark, used), _split(rows, period).where(served | tested)).select(
            "timestamp", F.col("delay_hours").alias("y_true"), "y_pred", F.lit(version).alias("model_version"),
            served.alias("served"), tested.alias("tested"))
        # `served` rows are the period's predictions; the others only compare the model with its candidate.
        target = f"{registry}/predictions/{period.name}"
        predicted.write.mode("overwrite").parquet(target)
        error = F.col("y_pred") - F.col("y_true")
        served_rmse, current_rmse = spark.read.schema(predicted.schema).parquet(target).agg(
            dm.root_mean_square(F.when(F.col("served"), error)), dm.root_mean_square(F.when(F.col("tested"), error))).first()
    path, candidate_rmse, passed = candidate.result() or (None, None, False)
    outcome = Row(
        city=period.city, period_start=period.start, rows=period.rows, model_version=version, served_rmse=served_rmse,
        train_rows=period.known - period.test_rows, test_rows=period.test_rows, current_rmse=current_rmse, candidate_rmse=candidate_rmse,
        promoted=bool(passed and (current_rmse is None or candidate_rmse <= current_rmse)), days=period.days, path=path)
    spark.createDataFrame([outcome], RECORD).coalesce(1).write.mode("append").parquet(f"{registry}/periods")
    return outcome
