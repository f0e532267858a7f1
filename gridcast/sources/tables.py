"""Reading and appending the pipeline's Parquet tables.

A table is a read-only base folder (``<base>/<name>.parquet``) plus the
increments appended by this library under a writable root
(``<root>/<name>/``). Appends never rewrite existing files, so every write is
a single atomic Spark job and a rerun of an insert-if-absent step converges.
Processed flags of staging rows are kept the same way: the ids a star load
consumed are appended to ``<root>/staging_processed/`` and overlaid on read.
So are revised values of facts and features (``<root>/<name>_revisions/``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast import schemas
from gridcast.session import path_exists

# Appended rows of these tables lie in one folder for each value of a column, so that jobs read only what they need.
FOLDER_PER = {"fact_weather_measurement": "date_id"}

# Tables whose stored rows can be revised, with the key that a revision names its row by.
REVISED_BY = {"fact_weather_measurement": ("date_id", "time_id", "location_id", "category_id"), "feature_delays": ("timestamp", "city")}

PROCESSED_IDS = T.StructType([T.StructField("staging_id", T.LongType(), True)])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def write_by(df: DataFrame, column: str | None) -> DataFrameWriter:
    """A writer with one folder for each value of a column, without a small file from every task in each."""
    return df.hint("rebalance", F.col(column)).write.partitionBy(column) if column else df.write


class Warehouse:
    """The staging, dimension, fact and feature tables of one deployment.

    ``base`` holds tables as landed (may be None); ``root`` is where this
    library appends (may be None for a read-only view).
    """

    def __init__(self, spark: SparkSession, base: str | None, root: str | None = None,
                 own: tuple[str, ...] = ()):
        self.spark = spark
        self.base = base.rstrip("/") if base else None
        self.root = root.rstrip("/") if root else None
        # Tables read from the root only, e.g. the facts a stream has seen so far.
        self.own = tuple(own)

    def _paths(self, name: str) -> list[str]:
        paths = []
        if name not in self.own and self.base and path_exists(self.spark, f"{self.base}/{name}.parquet"):
            paths.append(f"{self.base}/{name}.parquet")
        if self.root and path_exists(self.spark, f"{self.root}/{name}"):
            paths.append(f"{self.root}/{name}")
        return paths

    def read(self, name: str) -> DataFrame:
        """Base rows plus appended rows of a table; a missing table reads as empty."""
        schema = schemas.TABLES[name]
        paths = self._paths(name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        # Folders per value and a plain base file cannot share one scan.
        scans = [[p] for p in paths] if name in FOLDER_PER else [paths]
        return self._revised(name, reduce(DataFrame.unionByName, [
            self.spark.read.schema(schema).parquet(*scan).select(*schema.fieldNames()) for scan in scans]))

    def _revisions(self, name: str) -> DataFrame | None:
        path = f"{self.root}/{name}_revisions"
        if name not in REVISED_BY or not self.root or not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(T.StructType([*schemas.TABLES[name].fields, T.StructField("revision", T.LongType())])).parquet(path)

    def _revised(self, name: str, rows: DataFrame) -> DataFrame:
        """Rows with the values of their latest revision; the number of rows stays."""
        revisions = self._revisions(name)
        if revisions is None:
            return rows
        key = REVISED_BY[name]
        values = [c for c in rows.columns if c not in key]
        latest = revisions.groupBy(*key).agg(F.max_by(F.struct(*values), "revision").alias("_new"))
        return rows.join(latest, list(key), "left").select(*[
            F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in values else c for c in rows.columns])

    def revise(self, name: str, df: DataFrame, lineage: tuple[str, ...] = ()) -> None:
        """Replace the values of stored rows, found by their key, on every later read; the files that hold them stay."""
        earlier = self._revisions(name)
        number = 0 if earlier is None else earlier.agg(F.max("revision")).first()[0]
        fields = schemas.TABLES[name].fields
        df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields], F.lit((number or 0) + 1).cast("long").alias("revision"),
                  *lineage).write.mode("append").parquet(f"{self.root}/{name}_revisions")

    def facts_of(self, dates: DataFrame) -> DataFrame:
        """Stored facts of some dates (base_date), at most one row for each day of the calendar.

        The ids of the dates become a plain filter, which picks the folders
        and row groups to read.
        """
        ids = self.read("dim_date").join(dates, "base_date", "left_semi").select("date_id").collect()
        return self.read("fact_weather_measurement").where(F.col("date_id").isin([r.date_id for r in ids]))

    def staging(self) -> DataFrame:
        """staging_weather with processed flags set by earlier star loads."""
        raw = self.read("staging_weather")
        if not (self.root and path_exists(self.spark, f"{self.root}/staging_processed")):
            return raw
        done = (
            self.spark.read.schema(PROCESSED_IDS).parquet(f"{self.root}/staging_processed")
            .distinct()
            .withColumn("_done", F.lit(True))
        )
        return (
            raw.join(done, "staging_id", "left")
            .withColumn("processed", F.when(F.col("_done"), F.lit(True)).otherwise(F.col("processed")))
            .drop("_done")
            .select(*schemas.STAGING_WEATHER.fieldNames())
        )

    def unprocessed(self) -> DataFrame:
        """Staging rows still waiting to be loaded: flag exactly false and not marked since.

        The flag filter reaches the Parquet scan, and only the narrow list of
        marked ids is joined, so the wide staging rows are never shuffled to
        find the (small) increment.
        """
        raw = self.read("staging_weather").where(F.col("processed") == F.lit(False))
        if not (self.root and path_exists(self.spark, f"{self.root}/staging_processed")):
            return raw
        done = self.spark.read.schema(PROCESSED_IDS).parquet(f"{self.root}/staging_processed")
        return raw.join(done, "staging_id", "left_anti")

    def append(self, name: str, df: DataFrame, lineage: tuple[str, ...] = ()) -> None:
        """Append rows to a table as one atomic write job.

        ``lineage`` columns are written after the declared ones; readers using
        the declared schema never see them, so they can ride along with the
        rows they describe in the same commit.
        """
        if self.root is None:
            raise ValueError("this warehouse view is read-only")
        schema = schemas.TABLES[name] if name in schemas.TABLES else df.schema
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *lineage)
        write_by(out, FOLDER_PER.get(name)).mode("append").parquet(f"{self.root}/{name}")

    def appended(self, name: str, schema) -> DataFrame:
        """Rows this library appended to a table, read with an extended schema (lineage included)."""
        path = f"{self.root}/{name}"
        if not (self.root and path_exists(self.spark, path)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def mark_processed(self, staging_ids: DataFrame) -> None:
        """Record staging ids as loaded; call only after their facts are committed."""
        if self.root is None:
            raise ValueError("this warehouse view is read-only")
        staging_ids.select(F.col("staging_id").cast("long")).write.mode("append").parquet(
            f"{self.root}/staging_processed")

    def write_result(self, name: str, df: DataFrame) -> DataFrame:
        """Persist a run's result under the root and return it read back, so it never recomputes."""
        if self.root is None:
            raise ValueError("this warehouse view is read-only")
        path = f"{self.root}/results/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
