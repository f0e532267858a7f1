"""Reading and writing the star and feature tables through a JDBC connection.

Reads are split into parallel range queries over a numeric or date column,
so a large table is not pulled through one connection; writes are batched
inserts from every partition. The caller supplies the URL, credentials and
driver class; nothing here opens a server.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.sources.tables import Warehouse

EXPORTED = ("fact_weather_measurement", "feature_delays")


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str], mode: str = "append",
                batch_size: int = 10000, partitions: int | None = None) -> None:
    """Insert a DataFrame into a table, each partition on its own connection in batches."""
    out = df if partitions is None else df.repartition(partitions)
    (out.write.mode(mode).option("batchsize", batch_size).jdbc(url, table, properties=properties))


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int = 8) -> DataFrame:
    """Read a table, split into range queries over partition_column when bounds are given."""
    if partition_column is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                             numPartitions=num_partitions, properties=properties)
    if table in schemas.TABLES:
        schema = schemas.TABLES[table]
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def export_tables(w: Warehouse, url: str, properties: dict[str, str], mode: str = "append") -> None:
    """Write the fact and feature tables of a warehouse to a database."""
    for name in EXPORTED:
        write_table(w.read(name), url, name, properties, mode=mode)


def import_facts(spark: SparkSession, url: str, properties: dict[str, str], num_partitions: int = 8) -> DataFrame:
    """Read the fact table back, split by date_id ranges found with one bounds query."""
    query = "(SELECT MIN(date_id) AS lo, MAX(date_id) AS hi FROM fact_weather_measurement) b"
    row = spark.read.jdbc(url, query, properties=properties).first()
    values = {k.lower(): v for k, v in (row.asDict() if row else {}).items()}
    lo, hi = values.get("lo"), values.get("hi")
    if lo is None or hi is None:
        return spark.createDataFrame([], schemas.FACT_WEATHER_MEASUREMENT)
    return read_table(spark, url, "fact_weather_measurement", properties, "date_id", int(lo), int(hi) + 1,
                      num_partitions)
