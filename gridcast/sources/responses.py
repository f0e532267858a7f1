"""Landed API responses: classify each fetch, unnest usable envelopes, stage their items.

Bodies are parsed once with the declared envelope schema; items are kept as
their own JSON text so a staged row holds exactly the keys and values the
API sent. A response is usable when its HTTP status is 200, its body parses
as the envelope and its result code is "00".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.columns import json_object
from gridcast.schemas import ITEM_CELL, ITEM_TEXT, RESPONSE_ENVELOPE

OK_CODE = "00"
NO_DATA_CODE = "03"


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Responses with the parsed envelope (``_env``), a parse flag and the item texts."""
    env = json_object("body", RESPONSE_ENVELOPE)
    parsed = responses.withColumn("_env", env)
    ok = (
        F.col("_env").isNotNull()
        & F.col("_env.response.header").isNotNull() & F.col("_env.response.body").isNotNull()
    )
    return (
        parsed.withColumn("_parsed", F.coalesce(ok, F.lit(False)))
        .withColumn("_code", F.col("_env.response.header.resultCode"))
        .withColumn("_items", F.col("_env.response.body.items.item"))
    )


def with_status(responses: DataFrame) -> DataFrame:
    """Parsed responses with their outcome (timeout, http_error, malformed, no_data, api_error, ok)."""
    p = parse_bodies(responses)
    status = (
        F.when(F.col("http_status").isNull(), F.lit("timeout"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~F.col("_parsed"), F.lit("malformed"))
        .when((F.col("_code") == F.lit(NO_DATA_CODE)) | F.col("_items").isNull() | (F.size("_items") == 0),
              F.lit("no_data"))
        .when(~F.coalesce(F.col("_code") == F.lit(OK_CODE), F.lit(False)), F.lit("api_error"))
        .otherwise(F.lit("ok"))
    )
    return p.withColumn("status", status)


def fetch_status(responses: DataFrame) -> DataFrame:
    """Every fetch with its outcome and item count."""
    count = F.when(F.col("_parsed"), F.coalesce(F.size("_items"), F.lit(0)))
    return with_status(responses).select(
        "response_id", "nx", "ny", "base_date", "base_time", "status", count.cast("int").alias("item_count"))


def usable(responses: DataFrame) -> DataFrame:
    p = parse_bodies(responses)
    return p.where((F.col("http_status") == 200) & F.col("_parsed") & (F.col("_code") == F.lit(OK_CODE)))


def items(responses: DataFrame) -> DataFrame:
    """One row per item of every usable response: its position, JSON text and fields as given."""
    exploded = usable(responses).select(
        "response_id", "nx", "ny", F.posexplode("_items").alias("item_index", "raw_json"))
    fields = F.from_json("raw_json", ITEM_TEXT)
    cell = F.from_json("raw_json", ITEM_CELL)
    return exploded.select(
        "response_id", F.col("item_index").cast("int").alias("item_index"), "nx", "ny", "raw_json",
        fields.alias("_f"), cell.alias("_c"),
    ).select(
        "response_id", "item_index", "nx", "ny", "raw_json",
        F.col("_c.nx").alias("item_nx"), F.col("_c.ny").alias("item_ny"),
        F.col("_f.baseDate").alias("base_date"), F.col("_f.baseTime").alias("base_time"),
        F.col("_f.category").alias("category"), F.col("_f.obsrValue").alias("obsr_value"),
    )


def unusable(responses: DataFrame) -> DataFrame:
    """Responses that yield no staging rows, with the reason."""
    return fetch_status(responses).where(F.col("status") != "ok").select("response_id", F.col("status").alias("reason"))


def staging_rows(responses: DataFrame, load_timestamp, top_id: Column) -> DataFrame:
    """Staging rows for every item of every usable response.

    ``top_id`` is the largest stored staging id (a column). New ids are larger
    and increase with response and item. They count items, so response ids
    may be of any size; each task numbers its own range of responses. A
    second evaluation may number otherwise: write the rows once.
    """
    it = items(responses.orderBy("response_id"))
    return it.select(
        "response_id", "item_index",
        (top_id + F.lit(1) + F.monotonically_increasing_id()).cast("long").alias("staging_id"),
        "raw_json",
        F.try_to_date(F.col("base_date"), "yyyyMMdd").alias("base_date"),
        "base_time", "nx", "ny",
        F.lit(load_timestamp).cast("timestamp_ntz").alias("load_timestamp"),
        F.lit(False).alias("processed"),
    )
