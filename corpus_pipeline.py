"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept and returns documents with their
columns unchanged; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import benchmark_overlap, fingerprints, line_runs, packing, quality
from gridcast.llm.queries import tokenizer_file
from gridcast.llm.tables import stored

LEAST_QUALITY = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on all labels, scores below 0.3."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    weights = quality.train_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return quality.keep_good(docs, weights, LEAST_QUALITY)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take later copies of repeated runs of lines out; documents that held nothing else go."""
    cleaned = line_runs.drop_repeated_lines(docs)
    kept = cleaned.where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies by fingerprint."""
    return fingerprints.keep_one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = benchmark_overlap.split_items(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(benchmark_overlap.find_leaks(docs, items).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near-copy removal", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
