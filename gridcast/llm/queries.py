"""The operators with production settings over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import (
    benchmark_overlap, embeddings, filter_audit, fingerprints, hard_negatives, line_runs, main_text, packing, quality, token_records,
    url_rules)
from gridcast.session import new_work_dir


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of equal label: links and components at a cosine of 0.93."""
    return embeddings.link_embeddings(_read(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by site rules, then by unwanted words in its URL."""
    sites = [(False, "com/"), (True, "example.com/en/"), (False, "www.example.com/en/"), (True, "net/es/"), (True, "net/fr/")]
    rules = [url_rules.site_rule(*s) for s in sites] + [url_rules.word_rule(w) for w in url_rules.UNWANTED_WORDS]
    return url_rules.judge_urls(_read(spark, data_dir, "pages"), rules)


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents by fingerprints of four-word shingles, at most four bits apart."""
    return fingerprints.group_by_fingerprint(_read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 ids."""
    return packing.pack_documents(_read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of repeated runs of lines."""
    cleaned = line_runs.drop_repeated_lines(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "removed_lines", "text")


def _fold(doc_id: str, folds: int):
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def _judged(scores: DataFrame, folds: int, held_out: int) -> DataFrame:
    return scores.select("doc_id", (_fold("doc_id", folds) == held_out).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    documents = _read(spark, data_dir, "documents")
    labels = _read(spark, data_dir, "labels").where(_fold("doc_id", 5) != 0)
    weights = quality.train_quality(documents, labels.select("doc_id", F.col("quality").alias("label")))
    return _judged(quality.score_quality(documents, weights), 5, 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return benchmark_overlap.find_leaks(
        _read(spark, data_dir, "documents"), benchmark_overlap.split_items(_read(spark, data_dir, "benchmark")))


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded to record files; place, size and checksum of each as read back."""
    path = new_work_dir(spark, "token-records")
    token_records.write_records(_read(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    index = token_records.write_index(spark, path)
    return index.select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32", "file", "offset")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = main_text.extract_main_text(_read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def anchor_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, by scores of whole numbers.

    Every seventh vector counts for the next label, as if it were mislabelled.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    number = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.transform(number, lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x * 256)))
    rows = _read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), moved.alias("label"), finite.alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, "id % 100 = 0")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.audit_filters(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
