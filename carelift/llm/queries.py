"""The corpus jobs over stored tables: each is a function of (spark, data folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelift.llm import decontaminate, html_text, line_dedup, line_quality, mixing, neighbours, passages, phrases, secret_scan, simhash, token_count, url_filter

#: Host and path rules for URLs, with their verdicts.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Documents with at least this score count as good.
GOOD_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    rows = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def mix_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.plan_mix(_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, by a model of labelled lines."""
    docs = _table(spark, data_dir, "documents")
    model = line_quality.train_quality(docs, _table(spark, data_dir, "labels"))
    rows = docs.select("doc_id", line_quality.held_out(F.col("doc_id")).alias("held_out"), line_quality.quality_score(F.col("text"), model).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth one."""
    return neighbours.nearest_vectors(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, with the items and their distances."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets; ``base_sha256`` covers the fixed patterns."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind_no"] == secret_scan.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda x: x["kind_no"] < len(secret_scan.PATTERNS))
    return found.select("doc_id", *map(count, secret_scan.PATTERNS), F.sha2(secret_scan.span_list(base), 256).alias("base_sha256"), secret_scan.span_list(F.col("found")).alias("spans"))


def drop_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses to lines shared by ten or more, and a digest of what stays."""
    rows = line_dedup.drop_shared_lines(_table(spark, data_dir, "documents"))
    return rows.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens.

    The tokenizer's file is looked up in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer), encoding="utf-8") as file:
        source = file.read()
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), token_count.count_tokens(F.col("text"), source).alias("n_tokens"))
    return rows.withColumn("over_limit", F.col("n_tokens") > 512)


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most above chance."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words every document loses to passages of 50 words that an earlier one holds, and a digest of what stays."""
    rows = passages.drop_repeats(_table(spark, data_dir, "documents"))
    return rows.select("doc.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
