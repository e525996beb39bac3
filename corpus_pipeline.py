"""The corpus pipeline: from raw documents to a deduplicated, clean and mixed training corpus.

Every stage takes (spark, docs, data folder) and returns a DataFrame with the columns of
``docs``. ``run`` writes each stage's result to the shared checkpoint folder before the next one
starts, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelift.llm import decontaminate, line_dedup, line_quality, mixing, simhash
from carelift.llm.queries import GOOD_SCORE
from carelift.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the line model rejects."""
    model = line_quality.train_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(line_quality.quality_score(F.col("text"), model) >= GOOD_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep lines that ten or more documents share in the first of them only.

    The first one keeps them so that a page with ten copies isn't lost altogether.
    """
    rows = line_dedup.drop_shared_lines(docs, keep_first=True)
    kept = {"text": F.when(F.col("n_dropped") > 0, F.col("kept")).otherwise(F.col("doc.text")), "n_chars": F.when(F.col("n_dropped") > 0, F.length("kept").cast("long")).otherwise(F.col("doc.n_chars"))}
    return rows.select(*[kept.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of words, repeating the documents of small ones."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("benchmarks", drop_benchmarks),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
