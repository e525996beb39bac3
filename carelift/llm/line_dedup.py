"""Removal of lines that many documents share, from levelled runs of line counts."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelift.session import cut_lineage, scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACE = " \t\n\x0b\f\r"

#: Batches in which a whole table is fed to the runs.
BATCHES = 4


def line_key(line: Column) -> Column:
    """A hash of the line without white space at its ends and with A-Z lower-cased; null if nothing is left."""
    bare = F.btrim(line, F.lit(SPACE))
    plain = F.octet_length(bare) == F.length(bare)
    return F.when(bare != "", F.xxhash64(F.when(plain, F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))))


@dataclass
class LineRuns:
    """Sorted runs of (key, n_docs, first_doc) on shared storage, in levels.

    A new batch becomes a run of level 0. When a level has ``fanout`` runs, they are merged
    into one run of the next level, so few runs are open however many batches came in. Keys
    already found in ``min_docs`` documents are settled: later batches drop them by an
    anti-join when they add their own run, so the most frequent lines aren't written again.
    """

    spark: SparkSession
    folder: str
    min_docs: int
    fanout: int = 3
    levels: list[list[str]] = field(default_factory=list)
    written: int = 0

    def add(self, lines: DataFrame) -> None:
        """Count a batch of (key, doc_id), one row for each document that has the key."""
        run = lines.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc_id").alias("first_doc"))
        if self.written:
            run = run.join(self.frequent().select("key"), "key", "left_anti")
        self._write(0, run)

    def frequent(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents so far."""
        return self._merged([path for level in self.levels for path in level]).where(F.col("n_docs") >= self.min_docs)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.schema("key long, n_docs long, first_doc long").parquet(*paths)
        return runs.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc"))

    def _write(self, level: int, run: DataFrame) -> None:
        path = f"{self.folder}/level-{level}-run-{self.written}"
        run.sortWithinPartitions("key").write.parquet(path)
        self.written += 1
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(level + 1, self._merged(full))


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False) -> DataFrame:
    """Return ``doc`` (the whole input row), ``n_lines``, ``n_dropped`` and ``kept``, the text that stays.

    Texts are split at line feeds. Lines that are alike but for white space at their ends and
    the case of A-Z have one key; keys found in at least ``min_docs`` documents lose all
    their lines, or with ``keep_first`` all but those of one document, the one with the
    smallest id in the first batch that has the line. Copies of a text are always in one
    batch, so one copy of a much copied document stays whole. Lines of white space only are
    never dropped. A null or empty text is one empty line. Each row counts as a document,
    repeated rows too; rows without an id never count as first.

    Documents are looked up by id and a hash of the text, so ids may repeat or be missing.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.array_distinct(F.transform(F.split(text, "\n"), line_key)).alias("keys"))
    folder = scratch_path(spark, "line-runs")
    texts.select("doc_id", "text_key", F.explode("keys").alias("key")).where("key is not null").write.parquet(f"{folder}/lines")
    lines = spark.read.schema("doc_id long, text_key long, key long").parquet(f"{folder}/lines")

    runs = LineRuns(spark, folder, min_docs)
    for batch in range(BATCHES):
        runs.add(lines.where(F.pmod("text_key", F.lit(BATCHES)) == batch).select("key", "doc_id"))
    # As a table of its own, this side leaves Spark free to split a line that very many documents have over tasks.
    shared = lines.join(cut_lineage(runs.frequent()), "key")
    if keep_first:
        shared = shared.where(~F.coalesce(F.col("doc_id") == F.col("first_doc"), F.lit(False)))
    shared = shared.groupBy("doc_id", "text_key").agg(F.collect_set("key").alias("gone"))

    rows = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64(text).alias("text_key"))
    same = (F.col("a.text_key") == F.col("b.text_key")) & F.col("a.doc_id").eqNullSafe(F.col("b.doc_id"))
    split = F.split(F.coalesce("doc.text", F.lit("")), "\n")
    kept = F.when(F.col("gone").isNull(), split).otherwise(F.filter(split, lambda line: ~F.coalesce(F.array_contains("gone", line_key(line)), F.lit(False))))
    rows = rows.alias("a").join(shared.alias("b"), same, "left").select("doc", F.size(split).cast("long").alias("n_lines"), kept.alias("lines"))
    return rows.select("doc", "n_lines", (F.col("n_lines") - F.size("lines")).alias("n_dropped"), F.array_join("lines", "\n").alias("kept"))
