"""Results that later jobs read again instead of computing them anew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path

#: Paths of stored tables by the running application, the state of their input, name and settings.
_stored: dict[tuple, str] = {}


def input_state(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> tuple[int, int]:
    """A number of files and a digest of their paths, sizes and times, which change with the data. No file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([f"{data_dir}/{t}.parquet" for t in tables])
    row = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("digest")).first()
    return row.n, row.digest


class Results:
    """Tables made from the files of one data folder, kept in the shared checkpoint folder for this application."""

    def __init__(self, spark: SparkSession, data_dir: str, tables: Sequence[str]):
        self.spark, self.state = spark, (spark.sparkContext.applicationId, data_dir, *input_state(spark, data_dir, tables))

    def has(self, name: str, *settings: object) -> bool:
        return (*self.state, name, *settings) in _stored

    def get(self, make: Callable[[], DataFrame], name: str, *settings: object) -> DataFrame:
        """The table stored under ``name`` and ``settings``; the first time, what ``make`` returns."""
        key = (*self.state, name, *settings)
        if key not in _stored:
            make().write.parquet(path := scratch_path(self.spark, name))
            _stored[key] = path
        return self.spark.read.parquet(_stored[key])

    def share(self, make: Callable[[], DataFrame], name: str, settings: Sequence[tuple]) -> None:
        """Store what ``make`` returns once, as the table of ``name`` under each of the ``settings``."""
        make().write.parquet(path := scratch_path(self.spark, name))
        _stored.update({(*self.state, name, *own): path for own in settings})
