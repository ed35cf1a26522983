"""Small helpers for operators that run in several Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import work_dir

#: A side of a join is sent whole to every task only if it was counted to be at most this long.
SMALL_ROWS = 100_000


class Workspace:
    """A new folder in the cluster's shared storage that holds one run's intermediate tables.

    Writing a table cuts its lineage and keeps it when executors are lost.
    """

    def __init__(self, spark, name: str):
        self.spark, self.folder, self.n = spark, work_dir(spark, name), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.folder}/{self.n:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def small_or_not(df: DataFrame) -> DataFrame:
    """Ask for a broadcast where the table, already written, proves to be short."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df
