"""Reading inputs, and cutting a job's lineage with written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import new_workspace
from storelens.sources.tables import read_table

#: Rows of a few small columns that every executor can hold.
BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def stored(df: DataFrame, job: str, **options: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back, so
    that later steps neither repeat its work nor depend on lost executors.

    Writers keep a row group in memory, so groups of long texts are kept small.
    """
    path = f"{new_workspace(df.sparkSession, job)}/table"
    df.write.options(**{"compression": "zstd", "parquet.block.size": str(16 << 20)} | options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(df: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``df`` with a table that is usually small: sent to every executor
    if it has at most ``rows`` rows, joined by shuffle beyond that."""
    fits = small.limit(rows + 1).count() <= rows
    return df.join(F.broadcast(small) if fits else small, on, how)
