"""The shop's tables as stored: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = ("catalog", "shop_clients", "shop_orders", "order_lines",
               "incidents", "page_views", "bus_messages", "landed_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, f).shop_orders``."""

    def __init__(self, spark: SparkSession, folder: str):
        from storelens.session import ensure_utc
        ensure_utc(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


#: The most partitions, of some 128 MB each, that are worth spreading.
SPREAD_PARTITIONS = 8


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread a batch scan that arrives in fewer partitions than the
    session's cores (a table stored as one row group) so that per-row parsing
    uses every core.  A table of more than a few partitions is returned
    unchanged: shuffling it would cost more than it gains."""
    try:
        target = partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (remote clients) keep the scan as is.
        return df
    if current >= min(target, SPREAD_PARTITIONS):
        return df
    return df.repartition(target)
