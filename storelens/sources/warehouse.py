"""Warehouse tables stored as Parquet under one root folder.

The six shop tables are day-partitioned on their main timestamp (clients by
registration date) and sorted within partitions on their clustering columns,
so filters on the day prune whole folders and filters on the clustering
columns skip row groups by min/max.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.session import checkpoint_dir

# Table layout: partition timestamp column, clustering columns, description.
TABLE_LAYOUT = {
    "clients": ("registration_date", ["country", "segment"],
                "Client master data, one row per client"),
    "products": (None, [], "Product catalog"),
    "orders": ("order_date", ["client_id", "region"], "Orders with status and total"),
    "order_items": (None, [], "Order lines: product, quantity and unit price"),
    "incidents": ("report_date", ["status", "priority"], "Customer support incidents"),
    "page_views": ("event_datetime", ["client_id", "page"], "Web sessions, one row per session"),
}

PARTITION_COLUMN = "day"


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the warehouse tables, under the cluster's shared folder."""
    return f"{checkpoint_dir(spark)}/storelens/warehouse"


def with_day_partition(df: DataFrame, table: str) -> DataFrame:
    """Add the ``day`` partition column of ``table`` (NULL when it has none)."""
    ts_col = TABLE_LAYOUT[table][0]
    if ts_col is None:
        return df
    return df.withColumn(PARTITION_COLUMN, F.to_date(F.col(ts_col)))


def clustered(df: DataFrame, table: str) -> DataFrame:
    """Rows laid out for a day-partitioned, clustered write.

    Range partitioning on (day, clustering columns) gives each task a
    contiguous run of days, so a task writes few partition folders and a
    large day still spreads over several tasks; sorting within the task then
    clusters each file for min/max skipping.  The task count is the session's
    shuffle parallelism: left to adaptive coalescing, a small table would be
    written by one task creating every day folder in turn.
    """
    ts_col, cluster, _ = TABLE_LAYOUT[table]
    order = ([PARTITION_COLUMN] if ts_col else []) + list(cluster)
    if not order:
        return df
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def append_table(df: DataFrame, table: str, root: str) -> None:
    """Append rows to a warehouse table without truncating it."""
    ts_col, _, _ = TABLE_LAYOUT[table]
    writer = clustered(with_day_partition(df, table), table).write.mode("append")
    if ts_col:
        writer = writer.partitionBy(PARTITION_COLUMN)
    writer.parquet(f"{root}/{table}")


def overwrite_table(df: DataFrame, table: str, root: str) -> DataFrame:
    """Replace a warehouse table with ``df`` and return the stored rows."""
    ts_col, _, _ = TABLE_LAYOUT[table]
    writer = clustered(with_day_partition(df, table), table).write.mode("overwrite")
    if ts_col:
        writer = writer.partitionBy(PARTITION_COLUMN)
    path = f"{root}/{table}"
    writer.parquet(path)
    stored = df.sparkSession.read.parquet(path)
    return stored.select(*df.columns)


def refresh_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Replace a snapshot table with a query result; return the stored rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_tables(spark: SparkSession, root: str, replace: bool = False,
                  database: str = "shop") -> DataFrame:
    """Create the six warehouse tables with partitioning, clustering, a
    description and labels; with ``replace`` drop existing ones first.

    Returns one row per table with its location and layout.
    """
    from storelens.schemas import WAREHOUSE_SCHEMAS
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    rows = []
    for table, (ts_col, cluster, description) in TABLE_LAYOUT.items():
        name = f"{database}.{table}"
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        columns = ", ".join(f"{c} {t}" for c, t in WAREHOUSE_SCHEMAS[table])
        if ts_col:
            columns += f", {PARTITION_COLUMN} date"
        partition = f"PARTITIONED BY ({PARTITION_COLUMN})" if ts_col else ""
        props = {"labels.env": "analytics", "labels.domain": "shop",
                 "clustering": ",".join(cluster)}
        tblprops = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {partition} "
                  f"LOCATION '{root}/{table}' COMMENT '{description}' "
                  f"TBLPROPERTIES ({tblprops})")
        rows.append((table, f"{root}/{table}", PARTITION_COLUMN if ts_col else None,
                     ",".join(cluster) or None, description))
    return spark.createDataFrame(
        rows, "table_name string, location string, partition_column string, "
              "clustering string, description string")


def trailing(df: DataFrame, ts_col: str, as_of=None, days: int = 0, months: int = 0) -> DataFrame:
    """Rows from midnight of as_of's date minus the window, with no upper
    bound.  On a day-partitioned table the same cutoff is also applied to the
    partition column, so whole day folders are skipped before any file is
    opened; the timestamp filter reaches the Parquet scan for row groups."""
    out = df.where(F.col(ts_col) >= D.cutoff_ts(as_of, days=days, months=months))
    if PARTITION_COLUMN in df.columns:
        out = out.where(F.col(PARTITION_COLUMN) >= F.lit(D.cutoff_date(as_of, days, months)))
    return out


def expire_partitions(df: DataFrame, ts_col: str, keep_days: int, as_of=None) -> DataFrame:
    """Day partitions wholly before the retention cutoff, with row counts.

    Rows with a NULL timestamp belong to no partition that expires.
    """
    cutoff = D.cutoff_date(as_of, days=keep_days)
    day = F.to_date(F.col(ts_col))
    return (df.where(F.col(ts_col) < F.to_timestamp(F.lit(f"{cutoff} 00:00:00")))
            .groupBy(day.alias("partition_date"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def drop_partitions(spark: SparkSession, table: str, expired: DataFrame) -> int:
    """Drop the listed partitions of a catalog table partitioned by ``day``.

    Only called on request; returns the number of partitions dropped.  The
    list of expired days is one row per day, so collecting it is bounded by
    the table's retention span.
    """
    days = [r.partition_date for r in expired.select("partition_date").collect()]
    for day in days:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({PARTITION_COLUMN} = DATE '{day}')")
    return len(days)
