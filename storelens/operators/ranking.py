"""Global ranking without a single-task window.

``Window.orderBy(...)`` with no partition moves every row into one task.  To
number rows in a global order at scale, rows are range-partitioned on the
sort key and sorted within each partition; each row then knows its position
inside its partition, and the sizes of the earlier partitions (one small row
per partition, broadcast) give its global offset.  The numbered data is
checkpointed first so that the partition sizes and the row positions come
from the same materialised rows, even when an executor is lost and a stage
recomputes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import checkpoint_dir


def global_row_index(df: DataFrame, order_by: list[Column], index_col: str = "row_index",
                     total_col: str = "row_total", partitions: int | None = None) -> DataFrame:
    """Add ``index_col`` (0-based position in the global order) and ``total_col``.

    ``order_by`` must be a total order (add key columns as tie-breaks) for the
    numbering to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(partitions, *order_by)
                .sortWithinPartitions(*order_by)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_seq", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (numbered.groupBy("_part")
             .agg(F.count(F.lit(1)).alias("_size"), F.min("_seq").alias("_first"))
             .select("_part", "_first",
                     F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
                     F.sum("_size").over(Window.partitionBy()).alias(total_col)))
    # One row per range partition: the broadcast is bounded by ``partitions``.
    return (numbered.join(F.broadcast(sizes), "_part")
            .withColumn(index_col, F.col("_offset") + F.col("_seq") - F.col("_first"))
            .drop("_part", "_seq", "_first", "_offset"))


def ntile_of(index: Column, total: Column, tiles: int) -> Column:
    """NTILE(tiles) of the row at 0-based ``index`` among ``total`` rows: the
    first ``total mod tiles`` tiles hold one row more."""
    q = F.floor(total / tiles)
    r = total % tiles
    big = r * (q + 1)
    return F.when(index < big, F.floor(index / (q + 1)) + 1).otherwise(
        r + F.floor((index - big) / q) + 1).cast("long")


def global_ntile(df: DataFrame, order_by: list[Column], tiles: int, name: str) -> DataFrame:
    """Add column ``name`` = NTILE(tiles) over the global order ``order_by``."""
    ranked = global_row_index(df, order_by, "_ix", "_n")
    return ranked.withColumn(name, ntile_of(F.col("_ix"), F.col("_n"), tiles)).drop("_ix", "_n")


def exact_percentile(df: DataFrame, column: str, fraction: float, name: str) -> DataFrame:
    """One row: the interpolated percentile of the non-NULL values of ``column``.

    The value sits at position ``fraction * (N - 1)`` of the sorted values,
    interpolating linearly between the two neighbours; NULL when N is 0.
    Only the two neighbouring rows leave the sort.
    """
    # Equal values may be a large share of the rows; a row id as tie-breaker
    # lets range partitioning split them (their order does not change the
    # result).
    values = (df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
              .withColumn("_tie", F.monotonically_increasing_id()))
    ranked = global_row_index(values, [F.col("_v").asc(), F.col("_tie").asc()], "_ix", "_n")
    pos = F.lit(fraction) * (F.col("_n") - 1)
    lo = F.floor(pos)
    hi = F.ceil(pos)
    picked = ranked.where((F.col("_ix") == lo) | (F.col("_ix") == hi))
    agg = picked.agg(
        F.max(F.when(F.col("_ix") == lo, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_ix") == hi, F.col("_v"))).alias("_hi"),
        F.max(pos - lo).alias("_frac"))
    return agg.select(
        (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias(name))
