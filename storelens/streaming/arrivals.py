"""On-arrival ingest of uploaded clean-table files.

Landed lines are read as a stream.  Each micro-batch routes clean-table
uploads by base name to their table, appends the typed records, and writes a
per-file load audit (records of that file only).  Output folders are named
by batch id, so a batch replayed after a failure replaces its own output and
the checkpoint's offsets ensure that no landed file is loaded twice or lost.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.text import is_blank, without_line_end
from storelens.schemas import WAREHOUSE_SCHEMAS
from storelens.sources import landed as L

log = logging.getLogger(__name__)

LANDED_SCHEMA = "file_name string, line_no bigint, line string, landed_at timestamp"
AUDIT_COLUMNS = ["file_name", "landed_at", "table_name", "nb_rows_inserted", "status"]


def _with_headers(routed: DataFrame, state: str, batch_id: int) -> DataFrame:
    """The lines that can be loaded now, each file with its header line.

    A file's lines can reach the job in several batches.  Header lines are
    kept, and lines whose header has not arrived wait for a later batch.
    """
    spark, schema = routed.sparkSession, f"{LANDED_SCHEMA}, base_name string, table_name string"
    earlier = None
    if batch_id > 0:
        read = lambda name: spark.read.schema(f"{schema}, batch_id int").parquet(f"{state}/{name}")
        routed = routed.unionByName(read("waiting").where(F.col("batch_id") == batch_id - 1).drop("batch_id"))
        earlier = read("headers").where(F.col("batch_id") < batch_id).drop("batch_id").dropDuplicates(L.FILE_KEYS)
    headers = routed.where(F.col("line_no") == 1)
    headers.write.mode("overwrite").parquet(f"{state}/headers/batch_id={batch_id}")
    if earlier is not None:
        routed = routed.unionByName(earlier.join(routed.select(L.FILE_KEYS), L.FILE_KEYS, "left_semi"))
    known = routed.where(F.col("line_no") == 1).select(L.FILE_KEYS)
    routed.join(known, L.FILE_KEYS, "left_anti").write.mode("overwrite").parquet(f"{state}/waiting/batch_id={batch_id}")
    return routed.join(known, L.FILE_KEYS, "left_semi")


def ingest_batch(lines: DataFrame, tables_root: str, audit_table: str, batch_id: int) -> None:
    """Load one micro-batch of landed lines; the audit records, per file, the
    batch's processing time in milliseconds.  If one table's load fails, its
    files are recorded with status ``error`` and the others still load."""
    import time
    started = time.monotonic()
    routed = _with_headers(L.route_clean_uploads(lines), f"{tables_root}/_state", batch_id).persist()
    try:
        present = [r.table_name for r in routed.select("table_name").distinct().collect()]
        failed = []
        for table in present:
            try:
                records = L.parse_clean_records(routed, table)
                cols = [c for c, _ in WAREHOUSE_SCHEMAS[table]]
                (records.select(*cols).write.mode("overwrite")
                 .parquet(f"{tables_root}/{table}/batch_id={batch_id}"))
            except Exception as exc:
                log.error("loading %s failed: %s", table, exc)
                failed.append(table)
        body = (F.col("line_no") > 1) & ~is_blank(without_line_end(F.col("line")))
        error = F.col("table_name").isin(failed)
        audit = (routed.groupBy("file_name", "landed_at", "table_name")
                 .agg(F.count_if(body & ~error).alias("nb_rows_inserted"))
                 .withColumn("status", F.when(error, "error").otherwise("success"))
                 .withColumn("processed_at", F.current_timestamp())
                 .withColumn("processing_time_ms",
                             F.lit(int((time.monotonic() - started) * 1000)).cast("long")))
        audit.write.mode("overwrite").parquet(f"{audit_table}/batch_id={batch_id}")
    finally:
        routed.unpersist()


def start_ingest(lines: DataFrame, tables_root: str, audit_table: str, checkpoint: str,
                 available_now: bool = True):
    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, tables_root, audit_table, batch_id)

    writer = (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
              .queryName("ingest_arrivals"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_audit(spark: SparkSession, audit_table: str) -> DataFrame:
    """One row per landed file, over all batches that brought lines of it."""
    schema = ("file_name string, landed_at timestamp, table_name string, "
              "nb_rows_inserted bigint, status string, processed_at timestamp, "
              "processing_time_ms bigint, batch_id int")
    return (spark.read.schema(schema).parquet(audit_table).groupBy("file_name", "landed_at", "table_name")
            .agg(F.sum("nb_rows_inserted").alias("nb_rows_inserted"), F.min("status").alias("status"))
            .select(*AUDIT_COLUMNS))
