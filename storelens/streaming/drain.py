"""Bounded drain of waiting order messages.

The drain reads every waiting message of the orders topic in micro-batches
of a chosen size (``availableNow`` honours ``maxBytesPerTrigger`` or a
source's offset limit), checks required keys and the amount, stamps
metadata, writes passing rows and rejects, and stops.  Offsets in the
checkpoint make a second drain write nothing; each batch writes to folders
named by its batch id, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import json as J
from storelens.operators import messages as M

DRAIN_REQUIRED = ("order_id", "client_id", "total_amount", "status")
DRAIN_RAW_CHARS = 200
DRAIN_VERSION = "1.0"
#: Files that one micro-batch reads, in bytes: each has a fixed cost, however small.
BATCH_BYTES = 512 << 20


def classify_drain(messages: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Order messages with ``error`` (NULL when they pass) and output fields."""
    # In steps, so that no message is parsed and no field looked up twice.
    parsed = messages.where(F.col("topic") == "orders").select(
        "message_id", "data", J.parsed_once(F.col("data")).alias("_obj"))
    obj = F.col("_obj")
    found = parsed.select("*", J.keys_of(obj).alias("_keys"), J.field(obj, "total_amount").alias("_amount"),
                          J.field(obj, "sent_at").alias("_sent_at"))
    valued = found.select("*", M.amount_value(F.col("_amount")).alias("total_amount"))
    missing = F.array_compact(F.array(*[F.when(~F.array_contains("_keys", k), F.lit(k))
                                        for k in DRAIN_REQUIRED]))
    amount_ok = J.is_json_null(F.col("_amount")) | F.col("total_amount").isNotNull()
    error = (F.when(obj.isNull(), "Invalid JSON")
             .when(F.size(missing) > 0,
                   F.concat(F.lit("Missing fields: "), F.array_join(missing, ", ")))
             .when(~amount_ok, "Invalid total_amount (not numeric)"))
    sent_at = F.col("_sent_at")
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    return valued.select(
        "message_id", "data", error.alias("error"),
        J.as_text(J.field(obj, "order_id")).alias("order_id"),
        J.as_text(J.field(obj, "client_id")).alias("client_id"), "total_amount",
        J.as_text(J.field(obj, "status")).alias("status"),
        F.when(J.is_string(sent_at), F.try_to_timestamp(J.as_text(sent_at))).alias("sent_at"),
        F.lit(DRAIN_VERSION).alias("pipeline_version"), stamp.alias("processing_timestamp"))


ORDER_COLUMNS = ["message_id", "order_id", "client_id", "total_amount", "status", "sent_at",
                 "pipeline_version", "processing_timestamp"]
ERROR_COLUMNS = ["message_id", "raw_message", "error", "timestamp"]


def drain_outputs(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows that pass, and the rejects."""
    passed = classified.where(F.col("error").isNull()).select(*ORDER_COLUMNS)
    rejected = classified.where(F.col("error").isNotNull()).select(
        "message_id", F.substring("data", 1, DRAIN_RAW_CHARS).alias("raw_message"), "error",
        F.col("processing_timestamp").alias("timestamp"))
    return passed, rejected


def start_orders_drain(messages: DataFrame, orders_table: str, errors_table: str,
                       checkpoint: str):
    """Drain every waiting order message once, then stop."""
    distinct = M.distinct_messages(messages.where(F.col("topic") == "orders"))

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_drain(batch).persist()  # Two tables are written from it.
        passed, rejected = drain_outputs(classified)
        passed.write.mode("overwrite").parquet(f"{orders_table}/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{errors_table}/batch_id={batch_id}")
        classified.unpersist()

    return (distinct.writeStream.foreachBatch(write).outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True)
            .queryName("orders_drain").start())


ORDERS_SCHEMA = ("message_id string, order_id string, client_id string, total_amount double, "
                 "status string, sent_at timestamp, pipeline_version string, "
                 "processing_timestamp timestamp, batch_id int")
ERRORS_SCHEMA = "message_id string, raw_message string, error string, timestamp timestamp, batch_id int"


def read_drained(spark: SparkSession, table: str, schema: str, columns: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(table).select(*columns)
