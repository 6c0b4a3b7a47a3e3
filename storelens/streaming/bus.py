"""Structured Streaming jobs over the message bus.

Sources
    The bus is read with ``readStream``: a Parquet landing folder of
    (message_id, topic, publish_time, data) rows here, or Kafka through
    ``from_kafka`` (key -> message_id, value -> data, timestamp ->
    publish_time) when its connector is on the classpath.

Entity streams and dead letters
    One query per topic writes its table through the Parquet file sink,
    which commits each micro-batch exactly once with the offsets in the
    checkpoint.  Dedup by entity id is keyed state in the checkpoint (RocksDB
    when configured), so an id seen before a restart is never written again
    and a late message is still accepted.  State grows with distinct ids; a
    ``dedup_horizon`` bounds it by ingestion time instead.

Aggregating streams
    Daily order metrics and client activity are updated aggregates.  Each
    micro-batch's changed rows are written to a folder named by its batch id
    (replaced if the batch is replayed), and readers take the latest row per
    key, which makes the at-least-once ``foreachBatch`` sink idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions import dates as D
from storelens.functions.exact import full_sum
from storelens.operators import messages as M

BUS_SCHEMA = "message_id string, topic string, publish_time timestamp, data string"


# ---------------------------------------------------------------------------
# Sources

def read_table_stream(spark: SparkSession, path: str, schema: str,
                      max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table path.  A single-file table is
    streamed from its folder with a file-name filter."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_directory(spark, path):
        # Files may land in sub-folders of the landing folder.
        return reader.option("recursiveFileLookup", "true").parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or ".")


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system (a
    local check when the session gives no access to it)."""
    try:
        hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
        return bool(fs.getFileStatus(hpath).isDirectory())
    except Exception:
        import os
        return not os.path.isfile(path)


def read_message_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    return read_table_stream(spark, path, BUS_SCHEMA, **options)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Kafka records as bus messages."""
    return kafka_df.select(F.col("key").cast("string").alias("message_id"), "topic",
                           F.col("timestamp").alias("publish_time"),
                           F.col("value").cast("string").alias("data"))


# ---------------------------------------------------------------------------
# Entity streams

@dataclass
class StreamRun:
    """Where a stream writes."""
    table: str
    checkpoint: str
    dropped: str | None = None


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def entity_stream(messages: DataFrame, topic: str, dedup_horizon: str | None = None) -> DataFrame:
    """The rows a topic's stream appends, with a ``day`` (ingestion date)
    partition column.

    Redelivered copies (same message id) are dropped first, so every count is
    of messages.  Entity topics then keep the first message per entity id.  Both dedups are keyed
    state in the checkpoint; ``dedup_horizon`` bounds them by publish time.
    """
    spec = M.TOPICS[topic]

    source = messages.where(F.col("topic") == topic)
    if dedup_horizon:
        # One watermark on ingestion time serves both dedups.
        source = source.withWatermark("publish_time", dedup_horizon)

    def dedup(df: DataFrame, key: str) -> DataFrame:
        if dedup_horizon:
            return df.dropDuplicatesWithinWatermark([key])
        return df.dropDuplicates([key])

    distinct = dedup(source, "message_id")
    ok = M.passing(M.classify(distinct, topic))
    if spec.id_key:
        ok = dedup(ok, "entity_id")
    cols = (["message_id"] if topic == "page_views" else []) + list(spec.columns)
    return M.with_metadata(ok.select(*cols)).withColumn(
        "day", F.to_date("processing_timestamp"))


def start_entity_stream(messages: DataFrame, topic: str, table: str, checkpoint: str,
                        available_now: bool = True, processing_time: str | None = None,
                        dedup_horizon: str | None = None) -> StreamingQuery:
    rows = entity_stream(messages, topic, dedup_horizon)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("day")
              .queryName(f"{topic}_stream"))
    return _trigger(writer, available_now, processing_time).start(table)


def start_dead_letter_stream(messages: DataFrame, table: str, checkpoint: str,
                             available_now: bool = True,
                             processing_time: str | None = None) -> StreamingQuery:
    """All topics' rejects in one dead-letter table, one row per message."""
    rows = M.dead_letters(messages).withColumn("day", F.to_date("timestamp"))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("day")
              .queryName("dead_letter_stream"))
    return _trigger(writer, available_now, processing_time).start(table)


def start_null_id_stream(messages: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """The messages that the entity streams drop for null ids, one row each, so
    that their count is complete over any number of batches and restarts."""
    writer = (M.null_id_drops(messages).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).queryName("null_id_stream"))
    return _trigger(writer, available_now, processing_time).start(table)


def run_entity_stream(spark: SparkSession, source: str, topic: str, workspace: str,
                      **options) -> StreamRun:
    """Process every waiting message of a topic and stop.  Messages dropped for
    null ids are listed beside the topic's table."""
    run = StreamRun(f"{workspace}/{topic}_stream", f"{workspace}/_checkpoints/{topic}", f"{workspace}/{topic}_null_ids")
    messages = read_message_stream(spark, source)
    running = [start_entity_stream(messages, topic, run.table, run.checkpoint, **options),
               start_null_id_stream(messages.where(F.col("topic") == topic), run.dropped, f"{run.checkpoint}_null_ids")]
    for query in running:
        query.awaitTermination()
    return run


def run_dead_letter_stream(spark: SparkSession, source: str, workspace: str) -> StreamRun:
    run = StreamRun(f"{workspace}/dead_letters", f"{workspace}/_checkpoints/dead_letters")
    start_dead_letter_stream(read_message_stream(spark, source), run.table,
                             run.checkpoint).awaitTermination()
    return run


def start_stream_etl(messages: DataFrame, root: str, available_now: bool = False,
                     processing_time: str | None = "1 minute",
                     dedup_horizon: str | None = None) -> dict[str, StreamingQuery]:
    """Start the whole message pipeline: one stream per entity topic into
    ``<root>/<topic>_stream`` and the shared dead-letter stream into
    ``<root>/dead_letters``, and the list of messages dropped for null ids into
    ``<root>/null_ids``, each with its checkpoint under ``root``."""
    queries = {}
    for topic in M.TOPICS:
        queries[topic] = start_entity_stream(
            messages, topic, f"{root}/{topic}_stream", f"{root}/_checkpoints/{topic}",
            available_now, processing_time, dedup_horizon)
    queries["dead_letters"] = start_dead_letter_stream(
        messages, f"{root}/dead_letters", f"{root}/_checkpoints/dead_letters", available_now,
        processing_time)
    queries["null_ids"] = start_null_id_stream(
        messages, f"{root}/null_ids", f"{root}/_checkpoints/null_ids", available_now, processing_time)
    return queries


def read_stream_table(spark: SparkSession, table: str, columns: list[str],
                      like: DataFrame | None = None) -> DataFrame:
    """Read a stream's output table.  With ``like`` (a DataFrame of the
    stream's output schema) a stream that has written nothing yet reads as
    an empty table rather than failing schema inference."""
    reader = spark.read.schema(like.schema) if like is not None else spark.read
    return reader.parquet(table).select(*columns)


def empty_messages(spark: SparkSession) -> DataFrame:
    """A bounded, empty bus table: the input for deriving output schemas."""
    return spark.createDataFrame([], BUS_SCHEMA)


def entity_table_like(spark: SparkSession, topic: str) -> DataFrame:
    return entity_stream(empty_messages(spark), topic)


def dead_letter_table_like(spark: SparkSession) -> DataFrame:
    return M.dead_letters(empty_messages(spark)).withColumn("day", F.to_date("timestamp"))


def batch_table_like(rows: DataFrame) -> DataFrame:
    """Schema of a per-batch output table: the rows plus their batch id."""
    return rows.withColumn("batch_id", F.lit(0))


# ---------------------------------------------------------------------------
# Aggregating streams

def _batch_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch id for each key."""
    newest = F.max_by(F.struct(*[c for c in df.columns if c not in keys]), "batch_id")
    agg = df.groupBy(*keys).agg(newest.alias("_row"))
    return agg.select(*keys, "_row.*").drop("batch_id")


def daily_metric_rows(order_rows: DataFrame) -> DataFrame:
    """Per order date: revenue, count, mean and distinct regions (NULL counts
    as a region; a message without the key counts as 'UNKNOWN')."""
    region = F.when(F.col("region_present"), F.col("region")).otherwise(F.lit("UNKNOWN"))
    return (order_rows.select(F.to_date("order_date").alias("date"), region.alias("region"),
                              "total_amount")
            .groupBy("date")
            .agg(full_sum("total_amount").alias("_rev"), F.count(F.lit(1)).alias("order_count"),
                 F.size(F.collect_set(F.struct("region"))).cast("long").alias("unique_regions")))


def finish_daily_metrics(agg: DataFrame, processed_at: Column | None = None) -> DataFrame:
    rev = F.col("_rev")
    return agg.select("date", rev.alias("total_revenue"), "order_count",
                      (rev / F.col("order_count")).alias("avg_order_value"), "unique_regions",
                      (processed_at if processed_at is not None else F.current_timestamp())
                      .alias("processing_timestamp"))


def start_daily_metrics_stream(messages: DataFrame, table: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Daily order metrics from the validated, deduplicated order stream."""
    rows = M.passing(M.classify(messages, "orders")).dropDuplicates(["entity_id"])
    metrics = finish_daily_metrics(daily_metric_rows(rows))
    writer = (metrics.writeStream.outputMode("update").foreachBatch(_batch_writer(table))
              .option("checkpointLocation", checkpoint).queryName("daily_order_metrics"))
    return _trigger(writer, available_now, None).start()


def activity_rows(client_rows: DataFrame, order_rows: DataFrame) -> DataFrame:
    clients = client_rows.select("client_id", F.lit(True).alias("is_client"),
                                 F.lit(0).alias("one"), F.lit(None).cast("double")
                                 .alias("amount"), F.lit(None).cast("timestamp")
                                 .alias("order_date"))
    orders = order_rows.select("client_id", F.lit(False).alias("is_client"),
                               F.lit(1).alias("one"), F.col("total_amount").alias("amount"),
                               "order_date")
    return (clients.unionByName(orders).groupBy("client_id")
            .agg(F.max("is_client").alias("is_client"),
                 F.sum("one").cast("long").alias("total_orders"),
                 full_sum("amount").alias("_spent"),
                 F.max("order_date").alias("last_order_date")))


def finish_activity(agg: DataFrame, as_of=None) -> DataFrame:
    return agg.where(F.col("is_client")).select(
        "client_id", F.when(F.col("total_orders") == 0, "inactive").otherwise("active")
        .alias("status"), "last_order_date", "total_orders",
        F.coalesce("_spent", F.lit(0.0)).alias("total_spent"),
        D.as_of_date(as_of).alias("detection_date"))


def start_client_activity_stream(messages: DataFrame, table: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    clients = M.passing(M.classify(messages, "clients")).dropDuplicates(["entity_id"])
    orders = M.passing(M.classify(messages, "orders")).dropDuplicates(["entity_id"])
    agg = activity_rows(clients.select("client_id"), orders)
    writer = (agg.writeStream.outputMode("update").foreachBatch(_batch_writer(table))
              .option("checkpointLocation", checkpoint).queryName("client_activity"))
    return _trigger(writer, available_now, None).start()
