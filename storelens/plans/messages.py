"""Reports over the message bus and the tables its streams write.

The report functions take the rows of the stream tables (orders, clients,
dead letters) as DataFrames, so they run on the tables written by the
streaming jobs.  The ``run_`` entry points of the stream-derived reports
compute those rows from the bus table in batch with the same operators,
which gives the streams' final result for a bounded input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions.exact import full_sum
from storelens.operators import cleaning as C
from storelens.operators import messages as M
from storelens.session import new_workspace
from storelens.sources.tables import Tables, spread
from storelens.streaming import bus as B

ORDER_COLUMNS = ["order_id", "client_id", "order_date", "status", "payment_method", "region",
                 "total_amount"]


# ---------------------------------------------------------------------------
# Stream ETL queries: run the real stream over the bus table, return its table.

def _stream_table(spark, folder, topic: str, columns: list[str]) -> DataFrame:
    ws = new_workspace(spark, f"{topic}_stream")
    run = B.run_entity_stream(spark, Tables(spark, folder).path("bus_messages"), topic, ws)
    return B.read_stream_table(spark, run.table, columns, B.entity_table_like(spark, topic))


def run_orders_stream_etl(spark, folder):
    cols = list(M.TOPICS["orders"].columns) + ["pipeline_version", "processing_timestamp"]
    return _stream_table(spark, folder, "orders", cols)


def run_clients_stream_etl(spark, folder):
    cols = list(M.TOPICS["clients"].columns) + ["pipeline_version", "processing_timestamp"]
    return _stream_table(spark, folder, "clients", cols)


def run_incidents_stream_etl(spark, folder):
    cols = list(M.TOPICS["incidents"].columns) + ["pipeline_version", "processing_timestamp"]
    return _stream_table(spark, folder, "incidents", cols)


def run_page_views_stream_etl(spark, folder):
    cols = ["message_id"] + list(M.TOPICS["page_views"].columns) + [
        "pipeline_version", "processing_timestamp"]
    return _stream_table(spark, folder, "page_views", cols)


def run_stream_null_id_drops(spark, folder):
    """Run the four entity streams and the stream of their null-id drops side by
    side and report, per topic, the messages dropped and the rows written."""
    ws = new_workspace(spark, "entity_streams")
    bus = B.read_message_stream(spark, Tables(spark, folder).path("bus_messages"))
    running = [B.start_entity_stream(bus, topic, f"{ws}/{topic}_stream", f"{ws}/_checkpoints/{topic}")
               for topic in M.TOPICS]
    running.append(B.start_null_id_stream(bus, f"{ws}/null_ids", f"{ws}/_checkpoints/null_ids"))
    for query in running:
        query.awaitTermination()
    counts = (B.read_stream_table(spark, f"{ws}/null_ids", ["topic"], M.null_id_drops(B.empty_messages(spark)))
              .select("topic", F.lit(1).alias("dropped"), F.lit(0).alias("written")))
    for topic in M.TOPICS:
        written = B.read_stream_table(spark, f"{ws}/{topic}_stream", ["day"], B.entity_table_like(spark, topic)).agg(
            F.lit(topic).alias("topic"), F.lit(0).alias("dropped"), F.count(F.lit(1)).alias("written"))
        counts = counts.unionByName(written)
    return counts.groupBy("topic").agg(F.sum("dropped").alias("dropped_null_id"), F.sum("written").alias("written"))


def run_stream_dead_letters(spark, folder):
    ws = new_workspace(spark, "dead_letters")
    run = B.run_dead_letter_stream(spark, Tables(spark, folder).path("bus_messages"), ws)
    return B.read_stream_table(spark, run.table,
                               ["message_id", "source", "error", "raw_message", "timestamp"],
                               B.dead_letter_table_like(spark))


def run_daily_order_metrics(spark, folder):
    ws = new_workspace(spark, "daily_order_metrics")
    source = B.read_message_stream(spark, Tables(spark, folder).path("bus_messages"))
    B.start_daily_metrics_stream(source, f"{ws}/metrics", f"{ws}/_checkpoint").awaitTermination()
    like = B.batch_table_like(daily_order_metrics(M.entity_rows(B.empty_messages(spark), "orders")))
    stored = spark.read.schema(like.schema).parquet(f"{ws}/metrics")
    return B.latest_per_key(stored, ["date"]).select(
        "date", "total_revenue", "order_count", "avg_order_value", "unique_regions",
        "processing_timestamp")


def run_client_activity(spark, folder):
    ws = new_workspace(spark, "client_activity")
    source = B.read_message_stream(spark, Tables(spark, folder).path("bus_messages"))
    B.start_client_activity_stream(source, f"{ws}/activity", f"{ws}/_checkpoint").awaitTermination()
    empty = B.empty_messages(spark)
    like = B.batch_table_like(B.activity_rows(M.entity_rows(empty, "clients").select("client_id"),
                                              M.entity_rows(empty, "orders")))
    latest = B.latest_per_key(spark.read.schema(like.schema).parquet(f"{ws}/activity"),
                              ["client_id"])
    return B.finish_activity(latest)


def _drain(spark, folder) -> str:
    from storelens.streaming import drain
    ws = new_workspace(spark, "orders_drain")
    source = B.read_message_stream(spark, Tables(spark, folder).path("bus_messages"),
                                   max_bytes_per_trigger=drain.BATCH_BYTES)
    drain.start_orders_drain(source, f"{ws}/orders", f"{ws}/errors",
                             f"{ws}/_checkpoint").awaitTermination()
    return ws


def run_orders_drain_etl(spark, folder):
    from storelens.streaming import drain
    ws = _drain(spark, folder)
    return drain.read_drained(spark, f"{ws}/orders", drain.ORDERS_SCHEMA, drain.ORDER_COLUMNS)


def run_orders_drain_errors(spark, folder):
    """The drain's rejects: message id, first 200 characters, error, time."""
    from storelens.streaming import drain
    ws = _drain(spark, folder)
    return drain.read_drained(spark, f"{ws}/errors", drain.ERRORS_SCHEMA, drain.ERROR_COLUMNS)


# ---------------------------------------------------------------------------
# Reports over stream-table rows.

def daily_revenue_by_region(order_rows: DataFrame) -> DataFrame:
    """Revenue and order count per region and UTC day of the order."""
    return (order_rows.groupBy("region", F.to_date("order_date").alias("date"))
            .agg(full_sum("total_amount").alias("revenue"),
                 F.count(F.lit(1)).alias("order_count")))


def lapsed_clients(client_rows: DataFrame, order_rows: DataFrame, as_of=None,
                   days: int = 30) -> DataFrame:
    """Streamed clients whose last streamed order is before as_of's date
    minus ``days``; clients without orders are excluded."""
    last = order_rows.groupBy("client_id").agg(F.max("order_date").alias("last_order_date"))
    return (client_rows.select("client_id", "email").join(last, "client_id")
            .groupBy("client_id", "email").agg(F.max("last_order_date").alias("last_order_date"))
            .where(F.col("last_order_date") < D.cutoff_ts(as_of, days=days))
            .withColumn("checked_at", D.as_of_ts(as_of)))


def order_summary(order_rows: DataFrame) -> DataFrame:
    return order_rows.agg(F.count(F.lit(1)).alias("total_orders"),
                          F.count_distinct("client_id").alias("unique_clients"),
                          full_sum("total_amount").alias("total_revenue"))


def client_activity(client_rows: DataFrame, order_rows: DataFrame, as_of=None) -> DataFrame:
    return B.finish_activity(B.activity_rows(client_rows.select("client_id"), order_rows), as_of)


def daily_order_metrics(order_rows: DataFrame, processed_at=None) -> DataFrame:
    return B.finish_daily_metrics(B.daily_metric_rows(order_rows), processed_at)


def canonical_orders(batch_orders: DataFrame, stream_orders: DataFrame) -> DataFrame:
    """Reconciled batch orders and streamed orders in the warehouse layout,
    tagged by origin; an order id in both appears twice."""
    return (batch_orders.select(*ORDER_COLUMNS, F.lit("batch").alias("origin"))
            .unionByName(stream_orders.select(*ORDER_COLUMNS, F.lit("stream").alias("origin"))))


def message_accounting(messages: DataFrame) -> DataFrame:
    """Per topic, where every distinct message went: dead letter, null-id
    drop, duplicate entity id, or written.  Messages of a topic that no stream
    reads are dead letters."""
    judged = M.distinct_messages(M.judge(messages).select("message_id", "topic", "error", "null_id", "entity_id"))
    ok = F.col("error").isNull() & ~F.col("null_id")
    by_id = F.col("topic").isin(*[t for t, spec in M.TOPICS.items() if spec.id_key])
    return (judged.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("error").isNotNull()).alias("dead_lettered"),
        F.count_if(F.col("error").isNull() & F.col("null_id")).alias("dropped_null_id"),
        F.count_if(ok).alias("_passed"), F.count_distinct(F.when(ok & by_id, F.col("entity_id"))).alias("_ids"))
        .withColumn("written", F.when(by_id, F.col("_ids")).otherwise(F.col("_passed")))
        .select("topic", "messages", "dead_lettered", "dropped_null_id",
                (F.col("_passed") - F.col("written")).alias("duplicates_dropped"), "written"))


def dead_letter_breakdown(messages: DataFrame) -> DataFrame:
    """Dead letters per (topic, error) with the first and last publish time."""
    rejected = M.judge(messages).where("error is not null").select(
        "message_id", F.col("topic").alias("source"), "error", "publish_time")
    return M.distinct_messages(rejected).groupBy("source", "error").agg(
        F.count(F.lit(1)).alias("dead_letters"),
        F.min("publish_time").alias("first_published"),
        F.max("publish_time").alias("last_published"))


def largest_records(messages: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` largest raw message texts (UTF-8 byte order), ties by id;
    a per-partition top-n merged once."""
    return (messages.orderBy(F.col("data").desc(), F.col("message_id").asc()).limit(n)
            .select("message_id", "topic", "data"))


def latest_records(messages: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently published distinct messages.

    Only the narrow (publish_time, message_id) keys are deduplicated and
    ranked; the ``n`` winning keys (a broadcast of ``n`` rows) then pick their
    messages, so message bodies are never shuffled for the dedup.
    """
    order = [F.col("publish_time").desc(), F.col("message_id").asc()]
    keys = (messages.select("publish_time", "message_id").distinct()
            .orderBy(*order).limit(n))
    picked = messages.join(F.broadcast(keys), ["publish_time", "message_id"], "left_semi")
    return (M.distinct_messages(picked).orderBy(*order)
            .select("message_id", "topic", "publish_time", "data"))


def encode_order_messages(orders: DataFrame, as_of=None) -> DataFrame:
    """One JSON order message per order row, NULLs kept as JSON null."""
    sent_at = D.parse_as_of(as_of).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.struct("order_id", "client_id", "total_amount", "status",
                    F.lit(sent_at).alias("sent_at"))
    return orders.select("order_id", F.to_json(body, {"ignoreNullFields": "false"})
                         .alias("message"))


# ---------------------------------------------------------------------------
def _bus(spark, folder):
    return spread(Tables(spark, folder).bus_messages)


def orders_rows(spark, folder):
    return M.entity_rows(_bus(spark, folder), "orders")


def run_daily_revenue_by_region(spark, folder):
    return daily_revenue_by_region(orders_rows(spark, folder))


def run_lapsed_clients(spark, folder):
    bus = _bus(spark, folder)
    return lapsed_clients(M.entity_rows(bus, "clients"), M.entity_rows(bus, "orders"))


def run_order_summary(spark, folder):
    return order_summary(orders_rows(spark, folder))


def run_canonical_orders(spark, folder):
    t = Tables(spark, folder)
    batch = C.recompute_order_totals(C.clean_orders(t.shop_orders),
                                     C.clean_order_items(t.order_lines))
    return canonical_orders(batch, M.entity_rows(spread(t.bus_messages), "orders"))


def run_message_accounting(spark, folder):
    return message_accounting(_bus(spark, folder))


def run_dead_letter_breakdown(spark, folder):
    return dead_letter_breakdown(_bus(spark, folder))


def run_largest_records(spark, folder):
    return largest_records(Tables(spark, folder).bus_messages)


def run_latest_records(spark, folder):
    return latest_records(Tables(spark, folder).bus_messages)


def run_encode_order_messages(spark, folder):
    return encode_order_messages(Tables(spark, folder).shop_orders)


LARGEST_RECORDS_SQL = """
SELECT message_id, topic, data FROM bus_messages ORDER BY data DESC, message_id LIMIT 100
"""

LATEST_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT message_id, topic, publish_time, data FROM bus_messages)
SELECT * FROM d ORDER BY publish_time DESC, message_id LIMIT 10
"""


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the message classification, written with
# DuckDB's JSON functions from the same field lists.

_DUCK_NUMBER = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"
_DUCK_DATETIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?"


def _duck_first(keys: tuple[str, ...], expr: str) -> str:
    """``expr`` (with {k} for a key) for the first accepted key present."""
    whens = " ".join(f"WHEN list_contains(k, '{key}') THEN {expr.format(k=key)}" for key in keys)
    return f"(CASE {whens} END)"


def _duck_classify(topic: str) -> str:
    spec = M.TOPICS[topic]
    checks = []
    missing = []
    for f in spec.fields:
        typ = _duck_first(f.keys, "json_type(j, '$.{k}')")
        txt = _duck_first(f.keys, "(j ->> '$.{k}')")
        present = " OR ".join(f"list_contains(k, '{key}')" for key in f.keys)
        if f.required:
            missing.append(f"CASE WHEN NOT ({present}) THEN '{f.keys[0]}' END")
        if f.check == "amount":
            ok = (f"({typ} IN {_DUCK_NUMBER} OR ({typ} = 'VARCHAR' AND "
                  f"regexp_full_match({txt}, '[+-]?[0-9]+(\\.[0-9]+)?')))")
            checks.append((ok, "Invalid total_amount (not numeric)"))
        elif f.check == "not_null":
            checks.append((f"({typ} IS NOT NULL AND {typ} <> 'NULL')", f"Invalid field: {f.keys[0]}"))
        elif f.check == "datetime":
            ok = (f"({typ} = 'VARCHAR' AND regexp_full_match({txt}, '{_DUCK_DATETIME}') AND "
                  f"TRY_CAST(replace(replace({txt}, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NOT NULL)")
            checks.append((ok, f"Invalid field: {f.keys[0]}"))
        elif f.check == "integer":
            ok = (f"({typ} IS NULL OR {typ} = 'NULL' OR {typ} IN ('BIGINT', 'UBIGINT') OR "
                  f"({typ} = 'VARCHAR' AND regexp_full_match({txt}, '[0-9]+')))")
            checks.append((ok, f"Invalid field: {f.keys[0]}"))
        elif f.check == "date":
            ok = (f"({typ} IS NULL OR {typ} = 'NULL' OR ({typ} = 'VARCHAR' AND "
                  f"regexp_full_match({txt}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND "
                  f"TRY_CAST({txt} AS DATE) IS NOT NULL))")
            checks.append((ok, f"Invalid field: {f.keys[0]}"))
    miss = f"list_filter([{', '.join(missing)}], lambda x: x IS NOT NULL)"
    error = ("CASE WHEN NOT is_object THEN 'Invalid JSON' "
             f"WHEN len({miss}) > 0 THEN 'Missing fields: ' || array_to_string({miss}, ', ') "
             + " ".join(f"WHEN NOT coalesce({ok}, FALSE) THEN '{msg}'" for ok, msg in checks)
             + " END")
    path = "'$.\"' || x || '\"'"
    bad_id = (f"json_type(j, {path}) = 'NULL' OR (json_type(j, {path}) = 'VARCHAR' AND "
              f"(j ->> ({path})) IN ('', 'NULL')) OR (json_type(j, {path}) IN {_DUCK_NUMBER} "
              f"AND TRY_CAST(j ->> ({path}) AS DOUBLE) = 0) OR "
              f"(json_type(j, {path}) = 'BOOLEAN' AND (j ->> ({path})) = 'false')")
    null_id = f"len(list_filter(k, lambda x: suffix(x, '_id') AND ({bad_id}))) > 0"
    entity = f"(j ->> '$.{spec.id_key}')" if spec.id_key else "message_id"
    return f"""
SELECT topic, message_id, publish_time, data, {error} AS error,
       coalesce(is_object AND {null_id}, FALSE) AS null_id, {entity} AS entity_id
FROM (SELECT *, json_keys(j) AS k
      FROM (SELECT *, CASE WHEN is_object THEN data END AS j
      FROM (SELECT *, coalesce(json_valid(data) AND json_type(CASE WHEN json_valid(data) THEN data END) = 'OBJECT', FALSE) AS is_object
            FROM (SELECT DISTINCT * FROM bus_messages WHERE topic = '{topic}'))))"""


_DUCK_CLASSIFIED = " UNION ALL ".join(f"({_duck_classify(t)})" for t in M.TOPICS)

MESSAGE_ACCOUNTING_SQL = f"""
WITH c AS ({_DUCK_CLASSIFIED}),
g AS (
  SELECT topic, count(*) AS messages,
         count(*) FILTER (WHERE error IS NOT NULL) AS dead_lettered,
         count(*) FILTER (WHERE error IS NULL AND null_id) AS dropped_null_id,
         count(*) FILTER (WHERE error IS NULL AND NOT null_id) AS remaining,
         CASE WHEN topic = 'page_views' THEN count(*) FILTER (WHERE error IS NULL AND NOT null_id)
              ELSE count(DISTINCT entity_id) FILTER (WHERE error IS NULL AND NOT null_id) END AS written
  FROM c GROUP BY topic)
SELECT topic, CAST(messages AS BIGINT) AS messages, CAST(dead_lettered AS BIGINT) AS dead_lettered,
       CAST(dropped_null_id AS BIGINT) AS dropped_null_id,
       CAST(remaining - written AS BIGINT) AS duplicates_dropped, CAST(written AS BIGINT) AS written
FROM g
"""

DEAD_LETTER_BREAKDOWN_SQL = f"""
WITH c AS ({_DUCK_CLASSIFIED})
SELECT topic AS source, error, CAST(count(*) AS BIGINT) AS dead_letters,
       min(publish_time) AS first_published, max(publish_time) AS last_published
FROM c WHERE error IS NOT NULL GROUP BY topic, error
"""
