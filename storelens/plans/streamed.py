"""Shop tables brought up to date with what the entity streams accepted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import json as J
from storelens.operators import cleaning as C
from storelens.operators import messages as M
from storelens.session import new_workspace
from storelens.sources.tables import Tables, spread
from storelens.sources.warehouse import refresh_snapshot


def latest_accepted(messages: DataFrame, topic: str) -> DataFrame:
    """Of each entity, the accepted message published last (of equals, the one
    with the greatest id), with the topic's typed columns."""
    accepted = M.passing(M.classify(messages, topic))
    columns = list(M.TOPICS[topic].columns)
    return (accepted.groupBy("entity_id").agg(
        F.max_by(F.struct("message_id", *columns), F.struct("publish_time", "message_id")).alias("latest"))
        .select("entity_id", "latest.*"))


# ---------------------------------------------------------------------------
# Client master

#: What a client message can change in the master.
UPDATED = ("last_name", "first_name", "email", "age", "gender", "country", "registration_date")


def merge_client_updates(clients: DataFrame, messages: DataFrame) -> DataFrame:
    """The client master with each client's latest message merged in.

    Values that the message has replace those of every row of that client; a
    client not known yet adds a row.  ``change`` tells updated, inserted and
    kept rows.  Merging the same messages again changes no value."""
    kinds = dict(clients.dtypes)
    updates = latest_accepted(messages, "clients").select(
        F.col("entity_id").alias("client_id"), F.lit(True).alias("_known"),
        *[F.col(c).cast(kinds[c]).alias(f"_{c}") for c in UPDATED])
    merged = clients.withColumn("_had", F.lit(True)).join(updates, "client_id", "full")
    change = (F.when(F.col("_had").isNull(), "inserted").when(F.col("_known"), "updated").otherwise("kept"))
    return merged.select(*[F.coalesce(f"_{c}", c).alias(c) if c in UPDATED else F.col(c)
                           for c in clients.columns if c != "change"], change.alias("change"))


def run_merge_client_updates(spark, folder):
    """Merge streamed client messages into the clean client master and store it as a table."""
    t = Tables(spark, folder)
    merged = merge_client_updates(C.clean_clients(t.shop_clients), spread(t.bus_messages))
    return refresh_snapshot(merged, f"{new_workspace(spark, 'client_master')}/clients")


# ---------------------------------------------------------------------------
# Order lines of both origins

def streamed_order_lines(orders: DataFrame) -> DataFrame:
    """The products listed in each of ``orders(entity_id, produits)``: a line
    for every element that is an object, with its place in the list."""
    listed = F.try_variant_get(F.try_parse_json("produits"), "$", "array<variant>")
    rows = orders.select("*", F.posexplode(listed).alias("place", "product")).where(
        J.kind(F.col("product")).startswith("OBJECT"))
    fields = rows.select("*", *[J.field(F.col("product"), k).alias(f"_{k}") for k in ("product_id", "quantite", "prix")])
    return fields.select(
        F.lit(None).cast("string").alias("item_id"), F.col("entity_id").alias("order_id"),
        J.as_text(F.col("_product_id")).alias("product_id"), M.amount_value(F.col("_quantite")).alias("quantity"),
        M.amount_value(F.col("_prix")).alias("unit_price"), (F.col("place") + 1).cast("long").alias("list_position"),
        F.lit("stream").alias("origin"))


def canonical_order_lines(batch_lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Clean batch lines and the lines of streamed orders in one layout.  An
    order's latest accepted message supplies all of its lines; nothing is
    deduplicated."""
    batch = batch_lines.select("item_id", "order_id", "product_id", "quantity", "unit_price",
                               F.lit(None).cast("long").alias("list_position"), F.lit("batch").alias("origin"))
    return batch.unionByName(streamed_order_lines(latest_accepted(messages, "orders")))


def run_canonical_order_lines(spark, folder):
    """Order lines of the batch tables and of streamed orders."""
    t = Tables(spark, folder)
    return canonical_order_lines(C.clean_order_items(t.order_lines), spread(t.bus_messages))


# ---------------------------------------------------------------------------
# Status history

def order_status_history(messages: DataFrame) -> DataFrame:
    """Each order's successive statuses: when each began and ended, and how
    many accepted messages in a row had it."""
    accepted = M.distinct_messages(M.passing(M.classify(messages, "orders")).select(
        "message_id", F.col("entity_id").alias("order_id"), "status", "publish_time"))
    order = Window.partitionBy("order_id").orderBy("publish_time", "message_id")
    begins = ~F.col("status").eqNullSafe(F.lag("status").over(order)) | F.lag("message_id").over(order).isNull()
    periods = (accepted.withColumn("begins", begins.cast("long"))
               .withColumn("period_no", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("order_id", "period_no")
               .agg(F.first("status").alias("status"), F.min("publish_time").alias("valid_from"),
                    F.count(F.lit(1)).alias("messages")))
    following = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("period_no"))
    return periods.select("order_id", "period_no", "status", "valid_from", following.alias("valid_to"), "messages")


def run_order_status_history(spark, folder):
    """Status periods of every streamed order, stored as a table."""
    history = order_status_history(spread(Tables(spark, folder).bus_messages))
    return refresh_snapshot(history, f"{new_workspace(spark, 'order_status')}/history")


# ---------------------------------------------------------------------------
# Message fields against the stream tables' columns

#: Columns that the stream tables cannot do without.
REQUIRED = {
    "orders": ("order_id", "client_id", "total_amount", "status", "order_date"),
    "clients": ("client_id", "last_name", "first_name", "email"),
    "incidents": ("incident_id", "client_id", "report_date", "category", "status"),
    "page_views": ("session_id", "client_id", "page", "event_datetime"),
}


def _state(value: Column, kind: str) -> Column:
    """absent, null, invalid (no value of the column's type) or sound."""
    text = J.as_text(value)
    sound = {
        "double": lambda: M.amount_value(value).isNotNull(),
        "timestamp": lambda: J.is_string(value) & J.iso_datetime(text).isNotNull(),
        "date": lambda: J.is_string(value) & J.iso_date(text).isNotNull(),
        "bigint": lambda: M.integer_value(value).isNotNull(),
    }.get(kind, lambda: F.lit(True))()
    return (F.when(value.isNull(), "absent").when(J.is_json_null(value), "null")
            .when(F.coalesce(sound, F.lit(False)), "sound").otherwise("invalid"))


def sink_schema_check(messages: DataFrame) -> DataFrame:
    """How well each message field fits its column: one row per topic and
    column, from one scan of all messages that are JSON objects."""
    fields = [(topic, f.out, f.out in REQUIRED[topic]) for topic, spec in M.TOPICS.items() for f in spec.fields]
    parsed = messages.select("message_id", "topic", J.parsed_once(F.col("data")).alias("_obj")).where("_obj is not null")
    width = max(len(spec.fields) for spec in M.TOPICS.values())
    valued = parsed.select("message_id", "topic", *[
        M.field_at(i).alias(f"_v{i}") for i in range(width)])
    states = {t: F.array(*[F.struct(F.lit(f.out).alias("field"), _state(F.col(f"_v{i}"), f.type).alias("state"))
                           for i, f in enumerate(spec.fields)]) for t, spec in M.TOPICS.items()}
    judged = M.distinct_messages(valued.select("message_id", "topic", M.by_topic(states).alias("states")))
    found = (judged.select("topic", F.explode("states").alias("s")).groupBy("topic", "s.field").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.count_if(F.col("s.state") == state).alias(name)
          for name, state in (("absent", "absent"), ("nulls", "null"), ("invalid", "invalid"))]))
    all_fields = messages.sparkSession.createDataFrame(fields, "topic string, field string, required boolean")
    counts = ["messages", "absent", "nulls", "invalid"]
    return (all_fields.join(found, ["topic", "field"], "left").fillna(0, counts)
            .select("topic", "field", "required", *counts,
                    (F.col("invalid") + F.when(F.col("required"), F.col("absent") + F.col("nulls")).otherwise(0))
                    .alias("violations")))


def run_sink_schema_check(spark, folder):
    """Absent, null and unconvertible values of every message field."""
    return sink_schema_check(spread(Tables(spark, folder).bus_messages))
