"""Stream jobs: restart from checkpoint, late data, drains and arrivals.

All messages and file lines below are made up for the tests.
"""

import datetime as dt
import glob
import json
import os

from storelens.plans import files, messages
from storelens.session import checkpoint_dir
from storelens.streaming import arrivals, bus, drain

BUS = "message_id string, topic string, publish_time timestamp, data string"
LINES = "file_name string, line_no bigint, line string, landed_at timestamp"
T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def order(mid, oid, day="2024-03-01 10:00:00", amount=1):
    data = json.dumps({"order_id": oid, "client_id": "C1", "total_amount": amount,
                       "status": "Delivered", "date_commande": day})
    return (mid, "orders", T0, data)


def test_dedup_survives_restart_and_keeps_late_rows(spark, tmp_path):
    src = tmp_path / "bus"
    ws = str(tmp_path / "ws")
    spark.createDataFrame([order("1", "O1"), order("2", "O2")], BUS).write.parquet(str(src / "a"))
    first = bus.run_entity_stream(spark, str(src), "orders", ws)
    assert spark.read.parquet(first.table).count() == 2
    # After the stop: a repeat of O1 and a new id dated two years earlier.
    spark.createDataFrame([order("3", "O1"), order("4", "O9", day="2022-03-01 10:00:00")],
                          BUS).write.parquet(str(src / "b"))
    second = bus.run_entity_stream(spark, str(src), "orders", ws)
    ids = sorted(r.order_id for r in spark.read.parquet(second.table).collect())
    assert ids == ["O1", "O2", "O9"]
    # A third run with nothing new writes nothing.
    bus.run_entity_stream(spark, str(src), "orders", ws)
    assert spark.read.parquet(second.table).count() == 3


def test_null_id_drops_are_counted(spark, tmp_path):
    src = tmp_path / "bus"
    rows = [order("1", "O1"), order("2", ""), order("3", "NULL")]
    spark.createDataFrame(rows, BUS).write.parquet(str(src / "a"))
    table, checkpoint = str(tmp_path / "drops"), str(tmp_path / "ck")

    def dropped():
        bus.start_null_id_stream(bus.read_message_stream(spark, str(src), max_files_per_trigger=1),
                                 table, checkpoint).awaitTermination()
        return sorted(r.message_id for r in spark.read.parquet(table).collect())

    assert dropped() == ["2", "3"]
    # After a restart: one copy of an old message and one new drop.
    spark.createDataFrame([order("3", "NULL"), order("4", "")], BUS).write.parquet(str(src / "b"))
    assert dropped() == ["2", "3", "4"]


def test_dead_letter_stream_once_per_message(spark, tmp_path):
    src = tmp_path / "bus"
    rows = [("1", "orders", T0, "{bad"), ("1", "orders", T0, "{bad"), ("2", "clients", T0, "[]")]
    spark.createDataFrame(rows, BUS).write.parquet(str(src / "a"))
    ws = str(tmp_path / "ws")
    run = bus.run_dead_letter_stream(spark, str(src), ws)
    spark.createDataFrame([("1", "orders", T0, "{bad")], BUS).write.parquet(str(src / "b"))
    bus.run_dead_letter_stream(spark, str(src), ws)
    got = sorted((r.message_id, r.source, r.error) for r in spark.read.parquet(run.table).collect())
    assert got == [("1", "orders", "Invalid JSON"), ("2", "clients", "Invalid JSON")]


def test_drain_reads_everything_once(spark, tmp_path):
    src = tmp_path / "bus"
    rows = [order(str(i), f"O{i}") for i in range(5)] + [("9", "orders", T0, '{"order_id": "x"}')]
    spark.createDataFrame(rows, BUS).repartition(3).write.parquet(str(src))
    ws = tmp_path / "ws"
    stream = bus.read_message_stream(spark, str(src), max_files_per_trigger=1)
    drain.start_orders_drain(stream, str(ws / "o"), str(ws / "e"), str(ws / "ck")).awaitTermination()
    ok = drain.read_drained(spark, str(ws / "o"), drain.ORDERS_SCHEMA, drain.ORDER_COLUMNS)
    bad = drain.read_drained(spark, str(ws / "e"), drain.ERRORS_SCHEMA, drain.ERROR_COLUMNS)
    assert ok.count() == 5
    assert [r.error for r in bad.collect()] == [
        "Missing fields: client_id, total_amount, status"]
    stream = bus.read_message_stream(spark, str(src), max_files_per_trigger=1)
    q = drain.start_orders_drain(stream, str(ws / "o"), str(ws / "e"), str(ws / "ck"))
    q.awaitTermination()
    assert not q.recentProgress or all(p.numInputRows == 0 for p in q.recentProgress)
    assert ok.count() == 5


def test_drain_takes_small_files_together(spark, tmp_path):
    rows = [order(str(i), f"O{i}") for i in range(12)]
    spark.createDataFrame(rows, BUS).repartition(6).write.parquet(str(tmp_path / "bus_messages.parquet"))
    before = set(glob.glob(f"{checkpoint_dir(spark)}/storelens/orders_drain/*"))
    assert messages.run_orders_drain_etl(spark, str(tmp_path)).count() == 12
    (run,) = set(glob.glob(f"{checkpoint_dir(spark)}/storelens/orders_drain/*")) - before
    assert os.listdir(f"{run}/orders") == ["batch_id=0"]


def test_arrivals_load_each_landing_once(spark, tmp_path):
    header = "product_id,product_name,category,unit_price,stock"
    first = [("up/1/products_clean.csv", 1, header, T0), ("up/1/products_clean.csv", 2,
                                                          "P1,Lamp,Office,9.5,3", T0),
             ("up/1/notes.txt", 1, "not routed", T0)]
    src = tmp_path / "landed"
    spark.createDataFrame(first, LINES).write.parquet(str(src / "a"))
    ws = tmp_path / "ws"

    def run():
        lines = bus.read_table_stream(spark, str(src), arrivals.LANDED_SCHEMA)
        arrivals.start_ingest(lines, str(ws / "t"), str(ws / "audit"), str(ws / "ck")) \
            .awaitTermination()
        return arrivals.read_audit(spark, str(ws / "audit"))

    assert [(r.table_name, r.nb_rows_inserted) for r in run().collect()] == [("products", 1)]
    later = T0 + dt.timedelta(hours=1)
    again = [("up/1/products_clean.csv", 1, header, later),
             ("up/1/products_clean.csv", 2, "P1,Lamp,Office,9.5,3", later),
             ("up/1/products_clean.csv", 3, "", later)]
    spark.createDataFrame(again, LINES).write.parquet(str(src / "b"))
    audit = run().collect()
    assert sorted((r.landed_at, r.nb_rows_inserted) for r in audit) == [(T0, 1), (later, 1)]
    assert spark.read.parquet(str(ws / "t" / "products")).count() == 2


def test_load_clean_tables_appends(spark, tmp_path):
    header = "order_id,client_id,order_date,status,payment_method,region,total_amount"
    rows = [("u/1/orders_clean.csv", 1, header, T0),
            ("u/1/orders_clean.csv", 2, 'O1,C1,2024-05-01 10:00:00,Delivered,"Bank, transfer",EU,1.5', T0),
            ("u/1/orders_clean.csv", 3, "O2,C1,not a date,Pending,,EU,N/A", T0)]
    lines = spark.createDataFrame(rows, LINES)
    root = str(tmp_path / "wh")
    report = files.load_clean_tables(lines, root).collect()
    assert [(r.table_name, r.files_loaded, r.rows_loaded) for r in report] == [("orders", 1, 2)]
    files.load_clean_tables(lines, root)
    stored = spark.read.parquet(f"{root}/orders")
    assert stored.count() == 4
    o2 = stored.where("order_id = 'O2'").first()
    assert o2.order_date is None and o2.total_amount is None and o2.payment_method is None
    o1 = stored.where("order_id = 'O1'").first()
    assert o1.payment_method == "Bank, transfer"


def test_topic_without_messages_reads_empty(spark, tmp_path):
    src = tmp_path / "bus"
    spark.createDataFrame([order("1", "O1")], BUS).write.parquet(str(src))
    run = bus.run_entity_stream(spark, str(src), "clients", str(tmp_path / "ws"))
    table = bus.read_stream_table(spark, run.table, ["client_id", "email"],
                                  bus.entity_table_like(spark, "clients"))
    assert table.count() == 0


def test_bounded_dedup_state(spark, tmp_path):
    src = tmp_path / "bus"
    rows = [order("1", "O1"), order("1", "O1"), order("2", "O1"), order("3", "O2")]
    spark.createDataFrame(rows, BUS).write.parquet(str(src))
    run = bus.run_entity_stream(spark, str(src), "orders", str(tmp_path / "ws"),
                                dedup_horizon="1 hour")
    ids = sorted(r.order_id for r in spark.read.parquet(run.table).collect())
    assert ids == ["O1", "O2"]


def test_continuous_trigger(spark, tmp_path):
    src = tmp_path / "bus"
    spark.createDataFrame([order("1", "O1"), order("2", "O2")], BUS).write.parquet(str(src / "a"))
    ws = tmp_path / "ws"
    query = bus.start_entity_stream(bus.read_message_stream(spark, str(src)), "orders",
                                    str(ws / "t"), str(ws / "ck"), available_now=False,
                                    processing_time="1 second")
    try:
        query.processAllAvailable()
        spark.createDataFrame([order("3", "O3")], BUS).write.parquet(str(src / "b"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(r.order_id for r in spark.read.parquet(str(ws / "t")).collect()) == [
        "O1", "O2", "O3"]


def test_kafka_records_become_messages(spark):
    # Rows shaped like a Kafka source's output, made up for the test.
    kafka = spark.createDataFrame(
        [(bytearray(b"42"), bytearray(b'{"order_id": "O1"}'), "orders", T0)],
        "key binary, value binary, topic string, timestamp timestamp")
    row = bus.from_kafka(kafka).first()
    assert (row.message_id, row.topic, row.publish_time, row.data) == (
        "42", "orders", T0, '{"order_id": "O1"}')


def test_daily_metrics_update_across_restart(spark, tmp_path):
    from storelens.plans import messages as P
    from storelens.operators import messages as M
    src = tmp_path / "bus"
    ws = tmp_path / "ws"
    spark.createDataFrame([order("1", "O1", amount=10)], BUS).write.parquet(str(src / "a"))

    def run():
        stream = bus.read_message_stream(spark, str(src))
        bus.start_daily_metrics_stream(stream, str(ws / "m"), str(ws / "ck")).awaitTermination()
        like = bus.batch_table_like(P.daily_order_metrics(M.entity_rows(bus.empty_messages(spark),
                                                                         "orders")))
        stored = spark.read.schema(like.schema).parquet(str(ws / "m"))
        return {r.date: (r.order_count, r.total_revenue)
                for r in bus.latest_per_key(stored, ["date"]).collect()}

    assert run() == {dt.date(2024, 3, 1): (1, 10.0)}
    # A later order of the same day, a repeat of O1, and another day.
    spark.createDataFrame([order("2", "O2", amount=5), order("3", "O1", amount=10),
                           order("4", "O4", day="2024-03-02 08:00:00", amount=7)],
                          BUS).write.parquet(str(src / "b"))
    assert run() == {dt.date(2024, 3, 1): (2, 15.0), dt.date(2024, 3, 2): (1, 7.0)}


def test_client_activity_updates_across_restart(spark, tmp_path):
    from storelens.operators import messages as M
    src = tmp_path / "bus"
    ws = tmp_path / "ws"
    client = ("c1", "clients", T0, json.dumps({"client_id": "C1", "email": "c1@example.com",
                                                "nom": "Doe", "prenom": "Jo"}))
    spark.createDataFrame([order("1", "O1", amount=10)], BUS).write.parquet(str(src / "a"))

    def run():
        stream = bus.read_message_stream(spark, str(src))
        bus.start_client_activity_stream(stream, str(ws / "a"), str(ws / "ck")).awaitTermination()
        empty = bus.empty_messages(spark)
        like = bus.batch_table_like(bus.activity_rows(
            M.entity_rows(empty, "clients").select("client_id"), M.entity_rows(empty, "orders")))
        stored = spark.read.schema(like.schema).parquet(str(ws / "a"))
        return {r.client_id: (r.status, r.total_orders, r.total_spent)
                for r in bus.finish_activity(bus.latest_per_key(stored, ["client_id"])).collect()}

    # An order whose client has not been streamed yet gives no row.
    assert run() == {}
    spark.createDataFrame([client, order("2", "O2", amount=5)], BUS).write.parquet(str(src / "b"))
    assert run() == {"C1": ("active", 2, 15.0)}
