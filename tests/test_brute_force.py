"""Queries without reference SQL checked against plain-Python versions of
their rules, computed over the collected rows of the sf0.01 tables."""

import csv
import datetime as dt
import io
import json
import re
from collections import defaultdict

import pytest

from storelens.plans import files, messages
from storelens.sources.tables import Tables
from tests.conftest import data_root

DATETIME = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$")
DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")

# Per topic: (canonical name, accepted keys, required, check), in rule order.
RULES = {
    "orders": [("order_id", ["order_id"], True, None), ("client_id", ["client_id"], True, None),
               ("total_amount", ["total_amount"], True, "amount"),
               ("status", ["status"], True, "not_null"),
               ("order_date", ["date_commande", "order_date"], True, "datetime"),
               ("payment_method", ["mode_paiement", "payment_method"], False, None),
               ("region", ["region"], False, None)],
    "clients": [("client_id", ["client_id"], True, None),
                ("email", ["email"], True, "not_null"),
                ("last_name", ["nom", "last_name"], True, "not_null"),
                ("first_name", ["prenom", "first_name"], True, "not_null"),
                ("age", ["age"], False, "integer"),
                ("registration_date", ["date_inscription", "registration_date"], False, "date")],
    "incidents": [("incident_id", ["incident_id"], True, None),
                  ("client_id", ["client_id"], True, None),
                  ("category", ["categorie", "category"], True, "not_null"),
                  ("report_date", ["date_signalement", "report_date"], True, "datetime"),
                  ("status", ["statut", "status"], True, "not_null")],
    "page_views": [("session_id", ["session_id"], True, None),
                   ("client_id", ["client_id"], True, None),
                   ("page", ["page"], True, "not_null"),
                   ("event_datetime", ["date_heure", "event_datetime"], True, "datetime"),
                   ("duration_seconds", ["duree_seconde", "duration_seconds"], False, "integer")],
}
ID_KEY = {"orders": "order_id", "clients": "client_id", "incidents": "incident_id",
          "page_views": None}


def parse_datetime(v):
    if not isinstance(v, str) or not DATETIME.match(v):
        return None
    try:
        return dt.datetime.fromisoformat(v.rstrip("Z").replace("T", " "))
    except ValueError:
        return None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def check(kind, present, v):
    if kind == "amount":
        return is_number(v) or (isinstance(v, str) and bool(DECIMAL.match(v)))
    if kind == "not_null":
        return v is not None
    if kind == "datetime":
        return parse_datetime(v) is not None
    if kind == "integer":
        return (not present or v is None or (isinstance(v, int) and not isinstance(v, bool))
                or (isinstance(v, str) and v.isascii() and v.isdigit()))
    if kind == "date":
        if not present or v is None:
            return True
        if not isinstance(v, str) or not re.match(r"^\d{4}-\d{2}-\d{2}$", v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    return True


def classify(topic, data):
    """(error, null_id, record) for one message under the stream rules."""
    try:
        obj = json.loads(data)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return "Invalid JSON", False, None
    rules = RULES[topic]
    missing = [keys[0] for _, keys, req, _ in rules if req and not any(k in obj for k in keys)]
    if missing:
        return "Missing fields: " + ", ".join(missing), False, None
    record = {}
    for name, keys, _, kind in rules:
        key = next((k for k in keys if k in obj), None)
        value = obj.get(key) if key else None
        record[name] = value
        if kind and not check(kind, key is not None, value):
            msg = ("Invalid total_amount (not numeric)" if kind == "amount"
                   else f"Invalid field: {keys[0]}")
            return msg, False, None
    null_id = any(k.endswith("_id") and (v is None or v == "" or v == "NULL" or v is False
                                         or (is_number(v) and v == 0))
                  for k, v in obj.items())
    return None, null_id, record


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def bus_rows(spark, folder):
    rows = Tables(spark, folder).bus_messages.collect()
    distinct = {}
    for r in rows:
        distinct.setdefault(r.message_id, r)
    return list(distinct.values())


def expected(bus_rows, topic):
    kept, dead = {}, {}
    for r in bus_rows:
        if r.topic != topic:
            continue
        error, null_id, record = classify(topic, r.data)
        if error:
            dead[r.message_id] = error
        elif not null_id:
            key = r.message_id if ID_KEY[topic] is None else str(record[ID_KEY[topic]])
            kept.setdefault(key, []).append(record)
    return kept, dead


@pytest.mark.parametrize("topic", ["orders", "clients", "incidents", "page_views"])
def test_entity_streams(spark, folder, bus_rows, topic):
    got = getattr(messages, f"run_{topic}_stream_etl")(spark, folder).collect()
    kept, _ = expected(bus_rows, topic)
    key = "message_id" if ID_KEY[topic] is None else ID_KEY[topic]
    assert sorted(str(getattr(r, key)) for r in got) == sorted(kept)
    for r in got:
        candidates = kept[str(getattr(r, key))]
        if topic == "orders":
            assert any(abs(float(c["total_amount"]) - r.total_amount) < 1e-9 for c in candidates)
            assert any(parse_datetime(c["order_date"]) == r.order_date for c in candidates)
        if topic == "clients":
            assert any(c["email"] == r.email for c in candidates)


def test_dead_letters(spark, folder, bus_rows):
    got = {r.message_id: (r.source, r.error, r.raw_message)
           for r in messages.run_stream_dead_letters(spark, folder).collect()}
    want = {}
    data = {r.message_id: r.data for r in bus_rows}
    for topic in RULES:
        _, dead = expected(bus_rows, topic)
        for mid, err in dead.items():
            want[mid] = (topic, err, data[mid][:500])
    assert got == want


def test_drain(spark, folder, bus_rows):
    got = {r.message_id: r for r in messages.run_orders_drain_etl(spark, folder).collect()}
    want = set()
    for r in bus_rows:
        if r.topic != "orders":
            continue
        try:
            obj = json.loads(r.data)
        except ValueError:
            continue
        if not isinstance(obj, dict) or not all(k in obj for k in ("order_id", "client_id",
                                                                     "total_amount", "status")):
            continue
        amount = obj["total_amount"]
        if amount is None or is_number(amount) or (isinstance(amount, str) and DECIMAL.match(amount)):
            want.add(r.message_id)
    assert set(got) == want
    assert all(r.pipeline_version == "1.0" for r in got.values())


def test_metrics_and_activity_follow_stream_rows(spark, folder, bus_rows):
    kept, _ = expected(bus_rows, "orders")
    by_date = defaultdict(list)
    for oid, records in kept.items():
        by_date[parse_datetime(records[0]["order_date"]).date()].append(oid)
    metrics = {r.date: r for r in messages.run_daily_order_metrics(spark, folder).collect()}
    assert {d: len(v) for d, v in by_date.items()} == {d: r.order_count for d, r in metrics.items()}
    clients, _ = expected(bus_rows, "clients")
    activity = messages.run_client_activity(spark, folder).collect()
    assert sorted(r.client_id for r in activity) == sorted(clients)
    orders_per_client = defaultdict(int)
    for records in kept.values():
        orders_per_client[str(records[0]["client_id"])] += 1
    for r in activity:
        assert r.total_orders == orders_per_client.get(r.client_id, 0)
        assert (r.status == "inactive") == (r.total_orders == 0)


def test_record_file_validation(spark, folder):
    from storelens.schemas import ENTITY_CSV_LAYOUTS
    lines = Tables(spark, folder).landed_lines.collect()
    want = {}
    for r in lines:
        base = r.file_name.rsplit("/", 1)[-1]
        m = re.match(r"^(clients|orders|incidents|page_views)_.+\.(csv|jsonl)$", base)
        if not r.file_name.startswith("incoming/") or not m:
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if m.group(2) == "csv":
            if r.line_no == 1 or not text.strip():
                continue
            parts = text.split(",")
            keys = ENTITY_CSV_LAYOUTS[m.group(1)][:len(parts)]
        else:
            try:
                obj = json.loads(text)
            except ValueError:
                continue
            if not isinstance(obj, dict):
                continue
            keys = list(obj)
        if "order_id" in keys:
            rule = ["order_id", "client_id", "total_amount", "status"]
        elif "client_id" in keys and "incident_id" in keys:
            rule = ["client_id", "incident_id"]
        elif "session_id" in keys:
            rule = ["session_id", "client_id", "page"]
        else:
            rule = ["client_id"]
        absent = [k for k in rule if k not in keys]
        want[(r.file_name, r.line_no, r.landed_at)] = (
            not absent, "Missing fields: " + ", ".join(absent) if absent else None)
    got = {(r.file_name, r.line_no, r.landed_at): (r.valid, r.error)
           for r in files.validate_record_files(Tables(spark, folder).landed_lines).collect()}
    assert got == want


def test_replace_table_from_latest_upload(spark, folder, tmp_path):
    lines = Tables(spark, folder).landed_lines.collect()
    uploads = defaultdict(list)
    for r in lines:
        if r.file_name.rsplit("/", 1)[-1] == "orders_clean.csv":
            uploads[(r.landed_at, r.file_name)].append(r)
    latest = max(uploads)
    body = "\n".join(r.line.rstrip("\r") for r in sorted(uploads[latest], key=lambda r: r.line_no))
    records = [row for row in csv.DictReader(io.StringIO(body)) if any(v.strip() for v in row.values())]
    got = files.replace_table_from_csv(Tables(spark, folder).landed_lines, str(tmp_path)).collect()
    assert sorted(r.order_id for r in got) == sorted(row["order_id"] for row in records)
    amounts = {row["order_id"]: row["total_amount"] for row in records}
    for r in got:
        raw = amounts[r.order_id]
        if r.total_amount is None:
            assert not DECIMAL.match(raw or "")
        else:
            assert abs(float(raw) - r.total_amount) < 1e-9


def test_reports_over_stream_rows(spark, folder, bus_rows):
    from storelens.operators import messages as M
    bus_df = Tables(spark, folder).bus_messages
    orders = M.entity_rows(bus_df, "orders").persist()
    clients = M.entity_rows(bus_df, "clients").persist()
    try:
        rows = orders.collect()
        revenue = defaultdict(float)
        count = defaultdict(int)
        for r in rows:
            key = (r.region, r.order_date.date())
            revenue[key] += r.total_amount
            count[key] += 1
        got = {(r.region, r.date): (r.revenue, r.order_count)
               for r in messages.daily_revenue_by_region(orders).collect()}
        assert set(got) == set(count)
        for key, (rev, n) in got.items():
            assert n == count[key] and abs(rev - revenue[key]) < 1e-6
        summary = messages.order_summary(orders).first()
        assert summary.total_orders == len(rows)
        assert summary.unique_clients == len({r.client_id for r in rows if r.client_id is not None})
        last = defaultdict(lambda: None)
        for r in rows:
            if last[r.client_id] is None or r.order_date > last[r.client_id]:
                last[r.client_id] = r.order_date
        cutoff = dt.datetime(2024, 5, 2)
        want = {(c.client_id, c.email) for c in clients.collect()
                if last.get(c.client_id) is not None and last[c.client_id] < cutoff}
        got_lapsed = {(r.client_id, r.email) for r in messages.lapsed_clients(clients, orders).collect()}
        assert got_lapsed == want
    finally:
        orders.unpersist()
        clients.unpersist()


def test_drain_rejects_complement(spark, folder, bus_rows):
    passed = {r.message_id for r in messages.run_orders_drain_etl(spark, folder).collect()}
    rejected = {r.message_id for r in messages.run_orders_drain_errors(spark, folder).collect()}
    orders = {r.message_id for r in bus_rows if r.topic == "orders"}
    assert passed | rejected == orders and not passed & rejected


def test_created_tables_hold_every_source_row(spark, folder):
    from storelens.plans import warehouse_jobs
    from storelens.schemas import RAW_TABLE_OF
    t = Tables(spark, folder)
    got = {r.table_name: r.row_count
           for r in warehouse_jobs.run_create_warehouse_tables(spark, folder).collect()}
    assert got == {table: getattr(t, src).count() for table, src in RAW_TABLE_OF.items()}
    assert spark.table("shop.orders").count() == t.shop_orders.count()
