"""Jobs that merge streamed data into the shop tables and check those tables,
on a few rows with worked-out answers.  All rows are made up for the test."""

import json
from datetime import datetime, timedelta

import pytest

from storelens.plans import attribution, baskets, clean_warehouse, files, messages, quality, replay, streamed, uploads
from storelens.schemas import ddl

T0 = datetime(2024, 5, 20, 12)
BUS = "message_id string, topic string, publish_time timestamp, data string"


def bus(spark, *messages):
    """Messages (id, topic, hours after T0, body)."""
    return spark.createDataFrame([(i, topic, T0 + timedelta(hours=h), body if isinstance(body, str) else json.dumps(body))
                                  for i, topic, h, body in messages], BUS)


def client(**values):
    return {"client_id": "C1", "email": "new@example.com", "nom": "New", "prenom": "Ana"} | values


def order(**values):
    return {"order_id": "O1", "client_id": "C1", "total_amount": 5, "status": "Pending",
            "date_commande": "2024-05-20 10:00:00"} | values


def clients_table(spark, *rows):
    row = {"client_id": None, "last_name": "Old", "first_name": "Bo", "email": "old@example.com", "age": 30.0, "gender": "F",
           "country": "France", "city": "Lyon", "phone": "1", "registration_date": datetime(2023, 1, 1), "segment": "regular"}
    return spark.createDataFrame([tuple((row | r).values()) for r in rows], ddl("clients"))


def test_merge_takes_the_latest_message_and_keeps_what_it_lacks(spark):
    master = clients_table(spark, {"client_id": "C1"}, {"client_id": "C1", "city": "Nice"}, {"client_id": "C2"})
    messages = bus(spark, ("m1", "clients", 2, client(age="41", date_inscription="2024-02-03", sexe=None)),
                   ("m2", "clients", 2, client(nom="Tie")), ("m2", "clients", 2, client(nom="Tie")),
                   ("m9", "clients", 1, client(nom="Earlier")), ("m3", "clients", 3, client(nom=None)),
                   ("m4", "clients", 3, client(client_id="C3", pays="Spain", date_inscription="2024-02-03")),
                   ("m5", "clients", 3, client(client_id="NULL")))
    merged = streamed.merge_client_updates(master, messages)
    rows = sorted(merged.collect(), key=lambda r: (r.client_id, r.city or ""))
    assert [(r.client_id, r.last_name, r.age, r.gender, r.city, r.change) for r in rows] == [
        ("C1", "Tie", 30.0, "F", "Lyon", "updated"), ("C1", "Tie", 30.0, "F", "Nice", "updated"),
        ("C2", "Old", 30.0, "F", "Lyon", "kept"), ("C3", "New", None, None, None, "inserted")]
    assert rows[3].registration_date == datetime(2024, 2, 3) and rows[3].segment is None
    again = streamed.merge_client_updates(merged.drop("change"), messages)
    assert sorted(map(str, again.drop("change").collect())) == sorted(map(str, merged.drop("change").collect()))


def test_streamed_orders_unfold_into_lines(spark):
    products = [{"product_id": "P1", "quantite": 2, "prix": "9.50"}, "no object", {"product_id": 7, "quantite": "2,5"},
                {"product_id": "P1", "quantite": None, "prix": 1e3}]
    messages = bus(spark, ("m1", "orders", 1, order(produits=[{"product_id": "old"}])), ("m2", "orders", 2, order(produits=products)),
                   ("m3", "orders", 1, order(order_id="O2", produits={"product_id": "P1"})), ("m4", "orders", 1, order(order_id="O3")),
                   ("m5", "orders", 9, order(order_id="O1", total_amount="abc", produits=[])))
    batch = spark.createDataFrame([("I1", "O1", "P1", 1.0, 2.0)], ddl("order_items"))
    lines = streamed.canonical_order_lines(batch, messages)
    assert sorted(map(tuple, lines.collect()), key=lambda r: r[5] or 0) == [
        ("I1", "O1", "P1", 1.0, 2.0, None, "batch"), (None, "O1", "P1", 2.0, 9.5, 1, "stream"),
        (None, "O1", "7", None, None, 3, "stream"), (None, "O1", "P1", None, 1000.0, 4, "stream")]


def test_status_history_joins_equal_neighbours(spark):
    statuses = ["Pending", "Pending", "Delivered", "Pending"]
    sent = [(f"m{i}", "orders", i, order(status=s)) for i, s in enumerate(statuses)]
    history = streamed.order_status_history(bus(spark, *reversed(sent), sent[0], ("m8", "orders", 9, order(status=None))))
    at = [T0 + timedelta(hours=i) for i in range(4)]
    assert sorted(map(tuple, history.collect())) == [
        ("O1", 1, "Pending", at[0], at[2], 2), ("O1", 2, "Delivered", at[2], at[3], 1), ("O1", 3, "Pending", at[3], None, 1)]


def test_schema_check_judges_each_field_alone(spark):
    messages = bus(spark, ("m1", "orders", 1, {"total_amount": "abc", "date_commande": None, "order_date": "2024-05-20 10:00:00"}),
                   ("m1", "orders", 1, {"total_amount": "abc", "date_commande": None, "order_date": "2024-05-20 10:00:00"}),
                   ("m2", "orders", 1, order(region=None)), ("m3", "clients", 1, client(age=1.5)), ("m4", "clients", 1, "[1]"),
                   ("m5", "other", 1, {}))
    check = streamed.sink_schema_check(messages)
    found = {(r.topic, r.field): tuple(r)[2:] for r in check.collect()}
    assert len(found) == 30
    assert found["orders", "total_amount"] == (True, 2, 0, 0, 1, 1)
    assert found["orders", "order_date"] == (True, 2, 0, 1, 0, 1)
    assert found["orders", "region"] == (False, 2, 1, 1, 0, 0)
    assert found["clients", "age"] == (False, 1, 0, 0, 1, 1)
    assert found["clients", "client_id"] == (True, 1, 0, 0, 0, 0)
    assert found["page_views", "page"] == (True, 0, 0, 0, 0, 0)


@pytest.fixture(scope="module")
def raw(spark):
    """A small shop in which cleaning removes something from every table."""
    def table(name, *rows):
        return spark.createDataFrame(list(rows), ddl(name))

    return {
        "clients": clients_table(spark, {"client_id": "C1"}, {"client_id": "C1"}, {"client_id": "C2", "email": None},
                                 {"client_id": "C2", "email": None}, {"client_id": "C3", "age": None}),
        "products": table("products", ("P1", "Mouse", "Audio", 5.0, 1), ("P2", "Cable", None, 5.0, 1)),
        "orders": table("orders", ("O1", "C1", T0, "Delivered", None, "Other", 1.0), ("O2", "C2", None, "Delivered", None, None, 4.0),
                        ("O3", "", T0, "Cancelled", None, None, 1.0), ("O4", None, T0, "Delivered", None, None, 1.0),
                        ("O5", "c1", T0, "Pending", None, None, None)),
        "order_items": table("order_items", ("I1", "O1", "P1", 2.0, 5.0), ("I2", "O4", "P2", 1.0, 5.0), ("I3", "O9", "P9", 1.0, 5.0)),
        "incidents": table("incidents", ("N1", "C1", T0, "Login", None, "Closed", "Low", 1.0),
                           ("N2", "C3", T0, "Login", "", "Closed", "Low", 1.0)),
        "page_views": table("page_views", *[("S1", "C1", "/home", T0, 1.0, "Mobile", "x", "email")] * 2500),
    }


def test_every_removed_row_has_a_reason(spark, raw):
    removals = quality.cleaning_removals(raw)
    clients = [tuple(r)[1:4] for r in removals.where("table_name = 'clients'").collect()]
    assert sorted(clients, key=str) == [("C1", "duplicate", None), ("C2", "duplicate", None), ("C2", "null_key", "email"),
                                        ("C3", "invalid_age", None)]
    assert removals.where("table_name = 'page_views' and reason = 'duplicate'").count() == 2499
    record = json.loads(removals.where("table_name = 'products'").first().record)
    assert record == {"product_id": "P2", "product_name": "Cable", "category": None, "unit_price": 5.0, "stock": 1}


def test_links_are_linked_removed_or_unknown(raw):
    found = {r.link: tuple(r)[1:] for r in quality.link_integrity(raw).collect()}
    assert found == {
        "orders.client_id": (4, 1, 1, 1, 1, 2), "incidents.client_id": (2, 0, 1, 1, 0, 1),
        "page_views.client_id": (1, 0, 1, 0, 0, 0), "order_items.order_id": (3, 0, 1, 1, 1, 2),
        "incidents.order_id": (2, 2, 0, 0, 0, 0), "order_items.product_id": (3, 0, 1, 1, 1, 2)}


def test_failed_run_leaves_the_last_one(spark, raw, tmp_path):
    totals = {r.item_name: r for r in clean_warehouse.build_clean_warehouse(raw, f"{tmp_path}/1", "runs_shop").collect()}
    assert len(totals) == 15
    assert (totals["orders"].row_count, totals["orders"].control_total) == (4, 15.0)
    assert (totals["clients"].row_count, totals["clients"].control_total) == (1, None)
    assert (totals["revenue_by_region"].row_count, totals["revenue_by_region"].control_total) == (1, 10.0)
    again = clean_warehouse.build_clean_warehouse(raw, f"{tmp_path}/2", "runs_shop")
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in totals.values()}
    broken = raw | {"page_views": raw["page_views"].withColumnRenamed("page", "site")}
    with pytest.raises(Exception):
        clean_warehouse.build_clean_warehouse(broken, f"{tmp_path}/3", "runs_shop")
    assert spark.sql("select count(*) from runs_shop.orders").first()[0] == 4


def test_orders_are_credited_to_the_last_visit(spark):
    day = timedelta(days=1)
    visits = spark.createDataFrame([
        ("S1", "C1", T0 - 40 * day, "email"), ("S2", "C1", T0, "direct"), ("S3", "C1", T0, "social"), ("S3", "C1", T0, "organic"),
        ("S4", "C1", T0 + day, "direct"), ("S5", "C1", T0 + day, None), ("S6", None, T0, "email")],
        "session_id string, client_id string, event_datetime timestamp, traffic_source string")
    orders = spark.createDataFrame([
        ("O1", "C1", T0 - 41 * day), ("O2", "C1", T0 - day), ("O3", "C1", T0), ("O4", "C1", T0 + 2 * day), ("O4", "C1", T0 + 2 * day),
        ("O5", "C1", None), ("O6", "C2", T0)], "order_id string, client_id string, order_date timestamp")
    credited = sorted((r.order_id, r.traffic_source) for r in attribution.with_last_visit(orders, visits).collect())
    assert credited == [("O1", None), ("O2", "email"), ("O3", "social"), ("O4", "direct"), ("O4", "direct"), ("O5", None), ("O6", None)]


def test_products_of_orders(spark):
    lines = spark.createDataFrame([("1", "A"), ("1", "B"), ("1", "B"), ("2", "B"), ("2", "A"), ("3", "A"), ("4", "C"), ("5", ""),
                                   ("5", None), (None, "A")], "order_id string, product_id string")
    assert [tuple(r) for r in baskets.products_bought_together(lines).collect()] == [("A", "B", 2, 3, 2, 4 / 3)]
    incidents = spark.createDataFrame([("1", "Login"), ("1", "Defective product"), ("3", None), ("9", "Login"), (None, "Login")],
                                      "order_id string, category string")
    found = {tuple(r) for r in baskets.product_incidents(lines.union(lines), incidents).collect()}
    assert found == {("A", 3, 2, 1, 66.67, 33.33), ("B", 2, 1, 1, 50.0, 50.0), ("C", 1, 0, 0, 0.0, 0.0), ("", 1, 0, 0, 0.0, 0.0)}


def test_stock_cover_counts_recent_live_sales(spark):
    catalog = spark.createDataFrame([("P1", "a", "x", 5.0, 30), ("P1", "a", "x", 5.0, 30), ("P2", "b", "x", 5.0, 1)], ddl("products"))
    lines = spark.createDataFrame([("I1", "O1", "P1", 80.0, 1.0), ("I2", "O2", "P1", 5.0, 1.0)], ddl("order_items"))
    orders = spark.createDataFrame([("O1", "C1", T0, "Cancelled", None, None, 1.0), ("O1", "C1", T0, "Pending", None, None, 1.0),
                                    ("O2", "C1", datetime(2024, 6, 1), "Pending", None, None, 1.0)], ddl("orders"))
    sold = [{"product_id": "P1", "quantite": 10}]
    messages = bus(spark, ("m1", "orders", 1, order(produits=sold)), ("m2", "orders", 1, order(order_id="O7", status="Annulée", produits=sold)))
    found = sorted(map(tuple, baskets.stock_cover(catalog, lines, orders, messages).collect()))
    assert found == [("P1", "a", "x", 30, 90.0, 30.0), ("P2", "b", "x", 1, 0.0, None)]


# ---------------------------------------------------------------------------
def landed(spark, **lines_of):
    return spark.createDataFrame([(name, n, line, T0) for name, lines in lines_of.items() for n, line in enumerate(lines, 1)],
                                 "file_name string, line_no long, line string, landed_at timestamp")


def test_each_output_is_one_file(spark, tmp_path):
    header = "client_id,nom,prenom,email,age,sexe,pays,date_inscription"
    lines = landed(spark, **{
        "incoming/x/clients_1.csv": [header, *[f"C{i},é" for i in range(300)]],
        "incoming/x/orders_2.jsonl": ['{"order_id": 1, "client_id": null, "total_amount": 1, "status": "\\u00e9", "source": "old"}',
                                      '{"order_id": 2, "error": 7}', "[1]"]}).repartition(7)
    outputs = {(r.output_name, r.line_no): json.loads(r.line) for r in files.entity_file_outputs(lines, f"{tmp_path}/out").collect()}
    written = [p for p in (tmp_path / "out").rglob("part-*")]
    assert len(written) == 3 and len(outputs) == 302
    one = outputs["valid_orders_2.jsonl", 1]
    assert one.pop("processing_timestamp") and one == {
        "order_id": 1, "client_id": None, "total_amount": 1, "status": "é", "source": "local-batch", "pipeline_version": "1.0-directrunner"}
    assert outputs["invalid_orders_2.jsonl", 2]["error"] == "Missing fields: client_id, total_amount, status"
    clients = next(p for p in written if "valid_clients_1" in str(p)).read_text(encoding="utf-8").splitlines()
    assert [json.loads(line)["client_id"] for line in clients] == [f"C{i}" for i in range(300)] and "é" in clients[0]


@pytest.mark.parametrize("line,issues", [
    ('{"a": 1}', ["Missing pipeline_version", "Missing processing_timestamp"]), ("null", ["Not a JSON object"]), ("[]", ["Not a JSON object"]),
    ('{"processing_timestamp": null, "pipeline_version": null}', ["Invalid timestamp format"]), ("{", ["Invalid JSON"]), (" ", []),
    (' {"processing_timestamp": "2024-05-20T10:00", "pipeline_version": 1} \r', []), ('{"a":1},"~end"] junk', ["Invalid JSON"]),
    ('{"processing_timestamp": "2024-02-30T10:00", "pipeline_version": 1}', ["Invalid timestamp format"])])
def test_issues_of_output_lines(spark, line, issues):
    assert sorted(r.issue for r in files.record_file_issues(landed(spark, **{"o/valid_x.jsonl": [line]})).collect()) == issues


def test_files_become_messages_of_their_stream(spark, tmp_path):
    lines = landed(spark, **{
        "incoming/a/page_views_1.csv": ["session_id,client_id\r", "S1,\r", "", 'S2,"a,""b",extra', "S3"],
        "incoming/a/clients_2.jsonl": ['{"client_id": "\\u00e9", "age": null}', "[1]"],
        "incoming/a/orders_3.json": ["[", '{"order_id": 1},', "5]"], "incoming/a/notes.json": ["{}"], "else/orders_4.json": ["{}"]})
    found = {(r.topic, r.position): json.loads(r.data) for r in uploads.publish_record_files(lines, f"{tmp_path}/bus").collect()}
    assert found == {("page_views", 2): {"session_id": "S1", "client_id": ""}, ("page_views", 4): {"session_id": "S2", "client_id": 'a,"b'},
                     ("page_views", 5): {"session_id": "S3", "client_id": None}, ("clients", 1): {"client_id": "é", "age": None},
                     ("orders", 0): {"order_id": 1}}
    assert dict(spark.read.parquet(f"{tmp_path}/bus").dtypes) == {
        "message_id": "string", "topic": "string", "publish_time": "timestamp", "data": "string"}


def test_lost_messages_are_mended_once(spark, tmp_path):
    view = {"session_id": "S1", "client_id": None, "page": "/home", "date_heure": "31/12/2023 18:30"}
    case = {"incident_id": "N1", "client_id": "C1", "order_id": "", "categorie": "Login", "statut": "Closed",
            "date_signalement": "2024-05-20 10:00:00"}
    messages = bus(
        spark, ("m1", "orders", 1, order()), ("m2", "orders", 2, order(total_amount="12,50")),
        ("m3", "orders", 3, order(order_id="O2", total_amount="12,50")), ("m4", "orders", 2, order(order_id="O2", total_amount="1,5")),
        ("m5", "orders", 1, order(order_id=None)), ("m6", "orders", 1, "{"), ("m7", "page_views", 1, view), ("m8", "page_views", 1, view),
        ("m9", "incidents", 1, case), ("m9", "incidents", 1, case))
    for _ in range(2):
        found = {r.message_id: tuple(r)[2:] for r in replay.recover_lost_messages(messages, str(tmp_path)).collect()}
        assert found == {
            "m2": ("dead_letter", "duplicate", "O1"), "m3": ("dead_letter", "duplicate", "O2"), "m4": ("dead_letter", "recovered", "O2"),
            "m5": ("null_id", "lost", None), "m6": ("dead_letter", "lost", None), "m7": ("dead_letter", "recovered", "S1"),
            "m8": ("dead_letter", "recovered", "S1"), "m9": ("null_id", "recovered", "N1")}
        orders = spark.read.parquet(f"{tmp_path}/orders_recovered").collect()
        assert [(r.order_id, r.total_amount) for r in orders] == [("O2", 1.5)]
        views = spark.read.parquet(f"{tmp_path}/page_views_recovered").collect()
        assert [(r.client_id, r.event_datetime) for r in views] == [(None, datetime(2023, 12, 31, 18, 30))] * 2


def test_every_topic_of_the_bus_is_accounted_for(spark):
    """Topics without messages have no row; those that no stream reads do."""
    found = messages.message_accounting(bus(spark, ("m1", "orders", 1, order()), ("m2", "orders", 2, order()), ("m3", "returns", 1, {})))
    assert {tuple(r) for r in found.collect()} == {("orders", 2, 0, 0, 1, 1), ("returns", 1, 1, 0, 0, 0)}
