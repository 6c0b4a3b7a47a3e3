"""Hand-computed edge cases on small rows built by the tests.

All names, ids, amounts and messages below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from storelens.operators import cleaning as C
from storelens.operators import messages as M
from storelens.operators.ranking import global_ntile
from storelens.operators.records import categorize_amount
from storelens.plans import customers, files, messages, products, sales, web
from storelens.schemas import WAREHOUSE_SCHEMAS
from storelens.streaming import bus as B

ORDERS = "order_id string, client_id string, order_date timestamp, status string, " \
         "payment_method string, region string, total_amount double"
CLIENTS = ", ".join(f"{c} {t}" for c, t in WAREHOUSE_SCHEMAS["clients"])
LINES = "file_name string, line_no bigint, line string, landed_at timestamp"
BUS = "message_id string, topic string, publish_time timestamp, data string"
T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def client_row(cid, **kw):
    base = dict(client_id=cid, last_name="Doe", first_name="Jo", email=f"{cid}@example.com",
                age=30.0, gender="F", country="France", city="Lyon", phone="0",
                registration_date=ts("2023-01-01 00:00:00"), segment="regular")
    base.update(kw)
    return tuple(base[c] for c, _ in WAREHOUSE_SCHEMAS["clients"])


def test_email_repair_safe_and_literal(spark):
    df = spark.createDataFrame([("bobatexample.org",), ("nathalie@example.com",),
                                ("kateatexample.net",)], "e string")
    safe = [r[0] for r in df.select(C.repair_email(F.col("e"))).collect()]
    literal = [r[0] for r in df.select(C.repair_email(F.col("e"), "literal")).collect()]
    assert safe == ["bob@example.org", "nathalie@example.com", "kate@example.net"]
    assert literal == ["bob@example.org", "n@halie@example.com", "k@e@example.net"]


def test_age_bounds_drop_nulls(spark):
    df = spark.createDataFrame([(13.0,), (14.0,), (100.0,), (101.0,), (None,)], "age double")
    kept = sorted(r[0] for r in df.where(C.age_in_range(F.col("age"))).collect())
    assert kept == [14.0, 100.0]


def test_cents_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,)], "x double")
    assert [r[0] for r in df.select(C.round_cents_half_even(F.col("x"))).collect()] == \
        [0.12, 1.01, 2.68]


def test_recompute_order_totals(spark):
    orders = orders_df(spark, [("A", "C1", T0, "Delivered", None, None, 99.0),
                               ("B", "C1", T0, "Delivered", None, None, 99.0),
                               ("D", "C1", T0, "Delivered", None, None, 99.0)])
    items = spark.createDataFrame(
        [("i1", "A", "P", 2.0, 5.0), ("i2", "A", "P", None, 3.0), ("i3", "B", "P", None, 3.0)],
        "item_id string, order_id string, product_id string, quantity double, unit_price double")
    got = {r.order_id: r.total_amount for r in C.recompute_order_totals(orders, items).collect()}
    assert got == {"A": 10.0, "B": 0.0, "D": 99.0}


def test_revenue_by_region_live_statuses(spark):
    rows = [("o1", "C1", T0, "Delivered", None, "R", 10.0), ("o2", "C1", T0, "Refunded", None, "R", 30.0),
            ("o3", "C1", T0, "Cancelled", None, "R", 5.0), ("o4", "C1", T0, None, None, "R", 7.0)]
    clients = spark.createDataFrame([client_row("C1")], CLIENTS)
    r = sales.revenue_by_region(orders_df(spark, rows), clients).collect()
    assert len(r) == 1
    assert (r[0].revenue, r[0].avg_basket, r[0].pct_global_revenue, r[0].nb_orders) == \
        (40.0, 20.0, 1.0, 2)


def test_inactive_clients_whole_days(spark):
    as_of = dt.datetime(2024, 6, 1)
    rows = [("o1", "C1", as_of - dt.timedelta(days=60, hours=23), "Delivered", None, "R", 1.0),
            ("o2", "C2", as_of - dt.timedelta(days=61), "Delivered", None, "R", 1.0)]
    clients = spark.createDataFrame([client_row("C1"), client_row("C2"), client_row("C3")],
                                    CLIENTS)
    got = customers.inactive_clients(orders_df(spark, rows), clients).collect()
    assert [(r.client_id, r.days_inactive) for r in got] == [("C2", 61)]


def test_rank_ties_leave_gaps(spark):
    catalog = spark.createDataFrame([("P1", "n1", "cat", 1.0, 1), ("P2", "n2", "cat", 1.0, 1),
                                     ("P3", "n3", "cat", 1.0, 1)],
                                    "product_id string, product_name string, category string, "
                                    "unit_price double, stock bigint")
    lines = spark.createDataFrame([("i1", "o1", "P1", 1.0, 10.0), ("i2", "o1", "P2", 1.0, 10.0),
                                   ("i3", "o1", "P3", 1.0, 5.0)],
                                  "item_id string, order_id string, product_id string, "
                                  "quantity double, unit_price double")
    orders = orders_df(spark, [("o1", "C1", T0, "Delivered", None, "R", 25.0)])
    got = {r.product_id: r.rank_in_category
           for r in products.top_products(lines, catalog, orders).collect()}
    assert got == {"P1": 1, "P2": 1, "P3": 3}


def test_weekly_growth_skips_empty_weeks(spark):
    rows = [("o1", "C1", ts("2024-01-01 10:00:00"), "Delivered", None, "R", 100.0),
            ("o2", "C1", ts("2024-01-15 10:00:00"), "Delivered", None, "R", 150.0)]
    got = [(r.revenue, r.growth_pct) for r in sales.weekly_kpis(orders_df(spark, rows)).collect()]
    assert got == [(100.0, None), (150.0, 50.0)]


def test_client_360_score_and_segment(spark):
    clients = spark.createDataFrame([client_row("C1"), client_row("C2")], CLIENTS)
    orders = orders_df(spark, [("o1", "C1", T0, "Delivered", None, "R", 396.0),
                               ("o2", "C2", T0, "Delivered", None, "R", 396.0)])
    incidents = spark.createDataFrame(
        [("i1", "C2", T0, "Payment", None, "Resolved", "Low", 1.0),
         ("i2", "C2", T0, "Payment", None, "Resolved", "Low", 1.0)],
        ", ".join(f"{c} {t}" for c, t in WAREHOUSE_SCHEMAS["incidents"]))
    views = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in WAREHOUSE_SCHEMAS["page_views"]))
    got = {r.client_id: (r.value_score, r.client_segment)
           for r in customers.client_360(clients, orders, incidents, views).collect()}
    assert got == {"C1": (None, "Regular"), "C2": (210.0, "Regular")}


def test_daily_kpis_window_and_empty(spark):
    as_of = dt.datetime(2024, 6, 1)
    rows = [(f"o{d}", "C1", as_of - dt.timedelta(days=d), "Delivered", None, "R", 1.0)
            for d in (0, 2, 3)]
    got = sales.daily_kpis(orders_df(spark, rows)).collect()
    assert got[0].daily_orders == 2
    assert sales.daily_kpis(orders_df(spark, rows[2:])).count() == 0


def test_global_ntile_sizes_and_equals_window(spark):
    df = spark.range(6).withColumnRenamed("id", "x")
    got = global_ntile(df, [F.col("x").asc()], 4, "t").orderBy("x").collect()
    assert [r.t for r in got] == [1, 1, 2, 2, 3, 4]
    df2 = spark.range(1003).select((F.col("id") * 7919 % 1009).alias("x"))
    mine = {r.x: r.t for r in global_ntile(df2, [F.col("x").asc()], 4, "t").collect()}
    from pyspark.sql import Window
    ref = {r.x: r.t for r in df2.select("x", F.ntile(4).over(Window.orderBy("x")).alias("t"))
           .collect()}
    assert mine == ref


def test_winback_not_multiplied_by_incidents(spark):
    clients = spark.createDataFrame([client_row("C1")], CLIENTS)
    orders = orders_df(spark, [("o1", "C1", ts("2023-01-01 00:00:00"), "Delivered", None, "R", 100.0)])
    incidents = spark.createDataFrame(
        [(f"i{k}", "C1", T0, "Payment", None, "Resolved", "Low", 1.0) for k in range(3)],
        ", ".join(f"{c} {t}" for c, t in WAREHOUSE_SCHEMAS["incidents"]))
    got = customers.winback_clients(clients, orders, incidents).collect()
    assert (got[0].historical_revenue, got[0].incident_count) == (100.0, 3)


def test_iso_year_of_new_year(spark):
    orders = orders_df(spark, [("o1", "C1", ts("2023-01-01 10:00:00"), "Delivered", None, "R", 5.0)])
    incidents = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in WAREHOUSE_SCHEMAS["incidents"]))
    got = sales.iso_weekly_growth(orders, incidents, as_of="2023-03-01").collect()
    assert (got[0].iso_year, got[0].iso_week) == (2022, 52)


def test_funnel_requires_order(spark):
    views = spark.createDataFrame(
        [("s1", "C1", "/cart", ts("2024-01-01 10:00:00"), 1.0, "Mobile", "x", "y"),
         ("s2", "C1", "/products", ts("2024-01-01 11:00:00"), 1.0, "Mobile", "x", "y"),
         ("s3", "C1", "/checkout", ts("2024-01-01 12:00:00"), 1.0, "Mobile", "x", "y")],
        ", ".join(f"{c} {t}" for c, t in WAREHOUSE_SCHEMAS["page_views"]))
    got = [(r.step, r.entrants) for r in web.conversion_funnel(views).collect()]
    assert got == [(1, 1), (2, 0), (3, 0)]


def test_broken_messages_are_dead_letters(spark):
    bus = spark.createDataFrame([(str(i), "orders", T0, d) for i, d in
                                 enumerate(["{bad", "[1]", "3", ""])], BUS)
    errors = [r.error for r in M.dead_letters(bus).collect()]
    assert errors == ["Invalid JSON"] * 4


def test_order_amount_checks(spark):
    base = '"order_id": "O{i}", "client_id": "C1", "status": "Delivered", ' \
           '"date_commande": "2024-03-01T10:00:00Z"'
    amounts = ["", ', "total_amount": null', ', "total_amount": "abc"', ', "total_amount": "12.5"']
    bus = spark.createDataFrame(
        [(str(i), "orders", T0, "{" + base.format(i=i) + a + "}") for i, a in enumerate(amounts)],
        BUS)
    got = {r.message_id: r.error for r in M.classify(bus, "orders").collect()}
    assert got == {"0": "Missing fields: total_amount",
                   "1": "Invalid total_amount (not numeric)",
                   "2": "Invalid total_amount (not numeric)", "3": None}


def test_null_id_rule(spark):
    base = '"incident_id": "I{i}", "client_id": "C1", "categorie": "Payment", ' \
           '"date_signalement": "2024-03-01 10:00:00", "statut": "Resolved"'
    ids = [', "order_id": null', ', "order_id": ""', ', "order_id": "NULL"', ', "order_id": 0',
           ', "order_id": "0"', ""]
    bus = spark.createDataFrame(
        [(str(i), "incidents", T0, "{" + base.format(i=i) + x + "}") for i, x in enumerate(ids)],
        BUS)
    kept = sorted(r.incident_id for r in M.entity_rows(bus, "incidents").collect())
    assert kept == ["I4", "I5"]


def test_amount_bands(spark):
    df = spark.createDataFrame([("100",), ("100.01",), ("500",), ("500.01",), ("x",)], "a string")
    numeric, band = categorize_amount(F.col("a"))
    assert [r[0] for r in df.select(band).collect()] == \
        ["basic", "standard", "standard", "premium", "unknown"]


def test_csv_upload_doubled_quotes(spark):
    lines = spark.createDataFrame(
        [("u/1/products_clean.csv", 1, "product_id,product_name,category,unit_price,stock", T0),
         ("u/1/products_clean.csv", 2, 'P1,"Kavaro TV 55""",Electronics,9.5,3', T0)], LINES)
    from storelens.sources import landed as L
    rec = L.parse_clean_records(L.route_clean_uploads(lines), "products").collect()
    assert rec[0].product_name == 'Kavaro TV 55"' and rec[0].unit_price == 9.5


def test_quoted_comma_is_parse_reject(spark):
    lines = spark.createDataFrame(
        [("uploads/d/orders_export_1.csv", 1, "id,client_id,status,total_amount,order_date,created_at", T0),
         ("uploads/d/orders_export_1.csv", 2, 'O1,C1,"Pending, review",5,2024-01-01,2024-01-01', T0),
         ("uploads/d/orders_export_1.csv", 3, " ,C1,Delivered,5,2024-01-01,2024-01-01", T0)], LINES)
    got = {r.line_no: (r.error_stage, r.validation_error)
           for r in files.orders_csv_rejects(files.parse_order_exports(lines)).collect()}
    assert got == {2: ("parse", "Column mismatch: expected 6, got 7"),
                   3: ("validation", "Empty fields: ['id']")}


def test_daily_metrics_count_null_and_absent_regions(spark):
    msgs = ['{"order_id": "O1", "client_id": "C1", "total_amount": 1, "status": "x", '
            '"date_commande": "2024-03-01 10:00:00", "region": "A"}',
            '{"order_id": "O2", "client_id": "C1", "total_amount": 2, "status": "x", '
            '"date_commande": "2024-03-01 11:00:00", "region": null}',
            '{"order_id": "O3", "client_id": "C1", "total_amount": 3, "status": "x", '
            '"date_commande": "2024-03-01 12:00:00"}']
    bus = spark.createDataFrame([(str(i), "orders", T0, m) for i, m in enumerate(msgs)], BUS)
    got = messages.daily_order_metrics(M.entity_rows(bus, "orders")).collect()
    assert (got[0].unique_regions, got[0].order_count, got[0].total_revenue) == (3, 3, 6.0)


def test_audit_flags_missing_version(spark):
    lines = spark.createDataFrame(
        [("output/d/valid_x-00000-of-00001.jsonl", 1,
          '{"order_id": "O1", "processing_timestamp": "2024-05-01T10:00:00Z"}', T0)], LINES)
    got = files.audit_record_files(lines).collect()[0]
    assert (got.valid_records, got.invalid_records, got.issue_records, got.status) == \
        (1, 0, 1, "ISSUES")


def test_stream_rows_equal_batch_rows(spark, tmp_path):
    msgs = [(str(i), "orders", T0, '{"order_id": "O%d", "client_id": "C1", "total_amount": %d, '
             '"status": "x", "date_commande": "2024-03-01 10:00:00"}' % (i % 3, i))
            for i in range(7)]
    src = tmp_path / "bus"
    spark.createDataFrame(msgs, BUS).write.parquet(str(src / "part1"))
    run = B.run_entity_stream(spark, str(src / "part1"), "orders", str(tmp_path / "ws"))
    streamed = spark.read.parquet(run.table)
    assert sorted(r.order_id for r in streamed.collect()) == ["O0", "O1", "O2"]
