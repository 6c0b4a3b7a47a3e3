"""Odd JSON texts, wide uploads, missing uploads and very large amounts."""

import json

import pytest
from pyspark.sql import functions as F

from storelens.functions import json as J
from storelens.functions.exact import dec_sum, full_sum
from storelens.plans import files
from storelens.sources import landed
from storelens.streaming import arrivals

LINES = "file_name string, line_no long, line string, landed_at timestamp"


def lines(spark, name, texts, day="2024-05-30"):
    import datetime
    at = datetime.datetime.fromisoformat(day)
    return spark.createDataFrame([(name, i + 1, t, at) for i, t in enumerate(texts)], LINES)


@pytest.mark.parametrize("text, is_object", [
    ('{"a": 1}', True), (' {"a": 1}\n', True), ('{"a": 1}\t', True), ('{"a": 1}\r', True), ("{}", True),
    ('{"a": 1}}', False), ('{"a": 1} {}', False), ('{"a": 1}, {}', False), ('{"a": 1}]', False),
    ("[1]", False), ("1", False), ("", False), ('{"a": ', False), (None, False)])
def test_only_a_lone_object_is_a_record(spark, text, is_object):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(J.parse_object(F.col("t")).isNotNull()).first()[0] is is_object


def test_documents_may_end_in_a_line_end(spark):
    found = files.read_record_documents(lines(spark, "incoming/d/orders_1.json", ['[{"a": 1},', ' {"a": 2}]', ""]))
    assert [json.loads(r.record)["a"] for r in found.orderBy("element_index").collect()] == [1, 2]


def test_wide_uploads_keep_known_columns(spark):
    extra = [f"x{i}" for i in range(24)]
    upload = lines(spark, "uploads/d/1/clients_clean.csv",
                   [",".join([*extra, "client_id", "country"]), ",".join(["0"] * 24 + ["C1", "France"])])
    row = landed.parse_clean_records(landed.route_clean_uploads(upload), "clients").first()
    assert (row.client_id, row.country) == ("C1", "France")


def test_replacing_without_an_upload_changes_nothing(spark, tmp_path):
    good = lines(spark, "uploads/d/1/clients_clean.csv", ["client_id,country", "C1,France"])
    assert files.replace_table_from_csv(good, str(tmp_path), "clients").count() == 1
    with pytest.raises(FileNotFoundError):
        files.replace_table_from_csv(good.where("false"), str(tmp_path), "clients")
    assert files.replace_table_from_csv(good, str(tmp_path), "clients").count() == 1


def test_record_outputs_per_landing(spark, tmp_path):
    first = lines(spark, "incoming/a/clients_1.jsonl", ['{"client_id": "\\u00e9", "pipeline_version": "old"}'])
    second = lines(spark, "incoming/b/clients_1.jsonl", ['{"client_id": "2"}'])
    blank = lines(spark, "incoming/b/orders_1.csv", ["order_id,client_id", "  ", ""])
    validated = files.file_validation_etl(first.union(second).union(blank), str(tmp_path / "out"))
    assert validated.count() == 3  # the line of spaces is a record, the empty one is not
    written = [r for r in spark.read.text(str(tmp_path / "out")).collect() if "clients" in r.output]
    assert len({r.file_name for r in written}) == 2
    old = next(r.value for r in written if r.file_name.startswith("incoming/a"))
    assert "é" in old and old.count("pipeline_version") == 1 and '"old"' not in old


def test_a_very_large_amount_is_summed(spark):
    df = spark.createDataFrame([(1e13,), (0.25,), (float("nan"),)], "v double")
    assert float(df.select(dec_sum("v")).first()[0]) == 1e13 + 0.25


def test_unrounded_sums_keep_all_digits(spark):
    df = spark.createDataFrame([("a", 0.12345678), ("b", 1e19), ("b", 0.5), ("c", float("nan")), ("d", None)],
                               "k string, v double")
    got = {r.k: r.s for r in df.groupBy("k").agg(full_sum("v").alias("s")).collect()}
    assert got["a"] == pytest.approx(0.12345678, abs=1e-15)
    assert got["b"] == 1e19 + 0.5 and got["c"] != got["c"] and got["d"] is None


def test_a_file_in_two_batches_loads_whole(spark, tmp_path):
    """Its second half comes first, and waits for the header."""
    texts = ["client_id,country", "C1,France", "C2,Spain", "C3,Italy"]
    upload = lines(spark, "uploads/d/1/clients_clean.csv", texts)
    root, audit = str(tmp_path / "tables"), str(tmp_path / "audit")
    for batch_id, part in enumerate(["line_no = 3", "line_no in (1, 2)", "line_no = 4"]):
        arrivals.ingest_batch(upload.where(part), root, audit, batch_id)
    assert {r.client_id for r in spark.read.parquet(f"{root}/clients").collect()} == {"C1", "C2", "C3"}
    row, = arrivals.read_audit(spark, audit).collect()
    assert (row.nb_rows_inserted, row.status) == (3, "success")


def test_no_amount_is_lost_or_rounded_twice(spark):
    from storelens.operators.cleaning import recompute_order_totals
    from storelens.plans import products, sales
    from storelens.schemas import ddl
    orders = spark.createDataFrame([("O1", "C1", None, "Pending", None, None, 2e18), ("O2", "C1", None, "Pending", None, None, 5.0),
                                    ("O3", "C1", None, "Lost", None, None, float("nan")), ("O4", "C1", None, "Tiny", None, None, 0.0049999)],
                                   ddl("orders"))
    assert sales.order_profile(orders.where("order_id < 'O3'")).first().total_revenue == 2e18 + 5
    by_status = {r.status: r.revenue for r in sales.orders_by_status(orders).collect()}
    assert by_status["Lost"] != by_status["Lost"] and by_status["Tiny"] == 0.0
    lines = spark.createDataFrame([("I1", "O1", "P1", 0.1234, 0.5678), ("I2", "O2", "P2", 1e13, 1e13), ("I3", "O4", "P1", None, 1.0)],
                                  ddl("order_items"))
    catalog = spark.createDataFrame([("P1", "small", "x", 1.0, 1), ("P2", "large", "x", 1.0, 1)], ddl("products"))
    revenue = {r.product_name: r.revenue for r in products.top_products_by_revenue(lines, catalog).collect()}
    assert revenue == {"small": 0.07006652, "large": 1e26}
    assert {r.product_name: r.revenue for r in products.top_products(lines, catalog, orders).collect()} == {"small": 0.07, "large": 1e26}
    totals = {r.order_id: r.total_amount for r in recompute_order_totals(orders, lines).collect()}
    assert (totals["O1"], totals["O2"], totals["O4"]) == (0.07, pytest.approx(1e26), 0.0)


def test_only_plain_numbers_load(spark, tmp_path):
    upload = lines(spark, "uploads/d/1/products_clean.csv", ["product_id,unit_price,stock", "P1,1d,1.0", "P2,1e3,NaN", "P3,-1.5,+7"])
    files.load_clean_tables(upload, str(tmp_path / "t"))
    loaded = {r.product_id: (r.unit_price, r.stock) for r in spark.read.parquet(str(tmp_path / "t" / "products")).collect()}
    assert loaded == {"P1": (None, None), "P2": (None, None), "P3": (-1.5, 7)}
