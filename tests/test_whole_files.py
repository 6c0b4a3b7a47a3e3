"""Uploads are loaded whole or not at all.  All files here are made up for the
test, broken ones on purpose."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from storelens.functions.csv import csv_fields, quotes_closed
from storelens.plans.uploads import load_whole_files

AT = datetime(2024, 5, 1, 10)
HEADER = "product_id,product_name,category,unit_price,stock"

FILES = {
    "u/1/products_clean.csv": [HEADER, 'P1,"TV 55""",Audio,9.99,3', "", "P2,\"a,b\",,,\r"],
    "u/2/products_clean.csv": ["stock,product_id,unit_price,category,product_name\r", "5,P3,1,Audio,Mouse"],
    "u/3/products_clean.csv": [HEADER, "P4,x,Audio,1.5,3", 'P5,"open,Audio,1.5,3', "P6,x,Audio,1d,3"],
    "u/4/products_clean.csv": [HEADER, "P7,x,Audio,1d,3"],
    "u/5/products_clean.csv": [HEADER, "P8,x,Audio,2,3,4"],
    "u/6/products_clean.csv": [HEADER + ",stock", "P9,x,Audio,2,3,4"],
    "u/7/products_clean.csv": [HEADER],
    "u/8/order_items_clean.csv": ["item_id,order_id,product_id,quantity,unit_price", "IT1,O1,P1,+2.0,3"],
    "u/9/orders_clean.csv": ["order_id,client_id,order_date,status,payment_method,region,total_amount",
                             "O1,C1,2024-05-01T10:00:00.5Z,Pending,,,7", "O2,C1,2024-02-30 10:00:00,Pending,,,7"],
    "u/9/notes.txt": ['anything "at all'],
    "u/10/products_clean.csv": ["", "P10,x,Audio,2,3"],
}
EXPECTED = {
    "u/1/products_clean.csv": ("products", "success", 2, None), "u/2/products_clean.csv": ("products", "success", 1, None),
    "u/3/products_clean.csv": ("products", "error", 0, 3), "u/4/products_clean.csv": ("products", "error", 0, 2),
    "u/5/products_clean.csv": ("products", "error", 0, 2), "u/6/products_clean.csv": ("products", "error", 0, 1),
    "u/7/products_clean.csv": ("products", "success", 0, None), "u/8/order_items_clean.csv": ("order_items", "success", 1, None),
    "u/9/orders_clean.csv": ("orders", "error", 0, 3), "u/9/notes.txt": (None, "skipped", 0, None),
    "u/10/products_clean.csv": ("products", "error", 0, 1),
}


def landed(spark, files: dict, at=AT):
    return spark.createDataFrame([(name, n, line, at) for name, lines in files.items() for n, line in enumerate(lines, 1)],
                                 "file_name string, line_no long, line string, landed_at timestamp")


def test_bad_files_leave_no_row_and_stop_no_other(spark, tmp_path):
    root, audit = f"{tmp_path}/tables", f"{tmp_path}/audit"
    result = load_whole_files(landed(spark, FILES), root, audit)
    found = {r.file_name: r for r in result.collect()}
    assert {name: (r.table_name, r.status, r.rows_loaded, r.error_line) for name, r in found.items()} == EXPECTED
    assert found["u/3/products_clean.csv"].error == "Quote left open"
    assert found["u/4/products_clean.csv"].error == "Not convertible: unit_price"
    assert all(r.checked_at is not None for r in found.values())
    products = {tuple(r) for r in spark.read.parquet(f"{root}/products").collect()}
    assert products == {("P1", 'TV 55"', "Audio", 9.99, 3), ("P2", "a,b", None, None, None), ("P3", "Mouse", "Audio", 1.0, 5)}
    assert [r.quantity for r in spark.read.parquet(f"{root}/order_items").collect()] == [2.0]
    assert spark.read.parquet(audit).count() == len(FILES)


def test_each_landing_is_a_file_of_its_own(spark, tmp_path):
    good, bad = [HEADER, "P1,x,Audio,1,1"], [HEADER, "P1,x,Audio,one,1"]
    lines = landed(spark, {"a/products_clean.csv": good}).union(landed(spark, {"a/products_clean.csv": bad}, datetime(2024, 5, 2)))
    result = load_whole_files(lines, f"{tmp_path}/tables", f"{tmp_path}/audit")
    assert sorted((r.landed_at, r.status) for r in result.collect()) == [(AT, "success"), (datetime(2024, 5, 2), "error")]
    assert load_whole_files(lines.limit(0), f"{tmp_path}/none", f"{tmp_path}/audit").collect() == []


@pytest.mark.parametrize("line,fields,closed", [
    ("a,b", ["a", "b"], True), ("", [""], True), (",", ["", ""], True), ('"a,""b""",c', ['a,"b"', "c"], True),
    ('a,"b,c', ["a", "b,c"], False), ('"x""', ['x"'], False), ('a"b,c', ['a"b', "c"], True), ('""', [""], True),
    ('"' + "y" * 100_000 + '"', ["y" * 100_000], True), (",,\"\",", ["", "", "", ""], True),
])
def test_csv_lines(spark, line, fields, closed):
    row = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line")), quotes_closed(F.col("line"))).first()
    assert tuple(row) == (fields, closed)
