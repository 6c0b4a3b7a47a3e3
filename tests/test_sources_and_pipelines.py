"""File readers, the file-based cleaning pipeline, the whole stream pipeline
and sink conformance.  Record values below are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from storelens.operators.records import AMOUNT_BANDS_HIGH_LOW, categorize_amount, conform_to_schema
from storelens.sources import files as SF
from storelens.sources.tables import Tables
from storelens.streaming import bus
from tests.conftest import data_root

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def test_read_records_by_suffix(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"id": "1", "nom": "Élodie"}\n\n{broken\n[1]\n{"id": "2"}\r\n',
                                      encoding="utf-8")
    (tmp_path / "b.json").write_text('[{"id": "3"}, 4, {"id": "5"}]', encoding="utf-8")
    (tmp_path / "c.csv").write_text('id,name\n6,"TV 55"""\n7,"a, b"\n', encoding="utf-8")
    jl = SF.read_records(spark, str(tmp_path / "a.jsonl")).collect()
    assert [json.loads(r.record)["id"] for r in jl] == ["1", "2"]
    assert json.loads(jl[0].record)["nom"] == "Élodie"
    docs = SF.read_records(spark, str(tmp_path / "b.json")).collect()
    assert [(r.element_index, json.loads(r.record)["id"]) for r in docs] == [(0, "3"), (2, "5")]
    csv = SF.read_records(spark, str(tmp_path / "c.csv"), schema="id string, name string").collect()
    assert [r.name for r in csv] == ['TV 55"', "a, b"]
    folder = SF.read_record_folder(spark, str(tmp_path))
    assert folder.count() == 2 + 2 + 2


def test_whole_stream_pipeline(spark, tmp_path):
    folder = f"{data_root()}/sf0.01"
    source = bus.read_message_stream(spark, Tables(spark, folder).path("bus_messages"))
    root = str(tmp_path / "streams")
    queries = bus.start_stream_etl(source, root, available_now=True)
    for q in queries.values():
        q.awaitTermination()
    counts = {name: spark.read.parquet(f"{root}/{name}_stream").count()
              for name in ("orders", "clients", "incidents", "page_views")}
    assert all(n > 0 for n in counts.values())
    assert spark.read.parquet(f"{root}/dead_letters").count() > 0


def test_conform_to_schema(spark):
    df = spark.createDataFrame([("1", "2024-01-01 10:00:00", "x"), ("abc", None, "y"),
                                ("3", "2024-01-01 10:00:00", None)], "a string, b string, c string")
    out = conform_to_schema(df, [("a", "double", True), ("b", "timestamp", True),
                                 ("c", "string", False)]).collect()
    assert [r.error for r in out] == [None, "Invalid field: a", None]
    assert out[0].a == 1.0 and out[0].b == T0.replace(hour=10, minute=0, day=1, month=1)


def test_high_low_bands(spark):
    df = spark.createDataFrame([("100",), ("100.5",), ("n/a",)], "a string")
    _, band = categorize_amount(F.col("a"), AMOUNT_BANDS_HIGH_LOW, "low")
    assert [r[0] for r in df.select(band).collect()] == ["low", "high", "unknown"]
