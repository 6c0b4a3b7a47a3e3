"""Record files read straight from storage: header CSV, JSON lines and JSON
documents, chosen by suffix or by an explicit format.

Each reader is a Spark reader over a path or glob, so files are read in
parallel; JSON lines are parsed line by line in the JVM, and a JSON document
file (one object or an array of objects) is the unit of one task, as in
Spark's multi-line JSON reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import json as J
from storelens.functions.text import is_blank, without_line_end

SUFFIX_FORMATS = {".csv": "csv", ".jsonl": "jsonl", ".json": "json"}


def read_csv(spark: SparkSession, path: str, schema: str | None = None,
             multiline: bool = False) -> DataFrame:
    """Header CSV with declared types (or inferred ones).  Doubled quotes
    inside a quoted field are one quote; quoted newlines with ``multiline``;
    short rows are padded with NULL."""
    reader = spark.read.options(header="true", quote='"', escape='"', multiLine=multiline,
                                mode="PERMISSIVE")
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


def read_jsonl(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """One JSON object per line; blank and malformed lines are skipped.

    With a ``schema`` the objects are typed by it; without one each record is
    returned as JSON text in ``record`` with its file name.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        without_line_end(F.col("value")).alias("line"))
    obj = J.parse_object(F.col("line"))
    records = lines.where(~is_blank(F.col("line"))).select(
        "file_name", F.when(obj.isNotNull(), F.col("line")).alias("record")).where(
        F.col("record").isNotNull())
    if schema:
        return records.select("file_name", F.from_json("record", schema).alias("r")).select(
            "file_name", "r.*")
    return records


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Files holding one JSON object or an array of objects: one row per
    object, as JSON text, with its file and position."""
    docs = spark.read.option("wholetext", "true").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("text"))
    v = J.parse_value(F.col("text"))
    as_array = F.try_variant_get(v, "$", "array<variant>")
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    elements = F.when(as_array.isNotNull(), as_array).when(is_object, F.array(v))
    exploded = docs.select("file_name", F.posexplode(elements).alias("element_index", "e"))
    return exploded.where(F.schema_of_variant("e").startswith("OBJECT")).select(
        "file_name", F.col("element_index").cast("int"), F.to_json("e").alias("record"))


def read_records(spark: SparkSession, path: str, fmt: str | None = None,
                 schema: str | None = None) -> DataFrame:
    """Read record files by suffix (``.csv``, ``.jsonl``, ``.json``) or by an
    explicit ``fmt``; ``.json`` files holding one object per line can be read
    with ``fmt="jsonl"``.  JSON readers return records as JSON text unless a
    schema is given."""
    if fmt is None:
        for suffix, name in SUFFIX_FORMATS.items():
            if path.rstrip("/").endswith(suffix):
                fmt = name
                break
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "jsonl":
        return read_jsonl(spark, path, schema)
    if fmt == "json":
        docs = read_json_documents(spark, path)
        if schema:
            return docs.select("file_name", F.from_json("record", schema).alias("r")).select(
                "file_name", "r.*")
        return docs
    raise ValueError(f"cannot tell the format of {path}; pass fmt")


def read_record_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV, JSON-lines and JSON file of a folder as JSON-text records
    with their file name, stacked by name."""
    parts = []
    for suffix, name in SUFFIX_FORMATS.items():
        glob = f"{folder.rstrip('/')}/*{suffix}"
        try:
            if name == "csv":
                df = read_csv(spark, glob)
                parts.append(df.select(F.col("_metadata.file_path").alias("file_name"),
                                       F.to_json(F.struct(*df.columns)).alias("record")))
            else:
                parts.append(read_records(spark, glob, name).select("file_name", "record"))
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
    if not parts:
        raise FileNotFoundError(folder)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
