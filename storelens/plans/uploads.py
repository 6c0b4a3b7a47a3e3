"""Uploaded files loaded whole or not at all, and published as messages.

Every line is checked on its own, so a big file spreads over many tasks; what
decides over a file is its first defective line, an aggregate of one small row
per file.  Only then are the records of sound files written.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import json as J
from storelens.functions.csv import csv_fields, quotes_closed
from storelens.functions.text import PLAIN_DECIMAL, is_blank, without_line_end
from storelens.plans.files import read_record_documents
from storelens.schemas import CLEAN_UPLOAD_ROUTES, WAREHOUSE_SCHEMAS
from storelens.session import new_workspace, run_concurrently
from storelens.sources import landed as L
from storelens.sources.tables import Tables
from storelens.sources.warehouse import append_table

log = logging.getLogger(__name__)

AUDIT_COLUMNS = ["file_name", "landed_at", "table_name", "status", "rows_loaded", "error_line"]

#: Lines of one file meet its header in so many groups, so that a file with
#: much of all lines does not end in one task.
HEADER_COPIES = 16


def _converts(value: Column, kind: Column) -> Column:
    """Whether a non-empty text is a value of a column's type."""
    return (F.when(kind == "double", value.rlike(PLAIN_DECIMAL) & value.try_cast("double").isNotNull())
            .when(kind == "bigint", value.rlike(L.WHOLE_NUMBER) & value.try_cast("bigint").isNotNull())
            .when(kind == "timestamp", J.iso_datetime(value).isNotNull())
            .otherwise(True))


def with_header(parsed: DataFrame) -> DataFrame:
    """Lines with the ``fields`` of their file's first line as ``header``."""
    headers = parsed.where("line_no = 1").select(
        *L.FILE_KEYS, F.col("fields").alias("header"),
        F.explode(F.sequence(F.lit(0), F.lit(HEADER_COPIES - 1))).alias("copy"))
    return parsed.withColumn("copy", (F.col("line_no") % HEADER_COPIES).cast("int")).join(
        headers, [*L.FILE_KEYS, "copy"], "left").drop("copy")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Header and record lines of clean-table uploads: ``fields``, the header's
    names (``header``) and the line's first ``defect`` (null if sound)."""
    kinds = F.create_map(*[x for table, columns in WAREHOUSE_SCHEMAS.items() for x in (
        F.lit(table), F.create_map(*[F.lit(v) for column in columns for v in column]))])
    text = without_line_end(F.col("line"))
    parsed = (L.route_clean_uploads(lines).where(~is_blank(text) | (F.col("line_no") == 1))
              .select(*L.FILE_KEYS, "line_no", "table_name", csv_fields(text).alias("fields"),
                      quotes_closed(text).alias("closed"), F.element_at(kinds, F.col("table_name")).alias("kinds")))
    joined = with_header(parsed)
    named = F.array_sort("header") == F.array_sort(F.map_keys("kinds"))
    n, expected = F.size("fields"), F.size("header")
    wrong = F.filter(F.arrays_zip("header", "fields"), lambda f: (f["fields"] != "") & ~_converts(
        f["fields"], F.element_at("kinds", f["header"])))
    defect = (F.when(F.col("header").isNull(), "No header")
              .when((F.col("line_no") == 1) & ~F.col("closed"), "Quote left open")
              .when((F.col("line_no") == 1) & ~named, F.concat(F.lit("Header does not hold the table's columns: "),
                                                              F.array_join("header", ",")))
              .when((F.col("line_no") == 1) | ~named, None)
              .when(~F.col("closed"), "Quote left open")
              .when(n != expected, F.concat(F.lit("Expected "), expected.cast("string"), F.lit(" fields, got "), n.cast("string")))
              .when(F.size(wrong) > 0, F.concat(F.lit("Not convertible: "), F.get(wrong, F.lit(0))["header"])))
    return joined.select(*L.FILE_KEYS, "line_no", "table_name", "header", "fields", defect.alias("defect"))


def typed_records(parsed: DataFrame, table: str) -> DataFrame:
    """Records of one table with its columns; empty fields are null."""
    def column(name: str, kind: str) -> Column:
        raw = F.get("fields", (F.array_position("header", F.lit(name)) - 1).cast("int"))
        value = F.when(raw != "", raw)
        return (J.iso_datetime(value) if kind == "timestamp" else value.try_cast(kind)).alias(name)

    return parsed.where((F.col("table_name") == table) & (F.col("line_no") > 1)).select(
        *[column(name, kind) for name, kind in WAREHOUSE_SCHEMAS[table]])


def load_whole_files(lines: DataFrame, root: str, audit_path: str) -> DataFrame:
    """Append the records of each sound clean-table upload to its table under
    ``root``; a file with a defect leaves no row and stops no other.

    The audit has one row per landed file of any name, with the first defective
    line, what is wrong there, and the time of the check; it is appended to
    ``audit_path`` and returned.  If a table cannot be written, its files are
    recorded as errors and the other tables still load."""
    spark = lines.sparkSession
    work = new_workspace(spark, "whole_files")
    parse_lines(lines).write.parquet(f"{work}/parsed")
    parsed = spark.read.parquet(f"{work}/parsed")
    verdicts = parsed.groupBy(*L.FILE_KEYS).agg(
        F.min(F.when(F.col("defect").isNotNull(), F.struct("line_no", "defect"))).alias("first"),
        F.count_if(F.col("line_no") > 1).alias("records"))
    defective = verdicts.where("first is not null").select(*L.FILE_KEYS)
    sound = parsed.join(defective, L.FILE_KEYS, "left_anti")
    # At most six names.
    present = [r.table_name for r in parsed.select("table_name").distinct().collect()]
    outcomes = run_concurrently({
        table: lambda table=table: append_table(typed_records(sound, table), table, root) for table in present})
    failed = {table: str(outcome)[:500] for table, outcome in outcomes.items() if isinstance(outcome, Exception)}
    for table, error in failed.items():
        log.error("loading %s failed: %s", table, error)

    name = F.substring_index("file_name", "/", -1)
    table = F.element_at(F.create_map(*[F.lit(x) for route in CLEAN_UPLOAD_ROUTES.items() for x in route]), name)
    write_error = F.lit(None).cast("string")
    for failed_table, error in failed.items():
        write_error = F.when(F.col("table_name") == failed_table, error).otherwise(write_error)
    audit = (lines.select(*L.FILE_KEYS).distinct().withColumn("table_name", table)
             .join(verdicts, L.FILE_KEYS, "left")
             .withColumn("error", F.coalesce("first.defect", write_error))
             .withColumn("status", F.when(F.col("table_name").isNull(), "skipped")
                         .when(F.col("error").isNotNull(), "error").otherwise("success"))
             .select(*L.FILE_KEYS, "table_name", "status",
                     F.when(F.col("status") == "success", F.col("records")).otherwise(0).alias("rows_loaded"),
                     F.col("first.line_no").alias("error_line"), "error", F.current_timestamp().alias("checked_at")))
    audit.write.parquet(f"{work}/audit")
    audit = spark.read.parquet(f"{work}/audit")
    audit.write.mode("append").parquet(audit_path)
    return audit


def run_load_whole_files(spark, folder):
    """Load every sound clean-table upload whole; return the audit of all landed files."""
    root = new_workspace(spark, "whole_loads")
    return load_whole_files(Tables(spark, folder).landed_lines, f"{root}/tables", f"{root}/audit").select(*AUDIT_COLUMNS)


# ---------------------------------------------------------------------------
# Record files to the message bus

RECORD_FILE = r"^(orders|clients|incidents|page_views)_.+\.(csv|jsonl|json)$"


def file_records(lines: DataFrame) -> DataFrame:
    """Every record of the files under ``incoming/``, whatever their format:
    its ``topic``, its place in the file and its keys and values as JSON."""
    files = L.with_base_name(lines).where(
        F.col("file_name").startswith("incoming/") & F.col("base_name").rlike(RECORD_FILE)).withColumn(
        "topic", F.regexp_extract("base_name", RECORD_FILE, 1))
    text = without_line_end(F.col("line"))
    fields = files.where(F.col("base_name").endswith(".csv") & ~is_blank(text)).select(
        *L.FILE_KEYS, "line_no", "topic", csv_fields(text).alias("fields"))
    entries = F.transform("header", lambda name, i: F.struct(name.alias("name"), F.get("fields", i).alias("value")))
    # Of columns that share a name the first counts.
    first = F.filter(entries, lambda e, i: F.array_position("header", e["name"]) == i + 1)
    csv = with_header(fields).where("line_no > 1 and header is not null").select(
        *L.FILE_KEYS, F.col("line_no").alias("position"), "topic",
        F.to_json(F.map_from_entries(first), {"ignoreNullFields": "false"}).alias("data"))
    objects = files.where(F.col("base_name").endswith(".jsonl")).withColumn("record", J.parse_object(text)).where(
        "record is not null").select(*L.FILE_KEYS, F.col("line_no").alias("position"), "topic", F.to_json("record").alias("data"))
    documents = read_record_documents(files.drop("base_name", "topic")).select(
        *L.FILE_KEYS, F.col("element_index").cast("long").alias("position"),
        F.regexp_extract(F.substring_index("file_name", "/", -1), RECORD_FILE, 1).alias("topic"), F.col("record").alias("data"))
    return csv.unionByName(objects).unionByName(documents)


def publish_record_files(lines: DataFrame, bus_path: str) -> DataFrame:
    """Append each record as a message to the bus table that the entity
    streams read, and return the records.  A message's id comes from its file,
    landing and place, so a record published twice is one message."""
    records = file_records(lines)
    place = F.concat_ws("|", "file_name", F.col("landed_at").cast("string"), F.col("position").cast("string"))
    records.select(F.md5(place).alias("message_id"), "topic", F.current_timestamp().alias("publish_time"), "data"
                   ).write.mode("append").parquet(bus_path)
    return records


def run_publish_record_files(spark, folder):
    """Publish the records of all uploaded record files."""
    return publish_record_files(Tables(spark, folder).landed_lines, f"{new_workspace(spark, 'published')}/bus")
