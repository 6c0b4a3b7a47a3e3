"""Uploaded files as landed lines.

Uploaded files arrive as one row per line: ``file_name``, ``line_no`` (from
1), ``line`` and ``landed_at``.  A file is one (file_name, landed_at); the
same name landing twice is two files.  Line-oriented formats (CSV, JSON
lines) are parsed line by line, so a big file spreads over many tasks; only
whole JSON documents are reassembled per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.text import base_name, is_blank, plain_decimal, without_line_end
from storelens.schemas import CLEAN_UPLOAD_ROUTES, WAREHOUSE_SCHEMAS

FILE_KEYS = ["file_name", "landed_at"]


def with_base_name(lines: DataFrame) -> DataFrame:
    return lines.withColumn("base_name", base_name(F.col("file_name")))


def file_text(lines: DataFrame) -> DataFrame:
    """One row per file with its text: lines in ``line_no`` order joined by
    newlines.  A JSON document is only meaningful whole, so its lines are
    gathered into one value, as a multi-line JSON reader would do per file."""
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return (lines.groupBy(*FILE_KEYS, "base_name")
            .agg(F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").alias("text")))


# ---------------------------------------------------------------------------
# Clean-table CSV uploads: header line, then CSV records.

CSV_RECORD_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def route_clean_uploads(lines: DataFrame) -> DataFrame:
    """Lines of clean-table uploads with their target ``table_name``."""
    routes = F.create_map(*[x for name, table in CLEAN_UPLOAD_ROUTES.items()
                            for x in (F.lit(name), F.lit(table))])
    return (with_base_name(lines)
            .withColumn("table_name", F.element_at(routes, F.col("base_name")))
            .where(F.col("table_name").isNotNull()))


WHOLE_NUMBER = "^[+-]?[0-9]+$"


def _convert(value: Column, sql_type: str) -> Column:
    if sql_type == "string":
        return value
    if sql_type == "timestamp":
        return F.try_to_timestamp(value)
    if sql_type == "double":
        return plain_decimal(value)
    return F.when(value.rlike(WHOLE_NUMBER), value.try_cast(sql_type))


def parse_clean_records(routed: DataFrame, table: str) -> DataFrame:
    """Typed records of one table's uploads, matched to columns by the file's
    header.  Blank lines are skipped, empty fields are NULL, and a value that
    does not convert to the column's type is NULL.  Keeps the file keys."""
    schema = WAREHOUSE_SCHEMAS[table]
    # As wide as the widest header, so that no known column is cut off.
    commas = F.length(F.regexp_replace("line", "[^,]", ""))
    widest = routed.where((F.col("table_name") == table) & (F.col("line_no") == 1)).agg(F.max(commas)).first()[0]
    width = 1 + (widest or 0)
    struct_ddl = ", ".join(f"f{i} string" for i in range(width))
    mine = routed.where(F.col("table_name") == table).withColumn(
        "_text", without_line_end(F.col("line")))
    parsed = mine.withColumn("_rec", F.from_csv(F.col("_text"), struct_ddl, CSV_RECORD_OPTIONS))
    fields = F.array(*[F.col(f"_rec.f{i}") for i in range(width)])
    header = (parsed.where(F.col("line_no") == 1)
              .select(*FILE_KEYS, F.transform(fields, lambda x: F.trim(x)).alias("_header")))
    body = parsed.where((F.col("line_no") > 1) & ~is_blank(F.col("_text"))).select(
        *FILE_KEYS, "line_no", fields.alias("_fields"))
    # One header row per file: a small side that the planner can broadcast.
    joined = body.join(header, FILE_KEYS)
    cols = []
    for name, sql_type in schema:
        pos = F.array_position(F.col("_header"), F.lit(name))
        raw = F.when(pos > 0, F.element_at(F.col("_fields"), pos.cast("int")))
        value = F.when(raw != "", raw)
        cols.append(_convert(value, sql_type).cast(sql_type).alias(name))
    return joined.select(*FILE_KEYS, "line_no", *cols)
