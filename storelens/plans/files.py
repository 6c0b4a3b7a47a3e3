"""Jobs over uploaded files: order-export ETL and ELT, entity record
validation, JSON documents, output audits and clean-table loads.

All of them read the landed lines (one row per line of an uploaded file).
Line formats are handled line by line in one narrow projection; outputs
that split into valid rows and rejects are two filters of that projection.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions import json as J
from storelens.functions.text import base_name, is_blank, plain_decimal, strip, without_line_end
from storelens.operators import records as R
from storelens.schemas import (
    CLEAN_UPLOAD_ROUTES, ENTITY_CSV_LAYOUTS, ORDER_EXPORT_COLUMNS, WAREHOUSE_SCHEMAS)
from storelens.sources import landed as L
from storelens.session import run_concurrently
from storelens.sources.tables import Tables, spread

log = logging.getLogger(__name__)

ETL_VERSION = "2.0"
OUTPUT_VERSION = "1.0-directrunner"


# ---------------------------------------------------------------------------
# Order exports: uploads/<day>/orders_export_<batch>.csv

def order_export_lines(lines: DataFrame) -> DataFrame:
    """Lines of order export files that are neither blank nor a header."""
    name = base_name(F.col("file_name"))
    files = lines.where(name.startswith("orders_export_") & name.endswith(".csv"))
    text = without_line_end(F.col("line"))
    return files.where(~is_blank(text) & ~F.col("line").startswith("id,"))


def parse_order_exports(lines: DataFrame, as_of=None) -> DataFrame:
    """Every non-skipped export line with its fields and, for a reject, the
    stage and reason.  A wrong field count is a parse reject; a blank id or
    client id is a validation reject."""
    kept = order_export_lines(lines)
    parts = R.split_fields(without_line_end(F.col("line")))
    n = F.size(parts)
    width = len(ORDER_EXPORT_COLUMNS)
    fields = {c: F.try_element_at(parts, F.lit(i + 1)) for i, c in enumerate(ORDER_EXPORT_COLUMNS)}
    empty = R.empty_fields_error([("id", fields["id"]), ("client_id", fields["client_id"])])
    stage = F.when(n != width, "parse").when(empty.isNotNull(), "validation")
    error = F.when(n != width, F.concat(F.lit(f"Column mismatch: expected {width}, got "),
                                        n.cast("string"))).otherwise(empty)
    return kept.select("file_name", "line_no", "landed_at", "line",
                       *[v.alias(c) for c, v in fields.items()],
                       stage.alias("error_stage"), error.alias("validation_error"))


def orders_csv_valid(parsed: DataFrame, as_of=None) -> DataFrame:
    """Accepted export lines: stripped fields, amount band, normalised status
    and processing metadata."""
    ok = parsed.where(F.col("error_stage").isNull())
    numeric, category = R.categorize_amount(strip(F.col("total_amount")))
    enriched = ok.select(
        "file_name", "line_no", "landed_at", *ORDER_EXPORT_COLUMNS,
        numeric.alias("total_amount_numeric"), category.alias("amount_category"),
        R.normalize_status(F.col("status")).alias("status_normalized"),
        D.as_of_ts(as_of).alias("processed_timestamp"),
        F.lit(ETL_VERSION).alias("pipeline_version"))
    return R.scrub(enriched)


def orders_csv_rejects(parsed: DataFrame, as_of=None) -> DataFrame:
    """Rejected export lines with stage and reason; the raw line as landed."""
    return parsed.where(F.col("error_stage").isNotNull()).select(
        "file_name", "line_no", "landed_at", F.col("line").alias("raw_line"),
        "error_stage", "validation_error", D.as_of_ts(as_of).alias("error_timestamp"))


def orders_csv_etl(lines: DataFrame, processed_path: str, errors_path: str,
                   as_of=None) -> DataFrame:
    """Parse, validate, enrich and scrub order exports; append valid rows to
    the processed table and rejects to the errors table; return the valid
    rows of this run."""
    parsed = parse_order_exports(lines, as_of)
    valid = orders_csv_valid(parsed, as_of)
    rejects = orders_csv_rejects(parsed, as_of)
    valid.write.mode("append").parquet(processed_path)
    rejects.write.mode("append").parquet(errors_path)
    return valid


def orders_elt(lines: DataFrame) -> DataFrame:
    """Load-then-transform: raw strings first, then drop rows without id, keep
    each distinct raw (id, client_id, status, total_amount) once, normalise
    status and convert amounts safely."""
    kept = order_export_lines(lines)
    parts = R.split_fields(without_line_end(F.col("line")))
    raw = kept.select(*[F.nullif(F.try_element_at(parts, F.lit(i + 1)), F.lit("")).alias(c)
                        for i, c in enumerate(["id", "client_id", "status", "total_amount"])])
    distinct = raw.where(F.col("id").isNotNull()).distinct()
    return distinct.select(
        "id", "client_id", R.normalize_status(F.col("status")).alias("status"),
        plain_decimal(strip(F.col("total_amount"))).alias("total_amount"),
        F.lit(ETL_VERSION).alias("pipeline_version"))


ORDERS_ELT_SQL = r"""
WITH k AS (
  SELECT string_split(regexp_replace(line, '\r$', ''), ',') AS p FROM landed_lines
  WHERE regexp_extract(file_name, '[^/]*$') LIKE 'orders\_export\_%.csv' ESCAPE '\'
    AND NOT regexp_full_match(regexp_replace(line, '\r$', ''), '\s*')
    AND NOT starts_with(line, 'id,')),
r AS (SELECT DISTINCT nullif(p[1], '') AS id, nullif(p[2], '') AS client_id,
             nullif(p[3], '') AS status, nullif(p[4], '') AS total_amount FROM k)
SELECT id, client_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status,
       CASE WHEN regexp_full_match(regexp_replace(total_amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN CAST(regexp_replace(total_amount, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_amount,
       '2.0' AS pipeline_version
FROM r WHERE id IS NOT NULL
"""

ORDERS_CSV_REJECTS_SQL = r"""
WITH k AS (
  SELECT file_name, line_no, landed_at, line,
         string_split(regexp_replace(line, '\r$', ''), ',') AS p FROM landed_lines
  WHERE regexp_extract(file_name, '[^/]*$') LIKE 'orders\_export\_%.csv' ESCAPE '\'
    AND NOT regexp_full_match(regexp_replace(line, '\r$', ''), '\s*')
    AND NOT starts_with(line, 'id,')),
e AS (
  SELECT *, len(p) AS n,
    list_filter([CASE WHEN regexp_replace(p[1], '^\s+|\s+$', '', 'g') = '' THEN 'id' END,
                 CASE WHEN regexp_replace(p[2], '^\s+|\s+$', '', 'g') = '' THEN 'client_id' END],
                lambda x: x IS NOT NULL) AS empty FROM k)
SELECT file_name, line_no, landed_at, line AS raw_line,
       CASE WHEN n <> 6 THEN 'parse' ELSE 'validation' END AS error_stage,
       CASE WHEN n <> 6 THEN 'Column mismatch: expected 6, got ' || n
            ELSE 'Empty fields: [''' || array_to_string(empty, ''', ''') || ''']' END AS validation_error,
       timezone('UTC', TIMESTAMP '2024-06-01 00:00:00') AS error_timestamp
FROM e WHERE n <> 6 OR len(empty) > 0
"""


_EXPORT_LINES = r"""
  SELECT file_name, line_no, landed_at, line,
         string_split(regexp_replace(line, '\r$', ''), ',') AS p FROM landed_lines
  WHERE regexp_extract(file_name, '[^/]*$') LIKE 'orders\_export\_%.csv' ESCAPE '\'
    AND NOT regexp_full_match(regexp_replace(line, '\r$', ''), '\s*')
    AND NOT starts_with(line, 'id,')"""

_TRIM = r"regexp_replace({}, '^\s+|\s+$', '', 'g')"

ORDERS_CSV_ETL_SQL = f"""
WITH k AS ({_EXPORT_LINES}),
v AS (SELECT file_name, line_no, landed_at,
             {_TRIM.format('p[1]')} AS id, {_TRIM.format('p[2]')} AS client_id,
             {_TRIM.format('p[3]')} AS status, {_TRIM.format('p[4]')} AS total_amount,
             {_TRIM.format('p[5]')} AS order_date, {_TRIM.format('p[6]')} AS created_at
      FROM k WHERE len(p) = 6),
n AS (SELECT *, CASE WHEN regexp_full_match(total_amount, '[+-]?[0-9]+(\\.[0-9]+)?')
                     THEN CAST(total_amount AS DOUBLE) END AS x
      FROM v WHERE id <> '' AND client_id <> '')
SELECT file_name, line_no, landed_at, id, client_id, status, total_amount, order_date, created_at,
       coalesce(x, 0.0) AS total_amount_numeric,
       CASE WHEN x IS NULL THEN 'unknown' WHEN x > 500 THEN 'premium' WHEN x > 100 THEN 'standard'
            ELSE 'basic' END AS amount_category,
       lower(status) AS status_normalized,
       timezone('UTC', TIMESTAMP '2024-06-01 00:00:00') AS processed_timestamp,
       '2.0' AS pipeline_version
FROM n
"""


# ---------------------------------------------------------------------------
# Entity record files: incoming/<day>/<entity>_<batch>.csv | .jsonl

ENTITY_FILE = r"^(clients|orders|incidents|page_views)_.+\.(csv|jsonl)$"
CLEAN_UPLOAD_NAMES = tuple(CLEAN_UPLOAD_ROUTES)


def validate_record_files(lines: DataFrame) -> DataFrame:
    """One row per record of the entity files, tagged valid or invalid by
    the rule its shape selects."""
    files = (L.with_base_name(lines)
             .where(F.col("file_name").startswith("incoming/")
                    & F.col("base_name").rlike(ENTITY_FILE))
             .withColumn("entity", F.regexp_extract("base_name", ENTITY_FILE, 1))
             .withColumn("_text", without_line_end(F.col("line"))))
    is_csv = F.col("base_name").endswith(".csv")
    layouts = F.create_map(*[x for e, cols in ENTITY_CSV_LAYOUTS.items()
                             for x in (F.lit(e), F.array(*[F.lit(c) for c in cols]))])
    parts = R.split_fields(F.col("_text"))
    layout = F.element_at(layouts, F.col("entity"))
    n = F.least(F.size(parts), F.size(layout))
    csv_keys = F.slice(layout, 1, n)
    csv_record = F.to_json(F.map_from_arrays(csv_keys, F.slice(parts, 1, n)))
    obj = J.parse_object(F.col("_text"))
    csv_rows = files.where(is_csv & (F.col("line_no") > 1) & (F.col("_text") != "")).select(
        "file_name", "line_no", "landed_at", "entity", csv_keys.alias("_keys"),
        csv_record.alias("record"))
    json_rows = (files.where(~is_csv).withColumn("_obj", obj)
                 .where(F.col("_obj").isNotNull())
                 .select("file_name", "line_no", "landed_at", "entity",
                         J.keys_of(F.col("_obj")).alias("_keys"),
                         strip(F.col("_text")).alias("record")))
    rows = csv_rows.unionByName(json_rows)
    error = R.shape_error(F.col("_keys"))
    return rows.select("file_name", "line_no", "landed_at", "entity",
                       error.isNull().alias("valid"), error.alias("error"), "record")


def output_lines(validated: DataFrame, as_of=None, version: str = OUTPUT_VERSION) -> DataFrame:
    """The line that each record gives, and the output it belongs to:
    ``valid_<stem>.jsonl`` or ``invalid_<stem>.jsonl`` of its landing.

    A line holds the record's keys and values plus the job's own: when and by
    which version it was processed, and the source of valid records or the
    error of others.  The job's keys replace the record's."""
    stamp = D.parse_as_of(as_of).strftime("%Y-%m-%dT%H:%M:%SZ")

    def own(**values: Column) -> Column:
        texts = F.create_map(*[x for key, value in values.items() for x in (F.lit(key), value)])
        return F.try_variant_get(F.parse_json(F.to_json(texts)), "$", "map<string,variant>")

    meta = {"processing_timestamp": F.lit(stamp), "pipeline_version": F.lit(version)}
    added = F.when(F.col("valid"), own(**meta, source=F.lit("local-batch"))).otherwise(
        own(**meta, error=F.col("error"), timestamp=F.lit(stamp)))
    fields = F.try_variant_get(J.parse_object(F.col("record")), "$", "map<string,variant>")
    kept = validated.withColumn("added", added).withColumn("fields", fields)
    line = F.to_json(F.map_concat(
        F.map_filter("fields", lambda key, _: ~F.array_contains(F.map_keys("added"), key)), "added"))
    stem = F.regexp_replace(base_name(F.col("file_name")), r"\.[^.]*$", "")
    output = F.concat(F.when(F.col("valid"), "valid_").otherwise("invalid_"), stem, F.lit(".jsonl"))
    return kept.select(*L.FILE_KEYS, "line_no", output.alias("output_name"), line.alias("line"))


def write_outputs(outputs: DataFrame, out_dir: str) -> None:
    """Write each output of each landing as one file, in a folder of its name.

    The lines of an output meet in one task, in the input's order; outputs are
    dealt over all tasks and written one after the other in each."""
    keys = [*L.FILE_KEYS, "output"]
    (outputs.withColumnRenamed("output_name", "output").repartition(*keys).sortWithinPartitions(*keys, "line_no")
     .select(*keys, F.col("line").alias("value")).write.partitionBy(*keys).text(out_dir))


def file_validation_etl(lines: DataFrame, out_dir: str, as_of=None) -> DataFrame:
    """Validate the record files and write their valid and invalid records."""
    validated = validate_record_files(lines)
    write_outputs(output_lines(validated, as_of), out_dir)
    return validated


def entity_file_outputs(lines: DataFrame, out_dir: str, as_of=None) -> DataFrame:
    """Validate the record files, write one file per output, and return the
    written lines with the name of their output."""
    outputs = output_lines(validate_record_files(lines), as_of)
    write_outputs(outputs, out_dir)
    return outputs


# ---------------------------------------------------------------------------
# JSON documents: incoming/<day>/<entity>_<batch>.json

def read_record_documents(lines: DataFrame) -> DataFrame:
    """One row per object of JSON document files (one object, or an array
    whose object elements count; other elements keep their index)."""
    docs = L.file_text(L.with_base_name(lines).where(F.col("base_name").endswith(".json")))
    v = J.parse_value(F.col("text"))
    as_array = F.try_variant_get(v, "$", "array<variant>")
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    elements = F.when(as_array.isNotNull(), as_array).when(
        is_object, F.array(v))
    exploded = docs.select("file_name", "landed_at",
                           F.regexp_extract("base_name", r"^(.*)_[^_]*$", 1).alias("entity"),
                           F.posexplode(elements).alias("element_index", "element"))
    return (exploded.where(F.schema_of_variant(F.col("element")).startswith("OBJECT"))
            .select("file_name", "landed_at", F.col("element_index").cast("int"), "entity",
                    F.to_json(F.col("element")).alias("record")))


# ---------------------------------------------------------------------------
# Output audit: *.jsonl files written by earlier jobs

AUDIT_TS = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})"
            r"(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-]([0-9]{2}):([0-9]{2}))?$")


def _real_timestamp_text(text: Column) -> Column:
    def part(i: int) -> Column:
        return F.regexp_extract(text, AUDIT_TS, i).cast("int")
    seconds = F.when(F.regexp_extract(text, AUDIT_TS, 7) != "", part(7)).otherwise(F.lit(0))
    # make_timestamp rolls second 60 over into the next minute; it is not a real time.
    made = F.when(seconds < 60,
                  F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5), seconds))
    offset_ok = (F.regexp_extract(text, AUDIT_TS, 10) == "") | (
        (part(10) < 24) & (part(11) < 60))
    return text.rlike(AUDIT_TS) & made.isNotNull() & offset_ok


def audit_record_files(lines: DataFrame) -> DataFrame:
    """Per JSON-lines file: valid and invalid records, records with missing
    or malformed metadata, and an OK / ISSUES status."""
    files = lines.where(F.col("file_name").endswith(".jsonl"))
    text = without_line_end(F.col("line"))
    obj = J.parse_object(text)
    ts = J.field(obj, "processing_timestamp")
    version = J.field(obj, "pipeline_version")
    ts_ok = J.is_string(ts) & _real_timestamp_text(J.as_text(ts))
    content = ~is_blank(text)
    valid = content & obj.isNotNull()
    issue = valid & (ts.isNull() | version.isNull() | ~F.coalesce(ts_ok, F.lit(False)))
    g = files.groupBy("file_name", "landed_at").agg(
        F.count_if(valid).alias("valid_records"),
        F.count_if(content & obj.isNull()).alias("invalid_records"),
        F.count_if(issue).alias("issue_records"))
    ok = (F.col("invalid_records") == 0) & (F.col("issue_records") == 0)
    return g.withColumn("status", F.when(ok, "OK").otherwise("ISSUES"))


AUDIT_RECORD_FILES_SQL = r"""
WITH l AS (
  SELECT file_name, landed_at, regexp_replace(line, '
$', '') AS t FROM landed_lines
  WHERE suffix(file_name, '.jsonl')),
c AS (
  SELECT *, NOT regexp_full_match(t, '\s*') AS content,
         coalesce(json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT', FALSE) AS obj
  FROM l),
v AS (
  SELECT *, CASE WHEN obj THEN t END AS j FROM c),
k AS (
  SELECT *, json_type(j, '$.processing_timestamp') AS ts_type, j ->> '$.processing_timestamp' AS ts,
         json_type(j, '$.pipeline_version') AS pv_type,
         regexp_extract(j ->> '$.processing_timestamp',
           '^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.[0-9]+)?)?(Z|[+-]([0-9]{2}):([0-9]{2}))?$',
           ['y', 'mo', 'd', 'h', 'mi', 'sec_part', 's', 'f', 'zone', 'zh', 'zm']) AS p
  FROM v),
r AS (
  SELECT *, (ts_type = 'VARCHAR' AND p.y <> ''
             AND TRY_CAST(p.y || '-' || p.mo || '-' || p.d AS DATE) IS NOT NULL
             AND TRY_CAST(p.h AS INTEGER) < 24 AND TRY_CAST(p.mi AS INTEGER) < 60
             AND (p.s = '' OR TRY_CAST(p.s AS INTEGER) < 60)
             AND (p.zh = '' OR (TRY_CAST(p.zh AS INTEGER) < 24 AND TRY_CAST(p.zm AS INTEGER) < 60))) AS ts_ok
  FROM k)
SELECT file_name, landed_at,
       CAST(count(*) FILTER (WHERE content AND obj) AS BIGINT) AS valid_records,
       CAST(count(*) FILTER (WHERE content AND NOT obj) AS BIGINT) AS invalid_records,
       CAST(count(*) FILTER (WHERE content AND obj AND (ts_type IS NULL OR pv_type IS NULL
                                                        OR NOT coalesce(ts_ok, FALSE))) AS BIGINT) AS issue_records,
       CASE WHEN count(*) FILTER (WHERE content AND NOT obj) = 0
             AND count(*) FILTER (WHERE content AND obj AND (ts_type IS NULL OR pv_type IS NULL
                                                             OR NOT coalesce(ts_ok, FALSE))) = 0
            THEN 'OK' ELSE 'ISSUES' END AS status
FROM r GROUP BY file_name, landed_at
"""


def record_file_issues(lines: DataFrame) -> DataFrame:
    """Every problem in the JSON-lines outputs, one row each, so that a file
    that the audit flags can be mended line by line."""
    text = without_line_end(F.col("line"))
    parsed = (lines.where(F.col("file_name").endswith(".jsonl") & ~is_blank(text))
              .withColumn("value", J.parse_value(text)))
    obj = F.when(J.kind(F.col("value")).startswith("OBJECT"), F.col("value"))
    fields = parsed.withColumn("obj", obj).withColumn("stamp", J.field(F.col("obj"), "processing_timestamp"))
    stamp_ok = F.coalesce(J.is_string(F.col("stamp")) & _real_timestamp_text(J.as_text(F.col("stamp"))), F.lit(False))
    issues = (F.when(F.col("value").isNull(), F.array(F.lit("Invalid JSON")))
              .when(F.col("obj").isNull(), F.array(F.lit("Not a JSON object")))
              .otherwise(F.array_compact(F.array(
                  F.when(F.col("stamp").isNull(), "Missing processing_timestamp"),
                  F.when(J.field(F.col("obj"), "pipeline_version").isNull(), "Missing pipeline_version"),
                  F.when(F.col("stamp").isNotNull() & ~stamp_ok, "Invalid timestamp format")))))
    return fields.select(*L.FILE_KEYS, "line_no", F.explode(issues).alias("issue"), "line")


# ---------------------------------------------------------------------------
# Inventory of landings

def file_kind(file_name: Column) -> Column:
    """How a landed file is handled, from its path and base name."""
    name = base_name(file_name)
    return (F.when(name.startswith("orders_export_") & name.endswith(".csv"), "order_export")
            .when(name.isin(*CLEAN_UPLOAD_NAMES), "clean_upload")
            .when(file_name.startswith("incoming/") & name.rlike(ENTITY_FILE), "entity_records")
            .when(file_name.startswith("incoming/") & name.endswith(".json"), "entity_document")
            .when(name.endswith(".jsonl"), "jsonl_output")
            .otherwise("other"))


def landed_file_inventory(lines: DataFrame) -> DataFrame:
    """One row per landing (file name, landed_at): its kind, lines, blank
    lines, and how many times that name had landed before."""
    per_file = lines.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank(without_line_end(F.col("line")))).alias("blank_lines"))
    earlier = Window.partitionBy("file_name").orderBy("landed_at")
    return per_file.select(
        "file_name", "landed_at", file_kind(F.col("file_name")).alias("kind"), "lines",
        "blank_lines", (F.row_number().over(earlier) - 1).cast("long").alias("previous_landings"))


LANDED_FILE_INVENTORY_SQL = r"""
WITH f AS (
  SELECT file_name, landed_at, count(*) AS lines,
         count(*) FILTER (WHERE regexp_full_match(regexp_replace(line, '
$', ''), '\s*')) AS blank_lines
  FROM landed_lines GROUP BY file_name, landed_at),
k AS (SELECT *, regexp_extract(file_name, '[^/]*$') AS base FROM f)
SELECT file_name, landed_at,
  CASE WHEN starts_with(base, 'orders_export_') AND suffix(base, '.csv') THEN 'order_export'
       WHEN base IN ('clients_clean.csv', 'products_clean.csv', 'orders_clean.csv',
                     'order_items_clean.csv', 'incidents_clean.csv', 'page_views_clean.csv')
         THEN 'clean_upload'
       WHEN starts_with(file_name, 'incoming/')
            AND regexp_full_match(base, '(clients|orders|incidents|page_views)_.+\.(csv|jsonl)')
         THEN 'entity_records'
       WHEN starts_with(file_name, 'incoming/') AND suffix(base, '.json') THEN 'entity_document'
       WHEN suffix(base, '.jsonl') THEN 'jsonl_output'
       ELSE 'other' END AS kind,
  CAST(lines AS BIGINT) AS lines, CAST(blank_lines AS BIGINT) AS blank_lines,
  CAST(row_number() OVER (PARTITION BY file_name ORDER BY landed_at) - 1 AS BIGINT) AS previous_landings
FROM k
"""


# ---------------------------------------------------------------------------
# Clean-table uploads: uploads/<day>/<batch>/<table>_clean.csv

def load_clean_tables(lines: DataFrame, root: str) -> DataFrame:
    """Append every uploaded clean-table CSV to its warehouse table (day
    partitioned where the table has a date) and report files and rows loaded
    per table.  A failing table is logged and reported with no files or rows;
    the others still load."""
    from storelens.sources.warehouse import append_table
    # The six loads read the same routed lines: keep them (memory, then disk).
    routed = L.route_clean_uploads(lines).persist()
    loaded = []
    try:
        # At most six names: the tables that received a file.
        present = {r.table_name for r in routed.select("table_name").distinct().collect()}

        def load(table):
            records = L.parse_clean_records(routed, table)
            return lambda: append_table(records.drop("file_name", "landed_at", "line_no"),
                                        table, root)

        outcomes = run_concurrently({t: load(t) for t in WAREHOUSE_SCHEMAS if t in present})
        for table, outcome in outcomes.items():
            if isinstance(outcome, Exception):
                log.error("loading %s failed: %s", table, outcome)
            else:
                loaded.append(table)
    finally:
        routed.unpersist()
    body = ~is_blank(without_line_end(F.col("line"))) & (F.col("line_no") > 1)
    written = F.col("table_name").isin(loaded)
    return (L.route_clean_uploads(lines).groupBy("table_name")
            .agg(F.count_distinct(F.when(written, F.struct("file_name", "landed_at"))).alias("files_loaded"),
                 F.count_if(body & written).alias("rows_loaded")))


LOAD_CLEAN_TABLES_SQL = r"""
WITH r AS (
  SELECT regexp_extract(file_name, '([^/]*)_clean\.csv$', 1) AS table_name, file_name, landed_at,
         line_no, line FROM landed_lines
  WHERE regexp_extract(file_name, '[^/]*$') IN ('clients_clean.csv', 'products_clean.csv',
        'orders_clean.csv', 'order_items_clean.csv', 'incidents_clean.csv', 'page_views_clean.csv'))
SELECT table_name, CAST(count(DISTINCT (file_name, landed_at)) AS BIGINT) AS files_loaded,
       CAST(count(*) FILTER (WHERE line_no > 1
            AND NOT regexp_full_match(regexp_replace(line, '\r$', ''), '\s*')) AS BIGINT) AS rows_loaded
FROM r GROUP BY table_name
"""


INGEST_ARRIVALS_SQL = r"""
WITH r AS (
  SELECT regexp_extract(file_name, '([^/]*)_clean\.csv$', 1) AS table_name, file_name, landed_at,
         line_no, line FROM landed_lines
  WHERE regexp_extract(file_name, '[^/]*$') IN ('clients_clean.csv', 'products_clean.csv',
        'orders_clean.csv', 'order_items_clean.csv', 'incidents_clean.csv', 'page_views_clean.csv'))
SELECT file_name, landed_at, table_name,
       CAST(count(*) FILTER (WHERE line_no > 1
            AND NOT regexp_full_match(regexp_replace(line, '\r$', ''), '\s*')) AS BIGINT) AS nb_rows_inserted,
       'success' AS status
FROM r GROUP BY file_name, landed_at, table_name
"""


def latest_upload(lines: DataFrame, table: str) -> DataFrame:
    """Lines of the most recent upload of ``table`` (latest landing, ties by
    the larger file name)."""
    routed = L.route_clean_uploads(lines).where(F.col("table_name") == table)
    latest = routed.agg(F.max(F.struct("landed_at", "file_name")).alias("m")).select(
        F.col("m.landed_at").alias("landed_at"), F.col("m.file_name").alias("file_name"))
    return routed.join(latest, L.FILE_KEYS, "left_semi")


def replace_table_from_csv(lines: DataFrame, root: str, table: str = "orders") -> DataFrame:
    """Replace a warehouse table with its latest uploaded CSV; return the
    table's rows after the replacement.  Without an upload the table stays as
    it is and a FileNotFoundError is raised."""
    from storelens.sources.warehouse import overwrite_table
    upload = latest_upload(lines, table)
    if upload.isEmpty():
        raise FileNotFoundError(f"no uploaded file for table {table}")
    records = L.parse_clean_records(upload, table)
    columns = [c for c, _ in WAREHOUSE_SCHEMAS[table]]
    return overwrite_table(records.select(*columns), table, root)


# ---------------------------------------------------------------------------
def run_orders_csv_etl(spark, folder):
    from storelens.sources.warehouse import warehouse_dir
    root = warehouse_dir(spark)
    return orders_csv_etl(spread(Tables(spark, folder).landed_lines), f"{root}/orders_processed",
                          f"{root}/orders_errors")


def run_orders_csv_rejects(spark, folder):
    return orders_csv_rejects(parse_order_exports(spread(Tables(spark, folder).landed_lines)))


def run_orders_elt(spark, folder):
    return orders_elt(spread(Tables(spark, folder).landed_lines))


def run_file_validation_etl(spark, folder):
    from storelens.session import new_workspace
    return file_validation_etl(spread(Tables(spark, folder).landed_lines),
                               new_workspace(spark, "record_files"))


def run_entity_file_outputs(spark, folder):
    """The valid and invalid JSON lines written for each record file."""
    from storelens.session import new_workspace
    return entity_file_outputs(spread(Tables(spark, folder).landed_lines), new_workspace(spark, "record_files"))


def run_record_file_issues(spark, folder):
    return record_file_issues(spread(Tables(spark, folder).landed_lines))


def run_read_record_documents(spark, folder):
    return read_record_documents(spread(Tables(spark, folder).landed_lines))


def run_audit_record_files(spark, folder):
    return audit_record_files(spread(Tables(spark, folder).landed_lines))


def run_load_clean_tables(spark, folder):
    from storelens.session import new_workspace
    return load_clean_tables(Tables(spark, folder).landed_lines, new_workspace(spark, "loads"))


def run_replace_table_from_csv(spark, folder):
    from storelens.sources.warehouse import warehouse_dir
    return replace_table_from_csv(Tables(spark, folder).landed_lines,
                                  f"{warehouse_dir(spark)}/replaced")


def run_landed_file_inventory(spark, folder):
    return landed_file_inventory(Tables(spark, folder).landed_lines)


def run_ingest_arrivals(spark, folder):
    """Read the landed lines as a stream until none is waiting; return the
    load audit."""
    from storelens.session import new_workspace
    from storelens.streaming import arrivals
    from storelens.streaming.bus import read_table_stream
    ws = new_workspace(spark, "arrivals")
    lines = read_table_stream(spark, Tables(spark, folder).path("landed_lines"),
                              arrivals.LANDED_SCHEMA)
    arrivals.start_ingest(lines, f"{ws}/tables", f"{ws}/audit", f"{ws}/_checkpoint") \
        .awaitTermination()
    return arrivals.read_audit(spark, f"{ws}/audit")
