"""Record validation, enrichment and routing for uploaded order exports and
entity record files.

Every operator is a column projection, so parsing, validation and routing of
a line happen in one narrow stage; valid rows and rejects are two filters of
the same projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import json as J
from storelens.functions.text import plain_decimal, strip


def split_fields(line: Column) -> Column:
    """Split on every comma, ignoring quotes (a quoted comma adds a field)."""
    return F.split(line, ",", -1)


def empty_fields_error(fields: list[tuple[str, Column]]) -> Column:
    """``Empty fields: ['id', 'client_id']`` listing blank required fields in
    order, or NULL when none is blank."""
    names = F.array_compact(F.array(*[F.when(strip(F.coalesce(c, F.lit(""))) == "", F.lit(n))
                                      for n, c in fields]))
    listed = F.concat(F.lit("['"), F.array_join(names, "', '"), F.lit("']"))
    return F.when(F.size(names) > 0, F.concat(F.lit("Empty fields: "), listed))


def missing_fields_error(present: Column, required: list[str]) -> Column:
    """``Missing fields: a, b`` listing absent required keys in order."""
    absent = F.array_compact(F.array(*[F.when(~F.array_contains(present, n), F.lit(n))
                                       for n in required]))
    return F.when(F.size(absent) > 0, F.concat(F.lit("Missing fields: "),
                                               F.array_join(absent, ", ")))


# Amount bands: (lower bound exclusive, name), highest first, and the default.
AMOUNT_BANDS = ((500, "premium"), (100, "standard"))
AMOUNT_DEFAULT = "basic"
# The two-band variant of the setup guide: high above 100, else low.
AMOUNT_BANDS_HIGH_LOW = ((100, "high"),)


def categorize_amount(amount_text: Column, bands=AMOUNT_BANDS,
                      default: str = AMOUNT_DEFAULT) -> tuple[Column, Column]:
    """``total_amount_numeric`` (0.0 when not a plain decimal) and
    ``amount_category``: the first band whose bound the amount exceeds,
    else ``default``; unknown when the text is not a number.  With the
    default bands: premium above 500, standard above 100, else basic."""
    value = plain_decimal(amount_text)
    numeric = F.coalesce(value, F.lit(0.0))
    category = F.when(value.isNull(), "unknown")
    for bound, name in bands:
        category = category.when(value > bound, name)
    return numeric, category.otherwise(default)


def normalize_status(status: Column) -> Column:
    return F.lower(strip(status))


def scrub(df: DataFrame, drop=("internal_id", "debug_info")) -> DataFrame:
    """Remove sensitive fields and strip every string column."""
    kept = df.drop(*[c for c in drop if c in df.columns])
    return kept.select(*[strip(F.col(c)).alias(c) if t == "string" else F.col(c)
                         for c, t in kept.dtypes])


def rule_for_keys(keys: Column) -> Column:
    """Required keys chosen by a record's shape, first match wins: an order
    needs order_id, client_id, total_amount, status; an incident
    client_id, incident_id; a page view session_id, client_id, page; anything
    else client_id."""
    def has(k: str) -> Column:
        return F.array_contains(keys, k)

    order = F.array(*[F.lit(k) for k in ("order_id", "client_id", "total_amount", "status")])
    incident = F.array(F.lit("client_id"), F.lit("incident_id"))
    view = F.array(F.lit("session_id"), F.lit("client_id"), F.lit("page"))
    return (F.when(has("order_id"), order)
            .when(has("client_id") & has("incident_id"), incident)
            .when(has("session_id"), view)
            .otherwise(F.array(F.lit("client_id"))))


def shape_error(keys: Column) -> Column:
    """``Missing fields: a, b`` for the rule picked by the record's shape."""
    rule = rule_for_keys(keys)
    absent = F.filter(rule, lambda k: ~F.array_contains(keys, k))
    return F.when(F.size(absent) > 0,
                  F.concat(F.lit("Missing fields: "), F.array_join(absent, ", ")))


def json_keys(text: Column) -> Column:
    return J.keys_of(J.parse_object(text))


def conform_to_schema(df: DataFrame, fields: list[tuple[str, str, bool]]) -> DataFrame:
    """Cast each sink column to its type and check required ones.

    ``fields`` holds (name, Spark SQL type, required).  A value that does not
    convert, or a required value that is NULL, sets ``error`` to
    ``Invalid field: <name>`` for the first such column; the row keeps the
    typed columns (NULL where the cast failed).
    """
    error = None
    typed = []
    for name, sql_type, required in fields:
        raw = F.col(name) if name in df.columns else F.lit(None)
        value = raw.cast("string").try_cast(sql_type) if sql_type != "string" else raw.cast("string")
        bad = (raw.isNotNull() & value.isNull())
        if required:
            bad = bad | raw.isNull()
        error = F.when(bad, F.lit(f"Invalid field: {name}")) if error is None else \
            error.when(bad, F.lit(f"Invalid field: {name}"))
        typed.append(value.alias(name))
    return df.select(*typed, error.alias("error"))
