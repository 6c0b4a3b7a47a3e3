"""JSON checks on message and record text, evaluated inside the JVM.

Text is parsed once into a ``variant``.  A record must be a JSON object: a
broken document, an array, a scalar or empty text is not one, and neither is
an object followed by other text.  Key presence is read from the object's
key set, so a key holding ``null`` is present while an absent key is not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATETIME = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
                r"(\.[0-9]+)?Z?$")


def parse_value(text: Column) -> Column:
    """The text as a variant when it is exactly one JSON value, else NULL.

    The parser ignores what follows a value, so the text is parsed as the
    first of two array elements: with anything but white space around the
    value, the second is not where it should be.  Text that holds the second
    element itself gets its own digest instead, which it cannot hold.
    """
    mark = F.when(text.contains("~end"), F.md5(text)).otherwise("~end")
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    alone = (F.try_variant_get(pair, "$[1]", "string") == mark) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def parse_object(text: Column) -> Column:
    """The text as a variant when it is exactly one JSON object, else NULL."""
    v = parse_value(text)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def parsed_once(text: Column) -> Column:
    """``parse_object`` evaluated exactly once per row.

    Filters on values derived from the parsed object would otherwise be
    pushed beneath the projection that parses it, copying the parse into
    every reference.  A guard that is always true but not deterministic
    (the partition id is never negative) keeps the parse where it is.
    """
    return F.when(F.spark_partition_id() >= 0, parse_object(text))


def keys_of(obj: Column) -> Column:
    """Top-level keys of a parsed object (NULL for a non-object)."""
    return F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>"))


def field(obj: Column, name: str) -> Column:
    """A top-level field as a variant; SQL NULL when absent."""
    return F.try_variant_get(obj, f"$.{_path(name)}", "variant")


def _path(name: str) -> str:
    return name if name.replace("_", "").isalnum() else f"['{name}']"


def kind(value: Column) -> Column:
    """JSON type of a variant value: STRING, BIGINT, DECIMAL(..), DOUBLE,
    BOOLEAN, VOID (null), OBJECT<..>, ARRAY<..>; NULL when absent."""
    return F.schema_of_variant(value)


def is_json_null(value: Column) -> Column:
    return F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """A scalar field as text: strings as they are, numbers and booleans in
    their JSON spelling; NULL for JSON null or absent."""
    return F.when(is_json_null(value), F.lit(None).cast("string")).otherwise(
        F.try_variant_get(value, "$", "string"))


def is_number(value: Column) -> Column:
    k = kind(value)
    return k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def is_string(value: Column) -> Column:
    return kind(value) == "STRING"


def iso_datetime(text: Column) -> Column:
    """Text ``YYYY-MM-DD[ T]HH:MM:SS[.fraction][Z]`` naming a real instant, as
    a UTC timestamp; NULL otherwise."""
    ok = text.rlike(ISO_DATETIME)
    cleaned = F.regexp_replace(F.regexp_replace(text, "Z$", ""), "T", " ")
    return F.when(ok, F.try_to_timestamp(cleaned))


def iso_date(text: Column) -> Column:
    """Text ``YYYY-MM-DD`` naming a real date; NULL otherwise."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))
