"""Validation and routing of message-bus records, batch or streaming.

Each message's ``data`` is parsed once into a variant.  A message is
dead-lettered when it is not a JSON object, lacks a required key, or holds a
value its topic requires to be non-null or convertible; the first failing
check names the error.  Messages that pass are dropped when any top-level key
ending in ``_id`` is null, empty, ``"NULL"``, the number 0 or ``false`` (the
text ``"0"`` passes).  Field names may be French or English.

All of it is column expressions, so the same code serves a bounded table and
a ``readStream`` source.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import json as J
from storelens.functions.text import PLAIN_DECIMAL

PIPELINE_VERSION = "1.0-spark"
RAW_MESSAGE_CHARS = 500


@dataclass(frozen=True)
class Field:
    """One message field: output name, accepted keys (the first is the name
    used in errors), whether it must be present, the value check, and the
    output type."""
    out: str
    keys: tuple[str, ...]
    required: bool = False
    check: str | None = None      # amount | not_null | datetime | integer | date
    type: str = "string"          # string | double | timestamp | bigint | date | json


@dataclass(frozen=True)
class Topic:
    name: str
    id_key: str | None            # entity id for dedup; None keeps every message
    fields: tuple[Field, ...]
    columns: tuple[str, ...] = field(default=())


TOPICS = {
    "orders": Topic("orders", "order_id", (
        Field("order_id", ("order_id",), True),
        Field("client_id", ("client_id",), True),
        Field("total_amount", ("total_amount",), True, "amount", "double"),
        Field("status", ("status",), True, "not_null"),
        Field("order_date", ("date_commande", "order_date"), True, "datetime", "timestamp"),
        Field("payment_method", ("mode_paiement", "payment_method")),
        Field("region", ("region",)),
        Field("produits", ("produits",), type="json"),
    ), ("order_id", "client_id", "total_amount", "status", "order_date", "payment_method",
        "region", "produits")),
    "clients": Topic("clients", "client_id", (
        Field("client_id", ("client_id",), True),
        Field("email", ("email",), True, "not_null"),
        Field("last_name", ("nom", "last_name"), True, "not_null"),
        Field("first_name", ("prenom", "first_name"), True, "not_null"),
        Field("age", ("age",), False, "integer", "bigint"),
        Field("registration_date", ("date_inscription", "registration_date"), False, "date",
              "date"),
        Field("gender", ("sexe", "gender")),
        Field("country", ("pays", "country")),
    ), ("client_id", "last_name", "first_name", "email", "age", "gender", "country",
        "registration_date")),
    "incidents": Topic("incidents", "incident_id", (
        Field("incident_id", ("incident_id",), True),
        Field("client_id", ("client_id",), True),
        Field("category", ("categorie", "category"), True, "not_null"),
        Field("report_date", ("date_signalement", "report_date"), True, "datetime", "timestamp"),
        Field("status", ("statut", "status"), True, "not_null"),
        Field("description", ("description",)),
        Field("priority", ("niveau_priorite", "priority")),
    ), ("incident_id", "client_id", "report_date", "category", "description", "status",
        "priority")),
    "page_views": Topic("page_views", None, (
        Field("session_id", ("session_id",), True),
        Field("client_id", ("client_id",), True),
        Field("page", ("page",), True, "not_null"),
        Field("event_datetime", ("date_heure", "event_datetime"), True, "datetime", "timestamp"),
        Field("duration_seconds", ("duree_seconde", "duration_seconds"), False, "integer",
              "bigint"),
        Field("device", ("appareil", "device")),
        Field("browser", ("navigateur", "browser")),
    ), ("session_id", "client_id", "page", "event_datetime", "duration_seconds", "device",
        "browser")),
}


# ---------------------------------------------------------------------------
# Classification runs in stages: parse each message once, extract each
# field's variant once, then its JSON type and text once, and only then apply
# the checks, which are cheap comparisons on those columns.  Spark keeps the
# stages apart because their expressions are not cheap and are referenced
# several times, so no lookup is repeated per row.

_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _is_null(kind: Column) -> Column:
    return kind == "VOID"


def _is_string(kind: Column) -> Column:
    return kind == "STRING"


def _is_number(kind: Column) -> Column:
    return kind.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def _is_integral(kind: Column) -> Column:
    return kind.isin(*_INTEGRAL) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")


def amount_value(v: Column) -> Column:
    """A JSON number, or text holding a plain decimal number, as a double
    (for a variant that is evaluated once)."""
    kind = J.kind(v)
    text = J.as_text(v)
    return (F.when(_is_number(kind), F.try_variant_get(v, "$", "double"))
            .when(_is_string(kind) & text.rlike(PLAIN_DECIMAL), text.try_cast("double")))


def integer_value(v: Column) -> Column:
    """A whole JSON number, or text of digits, as a bigint."""
    kind, text = J.kind(v), J.as_text(v)
    return (F.when(_is_integral(kind), F.try_variant_get(v, "$", "bigint"))
            .when(_is_string(kind) & text.rlike(r"^[0-9]+$"), text.try_cast("bigint")))


def _fields(parsed: DataFrame, spec: Topic) -> DataFrame:
    """Stage 2: keys and each field's variant."""
    values = [_value(f).alias(f"_v{i}") for i, f in enumerate(spec.fields)]
    return parsed.select("*", J.keys_of(F.col("_obj")).alias("_keys"), *values)


def _value(f: Field) -> Column:
    return F.coalesce(*[J.field(F.col("_obj"), k) for k in f.keys])


def _typed(df: DataFrame, spec: Topic, known: tuple | list = ()) -> DataFrame:
    """Stage 3: each field's JSON type, text and numeric value, unless ``known``."""
    cols = {}
    for i, f in enumerate(spec.fields):
        v = F.col(f"_v{i}")
        cols[f"_k{i}"] = J.kind(v)
        cols[f"_t{i}"] = F.when(J.kind(v) != "VOID", F.try_variant_get(v, "$", "string"))
        if f.type in ("double", "bigint"):
            cols[f"_d{i}"] = F.try_variant_get(v, "$", f.type)
        if f.type == "json":
            cols[f"_j{i}"] = F.to_json(v)
    return df.select("*", *[c.alias(name) for name, c in cols.items() if name not in known])


#: Forms that only :func:`classify` with ``lenient`` takes: 12,50 and 31/12/2023 18:30.
COMMA_DECIMAL = r"^[+-]?[0-9]+,[0-9]+$"
DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"
#: Ids that a record is of use without.
OPTIONAL_IDS = {"page_views": ("client_id",), "incidents": ("order_id",)}


def _converted(i: int, f: Field, lenient: bool = False) -> Column:
    kind, text = F.col(f"_k{i}"), F.col(f"_t{i}")
    if lenient and f.type == "double":
        return F.coalesce(_converted(i, f), F.when(
            _is_string(kind) & text.rlike(COMMA_DECIMAL), F.replace(text, F.lit(","), F.lit(".")).try_cast("double")))
    if lenient and f.type == "timestamp":
        return F.coalesce(_converted(i, f), F.when(
            _is_string(kind) & text.rlike(DAY_FIRST), F.try_to_timestamp(text, F.lit("dd/MM/yyyy HH:mm"))))
    if f.type == "double":
        return (F.when(_is_number(kind), F.col(f"_d{i}"))
                .when(_is_string(kind) & text.rlike(PLAIN_DECIMAL), text.try_cast("double")))
    if f.type == "timestamp":
        return F.when(_is_string(kind), J.iso_datetime(text))
    if f.type == "bigint":
        return (F.when(_is_integral(kind), F.col(f"_d{i}"))
                .when(_is_string(kind) & text.rlike(r"^[0-9]+$"), text.try_cast("bigint")))
    if f.type == "date":
        return F.when(_is_string(kind), J.iso_date(text))
    if f.type == "json":
        return F.when(kind.isNotNull() & ~_is_null(kind), F.col(f"_j{i}"))
    return text


def _passes(i: int, f: Field, converted: Column) -> Column:
    kind = F.col(f"_k{i}")
    if f.check in ("amount", "datetime"):
        return converted.isNotNull()
    if f.check == "not_null":
        return kind.isNotNull() & ~_is_null(kind)
    if f.check in ("integer", "date"):
        return kind.isNull() | _is_null(kind) | converted.isNotNull()
    return F.lit(True)


def _error(spec: Topic, converted: dict[int, Column]) -> Column:
    keys = F.col("_keys")
    missing = F.array_compact(F.array(*[
        F.when(~F.exists(F.array(*[F.lit(k) for k in f.keys]),
                         lambda k: F.array_contains(keys, k)), F.lit(f.keys[0]))
        for f in spec.fields if f.required]))
    error = F.when(F.col("_obj").isNull(), F.lit("Invalid JSON")).when(
        F.size(missing) > 0, F.concat(F.lit("Missing fields: "), F.array_join(missing, ", ")))
    for i, f in enumerate(spec.fields):
        if f.check is None:
            continue
        message = ("Invalid total_amount (not numeric)" if f.check == "amount"
                   else f"Invalid field: {f.keys[0]}")
        error = error.when(~_passes(i, f, converted[i]), F.lit(message))
    return error


def _bad_id(v: Column) -> Column:
    kind = J.kind(v)
    text = F.try_variant_get(v, "$", "string")
    return (_is_null(kind)
            | (_is_string(kind) & text.isin("", "NULL"))
            | (_is_number(kind) & (F.try_variant_get(v, "$", "double") == 0))
            | ((kind == "BOOLEAN") & (text == "false")))


def _null_id(obj: Column, optional: tuple[str, ...] = ()) -> Column:
    entries = F.try_variant_get(obj, "$", "map<string,variant>")
    ids = F.map_values(F.map_filter(entries, lambda k, v: k.endswith("_id") & ~k.isin(*optional)))
    return F.coalesce(F.exists(ids, _bad_id), F.lit(False))


def classify(messages: DataFrame, topic: str, optional_ids: tuple[str, ...] = (), lenient: bool = False) -> DataFrame:
    """Messages of one topic with ``error`` (NULL when valid), ``null_id``,
    ``entity_id``, ``region_present`` (orders) and the topic's typed columns.

    A null in one of ``optional_ids`` does not make a ``null_id``; such an id
    is NULL in its column.  ``lenient`` also takes decimal commas and dates
    that start with the day."""
    spec = TOPICS[topic]
    parsed = messages.where(F.col("topic") == topic).withColumn(
        "_obj", J.parsed_once(F.col("data")))
    staged = _typed(_fields(parsed, spec), spec)
    converted = {i: _converted(i, f, lenient) for i, f in enumerate(spec.fields)}
    for i, f in enumerate(spec.fields):
        if f.out in optional_ids:
            converted[i] = F.when(~_bad_id(F.col(f"_v{i}")), converted[i])
    index = {f.out: i for i, f in enumerate(spec.fields)}
    outs = [converted[index[c]].cast(spec.fields[index[c]].type
                                     if spec.fields[index[c]].type != "json" else "string")
            .alias(c) for c in spec.columns]
    extra = []
    if topic == "orders":
        extra.append(F.array_contains(F.col("_keys"), "region").alias("region_present"))
    entity = (F.col(f"_t{index[spec.id_key]}") if spec.id_key
              else F.lit(None).cast("string"))
    return staged.select(
        "message_id", "topic", "publish_time", "data",
        _error(spec, converted).alias("error"), _null_id(F.col("_obj"), optional_ids).alias("null_id"),
        entity.alias("entity_id"), *outs, *extra)


def by_topic(of_topic: dict[str, Column], otherwise: Column | None = None) -> Column:
    """The value that belongs to the row's topic."""
    out = None
    for topic, value in of_topic.items():
        is_it = F.col("topic") == topic
        out = F.when(is_it, value) if out is None else out.when(is_it, value)
    return out if otherwise is None else out.otherwise(otherwise)


def field_at(i: int) -> Column:
    """The ``i``-th field of the row's own topic as a variant, from ``_obj``."""
    return by_topic({t: _value(spec.fields[i]) for t, spec in TOPICS.items() if i < len(spec.fields)})


def judge(messages: DataFrame) -> DataFrame:
    """Messages of all topics in one scan, each by its topic's rules: what
    :func:`classify` says of them (``error``, ``null_id``, ``entity_id``)
    without the typed columns.  A topic that no stream reads is an error.

    The fields of all topics share the same columns, by their place: a message
    only ever fills those of its own topic."""
    parsed = messages.withColumn("_obj", J.parsed_once(F.col("data")))
    width = max(len(spec.fields) for spec in TOPICS.values())
    valued = parsed.select("*", J.keys_of(F.col("_obj")).alias("_keys"), *[field_at(i).alias(f"_v{i}") for i in range(width)])
    typed = valued
    for spec in TOPICS.values():
        typed = _typed(typed, spec, typed.columns)
    errors = {t: _error(spec, {i: _converted(i, f) for i, f in enumerate(spec.fields)}) for t, spec in TOPICS.items()}
    ids = {t: F.col(f"_t{[f.out for f in spec.fields].index(spec.id_key)}") for t, spec in TOPICS.items() if spec.id_key}
    return typed.select("message_id", "topic", "publish_time", "data", by_topic(errors, F.lit("Unknown topic")).alias("error"),
                        _null_id(F.col("_obj")).alias("null_id"), by_topic(ids).alias("entity_id"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Redelivered copies share a message id and are one message."""
    return messages.dropDuplicates(["message_id"])


def passing(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("error").isNull() & ~F.col("null_id"))


def with_metadata(df: DataFrame, processed_at: Column | None = None,
                  version: str = PIPELINE_VERSION) -> DataFrame:
    return df.withColumn("pipeline_version", F.lit(version)).withColumn(
        "processing_timestamp",
        processed_at if processed_at is not None else F.current_timestamp())


def entity_rows(messages: DataFrame, topic: str, processed_at: Column | None = None) -> DataFrame:
    """The rows a topic's stream writes, computed over a bounded table:
    messages that pass, minus null-id drops, one per entity id; page views
    keep one row per distinct message.  Redelivered copies share their
    entity id, so for entity topics the id dedup also removes them.
    """
    spec = TOPICS[topic]
    ok = passing(classify(messages, topic))
    ok = ok.dropDuplicates(["entity_id" if spec.id_key else "message_id"])
    cols = (["message_id"] if topic == "page_views" else []) + list(spec.columns)
    keep = cols + (["region_present"] if topic == "orders" else [])
    return with_metadata(ok.select(*keep), processed_at)


def null_id_drops(messages: DataFrame) -> DataFrame:
    """``topic, message_id`` of each distinct valid message dropped for a null id."""
    return (judge(messages).where(F.col("error").isNull() & F.col("null_id"))
            .select("topic", "message_id").dropDuplicates(["topic", "message_id"]))


def dead_letters(messages: DataFrame, topics=tuple(TOPICS),
                 processed_at: Column | None = None) -> DataFrame:
    """One row per distinct rejected message of the given topics, keeping the
    message's publish time for alerting."""
    rejected = judge(messages.where(F.col("topic").isin(*topics))).where(F.col("error").isNotNull()).select(
        "message_id", F.col("topic").alias("source"), "error",
        F.substring(F.col("data"), 1, RAW_MESSAGE_CHARS).alias("raw_message"), "publish_time")
    return distinct_messages(rejected).withColumn(
        "timestamp", processed_at if processed_at is not None else F.current_timestamp())
