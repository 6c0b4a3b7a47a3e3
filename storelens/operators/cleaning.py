"""Cleaning recipes for the six shop tables.

Each recipe applies, in order: drop exact duplicate rows (NULL equal to
NULL), drop rows with a NULL key, then table-specific repairs.  The order
matters for the cleaning report, whose counts are taken after each step.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.exact import dec_product, dec_rest, round_ratio


#: Tasks that group equal rows, per part of the scanned table.
GROUPS_PER_PART = 16


def deal_by(columns: list[str], *tables: DataFrame) -> list[DataFrame]:
    """``tables`` with their rows dealt by ``columns``, so that equal ones of all
    tables meet in one task.  There are more tasks than scanned parts, so that each
    holds little however large the tables are."""
    try:
        parts = [max(1, GROUPS_PER_PART * max(df.rdd.getNumPartitions() for df in tables))]
    except Exception:
        # Sessions without RDD access (remote clients) use their own number of tasks.
        parts = []
    return [df.repartition(*parts, *columns) for df in tables]


def beside_copies(df: DataFrame) -> DataFrame:
    """Rows dealt so that equal ones meet in one task, to be grouped there.

    Few rows have copies, so grouping before the shuffle would hold nearly every
    row of a scanned part in memory and save nothing."""
    return deal_by(df.columns, df)[0]


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row dedup; rows sharing only a key all stay."""
    return beside_copies(df).dropDuplicates()


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.dropna(how="any", subset=keys)


def repair_email(c: Column, mode: str = "safe") -> Column:
    """Undo an '@' that an export turned into 'at'.

    ``safe``: only an email without '@' changes; its last lower-case 'at'
    that is followed somewhere by a '.' becomes '@' (bobatexample.org ->
    bob@example.org).  ``literal``: every 'at' becomes '@' after 'at@' became
    '@', damaging good addresses; kept to reproduce old exports.
    """
    if mode == "literal":
        return F.regexp_replace(F.regexp_replace(c, "at@", "@"), "at", "@")
    fixed = F.regexp_replace(c, r"(?s)^(.*)at(.*\..*)$", "$1@$2")
    return F.when(c.isNotNull() & ~c.contains("@"), fixed).otherwise(c)


def age_in_range(c: Column, lo: float = 14, hi: float = 100) -> Column:
    """Inclusive bounds; NULL ages fail."""
    return F.coalesce(c.between(lo, hi), F.lit(False))


def round_cents_half_even(c: Column) -> Column:
    """Half-even rounding of the scaled double to cents (0.125 -> 0.12,
    1.015 -> 1.01, 2.675 -> 2.68)."""
    return F.rint(c * 100) / 100


@dataclass(frozen=True)
class Recipe:
    """How one table is cleaned."""
    table: str
    keys: list[str]
    cents: list[str] = field(default_factory=list)
    email: str | None = None
    age: str | None = None


RECIPES = {
    "clients": Recipe("clients", ["client_id", "email"], email="email", age="age"),
    "products": Recipe("products", ["product_id", "category"], cents=["unit_price"]),
    "orders": Recipe("orders", ["order_id", "client_id"], cents=["total_amount"]),
    "order_items": Recipe("order_items", ["item_id", "order_id", "product_id"],
                          cents=["unit_price"]),
    "incidents": Recipe("incidents", ["incident_id", "client_id"]),
    "page_views": Recipe("page_views", ["session_id"]),
}


def apply_repairs(df: DataFrame, recipe: Recipe) -> DataFrame:
    """Email repair and cent rounding of a recipe."""
    out = df
    if recipe.email:
        out = out.withColumn(recipe.email, repair_email(F.col(recipe.email)))
    for c in recipe.cents:
        out = out.withColumn(c, round_cents_half_even(F.col(c)))
    return out


def clean(df: DataFrame, recipe: Recipe) -> DataFrame:
    """Apply a recipe to raw rows."""
    out = drop_null_keys(drop_exact_duplicates(df), recipe.keys)
    out = apply_repairs(out, recipe)
    if recipe.age:
        out = out.where(age_in_range(F.col(recipe.age)))
    return out.select(*df.columns)


def clean_clients(df: DataFrame) -> DataFrame:
    return clean(df, RECIPES["clients"])


def clean_products(df: DataFrame) -> DataFrame:
    return clean(df, RECIPES["products"])


def clean_orders(df: DataFrame) -> DataFrame:
    return clean(df, RECIPES["orders"])


def clean_order_items(df: DataFrame) -> DataFrame:
    return clean(df, RECIPES["order_items"])


def clean_incidents(df: DataFrame) -> DataFrame:
    return clean(df, RECIPES["incidents"])


def clean_page_views(df: DataFrame) -> DataFrame:
    return clean(df, RECIPES["page_views"])


def recompute_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Replace each order's total by the half-even cents of the exact sum of
    quantity x unit_price over its lines.  Lines whose product is NULL are
    skipped (all NULL gives 0.0); orders without lines keep their total.
    Lines are reduced to one row per order before the join."""
    totals = (items.groupBy("order_id")
              .agg(F.sum(dec_product("quantity", "unit_price")).alias("_s"),
                   F.sum(dec_rest("quantity", "unit_price")).alias("_rest"))
              .select("order_id", F.coalesce(
                  F.when(F.col("_rest") != 0, round_cents_half_even(F.coalesce(F.col("_s").cast("double"), F.lit(0.0)) + F.col("_rest")))
                  .otherwise(F.bround("_s", 2).cast("double")), F.lit(0.0)).alias("_new")))
    return (orders.join(totals, "order_id", "left")
            .withColumn("total_amount", F.coalesce(F.col("_new"), F.col("total_amount")))
            .select(*orders.columns))


def counts_from_grouped(grouped: DataFrame, recipe: Recipe) -> DataFrame:
    """Stage counts from distinct rows carrying their multiplicity."""
    key_ok = F.lit(True)
    for k in recipe.keys:
        key_ok = key_ok & F.col(k).isNotNull()
    age_ok = age_in_range(F.col(recipe.age)) if recipe.age else F.lit(True)
    return grouped.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("initial_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(~key_ok).alias("null_keys_removed"),
        F.count_if(key_ok & ~age_ok).alias("invalid_age_removed"),
    ).select(
        F.lit(recipe.table).alias("table_name"), "initial_rows",
        (F.col("initial_rows") - F.col("_distinct")).alias("duplicates_removed"),
        "null_keys_removed", "invalid_age_removed",
        (F.col("_distinct") - F.col("null_keys_removed") - F.col("invalid_age_removed"))
        .alias("final_rows"))


def finish_report(counts: DataFrame) -> DataFrame:
    """Add removed rows, retention and a TOTAL row to per-table counts."""
    cols = ["initial_rows", "duplicates_removed", "null_keys_removed", "invalid_age_removed",
            "final_rows"]
    total = counts.agg(*[F.sum(c).alias(c) for c in cols]).select(
        F.lit("TOTAL").alias("table_name"), *cols)
    both = counts.unionByName(total)
    return both.select(
        "table_name", *[F.col(c).cast("long") for c in cols],
        (F.col("initial_rows") - F.col("final_rows")).cast("long").alias("removed_rows"),
        F.coalesce(round_ratio(F.col("final_rows") * 100, "initial_rows", 2), F.lit(0.0))
        .alias("retention_pct")
    ).select("table_name", "initial_rows", "duplicates_removed", "null_keys_removed",
             "invalid_age_removed", "final_rows", "removed_rows", "retention_pct")
