"""What cleaning takes out of the shop tables, and which links it leaves broken."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators import cleaning as C
from storelens.plans.cleaning import raw_tables

#: Rows written from one counted group at a time.
COPIES_AT_ONCE = 1000


def _reason(recipe: C.Recipe) -> Column:
    """Why cleaning drops a distinct row, or null if it stays."""
    missing = reduce(Column.__or__, [F.col(key).isNull() for key in recipe.keys])
    reason = F.when(missing, "null_key")
    return reason.when(~C.age_in_range(F.col(recipe.age)), "invalid_age") if recipe.age else reason


def removed_rows(raw: DataFrame, recipe: C.Recipe) -> DataFrame:
    """One row per row that cleaning removes from one table.

    Of n equal rows, n - 1 are duplicates; what is left of them may be removed
    for another reason.  Equal rows are counted, and written out again in
    portions that are dealt over all tasks, so that one row with very many
    copies is no burden to a single task."""
    counted = C.beside_copies(raw).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    nulls = F.concat_ws(", ", *[F.when(F.col(key).isNull(), key) for key in recipe.keys])
    row = counted.select(
        F.lit(recipe.table).alias("table_name"), F.col(recipe.keys[0]).alias("row_id"), _reason(recipe).alias("reason"),
        nulls.alias("nulls"), (F.col("_copies") - 1).alias("spare"),
        F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"}).alias("record"))
    portions = (row.where("spare > 0").select("table_name", "row_id", "record", "spare", F.explode(
        F.sequence(F.lit(0), F.floor((F.col("spare") - 1) / COPIES_AT_ONCE))).alias("portion"))
        .repartition(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    portion = F.least(F.lit(COPIES_AT_ONCE), F.col("spare") - F.col("portion") * COPIES_AT_ONCE).cast("int")
    duplicates = portions.select(
        "table_name", "row_id", F.lit("duplicate").alias("reason"), F.lit(None).cast("string").alias("null_columns"), "record",
        F.explode(F.array_repeat(F.lit(1), portion))).drop("col")
    return duplicates.unionByName(row.where("reason is not null").select(
        "table_name", "row_id", "reason", F.when(F.col("reason") == "null_key", F.col("nulls")).alias("null_columns"), "record"))


def cleaning_removals(raw: dict[str, DataFrame]) -> DataFrame:
    """Every row that cleaning removes from the shop tables, with the step that
    removes it and the row as JSON, so that its source can be mended.  ``raw``
    maps warehouse table names to raw rows."""
    return reduce(DataFrame.unionByName, [removed_rows(raw[table], recipe) for table, recipe in C.RECIPES.items()])


def run_cleaning_removals(spark, folder):
    """Rows removed from the six shop tables, with reasons."""
    return cleaning_removals(raw_tables(spark, folder))


# ---------------------------------------------------------------------------
#: Child table and column, by parent table.
LINKS = {
    "clients": [("orders", "client_id"), ("incidents", "client_id"), ("page_views", "client_id")],
    "orders": [("order_items", "order_id"), ("incidents", "order_id")],
    "products": [("order_items", "product_id")],
}


def link_integrity(raw: dict[str, DataFrame]) -> DataFrame:
    """How many cleaned rows point to a parent that exists, that cleaning
    removed, or that never was: one row per link.

    Children are counted per id before they meet the parents, and all links to
    a parent table share one join with its ids.  An id is clean if one of its
    raw rows passes the recipe, so parents need not be cleaned for this."""
    cleaned = {table: C.clean(raw[table], C.RECIPES[table]) for table in ("orders", "incidents", "page_views", "order_items")}
    judged = []
    for parent, children in LINKS.items():
        references = reduce(DataFrame.unionByName, [
            cleaned[table].groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("link", F.lit(f"{table}.{column}")) for table, column in children])
        recipe = C.RECIPES[parent]
        known = raw[parent].groupBy(F.col(recipe.keys[0]).alias("id")).agg(
            F.max(_reason(recipe).isNull()).alias("clean")).where("id is not null")
        judged.append(references.join(known, "id", "left").select("link", "id", "n", "clean"))
    found = reduce(DataFrame.unionByName, judged)
    empty = F.coalesce(F.col("id") == "", F.lit(True))
    state = (F.when(empty, "no_reference").when(F.col("clean"), "linked")
             .when(F.col("clean").isNotNull(), "removed_parent").otherwise("unknown_parent"))
    groups = ["no_reference", "linked", "removed_parent", "unknown_parent"]
    counts = found.withColumn("state", state).groupBy("link").agg(
        F.sum("n").alias("child_rows"), *[F.sum(F.when(F.col("state") == g, F.col("n")).otherwise(0)).alias(g) for g in groups],
        F.count_if(F.col("state").isin("removed_parent", "unknown_parent")).alias("orphan_ids"))
    columns = ["child_rows", *groups, "orphan_ids"]
    spark = found.sparkSession
    links = spark.createDataFrame([(f"{t}.{c}",) for children in LINKS.values() for t, c in children], "link string")
    return links.join(counts, "link", "left").fillna(0, columns).select("link", *columns)


def run_link_integrity(spark, folder):
    """The six links between the shop tables after cleaning."""
    return link_integrity(raw_tables(spark, folder))
