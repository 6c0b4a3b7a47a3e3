"""Product reports over order lines, the catalog and orders.

Orders are first reduced to one row per order id (rows and cancelled rows),
so a line meets its order once and the many-to-many pairing of the shipped
definitions becomes a multiplication.  The catalog is small and fixed-size in
practice.  Lines are aggregated per product before they meet it, so a very
popular product is combined map-side and never forms one huge join group.
Counting a product's orders takes a group for nearly every line, so lines and
orders are dealt to more tasks the larger they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.exact import (
    REPEATS, dec, dec_product, dec_rest, duck_dec, duck_dec_product, duck_round_dec, duck_round_ratio,
    round_ratio, rounded, unrounded)
from storelens.operators.cleaning import deal_by
from storelens.sources.tables import Tables


def _order_rows(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("status") == "Cancelled").alias("n_cancelled"))


def _catalog_rows(catalog: DataFrame, *columns: str) -> DataFrame:
    """Distinct catalog entries and how often each is listed: a product listed
    twice counts its lines twice."""
    return catalog.groupBy("product_id", *columns).agg(F.count(F.lit(1)).alias("listed"))


def _per_listing(c: str) -> Column:
    """A product's figure for each catalog row that lists it.  Almost all have
    one, and keep every digit."""
    many = F.col(c) * F.col("listed")
    if c == "rev":
        many = many.try_cast("decimal(38,12)")
    return F.when(F.col("listed") == 1, F.col(c)).otherwise(many)


def top_products(order_lines: DataFrame, catalog: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product over all orders: distinct orders, units, revenue, mean line
    price, share of cancelled line pairs and revenue rank in its category."""
    order_lines, orders = deal_by(["order_id"], order_lines, orders)
    pairs = order_lines.where(F.col("product_id").isNotNull()).join(_order_rows(orders), "order_id")
    k = F.col("n_rows")
    g = pairs.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("nb_orders"),
        F.sum(dec("quantity") * k).alias("qty"),
        F.sum(dec_product("quantity", "unit_price") * k.cast(REPEATS)).alias("rev"),
        F.sum(dec_rest("quantity", "unit_price") * k).alias("rest"),
        F.sum(dec("unit_price") * k).alias("price_sum"),
        F.sum(F.when(F.col("unit_price").isNotNull(), k)).alias("price_n"),
        F.sum("n_cancelled").alias("cancelled"),
        F.sum(k).alias("n_pairs"))
    g = (g.join(_catalog_rows(catalog, "product_name", "category"), "product_id")
         .withColumns({c: _per_listing(c) for c in ("qty", "rev", "rest")}))
    rank = F.rank().over(Window.partitionBy("category").orderBy(unrounded("rev", "rest").desc_nulls_last()))
    return g.select(
        "product_id", "product_name", "category", "nb_orders",
        F.col("qty").cast("double").alias("qty_sold"),
        rounded(F.col("rev"), F.col("rest"), 2).alias("revenue"),
        round_ratio("price_sum", "price_n", 2).alias("avg_price"),
        round_ratio("cancelled", "n_pairs", 4).alias("cancellation_rate"),
        rank.cast("long").alias("rank_in_category"))


TOP_PRODUCTS_SQL = f"""
WITH p AS (
  SELECT l.order_id, l.quantity, l.unit_price, c.product_id, c.product_name, c.category, o.status
  FROM order_lines l JOIN catalog c ON l.product_id = c.product_id
  JOIN shop_orders o ON l.order_id = o.order_id),
g AS (
  SELECT product_id, product_name, category, count(DISTINCT order_id) AS nb,
         sum({duck_dec('quantity')}) AS qty, sum({duck_dec_product('quantity', 'unit_price')}) AS rev,
         sum({duck_dec('unit_price')}) AS ps, count(unit_price) AS pn,
         count(*) FILTER (WHERE status = 'Cancelled') AS canc, count(*) AS n
  FROM p GROUP BY product_id, product_name, category)
SELECT product_id, product_name, category, CAST(nb AS BIGINT) AS nb_orders,
       CAST(qty AS DOUBLE) AS qty_sold, {duck_round_dec('rev', 2)} AS revenue,
       {duck_round_ratio('ps', 'pn', 2)} AS avg_price,
       {duck_round_ratio('canc', 'n', 4)} AS cancellation_rate,
       CAST(rank() OVER (PARTITION BY category ORDER BY rev DESC NULLS LAST) AS BIGINT) AS rank_in_category
FROM g
"""


def product_performance(catalog: DataFrame, order_lines: DataFrame,
                        orders: DataFrame) -> DataFrame:
    """Per catalog product with revenue: revenue, units, cancellation rate per
    distinct matched order, and revenue rank within its category.

    Catalog rows without lines have no revenue, rank after every product with
    revenue and are filtered out, so an inner join gives the same result as
    the left join of the definition while keeping the big side streamed.
    """
    orders_1 = _order_rows(orders)
    lines = (order_lines.where(F.col("product_id").isNotNull()).join(orders_1, "order_id", "left")
             .select("product_id", "quantity", "unit_price",
                     F.coalesce("n_rows", F.lit(1)).alias("k"),
                     F.coalesce("n_cancelled", F.lit(0)).alias("canc"),
                     F.when(F.col("n_rows").isNotNull(), F.col("order_id")).alias("matched")))
    g = (lines.groupBy("product_id")
         .agg(F.sum(dec_rest("quantity", "unit_price") * F.col("k")).alias("rest"),
              F.sum(dec_product("quantity", "unit_price") * F.col("k").cast(REPEATS)).alias("rev"),
              F.sum(dec("quantity") * F.col("k")).alias("units"),
              F.sum("canc").alias("canc"),
              F.count_distinct("matched").alias("n_orders"))
         .join(_catalog_rows(catalog, "category"), "product_id")
         .withColumns({c: _per_listing(c) for c in ("rev", "rest", "units", "canc")}))
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.col("revenue").desc_nulls_last()))
    return (g.withColumn("revenue", unrounded("rev", "rest")).withColumn("rank_in_category", rank.cast("long"))
            .where(F.col("revenue") > 0)
            .select("product_id", "category", "revenue",
                    F.col("units").cast("double").alias("units_sold"),
                    round_ratio(F.col("canc") * 100, "n_orders", 2).alias("cancellation_rate"),
                    "rank_in_category"))


PRODUCT_PERFORMANCE_SQL = f"""
WITH p AS (
  SELECT c.product_id, c.category, l.order_id, l.quantity, l.unit_price, o.order_id AS matched,
         o.status
  FROM catalog c LEFT JOIN order_lines l ON l.product_id = c.product_id
  LEFT JOIN shop_orders o ON l.order_id = o.order_id),
g AS (
  SELECT product_id, category, sum({duck_dec_product('quantity', 'unit_price')}) AS rev,
         sum({duck_dec('quantity')}) AS units,
         count(*) FILTER (WHERE status = 'Cancelled') AS canc, count(DISTINCT matched) AS n
  FROM p GROUP BY product_id, category),
r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY rev DESC NULLS LAST) AS rk FROM g)
SELECT product_id, category, CAST(rev AS DOUBLE) AS revenue, CAST(units AS DOUBLE) AS units_sold,
       {duck_round_ratio('canc * 100', 'n', 2)} AS cancellation_rate,
       CAST(rk AS BIGINT) AS rank_in_category
FROM r WHERE rev > 0
"""


def top_products_by_revenue(order_lines: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product names with the largest line revenue (ties by name).

    Lines without a catalog name are dropped, so the name lookup is an inner
    join; the top-k runs as a per-partition top-k and a final merge.
    """
    sold = order_lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum(dec_product("quantity", "unit_price")).alias("rev"),
        F.sum(dec_rest("quantity", "unit_price")).alias("rest"))
    g = (sold.join(catalog.where(F.col("product_name").isNotNull()).select("product_id", "product_name"), "product_id")
         .groupBy("product_name").agg(F.sum("rev").alias("rev"), F.sum("rest").alias("rest")))
    return (g.select("product_name", unrounded("rev", "rest").alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("product_name").asc()).limit(k))


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT c.product_name, CAST(sum({duck_dec_product('l.quantity', 'l.unit_price')}) AS DOUBLE) AS revenue
FROM order_lines l JOIN catalog c ON l.product_id = c.product_id
WHERE c.product_name IS NOT NULL
GROUP BY c.product_name
ORDER BY sum({duck_dec_product('l.quantity', 'l.unit_price')}) DESC NULLS LAST, c.product_name
LIMIT 5
"""


def run_top_products(spark, folder):
    t = Tables(spark, folder)
    return top_products(t.order_lines, t.catalog, t.shop_orders)


def run_product_performance(spark, folder):
    t = Tables(spark, folder)
    return product_performance(t.catalog, t.order_lines, t.shop_orders)


def run_top_products_by_revenue(spark, folder):
    t = Tables(spark, folder)
    return top_products_by_revenue(t.order_lines, t.catalog)
