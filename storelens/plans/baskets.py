"""Products over batch and streamed sales: what is bought together, what leads
to support cases, and how long the stock lasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions.exact import dec, full_sum, round_ratio
from storelens.operators import cleaning as C
from storelens.plans.streamed import canonical_order_lines, latest_accepted, streamed_order_lines
from storelens.session import checkpoint_dir
from storelens.sources.tables import Tables, spread

CANCELLED = ("Cancelled", "Annulée")


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with the orders of each and the
    lift over chance.

    Equal baskets are counted before their pairs are formed, so a basket that
    very many orders share gives each pair once."""
    checkpoint_dir(lines.sparkSession)
    baskets = (lines.where("order_id is not null and product_id != ''").groupBy("order_id")
               .agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    singles = baskets.select(F.explode("basket").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("orders"))
    size = F.size("basket")
    pairs = (baskets.where(size > 1).select("basket", "n", F.posexplode("basket").alias("i", "product_a"))
             .select("n", "product_a", F.explode(F.slice("basket", F.col("i") + 2, size)).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.sum("n").alias("orders_together")))
    total = baskets.agg(F.sum("n")).first()[0] or 0
    return (pairs.join(singles.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(singles.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b")))
                    .alias("lift")))


def product_incidents(order_lines: DataFrame, incidents: DataFrame) -> DataFrame:
    """Share of each product's orders that have an incident, and a defect
    report.  Incidents are reduced to one row per order before they meet lines."""
    troubled = incidents.where("order_id is not null").groupBy("order_id").agg(
        F.max(F.coalesce(F.col("category") == "Defective product", F.lit(False))).alias("defect"))
    ordered = order_lines.where("product_id is not null").select("product_id", "order_id").distinct()
    counts = ordered.join(troubled, "order_id", "left").groupBy("product_id").agg(
        F.count("order_id").alias("orders"), F.count("defect").alias("orders_with_incident"),
        F.count_if("defect").alias("orders_with_defect"))
    return counts.select("*", *[round_ratio(F.col(f"orders_with_{what}") * 100, "orders", 2).alias(f"{what}_pct")
                                for what in ("incident", "defect")])


def stock_cover(catalog: DataFrame, order_lines: DataFrame, orders: DataFrame, messages: DataFrame,
                as_of=None, days: int = 90) -> DataFrame:
    """Days that each product's stock lasts at the pace of the last ``days``
    days, over live batch and streamed orders."""
    end = D.as_of_ts(as_of)

    def live(df: DataFrame) -> DataFrame:
        return df.where(~F.col("status").isin(*CANCELLED) & (F.col("order_date") < end)
                        & (F.col("order_date") >= end - F.make_dt_interval(F.lit(days))))

    batch = order_lines.join(live(orders).select("order_id"), "order_id", "left_semi")
    streamed = streamed_order_lines(live(latest_accepted(messages, "orders")))
    sold = (batch.select("product_id", "quantity").unionByName(streamed.select("product_id", "quantity"))
            .groupBy("product_id").agg(full_sum("quantity").alias("units_sold")))
    units = F.coalesce("units_sold", F.lit(0.0))
    return catalog.dropDuplicates().join(sold, "product_id", "left").select(
        "product_id", "product_name", "category", "stock", units.alias("units_sold"),
        F.when(units > 0, round_ratio(F.col("stock") * days, dec(units), 1)).alias("days_of_cover"))


def run_products_bought_together(spark, folder):
    """Product pairs over all batch and streamed orders."""
    t = Tables(spark, folder)
    return products_bought_together(canonical_order_lines(C.clean_order_items(t.order_lines), spread(t.bus_messages)))


def run_product_incidents(spark, folder):
    """Incident and defect shares of each product's orders."""
    t = Tables(spark, folder)
    return product_incidents(t.order_lines, t.incidents)


def run_stock_cover(spark, folder):
    """Days of stock left for each catalog row."""
    t = Tables(spark, folder)
    return stock_cover(t.catalog, C.clean_order_items(t.order_lines), t.shop_orders, spread(t.bus_messages))
