"""Which traffic sources bring sales: each order is credited to the client's
last visit before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.exact import dec, duck_dec, duck_round_dec, duck_round_ratio, round_dec, round_ratio
from storelens.operators import cleaning as C
from storelens.plans.cleaning import CLEAN_PAGE_VIEWS_SQL, RECOMPUTE_ORDER_TOTALS_SQL
from storelens.plans.sales import is_live
from storelens.sources.tables import Tables


def with_last_visit(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Every row of ``orders(client_id, order_date, ...)`` with the
    ``traffic_source`` of the client's latest visit at or before it; of visits
    of one moment the greatest session counts, then the greatest source.

    Visits and orders are sorted together by client and day and read once, so
    no order meets all visits of its client, and a client with a large share of
    the visits is spread over as many tasks as it has days.  What an earlier
    day leaves comes from one row per client and day."""
    visit = F.struct("event_datetime", "session_id", "traffic_source")
    seen = visits.where("client_id is not null and event_datetime is not null and traffic_source is not null").select(
        "client_id", F.col("event_datetime").alias("at"), visit.alias("visit"), F.lit(None).alias("order"))
    placed = orders.select("client_id", F.col("order_date").alias("at"), F.struct(*orders.columns).alias("order"))
    both = placed.withColumn("visit", F.lit(None).cast(seen.schema["visit"].dataType)).unionByName(
        seen.withColumn("order", F.lit(None).cast(placed.schema["order"].dataType))).withColumn("day", F.to_date("at"))

    # Rows of one moment are peers: a visit counts for an order of that moment.
    by_moment = Window.partitionBy("client_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    that_day = both.withColumn("last", F.max("visit").over(by_moment)).where("order is not null")
    earlier_days = Window.partitionBy("client_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("client_id", "day").agg(F.max("visit").alias("visit")).select(
        "client_id", "day", F.max("visit").over(earlier_days).alias("before")).where("day is not null and before is not null")
    return that_day.join(days, ["client_id", "day"], "left").select(
        "order.*", F.coalesce("last", "before")["traffic_source"].alias("traffic_source"))


def revenue_by_traffic_source(orders: DataFrame, visits: DataFrame) -> DataFrame:
    """Orders, clients, revenue and share of revenue by the source of the last
    visit before each live order; orders without a visit have none."""
    credited = with_last_visit(orders.where(is_live()).select("order_id", "client_id", "order_date", "total_amount"), visits)
    sources = credited.groupBy("traffic_source").agg(
        F.count_distinct("order_id").alias("nb_orders"), F.count_distinct("client_id").alias("nb_clients"),
        F.coalesce(F.sum(dec("total_amount")), F.lit(0)).alias("amount"))
    # A handful of sources: the window holds one small row for each.
    total = F.sum("amount").over(Window.partitionBy())
    return sources.select("traffic_source", "nb_orders", "nb_clients", round_dec("amount", 2).alias("revenue"),
                          round_ratio(F.col("amount") * 100, total, 2).alias("pct_revenue"))


def run_revenue_by_traffic_source(spark, folder):
    """Sales by traffic source over the clean tables."""
    t = Tables(spark, folder)
    orders = C.recompute_order_totals(C.clean_orders(t.shop_orders), C.clean_order_items(t.order_lines))
    return revenue_by_traffic_source(orders, C.clean_page_views(t.page_views))


REVENUE_BY_TRAFFIC_SOURCE_SQL = f"""
WITH o AS (SELECT *, row_number() OVER () AS n FROM ({RECOMPUTE_ORDER_TOTALS_SQL}) WHERE status <> 'Cancelled'),
v AS (SELECT * FROM ({CLEAN_PAGE_VIEWS_SQL})
      WHERE client_id IS NOT NULL AND event_datetime IS NOT NULL AND traffic_source IS NOT NULL),
l AS (SELECT o.n, max({{'at': v.event_datetime, 'session': v.session_id, 'source': v.traffic_source}}) AS visit
      FROM o JOIN v ON v.client_id = o.client_id AND v.event_datetime <= o.order_date GROUP BY o.n),
g AS (SELECT l.visit.source AS traffic_source, count(DISTINCT o.order_id) AS nb_orders,
             count(DISTINCT o.client_id) AS nb_clients, coalesce(sum({duck_dec('o.total_amount')}), 0) AS amount
      FROM o LEFT JOIN l ON o.n = l.n GROUP BY 1)
SELECT traffic_source, CAST(nb_orders AS BIGINT) AS nb_orders, CAST(nb_clients AS BIGINT) AS nb_clients,
       {duck_round_dec('amount', 2)} AS revenue, {duck_round_ratio('amount * 100', 'sum(amount) OVER ()', 2)} AS pct_revenue
FROM g
"""
