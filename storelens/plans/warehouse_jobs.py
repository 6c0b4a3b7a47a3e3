"""Warehouse jobs: table creation and initial load, SQL views, snapshot
refreshes and partition retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.plans import customers, products, sales, support, web
from storelens.schemas import RAW_TABLE_OF, WAREHOUSE_SCHEMAS
from storelens.session import failures, new_workspace, run_concurrently
from storelens.sources import warehouse as W
from storelens.sources.tables import Tables


def load_into_tables(spark: SparkSession, raw: dict[str, DataFrame], root: str,
                     database: str = "shop") -> DataFrame:
    """Append rows to the tables made by ``create_tables`` (day-partitioned,
    clustered files under ``root``), register the new partitions in the
    catalog, and report the rows loaded per table."""
    def load(table, df):
        def job():
            cols = [c for c, _ in WAREHOUSE_SCHEMAS[table]]
            W.append_table(df.select(*cols), table, root)
            if W.TABLE_LAYOUT[table][0]:
                spark.catalog.recoverPartitions(f"{database}.{table}")
        return job

    outcomes = run_concurrently({table: load(table, df) for table, df in raw.items()})
    if failures(outcomes):
        raise RuntimeError(f"loading failed: {failures(outcomes)}")
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(table).alias("table_name"), "row_count")
              for table, df in raw.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def run_create_warehouse_tables(spark, folder):
    """Create the six partitioned, clustered and labelled tables (replacing
    existing ones), load the shop's rows, and describe the result."""
    root = new_workspace(spark, "warehouse_tables")
    described = W.create_tables(spark, root, replace=True)
    t = Tables(spark, folder)
    loaded = load_into_tables(spark, {table: getattr(t, src) for table, src in RAW_TABLE_OF.items()},
                              root)
    return described.join(loaded, "table_name")


VIEWS = {
    "v_revenue_by_region": lambda t: sales.revenue_by_region(t.shop_orders, t.shop_clients),
    "v_inactive_clients": lambda t: customers.inactive_clients(t.shop_orders, t.shop_clients),
    "v_top_products": lambda t: products.top_products(t.order_lines, t.catalog, t.shop_orders),
    "v_recurring_incidents": lambda t: support.recurring_incidents(t.incidents),
    "v_navigation_funnel": lambda t: web.navigation_funnel(t.page_views),
    "v_weekly_kpis": lambda t: sales.weekly_kpis(t.shop_orders),
    "v_client_360": lambda t: customers.client_360(t.shop_clients, t.shop_orders, t.incidents,
                                                   t.page_views),
}


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register the seven analytics views for SQL users of this session."""
    t = Tables(spark, folder)
    for name, build in VIEWS.items():
        build(t).createOrReplaceTempView(name)
    return list(VIEWS)


def run_register_analytics_views(spark, folder):
    """Register the views, then query each through SQL: one row per view
    with its row count."""
    names = register_views(spark, folder)
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names))


def run_expire_partitions(spark, folder):
    return W.expire_partitions(Tables(spark, folder).page_views, "event_datetime", 365)


def expire_partitions_sql(as_of=None, keep_days: int = 365) -> str:
    cutoff = D.cutoff_date(as_of, days=keep_days)
    return f"""
SELECT CAST(timezone('UTC', event_datetime) AS DATE) AS partition_date,
       CAST(count(*) AS BIGINT) AS row_count
FROM page_views WHERE timezone('UTC', event_datetime) < TIMESTAMP '{cutoff} 00:00:00'
GROUP BY 1
"""


EXPIRE_PARTITIONS_SQL = expire_partitions_sql()


VIEW_SQL = {
    "v_revenue_by_region": sales.REVENUE_BY_REGION_SQL,
    "v_inactive_clients": customers.INACTIVE_CLIENTS_SQL,
    "v_top_products": products.TOP_PRODUCTS_SQL,
    "v_recurring_incidents": support.RECURRING_INCIDENTS_SQL,
    "v_navigation_funnel": web.NAVIGATION_FUNNEL_SQL,
    "v_weekly_kpis": sales.WEEKLY_KPIS_SQL,
    "v_client_360": customers.CLIENT_360_SQL,
}

REGISTER_ANALYTICS_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({sql})"
    for name, sql in VIEW_SQL.items())
