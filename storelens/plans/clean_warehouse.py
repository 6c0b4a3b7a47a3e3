"""The whole batch run: clean the shop tables, load them, and refresh every
report and snapshot from the clean rows.

Each run writes into a folder of its own, reports from that run's tables only.
Names are pointed to the new run at the very end, after all of it is stored, so
a failed run leaves the last one in place and no report mixes two runs.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.exact import full_sum
from storelens.operators import cleaning as C
from storelens.plans import customers, sales
from storelens.plans.cleaning import raw_tables
from storelens.plans.warehouse_jobs import VIEWS
from storelens.schemas import RAW_TABLE_OF
from storelens.session import failures, new_workspace, run_concurrently
from storelens.sources import warehouse as W

SNAPSHOTS = {
    "daily_kpis": lambda t, as_of: sales.daily_kpis(t.shop_orders, as_of),
    "rfm_segments": lambda t, as_of: customers.rfm_segments(t.shop_clients, t.shop_orders, as_of),
}

#: The amount that is summed over an item's rows, to compare runs by.
CONTROL_COLUMNS = {
    "orders": "total_amount", "revenue_by_region": "revenue", "top_products": "revenue", "weekly_kpis": "revenue",
    "inactive_clients": "historical_revenue", "client_360": "total_revenue", "daily_kpis": "daily_revenue",
    "rfm_segments": "monetary_value",
}


def _store_all(items: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the items side by side, and return them as stored."""
    def write(name: str, df: DataFrame):
        return lambda: df.write.parquet(f"{folder}/{name}")

    outcomes = run_concurrently({name: write(name, df) for name, df in items.items()})
    if failures(outcomes):
        raise RuntimeError(f"nothing was published: {failures(outcomes)}")
    return {name: df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}") for name, df in items.items()}


def _by_day(df: DataFrame, table: str) -> DataFrame:
    """Rows laid out so that each file holds a range of days: readers skip
    files by their statistics, without a folder for each day."""
    return W.clustered(W.with_day_partition(df, table), table).select(*df.columns)


def _control_total(name: str, kind: str, df: DataFrame) -> DataFrame:
    column = CONTROL_COLUMNS.get(name)
    total = F.coalesce(full_sum(column), F.lit(0.0)) if column else F.lit(None).cast("double")
    return df.agg(F.count(F.lit(1)).alias("row_count"), total.alias("control_total")).select(
        F.lit(name).alias("item_name"), F.lit(kind).alias("kind"), "row_count", "control_total")


def publish(spark: SparkSession, items: dict[str, str], database: str) -> None:
    """Point each name of ``database`` to its stored rows."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, path in items.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{path}`")


def build_clean_warehouse(raw: dict[str, DataFrame], root: str, database: str = "clean_shop", as_of=None) -> DataFrame:
    """Clean ``raw`` (by warehouse table name), store tables, reports and
    snapshots in ``root``, which must be new for each run, and publish them by
    name in ``database``.  Returns one row per item with its number of rows
    and, where it has amounts, their sum."""
    clean = {table: C.clean(raw[table], recipe) for table, recipe in C.RECIPES.items()}
    clean["orders"] = C.recompute_order_totals(clean["orders"], clean["order_items"])
    tables = _store_all({table: _by_day(df, table) for table, df in clean.items()}, f"{root}/tables")
    shop = SimpleNamespace(**{RAW_TABLE_OF[table]: df for table, df in tables.items()})
    reports = _store_all({name.removeprefix("v_"): build(shop) for name, build in VIEWS.items()}, f"{root}/reports")
    snapshots = _store_all({name: build(shop, as_of) for name, build in SNAPSHOTS.items()}, f"{root}/snapshots")

    totals, paths = None, {}
    for kind, items in (("table", tables), ("report", reports), ("snapshot", snapshots)):
        for name, df in items.items():
            paths[name] = f"{root}/{kind}s/{name}"
            part = _control_total(name, kind, df)
            totals = part if totals is None else totals.unionByName(part)
    totals = _store_all({"control_totals": totals}, root)["control_totals"]
    publish(raw["orders"].sparkSession, paths, database)
    return totals


def run_build_clean_warehouse(spark, folder):
    """Clean, load and report in one run; control totals of its 15 items."""
    return build_clean_warehouse(raw_tables(spark, folder), new_workspace(spark, "clean_warehouse"))
