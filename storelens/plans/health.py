"""Load verification, freshness, health status and error feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.operators import messages as M
from storelens.plans import files as FILES
from storelens.sources.tables import SHOP_TABLES, Tables, spread

SEVERITY = {"OK": 0, "WARNING": 1, "ERROR": 2}


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table (duplicates and NULL-laden rows included),
    ordered by name.  Each count is a global aggregate of one scan."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in sorted(tables.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in sorted(SHOP_TABLES)) + " ORDER BY table_name"


def table_freshness(orders: DataFrame, order_lines: DataFrame, incidents: DataFrame,
                    page_views: DataFrame, clients: DataFrame, catalog: DataFrame,
                    as_of=None, days: int = 7) -> DataFrame:
    """Recent rows of the fact tables and all rows of the master tables;
    WARNING when a count is zero.  Lines count when their order is recent
    (a semi join, so each line counts once)."""
    cutoff = D.cutoff_ts(as_of, days=days)
    recent_orders = orders.where(F.col("order_date") >= cutoff)
    recent_ids = recent_orders.select("order_id")
    counts = [
        ("shop_orders", recent_orders),
        ("order_lines", order_lines.join(recent_ids, "order_id", "left_semi")),
        ("incidents", incidents.where(F.col("report_date") >= cutoff)),
        ("page_views", page_views.where(F.col("event_datetime") >= cutoff)),
        ("shop_clients", clients),
        ("catalog", catalog),
    ]
    out = None
    for name, df in counts:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("status", F.when(F.col("row_count") == 0, "WARNING").otherwise("OK"))


def table_freshness_sql(as_of=None, days: int = 7) -> str:
    cutoff = f"timezone('UTC', TIMESTAMP '{D.cutoff_date(as_of, days=days)} 00:00:00')"
    return f"""
WITH c AS (
  SELECT 'shop_orders' AS table_name, count(*) AS n FROM shop_orders WHERE order_date >= {cutoff}
  UNION ALL SELECT 'order_lines', count(*) FROM order_lines
    WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_date >= {cutoff})
  UNION ALL SELECT 'incidents', count(*) FROM incidents WHERE report_date >= {cutoff}
  UNION ALL SELECT 'page_views', count(*) FROM page_views WHERE event_datetime >= {cutoff}
  UNION ALL SELECT 'shop_clients', count(*) FROM shop_clients
  UNION ALL SELECT 'catalog', count(*) FROM catalog)
SELECT table_name, CAST(n AS BIGINT) AS row_count,
       CASE WHEN n = 0 THEN 'WARNING' ELSE 'OK' END AS status FROM c
"""


TABLE_FRESHNESS_SQL = table_freshness_sql()


def health_rollup(freshness: DataFrame, dead_letters: DataFrame, rejects: DataFrame,
                  as_of=None, hours: int = 24) -> DataFrame:
    """Checks and an overall status: the worst of ERROR, WARNING, OK.

    Freshness rows become ``freshness:<table>`` checks; dead letters
    published and CSV rejects landed in the ``hours`` before as_of are
    WARNING checks when there are any.  ``overall`` counts non-OK checks.
    """
    end = D.as_of_ts(as_of)
    start = F.to_timestamp(F.lit(
        (D.parse_as_of(as_of) - dt.timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")))

    def recent(df: DataFrame, col: str, name: str) -> DataFrame:
        n = df.where((F.col(col) >= start) & (F.col(col) < end)).agg(
            F.count(F.lit(1)).alias("detail"))
        return n.select(F.lit(name).alias("check_name"),
                        F.when(F.col("detail") > 0, "WARNING").otherwise("OK").alias("status"),
                        "detail")

    checks = (freshness.select(F.concat(F.lit("freshness:"), "table_name").alias("check_name"),
                               "status", F.col("row_count").alias("detail"))
              .unionByName(recent(dead_letters, "publish_time", "dead_letters"))
              .unionByName(recent(rejects, "landed_at", "csv_rejects")))
    severity = F.create_map(*[x for k, v in SEVERITY.items() for x in (F.lit(k), F.lit(v))])
    # Each check runs once: the total is a second grouping of the same rows.
    total = F.grouping("check_name") == 1
    return (checks.rollup("check_name").agg(
        F.max_by("status", severity[F.col("status")]).alias("status"),
        F.when(total, F.count_if(F.col("status") != "OK")).otherwise(F.max("detail")).alias("detail"),
        total.alias("total"))
        .select(F.when(F.col("total"), "overall").otherwise(F.col("check_name")).alias("check_name"), "status", "detail"))


def error_alerts(dead_letters: DataFrame, rejects: DataFrame) -> DataFrame:
    """Stream dead letters and rejected CSV lines in one error schema."""
    stream = dead_letters.select(
        F.concat(F.lit("stream:"), "source").alias("source"), F.col("message_id").alias("ref"),
        F.col("publish_time").alias("event_time"), "error", F.col("raw_message").alias("raw"))
    csv = rejects.select(
        F.lit("csv").alias("source"),
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("ref"),
        F.col("landed_at").alias("event_time"), F.col("validation_error").alias("error"),
        F.col("raw_line").alias("raw"))
    return stream.unionByName(csv)


def latest_alerts(alerts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent alerts for the health report."""
    return alerts.orderBy(F.col("event_time").desc_nulls_last(), "source", "ref").limit(n)


def processed_summary(processed: DataFrame) -> DataFrame:
    return processed.agg(F.count(F.lit(1)).alias("total_records"),
                         F.count_distinct("client_id").alias("unique_clients"),
                         F.max("processed_timestamp").alias("latest_processed"))


def error_breakdown(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("validation_error").agg(
        F.count(F.lit(1)).alias("error_count"),
        F.when(F.col("validation_error").isNull(), 0).otherwise(1).cast("long")
        .alias("unique_errors"))


# ---------------------------------------------------------------------------
def _freshness(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    t = Tables(spark, folder)
    return table_freshness(t.shop_orders, t.order_lines, t.incidents, t.page_views,
                           t.shop_clients, t.catalog, as_of)


def _rejects(spark, folder):
    return FILES.orders_csv_rejects(FILES.parse_order_exports(spread(Tables(spark, folder).landed_lines)))


def run_table_row_counts(spark, folder):
    t = Tables(spark, folder)
    return table_row_counts({name: getattr(t, name) for name in SHOP_TABLES})


def run_table_freshness(spark, folder):
    return _freshness(spark, folder)


def in_window(df: DataFrame, col: str, as_of=None, hours: int = 24) -> DataFrame:
    """Rows whose ``col`` lies in the ``hours`` before as_of (a filter that
    reaches the Parquet scan)."""
    start = (D.parse_as_of(as_of) - dt.timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")
    return df.where((F.col(col) >= F.to_timestamp(F.lit(start))) & (F.col(col) < D.as_of_ts(as_of)))


def run_health_rollup(spark, folder):
    """Only the last day's messages and uploads can raise the error checks,
    so only they are classified; the checks see the same counts as over the
    whole history."""
    t = Tables(spark, folder)
    recent_messages = in_window(t.bus_messages, "publish_time")
    recent_lines = in_window(t.landed_lines, "landed_at")
    rejects = FILES.orders_csv_rejects(FILES.parse_order_exports(recent_lines))
    return health_rollup(_freshness(spark, folder), M.dead_letters(recent_messages), rejects)


def run_error_alerts(spark, folder):
    return error_alerts(M.dead_letters(spread(Tables(spark, folder).bus_messages)),
                        _rejects(spark, folder))


def run_latest_alerts(spark, folder):
    """The five most recent alerts, as shown on the health report."""
    return latest_alerts(run_error_alerts(spark, folder))


def run_processed_summary(spark, folder):
    parsed = FILES.parse_order_exports(spread(Tables(spark, folder).landed_lines))
    return processed_summary(FILES.orders_csv_valid(parsed))


def run_error_breakdown(spark, folder):
    return error_breakdown(_rejects(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _alerts_sql() -> str:
    from storelens.plans.messages import _DUCK_CLASSIFIED
    return f"""
SELECT 'stream:' || topic AS source, message_id AS ref, publish_time AS event_time, error,
       substring(data, 1, 500) AS raw
FROM ({_DUCK_CLASSIFIED}) WHERE error IS NOT NULL
UNION ALL
SELECT 'csv', file_name || ':' || CAST(line_no AS VARCHAR), landed_at, validation_error, raw_line
FROM ({FILES.ORDERS_CSV_REJECTS_SQL})"""


ERROR_ALERTS_SQL = _alerts_sql()

LATEST_ALERTS_SQL = f"""
SELECT * FROM ({ERROR_ALERTS_SQL}) ORDER BY event_time DESC NULLS LAST, source, ref LIMIT 5
"""

PROCESSED_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_records,
       CAST(count(DISTINCT client_id) AS BIGINT) AS unique_clients,
       max(processed_timestamp) AS latest_processed
FROM ({FILES.ORDERS_CSV_ETL_SQL})
"""

ERROR_BREAKDOWN_SQL = f"""
SELECT validation_error, CAST(count(*) AS BIGINT) AS error_count,
       CAST(CASE WHEN validation_error IS NULL THEN 0 ELSE 1 END AS BIGINT) AS unique_errors
FROM ({FILES.ORDERS_CSV_REJECTS_SQL}) GROUP BY validation_error
"""


def health_rollup_sql(as_of=None, hours: int = 24) -> str:
    from storelens.plans.messages import _DUCK_CLASSIFIED
    end = D.parse_as_of(as_of)
    start = end - dt.timedelta(hours=hours)
    lo = f"timezone('UTC', TIMESTAMP '{start:%Y-%m-%d %H:%M:%S}')"
    hi = f"timezone('UTC', TIMESTAMP '{end:%Y-%m-%d %H:%M:%S}')"
    return f"""
WITH f AS ({table_freshness_sql(as_of)}),
d AS (SELECT count(*) AS n FROM ({_DUCK_CLASSIFIED})
      WHERE error IS NOT NULL AND publish_time >= {lo} AND publish_time < {hi}),
r AS (SELECT count(*) AS n FROM ({FILES.ORDERS_CSV_REJECTS_SQL})
      WHERE landed_at >= {lo} AND landed_at < {hi}),
checks AS (
  SELECT 'freshness:' || table_name AS check_name, status, row_count AS detail FROM f
  UNION ALL SELECT 'dead_letters', CASE WHEN n > 0 THEN 'WARNING' ELSE 'OK' END, CAST(n AS BIGINT) FROM d
  UNION ALL SELECT 'csv_rejects', CASE WHEN n > 0 THEN 'WARNING' ELSE 'OK' END, CAST(n AS BIGINT) FROM r)
SELECT * FROM checks
UNION ALL
SELECT 'overall',
       CASE max(CASE status WHEN 'ERROR' THEN 2 WHEN 'WARNING' THEN 1 ELSE 0 END)
            WHEN 2 THEN 'ERROR' WHEN 1 THEN 'WARNING' ELSE 'OK' END,
       CAST(count(*) FILTER (WHERE status <> 'OK') AS BIGINT)
FROM checks
"""


HEALTH_ROLLUP_SQL = health_rollup_sql()
