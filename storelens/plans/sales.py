"""Sales reports over the order table.

"Live" orders are those whose status is not NULL and not exactly
``'Cancelled'`` (case and spaces matter, so ``'cancelled'`` is live).  Money is
summed exactly (see ``functions.exact``) and rounded half away from zero.
Every report aggregates before any window, so windows only ever run over
small per-period results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions.exact import (
    dec, dec_sum, duck_dec, duck_round_dec, duck_round_ratio, duck_utc, full_sum, round_dec,
    round_ratio, rounded_sum)
from storelens.operators.ranking import exact_percentile
from storelens.sources.tables import Tables


def is_live(status: str = "status") -> Column:
    return F.col(status).isNotNull() & (F.col(status) != F.lit("Cancelled"))


# ---------------------------------------------------------------------------
def revenue_by_region(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Live revenue by client country, order region and month.

    Each live order pairs with every client row of its id.  Client rows are
    first collapsed to (client_id, country, copies), so a duplicated client
    repeats an order's amount through a multiplication instead of extra rows.
    """
    live = orders.where(is_live()).select(
        "client_id", "region", "order_id",
        D.month_start_ts("order_date").alias("month"), dec("total_amount").alias("amt"))
    owners = clients.groupBy("client_id", "country").agg(F.count(F.lit(1)).alias("copies"))
    groups = (live.join(owners, "client_id")
              .groupBy("country", "region", "month")
              .agg(F.count_distinct("order_id").alias("nb_orders"),
                   F.sum(F.col("amt") * F.col("copies")).alias("rev"),
                   F.sum(F.when(F.col("amt").isNotNull(), F.col("copies"))).alias("n_amt")))
    total = F.sum("rev").over(Window.partitionBy())
    return groups.select(
        "country", "region", "month", "nb_orders",
        round_dec("rev", 2).alias("revenue"),
        round_ratio("rev", "n_amt", 2).alias("avg_basket"),
        round_ratio(F.col("rev"), total, 4).alias("pct_global_revenue"))


REVENUE_BY_REGION_SQL = f"""
WITH j AS (
  SELECT c.country, o.region, date_trunc('month', {duck_utc('o.order_date')}) AS m,
         o.order_id, {duck_dec('o.total_amount')} AS amt
  FROM shop_orders o JOIN shop_clients c ON o.client_id = c.client_id
  WHERE o.status IS NOT NULL AND o.status <> 'Cancelled'),
g AS (
  SELECT country, region, m, count(DISTINCT order_id) AS nb, sum(amt) AS rev, count(amt) AS n
  FROM j GROUP BY country, region, m)
SELECT country, region, {duck_utc('m')} AS month, CAST(nb AS BIGINT) AS nb_orders,
       {duck_round_dec('rev', 2)} AS revenue,
       {duck_round_ratio('rev', 'n', 2)} AS avg_basket,
       {duck_round_ratio('rev', 'sum(rev) OVER ()', 4)} AS pct_global_revenue
FROM g
"""


# ---------------------------------------------------------------------------
def _weekly(orders: DataFrame) -> DataFrame:
    """Live orders by ISO Monday: counts and revenue rounded to cents (decimal)."""
    return (orders.where(is_live())
            .select(D.iso_monday("order_date").alias("week"), "order_id", "client_id",
                    dec("total_amount").alias("amt"))
            .groupBy("week")
            .agg(F.count_distinct("order_id").alias("nb_orders"),
                 F.round(F.sum("amt"), 2).alias("rev2"),
                 F.count_distinct("client_id").alias("active_clients")))


def weekly_kpis(orders: DataFrame) -> DataFrame:
    """Weekly live orders, revenue and active clients with week-over-week growth.

    Growth compares the rounded revenue with the previous week that has a
    row; an empty week is skipped, and the NULL week sorts first.
    """
    weekly = _weekly(orders)
    prev = F.lag("rev2").over(Window.orderBy(F.col("week").asc_nulls_first()))
    return (weekly.withColumn("prev2", prev)
            .select("week", "nb_orders", F.col("rev2").cast("double").alias("revenue"),
                    "active_clients",
                    F.col("prev2").cast("double").alias("prev_week_revenue"),
                    round_ratio((F.col("rev2") - F.col("prev2")) * 100, F.col("prev2"), 2)
                    .alias("growth_pct"))
            .orderBy(F.col("week").asc_nulls_first()))


_WEEKLY_CTE = f"""
w AS (
  SELECT CAST(date_trunc('week', {duck_utc('order_date')}) AS DATE) AS week,
         CAST(count(DISTINCT order_id) AS BIGINT) AS nb_orders,
         CAST({duck_round_dec(f"sum({duck_dec('total_amount')})", 2)} AS DECIMAL(38,2)) AS rev2,
         CAST(count(DISTINCT client_id) AS BIGINT) AS active_clients
  FROM shop_orders WHERE status IS NOT NULL AND status <> 'Cancelled'
  GROUP BY 1)"""

WEEKLY_KPIS_SQL = f"""
WITH {_WEEKLY_CTE},
l AS (SELECT *, lag(rev2) OVER (ORDER BY week NULLS FIRST) AS prev2 FROM w)
SELECT week, nb_orders, CAST(rev2 AS DOUBLE) AS revenue, active_clients,
       CAST(prev2 AS DOUBLE) AS prev_week_revenue,
       {duck_round_ratio('(rev2 - prev2) * 100', 'prev2', 2)} AS growth_pct
FROM l ORDER BY week NULLS FIRST
"""


def rolling_revenue(orders: DataFrame, weeks: int = 4) -> DataFrame:
    """Rolling mean and sample variance of weekly live revenue.

    The frame holds the weeks with a row among this and the previous
    ``weeks - 1`` calendar weeks.  Weekly revenues are whole cents, so the
    moments are exact integers and each statistic is a single division.
    """
    weekly = _weekly(orders).where(F.col("week").isNotNull())
    cents = (F.col("rev2") * 100).cast("decimal(38,0)")
    day = F.unix_date(F.col("week"))
    frame = Window.orderBy(day).rangeBetween(-7 * (weeks - 1), 0)
    stats = weekly.select(
        "week", "rev2",
        F.count("rev2").over(frame).alias("n"),
        F.sum(cents).over(frame).alias("s"),
        F.sum(cents * cents).over(frame).alias("q"))
    n = F.col("n")
    var_num = (n * F.col("q") - F.col("s") * F.col("s")).cast("double")
    return stats.select(
        "week", F.col("rev2").cast("double").alias("revenue"),
        (F.col("s").cast("double") / (n * 100).cast("double")).alias("rolling_avg"),
        F.when(n > 1, var_num / (n * (n - 1) * 10000).cast("double")).alias("rolling_variance"))


ROLLING_REVENUE_SQL = f"""
WITH {_WEEKLY_CTE},
c AS (SELECT week, rev2, CAST(rev2 * 100 AS HUGEINT) AS x FROM w WHERE week IS NOT NULL),
s AS (
  SELECT week, rev2,
    count(x) OVER f AS n, sum(x) OVER f AS s, sum(x * x) OVER f AS q
  FROM c WINDOW f AS (ORDER BY week RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW))
SELECT week, CAST(rev2 AS DOUBLE) AS revenue,
       CAST(s AS DOUBLE) / CAST(n * 100 AS DOUBLE) AS rolling_avg,
       CASE WHEN n > 1 THEN CAST(n * q - s * s AS DOUBLE) / CAST(n * (n - 1) * 10000 AS DOUBLE)
       END AS rolling_variance
FROM s
"""


# ---------------------------------------------------------------------------
def daily_kpis(orders: DataFrame, as_of=None) -> DataFrame:
    """Order KPIs of all statuses since as_of's date minus two days (one row,
    none for no qualifying order).  The filter on the raw timestamp reaches
    the Parquet scan."""
    recent = orders.where(F.col("order_date") >= D.cutoff_ts(as_of, days=2))
    n = F.count(F.lit(1))
    delivered = F.count_if(F.col("status") == "Delivered")
    return (recent.groupBy(D.as_of_date(as_of).alias("metric_date"))
            .agg(F.count_distinct("order_id").alias("daily_orders"),
                 dec_sum("total_amount").alias("rev"),
                 F.count("total_amount").alias("n_amt"),
                 F.count_distinct("client_id").alias("daily_active_clients"),
                 delivered.alias("delivered_count"),
                 F.count_if(F.col("status") == "Pending").alias("pending_count"),
                 F.count_if(F.col("status") == "Cancelled").alias("cancelled_count"),
                 n.alias("n_rows"))
            .select("metric_date", "daily_orders",
                    round_dec("rev", 2).alias("daily_revenue"), "daily_active_clients",
                    round_ratio("rev", "n_amt", 2).alias("avg_order_value"),
                    "delivered_count", "pending_count", "cancelled_count",
                    round_ratio(F.col("delivered_count") * 100, "n_rows", 2)
                    .alias("delivery_rate_pct")))


def daily_kpis_sql(as_of=None) -> str:
    cutoff = D.cutoff_date(as_of, days=2)
    day = D.parse_as_of(as_of).date()
    return f"""
SELECT DATE '{day}' AS metric_date,
  CAST(count(DISTINCT order_id) AS BIGINT) AS daily_orders,
  {duck_round_dec(f"sum({duck_dec('total_amount')})", 2)} AS daily_revenue,
  CAST(count(DISTINCT client_id) AS BIGINT) AS daily_active_clients,
  {duck_round_ratio(f"sum({duck_dec('total_amount')})", 'count(total_amount)', 2)} AS avg_order_value,
  CAST(count(*) FILTER (WHERE status = 'Delivered') AS BIGINT) AS delivered_count,
  CAST(count(*) FILTER (WHERE status = 'Pending') AS BIGINT) AS pending_count,
  CAST(count(*) FILTER (WHERE status = 'Cancelled') AS BIGINT) AS cancelled_count,
  {duck_round_ratio("count(*) FILTER (WHERE status = 'Delivered') * 100", 'count(*)', 2)} AS delivery_rate_pct
FROM shop_orders
WHERE {duck_utc('order_date')} >= TIMESTAMP '{cutoff} 00:00:00'
GROUP BY 1
"""


DAILY_KPIS_SQL = daily_kpis_sql()


# ---------------------------------------------------------------------------
def regional_growth(orders: DataFrame, as_of=None, months: int = 13) -> DataFrame:
    """Monthly delivered revenue per region with share of the month's total
    and growth over the region's previous month with a row."""
    recent = orders.where((F.col("status") == "Delivered")
                          & (F.col("order_date") >= D.cutoff_ts(as_of, months=months)))
    monthly = (recent.groupBy("region", D.month_start("order_date").alias("month"))
               .agg(dec_sum("total_amount").alias("rev"),
                    full_sum("total_amount").alias("monthly_revenue"),
                    F.count_distinct("order_id").alias("monthly_orders"),
                    F.count("total_amount").alias("n_amt")))
    month_total = F.sum("rev").over(Window.partitionBy("month"))
    prev = F.lag("rev").over(Window.partitionBy("region").orderBy("month"))
    return (monthly.withColumn("month_total", month_total).withColumn("prev", prev)
            .select("region", "month", "monthly_revenue",
                    "monthly_orders",
                    round_ratio("rev", "n_amt", 2).alias("avg_basket_size"),
                    round_ratio(F.col("rev") * 100, "month_total", 2).alias("pct_of_global_revenue"),
                    round_ratio((F.col("rev") - F.col("prev")) * 100, "prev", 2)
                    .alias("mom_growth_pct")))


def regional_growth_sql(as_of=None, months: int = 13) -> str:
    cutoff = D.cutoff_date(as_of, months=months)
    return f"""
WITH m AS (
  SELECT region, CAST(date_trunc('month', {duck_utc('order_date')}) AS DATE) AS month,
         sum({duck_dec('total_amount')}) AS rev, count(DISTINCT order_id) AS n_orders,
         count(total_amount) AS n_amt
  FROM shop_orders
  WHERE status = 'Delivered' AND {duck_utc('order_date')} >= TIMESTAMP '{cutoff} 00:00:00'
  GROUP BY 1, 2),
x AS (SELECT *, sum(rev) OVER (PARTITION BY month) AS tot,
             lag(rev) OVER (PARTITION BY region ORDER BY month) AS prev FROM m)
SELECT region, month, CAST(rev AS DOUBLE) AS monthly_revenue,
       CAST(n_orders AS BIGINT) AS monthly_orders,
       {duck_round_ratio('rev', 'n_amt', 2)} AS avg_basket_size,
       {duck_round_ratio('rev * 100', 'tot', 2)} AS pct_of_global_revenue,
       {duck_round_ratio('(rev - prev) * 100', 'prev', 2)} AS mom_growth_pct
FROM x
"""


REGIONAL_GROWTH_SQL = regional_growth_sql()


# ---------------------------------------------------------------------------
def iso_weekly_growth(orders: DataFrame, incidents: DataFrame, as_of=None,
                      months: int = 6) -> DataFrame:
    """Delivered revenue per ISO week, week-over-week growth, and the distinct
    incidents (any date) of that week's buyers.

    Revenue and incidents are aggregated separately and joined per week, so
    revenue is never multiplied by incident rows.
    """
    delivered = (orders.where((F.col("status") == "Delivered")
                              & (F.col("order_date") >= D.cutoff_ts(as_of, months=months)))
                 .select(D.iso_year("order_date").alias("iso_year"),
                         D.iso_week("order_date").alias("iso_week"),
                         "order_id", "client_id", "total_amount"))
    weekly = (delivered.groupBy("iso_year", "iso_week")
              .agg(dec_sum("total_amount").alias("rev"), full_sum("total_amount").alias("weekly_revenue"),
                   F.count_distinct("order_id").alias("weekly_orders")))
    buyers = delivered.where(F.col("client_id").isNotNull()).select(
        "iso_year", "iso_week", "client_id").distinct()
    tickets = incidents.where(F.col("client_id").isNotNull()).select("client_id", "incident_id")
    per_week = (buyers.join(tickets, "client_id").groupBy("iso_year", "iso_week")
                .agg(F.count_distinct("incident_id").alias("incident_count")))
    prev = F.lag("rev").over(Window.orderBy("iso_year", "iso_week"))
    return (weekly.join(per_week, ["iso_year", "iso_week"], "left")
            .withColumn("prev", prev)
            .select("iso_year", "iso_week", "weekly_revenue",
                    "weekly_orders",
                    F.coalesce("incident_count", F.lit(0)).cast("long").alias("incident_count"),
                    round_ratio((F.col("rev") - F.col("prev")) * 100, "prev", 2)
                    .alias("wow_growth_pct")))


def iso_weekly_growth_sql(as_of=None, months: int = 6) -> str:
    cutoff = D.cutoff_date(as_of, months=months)
    return f"""
WITH d AS (
  SELECT CAST(isoyear({duck_utc('order_date')}) AS INTEGER) AS iso_year,
         CAST(weekofyear({duck_utc('order_date')}) AS INTEGER) AS iso_week,
         order_id, client_id, {duck_dec('total_amount')} AS amt
  FROM shop_orders
  WHERE status = 'Delivered' AND {duck_utc('order_date')} >= TIMESTAMP '{cutoff} 00:00:00'),
w AS (SELECT iso_year, iso_week, sum(amt) AS rev, count(DISTINCT order_id) AS n FROM d GROUP BY 1, 2),
b AS (SELECT DISTINCT iso_year, iso_week, client_id FROM d WHERE client_id IS NOT NULL),
i AS (SELECT b.iso_year, b.iso_week, count(DISTINCT t.incident_id) AS ic
      FROM b JOIN incidents t ON t.client_id = b.client_id GROUP BY 1, 2),
x AS (SELECT w.*, coalesce(i.ic, 0) AS ic,
             lag(rev) OVER (ORDER BY w.iso_year, w.iso_week) AS prev
      FROM w LEFT JOIN i USING (iso_year, iso_week))
SELECT iso_year, iso_week, CAST(rev AS DOUBLE) AS weekly_revenue, CAST(n AS BIGINT) AS weekly_orders,
       CAST(ic AS BIGINT) AS incident_count,
       {duck_round_ratio('(rev - prev) * 100', 'prev', 2)} AS wow_growth_pct
FROM x
"""


ISO_WEEKLY_GROWTH_SQL = iso_weekly_growth_sql()


# ---------------------------------------------------------------------------
#: Parts into which a shuffled join splits each region's orders.
REGION_SALTS = 200


def regional_anomalies(orders: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Live orders more than ``threshold`` sample deviations from their
    region's mean.  Region statistics are one small row per region, joined
    back with a null-safe key (NULL is one region).  Each is repeated per salt,
    so that a shuffled join spreads the few regions over many tasks."""
    live = orders.where(is_live() & F.col("total_amount").isNotNull())
    stats = (live.groupBy("region")
             .agg(F.avg("total_amount").alias("mean"),
                  F.stddev_samp("total_amount").alias("sd"))
             .where(F.col("sd") > 0)
             .select(F.col("region").alias("stat_region"), "mean", "sd",
                     F.explode(F.sequence(F.lit(0), F.lit(REGION_SALTS - 1))).alias("salt")))
    z = (F.col("total_amount") - F.col("mean")) / F.col("sd")
    salt = F.pmod(F.xxhash64(live["order_id"], live["client_id"]), F.lit(REGION_SALTS))
    scored = (live.join(stats, live["region"].eqNullSafe(stats["stat_region"]) & (salt == stats["salt"]))
              .withColumn("z_score", z))
    return (scored.where(F.abs(F.col("z_score")) > threshold)
            .select("order_id", "client_id", "region", "order_date", "total_amount", "z_score",
                    F.when(F.col("z_score") > 0, "high").otherwise("low").alias("anomaly_type")))


REGIONAL_ANOMALIES_SQL = """
WITH l AS (SELECT * FROM shop_orders
           WHERE status IS NOT NULL AND status <> 'Cancelled' AND total_amount IS NOT NULL),
s AS (SELECT region, avg(total_amount) AS mean, stddev_samp(total_amount) AS sd
      FROM l GROUP BY region HAVING stddev_samp(total_amount) > 0),
z AS (SELECT l.order_id, l.client_id, l.region, l.order_date, l.total_amount,
             (l.total_amount - s.mean) / s.sd AS z_score
      FROM l JOIN s ON l.region IS NOT DISTINCT FROM s.region)
SELECT *, CASE WHEN z_score > 0 THEN 'high' ELSE 'low' END AS anomaly_type
FROM z WHERE abs(z_score) > 2
"""


# ---------------------------------------------------------------------------
def orders_by_status(orders: DataFrame) -> DataFrame:
    """Order count and revenue per status exactly as stored."""
    return (orders.groupBy("status")
            .agg(F.count_distinct("order_id").alias("order_count"),
                 rounded_sum("total_amount", 2).alias("revenue")))


ORDERS_BY_STATUS_SQL = f"""
SELECT status, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       {duck_round_dec(f"sum({duck_dec('total_amount')})", 2)} AS revenue
FROM shop_orders GROUP BY status
"""


def order_profile(orders: DataFrame) -> DataFrame:
    """One row: total revenue, delivered orders, rows and delivery share."""
    return (orders.agg(rounded_sum("total_amount", 2).alias("total_revenue"),
                       F.count_if(F.col("status") == "Delivered").alias("delivered_count"),
                       F.count(F.lit(1)).alias("row_count"))
            .select("total_revenue", "delivered_count", "row_count",
                    round_ratio(F.col("delivered_count") * 100, "row_count", 1)
                    .alias("delivery_pct")))


ORDER_PROFILE_SQL = f"""
SELECT {duck_round_dec(f"sum({duck_dec('total_amount')})", 2)} AS total_revenue,
       CAST(count(*) FILTER (WHERE status = 'Delivered') AS BIGINT) AS delivered_count,
       CAST(count(*) AS BIGINT) AS row_count,
       {duck_round_ratio("count(*) FILTER (WHERE status = 'Delivered') * 100", 'count(*)', 1)} AS delivery_pct
FROM shop_orders
"""


def order_amount_quantiles(orders: DataFrame, boundaries: int = 100,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of order amounts at offsets 0..boundaries.

    ``percentile_approx`` merges fixed-size summaries from every partition; its
    rank error is at most N / accuracy.
    """
    fractions = F.array(*[F.lit(k / boundaries) for k in range(boundaries + 1)])
    q = orders.agg(F.percentile_approx(F.col("total_amount"), fractions, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("quantile_offset", "amount")).select(
        F.col("quantile_offset").cast("int"), F.col("amount").cast("double"))


def order_amount_median(orders: DataFrame) -> DataFrame:
    """Exact interpolated median of order amounts, from a distributed sort."""
    return exact_percentile(orders, "total_amount", 0.5, "median_amount")


ORDER_AMOUNT_MEDIAN_SQL = """
WITH v AS (SELECT total_amount AS x,
                  row_number() OVER (ORDER BY total_amount) - 1 AS i,
                  count(*) OVER () AS n
           FROM shop_orders WHERE total_amount IS NOT NULL),
p AS (SELECT 0.5 * (max(n) - 1) AS pos FROM v)
SELECT max(CASE WHEN i = floor(p.pos) THEN x END)
       + (max(CASE WHEN i = ceil(p.pos) THEN x END) - max(CASE WHEN i = floor(p.pos) THEN x END))
         * (max(p.pos) - floor(max(p.pos))) AS median_amount
FROM v, p
"""


# ---------------------------------------------------------------------------
# Entry points reading a folder of shop tables.

def run_revenue_by_region(spark, folder):
    t = Tables(spark, folder)
    return revenue_by_region(t.shop_orders, t.shop_clients)


def run_weekly_kpis(spark, folder):
    return weekly_kpis(Tables(spark, folder).shop_orders)


def run_rolling_revenue(spark, folder):
    return rolling_revenue(Tables(spark, folder).shop_orders)


def run_daily_kpis(spark, folder):
    from storelens.sources.warehouse import refresh_snapshot, warehouse_dir
    result = daily_kpis(Tables(spark, folder).shop_orders)
    return refresh_snapshot(result, f"{warehouse_dir(spark)}/kpis_daily")


def run_regional_growth(spark, folder):
    return regional_growth(Tables(spark, folder).shop_orders)


def run_iso_weekly_growth(spark, folder):
    t = Tables(spark, folder)
    return iso_weekly_growth(t.shop_orders, t.incidents)


def run_regional_anomalies(spark, folder):
    return regional_anomalies(Tables(spark, folder).shop_orders)


def run_orders_by_status(spark, folder):
    return orders_by_status(Tables(spark, folder).shop_orders)


def run_order_profile(spark, folder):
    return order_profile(Tables(spark, folder).shop_orders)


def run_order_amount_quantiles(spark, folder):
    return order_amount_quantiles(Tables(spark, folder).shop_orders)


def run_order_amount_median(spark, folder):
    return order_amount_median(Tables(spark, folder).shop_orders)


def export_weekly_report(orders: DataFrame, path: str) -> DataFrame:
    """Write the weekly KPI report as one header CSV file and return it.

    The report has one row per week, so a single output file is small.
    """
    report = weekly_kpis(orders)
    (report.coalesce(1).write.mode("overwrite")
     .option("header", True).option("nullValue", "").option("emptyValue", "\"\"")
     .csv(path))
    return report


def run_export_weekly_report(spark, folder):
    from storelens.sources.warehouse import warehouse_dir
    return export_weekly_report(Tables(spark, folder).shop_orders,
                                f"{warehouse_dir(spark)}/exports/weekly_kpis_csv")
