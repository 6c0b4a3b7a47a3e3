"""Customer reports: profiles, inactivity, lifetime value, RFM, cohorts.

Every child table (orders, incidents, page views) is aggregated per client
before it meets the client rows, so no amount is multiplied by another
table's rows and a heavy client never becomes one huge join group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions.exact import (
    dec, dec_sum, duck_dec, duck_round_dec, duck_round_ratio, duck_utc, full_sum, round_dec,
    round_ratio)
from storelens.operators.ranking import global_ntile
from storelens.plans.sales import is_live
from storelens.sources.tables import Tables


def _live_stats(orders: DataFrame) -> DataFrame:
    return (orders.where(is_live()).groupBy("client_id")
            .agg(F.count_distinct("order_id").alias("nb_orders"),
                 dec_sum("total_amount").alias("rev"),
                 F.count("total_amount").alias("n_amt"),
                 F.max("order_date").alias("last_order_date"),
                 F.count("order_id").alias("n_order_rows")))


# ---------------------------------------------------------------------------
def inactive_clients(orders: DataFrame, clients: DataFrame, as_of=None,
                     days: int = 60) -> DataFrame:
    """Clients whose last live order is more than ``days`` whole days old."""
    stats = _live_stats(orders).withColumn(
        "days_inactive", D.whole_days(F.col("last_order_date"), D.as_of_ts(as_of)).cast("long"))
    stale = stats.where(F.col("days_inactive") > days)
    return (clients.select("client_id", "first_name", "last_name", "email", "country", "segment")
            .join(stale, "client_id")
            .select("client_id", "first_name", "last_name", "email", "country", "segment",
                    "last_order_date", "days_inactive",
                    F.col("n_order_rows").alias("nb_orders"),
                    round_dec("rev", 2).alias("historical_revenue"))
            .orderBy(F.col("historical_revenue").desc_nulls_last()))


def inactive_clients_sql(as_of=None, days: int = 60) -> str:
    ts = D.parse_as_of(as_of).strftime("%Y-%m-%d %H:%M:%S")
    return f"""
WITH s AS (
  SELECT client_id, max(order_date) AS last_order_date, count(order_id) AS n,
         sum({duck_dec('total_amount')}) AS rev
  FROM shop_orders WHERE status IS NOT NULL AND status <> 'Cancelled'
  GROUP BY client_id),
d AS (SELECT *, (epoch_us(TIMESTAMP '{ts}') - epoch_us({duck_utc('last_order_date')})) // 86400000000
                AS days_inactive FROM s)
SELECT c.client_id, c.first_name, c.last_name, c.email, c.country, c.segment, d.last_order_date,
       CAST(d.days_inactive AS BIGINT) AS days_inactive, CAST(d.n AS BIGINT) AS nb_orders,
       {duck_round_dec('d.rev', 2)} AS historical_revenue
FROM shop_clients c JOIN d ON c.client_id = d.client_id
WHERE d.days_inactive > {days}
ORDER BY historical_revenue DESC NULLS LAST
"""


INACTIVE_CLIENTS_SQL = inactive_clients_sql()


# ---------------------------------------------------------------------------
def client_360(clients: DataFrame, orders: DataFrame, incidents: DataFrame,
               page_views: DataFrame) -> DataFrame:
    """One profile per client row with live order stats, incident and
    page-view counts, a value score and a value segment."""
    stats = _live_stats(orders)
    tickets = incidents.groupBy("client_id").agg(F.count(F.lit(1)).alias("nb_incidents"))
    visits = page_views.groupBy("client_id").agg(F.count(F.lit(1)).alias("nb_pageviews"))
    joined = (clients.select("client_id", "first_name", "last_name", "country", "segment",
                             "registration_date")
              .join(stats, "client_id", "left")
              .join(tickets, "client_id", "left")
              .join(visits, "client_id", "left"))
    rev2 = F.coalesce(F.round(F.col("rev"), 2), F.lit(0).cast("decimal(38,2)"))
    nb_orders = F.coalesce(F.col("nb_orders"), F.lit(0))
    nb_inc = F.coalesce(F.col("nb_incidents"), F.lit(0))
    base = rev2 * F.lit(0.5).cast("decimal(2,1)") + nb_orders * 2
    return joined.select(
        "client_id", "first_name", "last_name", "country", "segment", "registration_date",
        nb_orders.cast("long").alias("nb_orders"),
        rev2.cast("double").alias("total_revenue"),
        F.coalesce(round_ratio("rev", "n_amt", 2), F.lit(0.0)).alias("avg_basket"),
        "last_order_date",
        nb_inc.cast("long").alias("nb_incidents"),
        F.coalesce(F.col("nb_pageviews"), F.lit(0)).cast("long").alias("nb_pageviews"),
        round_ratio(base * nb_inc + 20, nb_inc, 2).alias("value_score"),
        F.when(base > 200, "VIP").when(base > 50, "Regular").otherwise("At risk")
        .alias("client_segment"))


CLIENT_360_SQL = f"""
WITH s AS (
  SELECT client_id, count(DISTINCT order_id) AS nb, sum({duck_dec('total_amount')}) AS rev,
         count(total_amount) AS n_amt, max(order_date) AS last_order_date
  FROM shop_orders WHERE status IS NOT NULL AND status <> 'Cancelled' GROUP BY client_id),
i AS (SELECT client_id, count(*) AS ni FROM incidents GROUP BY client_id),
p AS (SELECT client_id, count(*) AS np FROM page_views GROUP BY client_id),
j AS (
  SELECT c.client_id, c.first_name, c.last_name, c.country, c.segment, c.registration_date,
         coalesce(s.nb, 0) AS nb, s.rev, s.n_amt, s.last_order_date,
         coalesce(i.ni, 0) AS ni, coalesce(p.np, 0) AS np,
         coalesce(CAST({duck_round_dec('s.rev', 2)} AS DECIMAL(38,2)), 0) AS rev2
  FROM shop_clients c LEFT JOIN s ON c.client_id = s.client_id
  LEFT JOIN i ON c.client_id = i.client_id LEFT JOIN p ON c.client_id = p.client_id)
SELECT client_id, first_name, last_name, country, segment, registration_date,
       CAST(nb AS BIGINT) AS nb_orders, CAST(rev2 AS DOUBLE) AS total_revenue,
       coalesce({duck_round_ratio('rev', 'n_amt', 2)}, 0.0) AS avg_basket, last_order_date,
       CAST(ni AS BIGINT) AS nb_incidents, CAST(np AS BIGINT) AS nb_pageviews,
       {duck_round_ratio('(rev2 * 0.5 + nb * 2) * ni + 20', 'ni', 2)} AS value_score,
       CASE WHEN rev2 * 0.5 + nb * 2 > 200 THEN 'VIP'
            WHEN rev2 * 0.5 + nb * 2 > 50 THEN 'Regular' ELSE 'At risk' END AS client_segment
FROM j
"""


# ---------------------------------------------------------------------------
def winback_clients(clients: DataFrame, orders: DataFrame, incidents: DataFrame,
                    as_of=None, days: int = 60) -> DataFrame:
    """Clients whose last purchase (any status) is before as_of's date minus
    ``days``, with order history and distinct incidents."""
    ids = clients.select("client_id").distinct()
    bought = (orders.groupBy("client_id")
              .agg(F.max("order_date").alias("last_purchase_date"),
                   F.count_distinct("order_id").alias("total_orders"),
                   full_sum("total_amount").alias("historical_revenue"))
              .where(F.col("last_purchase_date") < D.cutoff_ts(as_of, days=days)))
    tickets = incidents.groupBy("client_id").agg(
        F.count_distinct("incident_id").alias("incident_count"))
    return (ids.join(bought, "client_id").join(tickets, "client_id", "left")
            .select("client_id", "last_purchase_date", "total_orders",
                    "historical_revenue",
                    F.coalesce("incident_count", F.lit(0)).cast("long").alias("incident_count"),
                    F.datediff(D.as_of_date(as_of), F.to_date("last_purchase_date"))
                    .cast("long").alias("days_inactive")))


def winback_clients_sql(as_of=None, days: int = 60) -> str:
    cutoff = D.cutoff_date(as_of, days=days)
    day = D.parse_as_of(as_of).date()
    return f"""
WITH ids AS (SELECT DISTINCT client_id FROM shop_clients),
o AS (SELECT client_id, max(order_date) AS last_purchase_date, count(DISTINCT order_id) AS n,
             sum({duck_dec('total_amount')}) AS rev FROM shop_orders GROUP BY client_id),
i AS (SELECT client_id, count(DISTINCT incident_id) AS ic FROM incidents GROUP BY client_id)
SELECT ids.client_id, o.last_purchase_date, CAST(o.n AS BIGINT) AS total_orders,
       CAST(o.rev AS DOUBLE) AS historical_revenue, CAST(coalesce(i.ic, 0) AS BIGINT) AS incident_count,
       CAST(DATE '{day}' - CAST({duck_utc('o.last_purchase_date')} AS DATE) AS BIGINT) AS days_inactive
FROM ids JOIN o ON ids.client_id = o.client_id LEFT JOIN i ON ids.client_id = i.client_id
WHERE {duck_utc('o.last_purchase_date')} < TIMESTAMP '{cutoff} 00:00:00'
"""


WINBACK_CLIENTS_SQL = winback_clients_sql()


# ---------------------------------------------------------------------------
def client_lifetime_value(clients: DataFrame, orders: DataFrame, incidents: DataFrame,
                          page_views: DataFrame) -> DataFrame:
    """Lifetime value per distinct client over orders of any status; the
    segment uses the full (rounded) score, NULL scores being 'At risk'."""
    ids = clients.select("client_id").distinct()
    bought = orders.groupBy("client_id").agg(
        dec_sum("total_amount").alias("rev"), F.count_distinct("order_id").alias("n"),
        F.count("total_amount").alias("n_amt"))
    tickets = incidents.groupBy("client_id").agg(F.count_distinct("incident_id").alias("ic"))
    pages = page_views.groupBy("client_id").agg(F.count_distinct("page").alias("pv"))
    j = (ids.join(bought, "client_id", "left").join(tickets, "client_id", "left")
         .join(pages, "client_id", "left"))
    rev2 = F.coalesce(F.round(F.col("rev"), 2), F.lit(0).cast("decimal(38,2)"))
    n = F.coalesce(F.col("n"), F.lit(0))
    ic = F.coalesce(F.col("ic"), F.lit(0))
    score = round_ratio((rev2 * F.lit(0.5).cast("decimal(2,1)") + n * 2) * ic + 20, ic, 2)
    out = j.select(
        "client_id", rev2.cast("double").alias("lifetime_revenue"),
        n.cast("long").alias("order_count"),
        F.coalesce(round_ratio("rev", "n_amt", 2), F.lit(0.0)).alias("avg_basket_size"),
        ic.cast("long").alias("incident_count"),
        F.coalesce(F.col("pv"), F.lit(0)).cast("long").alias("pages_visited"),
        score.alias("value_score"))
    return out.withColumn(
        "value_segment",
        F.when(F.col("value_score") > 200, "VIP")
        .when(F.col("value_score").between(50, 200), "Regular").otherwise("At risk"))


CLIENT_LIFETIME_VALUE_SQL = f"""
WITH ids AS (SELECT DISTINCT client_id FROM shop_clients),
o AS (SELECT client_id, sum({duck_dec('total_amount')}) AS rev, count(DISTINCT order_id) AS n,
             count(total_amount) AS n_amt FROM shop_orders GROUP BY client_id),
i AS (SELECT client_id, count(DISTINCT incident_id) AS ic FROM incidents GROUP BY client_id),
p AS (SELECT client_id, count(DISTINCT page) AS pv FROM page_views GROUP BY client_id),
j AS (SELECT ids.client_id, o.rev, o.n_amt, coalesce(o.n, 0) AS n, coalesce(i.ic, 0) AS ic,
             coalesce(p.pv, 0) AS pv,
             coalesce(CAST({duck_round_dec('o.rev', 2)} AS DECIMAL(38,2)), 0) AS rev2
      FROM ids LEFT JOIN o USING (client_id) LEFT JOIN i USING (client_id)
      LEFT JOIN p USING (client_id)),
s AS (SELECT *, {duck_round_ratio('(rev2 * 0.5 + n * 2) * ic + 20', 'ic', 2)} AS value_score FROM j)
SELECT client_id, CAST(rev2 AS DOUBLE) AS lifetime_revenue, CAST(n AS BIGINT) AS order_count,
       coalesce({duck_round_ratio('rev', 'n_amt', 2)}, 0.0) AS avg_basket_size,
       CAST(ic AS BIGINT) AS incident_count, CAST(pv AS BIGINT) AS pages_visited, value_score,
       CASE WHEN value_score > 200 THEN 'VIP' WHEN value_score BETWEEN 50 AND 200 THEN 'Regular'
            ELSE 'At risk' END AS value_segment
FROM s
"""


# ---------------------------------------------------------------------------
RFM_RULES = """Segments, first match wins:
Champions R=1, F<=2, M<=2; Loyal R<=2, F<=3; At Risk R>=3, M>=2; Lost R=4; else Other."""


def _rfm_segment(r: Column, f: Column, m: Column) -> Column:
    return (F.when((r == 1) & (f <= 2) & (m <= 2), "Champions")
            .when((r <= 2) & (f <= 3), "Loyal")
            .when((r >= 3) & (m >= 2), "At Risk")
            .when(r == 4, "Lost").otherwise("Other"))


def _rfm_base(clients: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """Per (client_id, email, segment) group of client rows: recency, frequency
    and spend.  A group of k identical client rows sees each order k times,
    as a left join would, so its spend is multiplied by k."""
    bought = orders.groupBy("client_id").agg(
        F.max("order_date").alias("last"), F.count_distinct("order_id").alias("freq"),
        dec_sum("total_amount").alias("rev"))
    groups = clients.groupBy("client_id", "email", "segment").agg(
        F.count(F.lit(1)).alias("copies"))
    return (groups.join(bought, "client_id", "left")
            .select("client_id", "email", F.col("segment").alias("current_segment"),
                    F.datediff(D.as_of_date(as_of), F.to_date("last")).cast("long")
                    .alias("recency_days"),
                    F.coalesce("freq", F.lit(0)).cast("long").alias("frequency"),
                    (F.col("rev") * F.col("copies")).alias("spend")))


def _rfm_scored(base: DataFrame, r_order: Column, f_order: Column, m_order: Column) -> DataFrame:
    ties = [F.col("client_id").asc_nulls_first(), F.col("email").asc_nulls_first(),
            F.col("current_segment").asc_nulls_first()]
    scored = global_ntile(base, [r_order, *ties], 4, "r")
    scored = global_ntile(scored, [f_order, *ties], 4, "f")
    scored = global_ntile(scored, [m_order, *ties], 4, "m")
    return scored.select(
        "client_id", "email", "current_segment", "recency_days", "frequency",
        round_dec("spend", 2).alias("monetary_value"),
        F.concat_ws("-", "r", "f", "m").alias("rfm_code"),
        _rfm_segment(F.col("r"), F.col("f"), F.col("m")).alias("rfm_segment"))


def rfm_segments(clients: DataFrame, orders: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Weekly RFM scoring of every client over the last ``days`` of orders.

    Quartiles follow the scheduled scoring: R by recency descending, F by
    frequency ascending, M by spend ascending, so quartile 1 holds the
    stalest, least frequent and lowest spenders.
    """
    recent = orders.where(F.col("order_date") >= D.cutoff_ts(as_of, days=days))
    base = _rfm_base(clients, recent, as_of)
    scored = _rfm_scored(base, F.col("recency_days").desc_nulls_last(),
                         F.col("frequency").asc_nulls_first(),
                         F.col("spend").asc_nulls_first())
    return scored.select(D.as_of_date(as_of).alias("segment_date"), *scored.columns)


def rfm_classic(clients: DataFrame, orders: DataFrame, as_of=None) -> DataFrame:
    """Conventional RFM over all history: quartile 1 is the most recent, most
    frequent and highest-spending quarter; clients without orders last."""
    base = _rfm_base(clients, orders, as_of)
    return _rfm_scored(base, F.col("recency_days").asc_nulls_last(),
                       F.col("frequency").desc_nulls_last(),
                       F.col("spend").desc_nulls_last())


def _rfm_sql(window_filter: str, r_order: str, f_order: str, m_order: str, as_of) -> str:
    day = D.parse_as_of(as_of).date()
    ties = "client_id ASC NULLS FIRST, email ASC NULLS FIRST, segment ASC NULLS FIRST"
    return f"""
WITH o AS (SELECT * FROM shop_orders WHERE {window_filter}),
g AS (
  SELECT c.client_id, c.email, c.segment,
         max(o.order_date) AS last, count(DISTINCT o.order_id) AS freq,
         sum({duck_dec('o.total_amount')}) AS spend
  FROM shop_clients c LEFT JOIN o ON c.client_id = o.client_id
  GROUP BY c.client_id, c.email, c.segment),
b AS (SELECT *, CAST(DATE '{day}' - CAST({duck_utc('last')} AS DATE) AS BIGINT) AS recency_days,
             CAST(freq AS BIGINT) AS frequency FROM g),
t AS (SELECT *,
   ntile(4) OVER (ORDER BY {r_order}, {ties}) AS r,
   ntile(4) OVER (ORDER BY {f_order}, {ties}) AS f,
   ntile(4) OVER (ORDER BY {m_order}, {ties}) AS m FROM b)
SELECT {{date}} client_id, email, segment AS current_segment, recency_days, frequency,
       {duck_round_dec('spend', 2)} AS monetary_value,
       concat_ws('-', r, f, m) AS rfm_code,
       CASE WHEN r = 1 AND f <= 2 AND m <= 2 THEN 'Champions'
            WHEN r <= 2 AND f <= 3 THEN 'Loyal'
            WHEN r >= 3 AND m >= 2 THEN 'At Risk'
            WHEN r = 4 THEN 'Lost' ELSE 'Other' END AS rfm_segment
FROM t
"""


def rfm_segments_sql(as_of=None, days: int = 90) -> str:
    cutoff = D.cutoff_date(as_of, days=days)
    day = D.parse_as_of(as_of).date()
    sql = _rfm_sql(f"{duck_utc('order_date')} >= TIMESTAMP '{cutoff} 00:00:00'",
                   "recency_days DESC NULLS LAST", "frequency ASC NULLS FIRST",
                   "spend ASC NULLS FIRST", as_of)
    return sql.replace("{date}", f"DATE '{day}' AS segment_date,")


def rfm_classic_sql(as_of=None) -> str:
    sql = _rfm_sql("TRUE", "recency_days ASC NULLS LAST", "frequency DESC NULLS LAST",
                   "spend DESC NULLS LAST", as_of)
    return sql.replace("{date}", "")


RFM_SEGMENTS_SQL = rfm_segments_sql()
RFM_CLASSIC_SQL = rfm_classic_sql()


# ---------------------------------------------------------------------------
def cohort_retention(clients: DataFrame, orders: DataFrame, months: int = 12) -> DataFrame:
    """Registration-month cohorts: active clients and revenue of live orders
    in each of the first ``months`` months (zeros included)."""
    members = (clients.where(F.col("registration_date").isNotNull())
               .groupBy("client_id").agg(F.min("registration_date").alias("reg"))
               .select("client_id", D.month_start("reg").alias("cohort_month")))
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))

    def month_number(c: Column) -> Column:
        return F.year(c) * 12 + F.month(c)

    bought = (orders.where(is_live() & F.col("order_date").isNotNull())
              .select("client_id", D.month_start("order_date").alias("om"),
                      dec("total_amount").alias("amt"))
              .join(members, "client_id")
              .withColumn("month_index",
                          (month_number(F.col("om")) - month_number(F.col("cohort_month")))
                          .cast("int"))
              .where(F.col("month_index").between(0, months - 1))
              .groupBy("cohort_month", "month_index")
              .agg(F.count_distinct("client_id").alias("active_clients"),
                   F.sum("amt").alias("rev")))
    grid = sizes.select("cohort_month", "cohort_size",
                        F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("month_index"))
    return (grid.join(bought, ["cohort_month", "month_index"], "left")
            .select("cohort_month", F.col("month_index").cast("int"), "cohort_size",
                    F.coalesce("active_clients", F.lit(0)).cast("long").alias("active_clients"),
                    round_ratio(F.coalesce("active_clients", F.lit(0)) * 100, "cohort_size", 2)
                    .alias("retention_pct"),
                    F.coalesce(round_dec("rev", 2), F.lit(0.0)).alias("revenue")))


COHORT_RETENTION_SQL = f"""
WITH m AS (
  SELECT client_id, CAST(date_trunc('month', {duck_utc('min(registration_date)')}) AS DATE) AS cohort_month
  FROM shop_clients WHERE registration_date IS NOT NULL GROUP BY client_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM m GROUP BY 1),
b AS (
  SELECT m.cohort_month,
         CAST((year({duck_utc('o.order_date')}) * 12 + month({duck_utc('o.order_date')}))
              - (year(m.cohort_month) * 12 + month(m.cohort_month)) AS INTEGER) AS month_index,
         o.client_id, {duck_dec('o.total_amount')} AS amt
  FROM shop_orders o JOIN m ON o.client_id = m.client_id
  WHERE o.status IS NOT NULL AND o.status <> 'Cancelled' AND o.order_date IS NOT NULL),
a AS (SELECT cohort_month, month_index, count(DISTINCT client_id) AS act, sum(amt) AS rev
      FROM b WHERE month_index BETWEEN 0 AND 11 GROUP BY 1, 2),
g AS (SELECT s.cohort_month, s.cohort_size, CAST(i AS INTEGER) AS month_index
      FROM s, range(0, 12) r(i))
SELECT g.cohort_month, g.month_index, CAST(g.cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(a.act, 0) AS BIGINT) AS active_clients,
       {duck_round_ratio('coalesce(a.act, 0) * 100', 'g.cohort_size', 2)} AS retention_pct,
       coalesce({duck_round_dec('a.rev', 2)}, 0.0) AS revenue
FROM g LEFT JOIN a ON g.cohort_month = a.cohort_month AND g.month_index = a.month_index
"""


# ---------------------------------------------------------------------------
def customer_acquisition(clients: DataFrame) -> DataFrame:
    """New clients (distinct ids) per registration month."""
    return (clients.groupBy(D.month_start("registration_date").alias("month"))
            .agg(F.count_distinct("client_id").alias("new_clients")))


CUSTOMER_ACQUISITION_SQL = f"""
SELECT CAST(date_trunc('month', {duck_utc('registration_date')}) AS DATE) AS month,
       CAST(count(DISTINCT client_id) AS BIGINT) AS new_clients
FROM shop_clients GROUP BY 1
"""


def country_distribution(clients: DataFrame) -> DataFrame:
    """Client rows per non-NULL country and their percent of all rows."""
    counts = clients.groupBy("country").agg(F.count(F.lit(1)).alias("client_count"))
    total = F.sum("client_count").over(Window.partitionBy())
    return (counts.withColumn("total", total).where(F.col("country").isNotNull())
            .select("country", "client_count",
                    round_ratio(F.col("client_count") * 100, "total", 1).alias("pct")))


COUNTRY_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT country, count(*) AS n FROM shop_clients GROUP BY country),
t AS (SELECT *, sum(n) OVER () AS total FROM c)
SELECT country, CAST(n AS BIGINT) AS client_count,
       {duck_round_ratio('n * 100', 'total', 1)} AS pct
FROM t WHERE country IS NOT NULL
"""


# ---------------------------------------------------------------------------
def run_inactive_clients(spark, folder):
    t = Tables(spark, folder)
    return inactive_clients(t.shop_orders, t.shop_clients)


def run_client_360(spark, folder):
    t = Tables(spark, folder)
    return client_360(t.shop_clients, t.shop_orders, t.incidents, t.page_views)


def run_winback_clients(spark, folder):
    t = Tables(spark, folder)
    return winback_clients(t.shop_clients, t.shop_orders, t.incidents)


def run_client_lifetime_value(spark, folder):
    t = Tables(spark, folder)
    return client_lifetime_value(t.shop_clients, t.shop_orders, t.incidents, t.page_views)


def run_rfm_segments(spark, folder):
    from storelens.sources.warehouse import refresh_snapshot, warehouse_dir
    t = Tables(spark, folder)
    result = rfm_segments(t.shop_clients, t.shop_orders)
    return refresh_snapshot(result, f"{warehouse_dir(spark)}/rfm_segments_weekly")


def run_rfm_classic(spark, folder):
    t = Tables(spark, folder)
    return rfm_classic(t.shop_clients, t.shop_orders)


def run_cohort_retention(spark, folder):
    t = Tables(spark, folder)
    return cohort_retention(t.shop_clients, t.shop_orders)


def run_customer_acquisition(spark, folder):
    return customer_acquisition(Tables(spark, folder).shop_clients)


def run_country_distribution(spark, folder):
    return country_distribution(Tables(spark, folder).shop_clients)
