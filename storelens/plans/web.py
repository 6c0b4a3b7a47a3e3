"""Web reports over page views (one row per session)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions.exact import dec_sum, duck_dec, duck_round_ratio, duck_utc, round_ratio
from storelens.sources.tables import Tables


def navigation_funnel(page_views: DataFrame) -> DataFrame:
    """Engagement per page exactly as stored (no step order)."""
    g = page_views.groupBy("page").agg(
        F.count(F.lit(1)).alias("nb_sessions"),
        F.count_distinct("client_id").alias("unique_users"),
        dec_sum("duration_seconds").alias("d_sum"), F.count("duration_seconds").alias("d_n"),
        F.count_if(F.col("device") == "Mobile").alias("mob"),
        F.count_if(F.col("device") == "Desktop").alias("desk"))
    n = "nb_sessions"
    return g.select(
        "page", n, "unique_users", round_ratio("d_sum", "d_n", 1).alias("avg_duration_s"),
        round_ratio("mob", n, 4).alias("pct_mobile"), round_ratio("desk", n, 4).alias("pct_desktop"),
        round_ratio(F.col("d_sum") * F.col(n), F.col("d_n") * 1000, 2).alias("engagement_score"))


NAVIGATION_FUNNEL_SQL = f"""
SELECT page, CAST(count(*) AS BIGINT) AS nb_sessions,
  CAST(count(DISTINCT client_id) AS BIGINT) AS unique_users,
  {duck_round_ratio(f"sum({duck_dec('duration_seconds')})", 'count(duration_seconds)', 1)} AS avg_duration_s,
  {duck_round_ratio("count(*) FILTER (WHERE device = 'Mobile')", 'count(*)', 4)} AS pct_mobile,
  {duck_round_ratio("count(*) FILTER (WHERE device = 'Desktop')", 'count(*)', 4)} AS pct_desktop,
  {duck_round_ratio(f"sum({duck_dec('duration_seconds')}) * count(*)", 'count(duration_seconds) * 1000', 2)} AS engagement_score
FROM page_views GROUP BY page
"""


def page_engagement(page_views: DataFrame, as_of=None, days: int = 90) -> DataFrame:
    """Per page over the last ``days``: distinct sessions and users, mean
    duration, mobile share (%) and a score from the rounded mean duration."""
    recent = page_views.where(F.col("event_datetime") >= D.cutoff_ts(as_of, days=days))
    g = recent.groupBy("page").agg(
        F.count_distinct("session_id").alias("session_count"),
        F.count(F.lit(1)).alias("n"),
        dec_sum("duration_seconds").alias("d_sum"), F.count("duration_seconds").alias("d_n"),
        F.count_distinct("client_id").alias("unique_users"),
        F.count_if(F.col("device") == "Mobile").alias("mob"))
    avg1 = round_ratio("d_sum", "d_n", 1)
    return (g.withColumn("avg_duration_seconds", avg1)
            .select("page", "session_count", "avg_duration_seconds", "unique_users",
                    round_ratio(F.col("mob") * 100, "n", 2).alias("pct_mobile"),
                    round_ratio(F.col("avg_duration_seconds").cast("decimal(38,1)")
                                * F.col("session_count"), F.lit(1000), 2)
                    .alias("engagement_score")))


def page_engagement_sql(as_of=None, days: int = 90) -> str:
    cutoff = D.cutoff_date(as_of, days=days)
    avg1 = duck_round_ratio(f"sum({duck_dec('duration_seconds')})", "count(duration_seconds)", 1)
    return f"""
WITH g AS (
  SELECT page, count(DISTINCT session_id) AS sc, count(*) AS n, {avg1} AS a,
         count(DISTINCT client_id) AS u, count(*) FILTER (WHERE device = 'Mobile') AS mob
  FROM page_views WHERE {duck_utc('event_datetime')} >= TIMESTAMP '{cutoff} 00:00:00'
  GROUP BY page)
SELECT page, CAST(sc AS BIGINT) AS session_count, a AS avg_duration_seconds,
       CAST(u AS BIGINT) AS unique_users, {duck_round_ratio('mob * 100', 'n', 2)} AS pct_mobile,
       {duck_round_ratio('CAST(a AS DECIMAL(38,1)) * sc', '1000', 2)} AS engagement_score
FROM g
"""


PAGE_ENGAGEMENT_SQL = page_engagement_sql()

FUNNEL_STEPS = ("/products", "/cart", "/checkout")


def conversion_funnel(page_views: DataFrame, steps=FUNNEL_STEPS) -> DataFrame:
    """Ordered funnel per identified client.

    A client reaches step k when it has a step-k page strictly after its
    earliest qualifying step k-1 time.  Each step is a join of that page's
    rows with the previous step's one-row-per-client times, then a min per
    client; partial aggregation keeps a heavy client cheap.
    """
    spark: SparkSession = page_views.sparkSession
    known = page_views.where(F.col("client_id").isNotNull() & F.col("event_datetime").isNotNull())
    reached = []
    prev = None
    for page in steps:
        rows = known.where(F.col("page") == page).select("client_id", "event_datetime")
        if prev is not None:
            rows = rows.join(prev, "client_id").where(F.col("event_datetime") > F.col("t_prev"))
        prev = rows.groupBy("client_id").agg(F.min("event_datetime").alias("t_prev"))
        reached.append(prev)
    counts = None
    for i, step_df in enumerate(reached, start=1):
        c = step_df.agg(F.count(F.lit(1)).alias("entrants")).select(
            F.lit(i).alias("step"), "entrants")
        counts = c if counts is None else counts.unionByName(c)
    pages = spark.createDataFrame(list(enumerate(steps, start=1)), "step int, page string")
    prev_n = F.lag("entrants").over(Window.orderBy("step"))
    return (pages.join(counts, "step").withColumn("prev_n", prev_n)
            .select(F.col("step").cast("int"), "page", "entrants",
                    round_ratio(F.col("entrants") * 100, "prev_n", 2).alias("conversion_pct"),
                    round_ratio((F.col("prev_n") - F.col("entrants")) * 100, "prev_n", 2)
                    .alias("dropoff_pct"))
            .orderBy("step"))


CONVERSION_FUNNEL_SQL = f"""
WITH k AS (SELECT client_id, page, event_datetime AS t FROM page_views
           WHERE client_id IS NOT NULL AND event_datetime IS NOT NULL),
s1 AS (SELECT client_id, min(t) AS t1 FROM k WHERE page = '/products' GROUP BY client_id),
s2 AS (SELECT k.client_id, min(k.t) AS t2 FROM k JOIN s1 ON k.client_id = s1.client_id
       WHERE k.page = '/cart' AND k.t > s1.t1 GROUP BY k.client_id),
s3 AS (SELECT k.client_id, min(k.t) AS t3 FROM k JOIN s2 ON k.client_id = s2.client_id
       WHERE k.page = '/checkout' AND k.t > s2.t2 GROUP BY k.client_id),
c AS (SELECT 1 AS step, '/products' AS page, (SELECT count(*) FROM s1) AS e
      UNION ALL SELECT 2, '/cart', (SELECT count(*) FROM s2)
      UNION ALL SELECT 3, '/checkout', (SELECT count(*) FROM s3)),
l AS (SELECT *, lag(e) OVER (ORDER BY step) AS p FROM c)
SELECT CAST(step AS INTEGER) AS step, page, CAST(e AS BIGINT) AS entrants,
       {duck_round_ratio('e * 100', 'p', 2)} AS conversion_pct,
       {duck_round_ratio('(p - e) * 100', 'p', 2)} AS dropoff_pct
FROM l ORDER BY step
"""


def run_navigation_funnel(spark, folder):
    return navigation_funnel(Tables(spark, folder).page_views)


def run_page_engagement(spark, folder):
    return page_engagement(Tables(spark, folder).page_views)


def run_conversion_funnel(spark, folder):
    return conversion_funnel(Tables(spark, folder).page_views)
