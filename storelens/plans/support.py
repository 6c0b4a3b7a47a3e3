"""Support reports over incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import dates as D
from storelens.functions.exact import dec_sum, duck_dec, duck_round_ratio, duck_utc, round_ratio
from storelens.sources.tables import Tables


def recurring_incidents(incidents: DataFrame) -> DataFrame:
    """Per category: rows, mean resolution hours, and the fractions of rows
    escalated, critical and resolved (NULLs count in the denominator)."""
    g = incidents.groupBy("category").agg(
        F.count(F.lit(1)).alias("nb_incidents"),
        dec_sum("resolution_time_h").alias("h_sum"), F.count("resolution_time_h").alias("h_n"),
        F.count_if(F.col("status") == "Escalated").alias("esc"),
        F.count_if(F.col("priority") == "Critical").alias("crit"),
        F.count_if(F.col("status") == "Resolved").alias("res"))
    n = "nb_incidents"
    return g.select("category", n, round_ratio("h_sum", "h_n", 1).alias("avg_resolution_h"),
                    round_ratio("esc", n, 4).alias("pct_escalated"),
                    round_ratio("crit", n, 4).alias("pct_critical"),
                    round_ratio("res", n, 4).alias("resolution_rate"))


RECURRING_INCIDENTS_SQL = f"""
SELECT category, CAST(count(*) AS BIGINT) AS nb_incidents,
  {duck_round_ratio(f"sum({duck_dec('resolution_time_h')})", 'count(resolution_time_h)', 1)} AS avg_resolution_h,
  {duck_round_ratio("count(*) FILTER (WHERE status = 'Escalated')", 'count(*)', 4)} AS pct_escalated,
  {duck_round_ratio("count(*) FILTER (WHERE priority = 'Critical')", 'count(*)', 4)} AS pct_critical,
  {duck_round_ratio("count(*) FILTER (WHERE status = 'Resolved')", 'count(*)', 4)} AS resolution_rate
FROM incidents GROUP BY category
"""


def incident_quality(incidents: DataFrame, as_of=None, months: int = 12) -> DataFrame:
    """Per category over the last ``months``: distinct incidents, mean
    resolution hours, and escalation, critical and order-linked rates (%)."""
    recent = incidents.where(F.col("report_date") >= D.cutoff_ts(as_of, months=months))
    g = recent.groupBy("category").agg(
        F.count_distinct("incident_id").alias("incident_count"),
        F.count(F.lit(1)).alias("n"),
        dec_sum("resolution_time_h").alias("h_sum"), F.count("resolution_time_h").alias("h_n"),
        F.count_if(F.col("status") == "Escalated").alias("esc"),
        F.count_if(F.col("priority") == "Critical").alias("crit"),
        F.count("order_id").alias("linked"))
    return g.select("category", "incident_count",
                    round_ratio("h_sum", "h_n", 1).alias("avg_resolution_hours"),
                    round_ratio(F.col("esc") * 100, "n", 2).alias("escalation_rate"),
                    round_ratio(F.col("crit") * 100, "n", 2).alias("critical_rate"),
                    round_ratio(F.col("linked") * 100, "n", 2).alias("pct_linked_to_order"))


def incident_quality_sql(as_of=None, months: int = 12) -> str:
    cutoff = D.cutoff_date(as_of, months=months)
    return f"""
SELECT category, CAST(count(DISTINCT incident_id) AS BIGINT) AS incident_count,
  {duck_round_ratio(f"sum({duck_dec('resolution_time_h')})", 'count(resolution_time_h)', 1)} AS avg_resolution_hours,
  {duck_round_ratio("count(*) FILTER (WHERE status = 'Escalated') * 100", 'count(*)', 2)} AS escalation_rate,
  {duck_round_ratio("count(*) FILTER (WHERE priority = 'Critical') * 100", 'count(*)', 2)} AS critical_rate,
  {duck_round_ratio("count(order_id) * 100", 'count(*)', 2)} AS pct_linked_to_order
FROM incidents WHERE {duck_utc('report_date')} >= TIMESTAMP '{cutoff} 00:00:00'
GROUP BY category
"""


INCIDENT_QUALITY_SQL = incident_quality_sql()


def run_recurring_incidents(spark, folder):
    return recurring_incidents(Tables(spark, folder).incidents)


def run_incident_quality(spark, folder):
    return incident_quality(Tables(spark, folder).incidents)
