"""Laws the reports obey, physical-plan properties, and format round trips."""

import json

import numpy as np
from pyspark.sql import functions as F

from storelens.operators import cleaning as C
from storelens.plans import files, messages, products, sales, web
from storelens.sources.tables import Tables
from tests.conftest import data_root


def _folder(name="sf0.01"):
    return f"{data_root()}/{name}"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_message_accounting_law(spark):
    for row in messages.run_message_accounting(spark, _folder("odd")).collect():
        assert row.messages == (row.dead_lettered + row.dropped_null_id
                                + row.duplicates_dropped + row.written)


def test_written_equals_stream_rows(spark):
    folder = _folder()
    accounting = {r.topic: r.written for r in messages.run_message_accounting(spark, folder).collect()}
    assert messages.run_orders_stream_etl(spark, folder).count() == accounting["orders"]


def test_cleaning_is_idempotent(spark):
    t = Tables(spark, _folder("odd"))
    once = C.clean_clients(t.shop_clients)
    twice = C.clean_clients(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_shares_sum_to_one(spark):
    total = sales.run_revenue_by_region(spark, _folder()).agg(F.sum("pct_global_revenue")).first()[0]
    assert abs(total - 1.0) < 0.01


def test_funnel_never_grows(spark):
    entrants = [r.entrants for r in web.run_conversion_funnel(spark, _folder()).collect()]
    assert entrants == sorted(entrants, reverse=True)


def test_quantiles_within_rank_error(spark):
    folder = _folder()
    values = np.sort(np.array([r[0] for r in Tables(spark, folder).shop_orders
                               .where("total_amount IS NOT NULL").select("total_amount").collect()]))
    n = len(values)
    got = sales.run_order_amount_quantiles(spark, folder).orderBy("quantile_offset").collect()
    assert [r.quantile_offset for r in got] == list(range(101))
    amounts = [r.amount for r in got]
    assert amounts == sorted(amounts)
    for r in got:
        lo = np.searchsorted(values, r.amount, side="left") + 1
        hi = np.searchsorted(values, r.amount, side="right")
        target = r.quantile_offset * n / 100
        assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1 or lo <= target <= hi


def test_exact_median_matches_numpy(spark):
    folder = _folder("odd")
    values = [r[0] for r in Tables(spark, folder).shop_orders
              .where("total_amount IS NOT NULL").select("total_amount").collect()]
    got = sales.run_order_amount_median(spark, folder).first()[0]
    assert abs(got - float(np.median(values))) < 1e-9


def test_no_python_evaluation_or_cartesian_products(spark):
    folder = _folder()
    for df in (sales.run_revenue_by_region(spark, folder), web.run_conversion_funnel(spark, folder),
               messages.run_message_accounting(spark, folder),
               files.run_orders_csv_etl(spark, folder)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_trailing_window_filter_reaches_scan(spark):
    plan = _plan(sales.daily_kpis(Tables(spark, _folder()).shop_orders))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(sales.orders_by_status(Tables(spark, _folder()).shop_orders))
    assert "ReadSchema: struct<order_id:string,status:string,total_amount:double>" in plan


def test_order_messages_round_trip(spark):
    folder = _folder("odd")
    encoded = messages.run_encode_order_messages(spark, folder)
    orders = Tables(spark, folder).shop_orders
    assert encoded.count() == orders.count()
    for row in encoded.limit(200).collect():
        body = json.loads(row.message)
        assert set(body) == {"order_id", "client_id", "total_amount", "status", "sent_at"}
        assert body["order_id"] == row.order_id and body["sent_at"] == "2024-06-01T00:00:00Z"


def test_record_documents_round_trip(spark):
    docs = files.run_read_record_documents(spark, _folder())
    for row in docs.collect():
        assert isinstance(json.loads(row.record), dict)


def test_split_jsonl_outputs(spark, tmp_path):
    folder = _folder()
    out = str(tmp_path / "out")
    validated = files.file_validation_etl(Tables(spark, folder).landed_lines, out)
    written = spark.read.text(out)
    assert written.count() == validated.count()
    for row in written.limit(300).collect():
        body = json.loads(row.value)
        assert "processing_timestamp" in body and "pipeline_version" in body


def test_day_partitions_are_pruned(spark, tmp_path):
    from storelens.sources.warehouse import append_table, trailing
    orders = Tables(spark, _folder()).shop_orders
    append_table(orders, "orders", str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "orders"))
    recent = trailing(stored, "order_date", days=7)
    plan = _plan(recent)
    assert "PartitionFilters: [isnotnull(day" in plan and "GreaterThanOrEqual(order_date" in plan
    assert recent.count() == orders.where("order_date >= timestamp'2024-05-25 00:00:00'").count()


def test_stream_observations_match_accounting(spark):
    folder = _folder()
    accounting = {r.topic: (r.dropped_null_id, r.written)
                  for r in messages.run_message_accounting(spark, folder).collect()}
    observed = {r.topic: (r.dropped_null_id, r.written)
                for r in messages.run_stream_null_id_drops(spark, folder).collect()}
    assert observed == accounting


def test_expired_partitions_drop_only_when_asked(spark, tmp_path):
    from storelens.sources import warehouse as W
    t = Tables(spark, _folder())
    W.create_tables(spark, str(tmp_path), replace=True, database="retention_test")
    from storelens.schemas import WAREHOUSE_SCHEMAS
    views = t.page_views.select(*[c for c, _ in WAREHOUSE_SCHEMAS["page_views"]])
    W.append_table(views, "page_views", str(tmp_path))
    spark.catalog.recoverPartitions("retention_test.page_views")
    table = spark.table("retention_test.page_views")
    expired = W.expire_partitions(table, "event_datetime", 365)
    n_expired = expired.count()
    expired_rows = expired.agg(F.sum("row_count")).first()[0]
    before = table.count()
    assert spark.table("retention_test.page_views").count() == before
    dropped = W.drop_partitions(spark, "retention_test.page_views", expired)
    assert dropped == n_expired
    remaining = spark.table("retention_test.page_views")
    assert remaining.where("day < date'2023-06-02'").count() == 0
    assert remaining.count() == before - expired_rows


def test_rows_are_shuffled_before_copies_are_grouped(spark):
    rows = [("S1", 1.5), ("S1", 1.5), ("S1", None), (None, None), (None, None)]
    distinct = C.drop_exact_duplicates(spark.createDataFrame(rows, "session_id string, duration_seconds double"))
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange")
    assert sorted(map(tuple, distinct.collect()), key=str) == sorted(set(rows), key=str)


def test_top_products_deals_larger_tables_to_more_tasks(spark):
    lines = spark.range(400).selectExpr("concat('o', id % 90) order_id", "concat('p', id % 7) product_id",
                                        "double(id % 5) quantity", "double(id % 11) unit_price")
    orders = spark.range(100).selectExpr("concat('o', id) order_id", "if(id % 4 = 0, 'Cancelled', 'Delivered') status")
    catalog = spark.range(7).selectExpr("concat('p', id) product_id", "'made up' product_name", "'c' category")
    rows = []
    for parts in (1, 6):
        report = products.top_products(lines.coalesce(1).repartition(parts), catalog, orders.coalesce(1))
        plan = _plan(report)
        # Lines and orders meet in tasks that no later step merges again.
        assert plan.count("hashpartitioning(order_id") == plan.count(f", {C.GROUPS_PER_PART * parts}), REPARTITION_BY_NUM") == 2
        rows.append(sorted(map(tuple, report.collect())))
    assert rows[0] == rows[1] and len(rows[0]) == 7
    assert sum(r[4] for r in rows[0]) == sum(i % 5 for i in range(400))
