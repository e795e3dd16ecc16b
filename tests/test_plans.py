"""Physical plan properties the jobs rely on at scale."""

import datetime as dt

from ledgerloom.plans import dimension, facts, storage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reads_only_its_partitions(spark, sf001):
    df = storage.filter_date_range(spark, sf001, dt.date(2025, 11, 10), dt.date(2025, 11, 16))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2025-11-10" in plan
    assert {r.event_date for r in df.select("event_date").distinct().collect()} <= {
        dt.date(2025, 11, 10) + dt.timedelta(days=i) for i in range(7)}


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(facts.top_customers_usd(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_skip_unused_enrichment(spark, sf001):
    plan = _plan(facts.daily_valid_usd_totals(spark, sf001))
    assert "Join" not in plan
    assert "BroadcastHashJoin" in _plan(facts.fact_rows(spark, sf001))


def test_no_python_in_batch_paths(spark, sf001):
    for df in (facts.fact_rows(spark, sf001), dimension.dimension_rows(spark, sf001),
               dimension.join_point_in_time(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(facts.rule_range(spark, sf001))
    assert "ReadSchema: struct<transaction_id:string,amount:decimal(18,2),day:date>" in plan
