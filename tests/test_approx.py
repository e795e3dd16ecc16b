"""Approximate and sampling reports against exact brute-force figures."""

import math

from pyspark.sql import functions as F

from ledgerloom.operators import reports
from ledgerloom.plans import facts
from tests.conftest import rows_of


def test_distinct_customers_within_five_percent(spark, sf001):
    f = facts.fact_rows(spark, sf001)
    exact = {r.event_date: r.n for r in f.groupBy("event_date").agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r.event_date: r.customers_approx for r in facts.approx_distinct_customers_daily(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_percentiles_are_amounts_within_rank_error(spark, sf001):
    f = facts.fact_rows(spark, sf001)
    amounts = {}
    for r in f.select("currency", "amount").collect():
        amounts.setdefault(r.currency, []).append(r.amount)
    for r in facts.approx_amount_percentiles(spark, sf001).collect():
        values = sorted(amounts[r.currency])
        n = len(values)
        assert r.transactions == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (r.currency, q, v)
            target = math.ceil(q * n)
            assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_sample_is_reproducible_bounded_and_partition_independent(spark, sf001):
    f = facts.fact_rows(spark, sf001)
    a = facts.sample_transactions_for_audit(spark, sf001)
    b = reports.hash_sample(f.repartition(5), "transaction_id", 0.01, 17).select(*a.columns)
    assert rows_of(a) == rows_of(b)
    per_day = {r.event_date: r.n for r in f.groupBy("event_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    chosen = {r.event_date: r.n for r in a.groupBy("event_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    for d, n in per_day.items():
        k = chosen.get(d, 0)
        assert abs(k - n * 0.01) <= 3 * math.sqrt(n * 0.01 + 1)
