"""Generated feeds: the documented figures, partition independence, and the change batch."""

from ledgerloom.operators import ranking
from pyspark.sql import functions as F

from ledgerloom.operators import scd2
from ledgerloom.plans import inputs, synthetic
from ledgerloom.synth import customers
from tests.conftest import rows_of


def test_labelled_feed_figures(spark, sf0001):
    m = synthetic.agg_control_manifest(spark, sf0001)
    tot = m.agg(F.sum("expected_row_count"), F.sum("bad_records_injected"), F.sum("duplicates_injected")).first()
    assert tuple(tot) == (1017, 50, 17)
    assert m.count() == 30


def test_change_batch_is_partition_independent_and_all_changed(spark, sf001):
    snap = inputs.snapshot(spark, sf001)
    a = customers.change_batch(snap, 0.05, 3)
    b = customers.change_batch(snap.repartition(7), 0.05, 3)
    assert rows_of(a) == rows_of(b)
    n = scd2.reduce_snapshot(snap).count()
    assert a.count() == max(1, int(n * 0.05))
    dim = scd2.initial_load(snap, __import__("datetime").date(2025, 11, 3))
    kinds = {r.change_type for r in scd2.classify(dim, a).collect()}
    assert kinds == {"changed"}


def test_generated_customers_and_facts(spark, sf001):
    from ledgerloom.plans import facts as fj

    dim = synthetic.generate_dimension(spark, sf001)
    n = inputs.snapshot(spark, sf001).select("customer_id").distinct().count()
    assert dim.count() == n == dim.select("customer_id").distinct().count()
    assert {r.tier for r in dim.select("tier").distinct().collect()} <= {"bronze", "silver", "gold", "platinum"}
    gen = synthetic.generate_facts(spark, sf001)
    rows = gen.count()
    assert rows > 0 and gen.where("customer_id IS NULL").count() == 0
    tagged = fj.bronze(gen)
    assert tagged.where("NOT is_clean").count() == 0
    assert gen.select("transaction_id").distinct().count() == rows
    assert rows_of(gen) == rows_of(synthetic.generate_facts(spark, sf001))
    first_channel = gen.where("channel IS NOT NULL").agg(F.min("day")).first()[0]
    assert (first_channel - gen.agg(F.min("day")).first()[0]).days == 15


def test_ranks_are_exact_with_many_rows_and_columns(spark):
    rows = spark.range(300_000).selectExpr("id", "xxhash64(id) h", "repeat(cast(id as string), 4) payload")
    ranked = ranking.global_rank(rows, [F.col("h"), F.col("id")], partitions=32)
    assert ranked.agg(F.min("_rank"), F.max("_rank"), F.countDistinct("_rank")).first() == (1, 300_000, 300_000)
