"""Run-level laws: partition count does not change results, and the feed derived from the
events table gives its documented figures through validation and the fact build."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import dedup, enrich
from ledgerloom.plans import dimension, facts, synthetic
from tests.conftest import rows_of


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = (rows_of(facts.fact_rows(spark, sf001)), rows_of(dimension.dimension_rows(spark, sf001)))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = (rows_of(facts.fact_rows(spark, sf001)), rows_of(dimension.dimension_rows(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_derived_feed_figures(spark, sf0001):
    labelled = synthetic.inject_duplicates(spark, sf0001)
    feed = labelled.select(*schemas.RAW_COLUMNS)
    tagged = facts.bronze(feed, dt.date(2024, 2, 1))
    counts = tagged.agg(F.count(F.lit(1)), F.count_if("is_clean"), F.count_if(~F.col("is_clean"))).first()
    assert tuple(counts) == (1017, 964, 53)
    kept = dedup.keep_latest(facts.clean(feed, dt.date(2024, 2, 1)))
    converted = enrich.with_usd(kept)
    totals = converted.agg(F.count(F.lit(1)), F.sum("amount"), F.sum("amount_usd")).first()
    assert tuple(totals) == (950, Decimal("47417.37"), Decimal("39937.10"))
    assert converted.select("event_dt").distinct().count() == 30


def test_backfill_resumes_after_a_stop(spark, sf0001):
    import tempfile

    from ledgerloom.plans import storage
    from ledgerloom.sources import upserts

    root = tempfile.mkdtemp(prefix="ll-backfill-")
    partial = storage.backfill_in_order(spark, sf0001, root, max_days=10, compact_every=4)
    assert upserts.last_commit(spark, root)["day"] == "2025-11-12"
    assert 0 < partial.count() < facts.fact_rows(spark, sf0001).count()
    full = storage.backfill_in_order(spark, sf0001, root, compact_every=4)
    assert rows_of(full) == rows_of(facts.fact_rows(spark, sf0001))


def test_backfill_loads_rows_that_come_later_for_a_loaded_day(spark, sf0001):
    import tempfile

    from ledgerloom.plans import inputs, storage

    root, tables = tempfile.mkdtemp(prefix="ll-backfill-"), tempfile.mkdtemp(prefix="ll-tables-")
    inputs.snapshot(spark, sf0001).write.parquet(f"{tables}/cust_snapshot.parquet")
    feed = inputs.feed(spark, sf0001).where("day < '2025-11-08'")
    early = F.xxhash64("transaction_id", "event_timestamp") % 2 == 0
    feed.where(early).write.parquet(f"{tables}/txn_feed.parquet")
    first = storage.backfill_in_order(spark, tables, root, compact_every=4).count()
    feed.where(~early).write.mode("append").parquet(f"{tables}/txn_feed.parquet")
    full = storage.backfill_in_order(spark, tables, root, compact_every=4)
    assert 0 < first < full.count()
    assert rows_of(full) == rows_of(facts.fact_rows(spark, tables))
    assert rows_of(storage.backfill_in_order(spark, tables, root)) == rows_of(full)
