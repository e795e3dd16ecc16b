"""Streaming jobs resume after a stop without losing or repeating rows: deliveries arrive in
two rounds and the same checkpoint is used for both runs."""

import os
import tempfile

from pyspark.sql import functions as F

from ledgerloom.plans import dimension, facts, inputs
from ledgerloom.streaming import bronze, dimension as stream_dim
from tests.conftest import rows_of


def _deliver(spark, feed, root, days):
    for d in days:
        (feed.where(F.col("day") == F.lit(d)).drop("day").coalesce(1)
             .write.mode("overwrite").parquet(f"{root}/day={d.isoformat()}"))


def _days(feed):
    return [r[0] for r in feed.select("day").distinct().orderBy("day").collect()]


def test_bronze_stream_resumes(spark, sf0001):
    feed = inputs.feed(spark, sf0001)
    days = _days(feed)
    src, out = tempfile.mkdtemp(prefix="ll-src-"), tempfile.mkdtemp(prefix="ll-out-")
    _deliver(spark, feed, src, days[:12])
    bronze.run_bronze_stream(spark, src, out, files_per_batch=3)
    first = bronze.read_bronze_sinks(spark, out).count()
    _deliver(spark, feed, src, days[12:])
    bronze.run_bronze_stream(spark, src, out, files_per_batch=3)
    got = bronze.read_bronze_sinks(spark, out)
    assert 0 < first < got.count()
    assert rows_of(got) == rows_of(facts.bronze(feed))


def test_dimension_stream_resumes_without_reapplying(spark, sf0001):
    changes = inputs.changes(spark, sf0001)
    src, root = tempfile.mkdtemp(prefix="ll-chg-"), tempfile.mkdtemp(prefix="ll-dim-")
    dates = [r[0] for r in changes.select("batch_date").distinct().orderBy("batch_date").collect()]
    initial = dimension.scd2_initial_load(spark, sf0001)
    for i, d in enumerate(dates):
        changes.where(F.col("batch_date") == F.lit(d)).coalesce(1).write.parquet(f"{src}/chunk={i:03d}")
        got = stream_dim.run_dimension_stream(spark, src, initial, root, final=True)
    assert rows_of(got) == rows_of(dimension.dimension_rows(spark, sf0001))


def test_quarantine_reasons_stream_resumes(spark, sf0001):
    from ledgerloom.streaming import quality as stream_quality

    feed = inputs.feed(spark, sf0001)
    days = _days(feed)
    src, out = tempfile.mkdtemp(prefix="ll-src-"), tempfile.mkdtemp(prefix="ll-qr-")
    for part in (days[:10], days[10:]):
        _deliver(spark, feed, src, part)
        stream_quality.run_quarantine_reasons_stream(spark, src, out, files_per_batch=4)
    assert rows_of(stream_quality.read_quarantine_reasons(spark, out)) == rows_of(
        facts.quarantine_reasons_daily(spark, sf0001))


def test_each_batch_counts_only_its_own_rows(spark, sf0001):
    """A micro-batch stores the counts of what arrived, not those of earlier days again, and keeps no other state."""
    from ledgerloom.streaming import quality as stream_quality

    feed = inputs.feed(spark, sf0001)
    src, out = tempfile.mkdtemp(prefix="ll-src-"), tempfile.mkdtemp(prefix="ll-qr-")
    for batch, day in enumerate(_days(feed)[:3]):
        _deliver(spark, feed, src, [day])
        stream_quality.run_quarantine_reasons_stream(spark, src, out)
        stored = spark.read.parquet(f"{out}/counts/batch={batch}").collect()
        assert [(r.day, r.rows) for r in stored] == [(day, feed.where(F.col("day") == F.lit(day)).count())]
    assert not os.path.exists(f"{out}/_checkpoint/state")


def test_late_changes_are_ignored_or_set_aside(spark, sf0001):
    """A record sent again after its date was applied has no effect; a new one for that date waits to be looked at."""
    changes = inputs.changes(spark, sf0001)
    src, root = tempfile.mkdtemp(prefix="ll-chg-"), tempfile.mkdtemp(prefix="ll-dim-")
    initial = dimension.scd2_initial_load(spark, sf0001)
    changes.coalesce(1).write.parquet(f"{src}/chunk=0")
    stream_dim.run_dimension_stream(spark, src, initial, root, final=True)
    first = changes.orderBy("change_seq").limit(1)
    first.unionByName(first.withColumn("change_seq", F.lit(10**9))).coalesce(1).write.parquet(f"{src}/chunk=1")
    got = stream_dim.run_dimension_stream(spark, src, initial, root, final=True)
    assert rows_of(got) == rows_of(dimension.dimension_rows(spark, sf0001))
    assert [r.change_seq for r in spark.read.parquet(f"{root}/_late").collect()] == [10**9]
