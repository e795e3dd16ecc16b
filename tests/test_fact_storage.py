"""What is moved and stored on the way to the fact table: few bytes for a row, and the same facts."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions import packed_id, unpacked_id
from ledgerloom.plans import both_feeds, facts, replay, storage
from ledgerloom.streaming import bronze
from tests.conftest import rows_of

UUID = "00c0ffee-1234-4abc-8def-0123456789ab"


def _feed(spark, *versions):
    """Made-up deliveries of ``(id, amount, timestamp text, day)``."""
    return spark.createDataFrame([(i, "CU1", Decimal(a), "USD", "payment", "retail", "2025-11-10", t, "web", d)
                                  for i, a, t, d in versions], schemas.FEED_WITH_DAY_SCHEMA)


def _snapshot(spark):
    return spark.createDataFrame([("CU1", "Ann", None, None, None, "DE", "gold")], schemas.CUSTOMER_SCHEMA)


def _plan(df) -> str:
    """The optimized plan, in which shuffles and joins are named."""
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_packed_ids_are_short_and_come_back(spark):
    ids = [UUID, UUID.upper(), UUID[:-1], UUID + "\n", "", "\x01" + "a" * 16, "a" * 16, "número-7", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("packed", packed_id(F.col("id")))
    got = df.select("id", "packed", unpacked_id(F.col("packed")).alias("back")).collect()
    assert [r.back for r in got] == ids
    assert len({bytes(r.packed) for r in got if r.packed is not None}) == len(ids) - 1
    assert len(got[0].packed) == 17


def test_equal_timestamps_rank_by_their_text(spark):
    """``T`` ranks above a space, and of unreadable timestamps the greatest text is kept, as in the feed's own order."""
    day = dt.date(2025, 11, 10)
    rows = [("a", 5, "2025-11-10 10:00:00", day), ("a", 5, "2025-11-10T10:00:00", day),
            ("b", 5, "not-a-time", day), ("b", 5, "never", day), ("b", 5, None, day)]
    ranked = facts.versions(facts.clean(_feed(spark, *rows)))
    assert {(r.transaction_id, r.event_timestamp_raw) for r in ranked.collect()} == {
        ("a", "T"), ("a", " "), ("b", "not-a-time"), ("b", "never"), ("b", None)}
    first = facts.dedup.keep_first(ranked, ["transaction_id"], facts.fact_version_order())
    assert {r.transaction_id: r.event_timestamp_raw for r in first.collect()} == {"a": "T", "b": "not-a-time"}


def test_rows_are_laid_out_by_date_before_they_are_widened(spark, monkeypatch):
    """Customer attributes are joined above the layout by date, or below it where joining them moves the rows anyway."""
    clean_rows = facts.clean(_feed(spark, (UUID, 5, "2025-11-10T10:00:00", dt.date(2025, 11, 10))))
    for small in (True, False):
        monkeypatch.setattr(facts, "is_small", lambda df, small=small: small)
        built = facts.to_facts(clean_rows, _snapshot(spark), by_date=True)
        plan = _plan(built)
        assert plan.count("RebalancePartitions") == 1
        assert (plan.index("Join") < plan.index("RebalancePartitions")) == small
        assert rows_of(built) == rows_of(facts.to_facts(clean_rows, _snapshot(spark)))


def _zstd(path) -> bool:
    import glob
    files = glob.glob(f"{path}/**/*.parquet", recursive=True)
    return bool(files) and all(".zstd." in f for f in files)


def test_both_feeds_are_stored_compressed(spark):
    out = tempfile.mkdtemp(prefix="ll-both-")
    lines = spark.createDataFrame([], "file_name string, line_no bigint, day date, line string")
    feed = _feed(spark, (UUID, 5, "2025-11-10T10:00:00", dt.date(2025, 11, 10)))
    got = both_feeds.build_facts(feed, lines, _snapshot(spark), out)
    assert [(r.transaction_id, r.customer_name) for r in got.collect()] == [(UUID, "Ann")]
    assert _zstd(f"{out}/bronze") and _zstd(f"{out}/facts")


def _tables(spark, *versions):
    root = tempfile.mkdtemp(prefix="ll-tables-")
    _feed(spark, *versions).write.parquet(f"{root}/txn_feed.parquet")
    _snapshot(spark).write.parquet(f"{root}/cust_snapshot.parquet")
    return root


def test_replayed_facts_are_stored_compressed(spark):
    tables, out = _tables(spark, (UUID, 5, "2025-11-10T10:00:00", dt.date(2025, 11, 10))), tempfile.mkdtemp(prefix="ll-replay-")
    assert [(r.transaction_id, r.recovered) for r in replay.quarantine_replay(spark, tables, out=out).collect()] == [(UUID, False)]
    assert _zstd(f"{out}/rows") and _zstd(f"{out}/facts")


def test_reloaded_days_are_stored_compressed(spark):
    day = dt.date(2025, 11, 10)
    tables, path = _tables(spark, (UUID, 5, "2025-11-10T10:00:00", day), (UUID, 7, "2025-11-10T11:00:00", day)), tempfile.mkdtemp(prefix="ll-days-")
    got = storage.reload_fact_days(spark, tables, path, [day])
    assert [(r.transaction_id, int(r.amount)) for r in got.collect()] == [(UUID, 7)]
    assert _zstd(path)


def test_bronze_stream_keeps_no_micro_batch_in_memory(spark, monkeypatch):
    from pyspark.sql import DataFrame

    source, out = tempfile.mkdtemp(prefix="ll-src-"), tempfile.mkdtemp(prefix="ll-brz-")
    day = dt.date(2025, 11, 10)
    _feed(spark, (UUID, 5, "2025-11-10T10:00:00", day), (UUID, -1, None, day)).write.partitionBy("day").parquet(f"{source}/in")
    kept = []
    monkeypatch.setattr(DataFrame, "persist", lambda self, *a: kept.append(self) or self)
    bronze.run_bronze_stream(spark, f"{source}/in", out)
    assert not kept
    assert sorted(r.is_clean for r in bronze.read_bronze_sinks(spark, out).collect()) == [False, True]
