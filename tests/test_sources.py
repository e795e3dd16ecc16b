"""Readers: Parquet deliveries before and after a column was added, and published states."""

import datetime as dt
import tempfile
from decimal import Decimal

from ledgerloom import schemas
from ledgerloom.sources.tables import append_by_name, current_state, publish, read_published
from tests.conftest import rows_of


def test_parquet_folders_with_and_without_channel(spark):
    root = tempfile.mkdtemp(prefix="ll-evolve-")
    old = spark.createDataFrame([("t1", "c1", Decimal("1.00"), "USD", "deposit", "atm", "2025-11-03",
                                  "2025-11-03T01:00:00")],
                                "transaction_id string, customer_id string, amount decimal(18,2), currency string, "
                                "transaction_type string, merchant_category string, event_date string, event_timestamp string")
    new = spark.createDataFrame([("t2", "c2", Decimal("2.00"), "EUR", "payment", "travel", "2025-11-20",
                                  "2025-11-20T01:00:00", "web")], schemas.FEED_SCHEMA)
    old.write.parquet(f"{root}/day=2025-11-03")
    new.write.parquet(f"{root}/day=2025-11-20")
    got = spark.read.schema(schemas.FEED_WITH_DAY_SCHEMA).parquet(root)
    assert sorted((r.transaction_id, r.channel, r.day) for r in got.collect()) == [
        ("t1", None, dt.date(2025, 11, 3)), ("t2", "web", dt.date(2025, 11, 20))]


def test_publish_switches_states_and_keeps_the_old_one(spark):
    root = tempfile.mkdtemp(prefix="ll-pub-")
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    second = spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string")
    publish(first, root)
    old_state = current_state(spark, root)
    publish(second, root)
    assert current_state(spark, root) != old_state
    assert rows_of(read_published(spark, root)) == rows_of(second)
    assert rows_of(spark.read.parquet(old_state)) == rows_of(first)


def test_append_matches_columns_by_name(spark):
    path = tempfile.mkdtemp(prefix="ll-app-") + "/t"
    spark.createDataFrame([(1, "a")], "k int, v string").write.parquet(path)
    out = append_by_name(spark.createDataFrame([("b", 2)], "v string, k int"), path)
    assert sorted((r.k, r.v) for r in out.collect()) == [(1, "a"), (2, "b")]
