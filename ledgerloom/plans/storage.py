"""Storage jobs: the partitioned fact table, date-range reads, day reloads, an in-order
backfill, and the feed as JSON Lines by delivery day."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom import config, schemas
from ledgerloom.operators import dedup
from ledgerloom.plans import facts as fact_jobs
from ledgerloom.plans import inputs
from ledgerloom.schemas import TOTAL
from ledgerloom.session import new_dir, observed, work_root
from ledgerloom.sources import upserts
from ledgerloom.sources.json_lines import read_json_by_day, write_json_by_day

DATABASE = "ledger"
FACT_TABLE = f"{DATABASE}.fact_transactions"


def ensure_database(spark: SparkSession, name: str = DATABASE) -> None:
    """Create the namespace if it is missing, with its location under the shared work root."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{work_root(spark)}/warehouse/{name}.db'")


def save_fact_table(facts: DataFrame, path: str, table: str = FACT_TABLE) -> DataFrame:
    """Create or replace ``table`` (stored at ``path``) with ``facts``, one folder per event date."""
    spark = facts.sparkSession
    ensure_database(spark, table.split(".")[0])
    (facts.hint("rebalance", "event_date").write.mode("overwrite")
          .partitionBy("event_date").option("path", path).saveAsTable(table))
    return spark.table(table)


def partition_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"),
                                           F.sum("amount").cast(TOTAL).alias("amount_sum"),
                                           F.sum("amount_usd").cast(TOTAL).alias("usd_sum"))


def sink_fact_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the fact table with the built facts; report each stored partition's totals."""
    stored = save_fact_table(fact_jobs.fact_rows(spark, tables_dir), new_dir(spark, "fact_table"))
    return partition_totals(stored)


def read_date_range(spark: SparkSession, table: str, first: _dt.date, last: _dt.date) -> DataFrame:
    """Fact rows with ``first <= event_date <= last``; only those partitions are read."""
    t = spark.table(table)
    return t.where(F.col("event_date").between(F.lit(first), F.lit(last))).select(*schemas.FACT_COLUMNS)


def filter_date_range(spark: SparkSession, tables_dir: str, first: _dt.date = _dt.date(2025, 11, 10),
                      last: _dt.date = _dt.date(2025, 11, 16)) -> DataFrame:
    save_fact_table(fact_jobs.fact_rows(spark, tables_dir), new_dir(spark, "fact_table"))
    return read_date_range(spark, FACT_TABLE, first, last)


def reload_fact_days(spark: SparkSession, tables_dir: str, facts_path: str, dates: Sequence[_dt.date],
                     as_of: _dt.date = fact_jobs.AS_OF) -> DataFrame:
    """Recompute the facts of ``dates`` and replace exactly those partitions at ``facts_path``.

    A chosen date without facts is left with none. Deduplication still runs over the whole clean feed, so a transaction whose kept version lies
    on another date is not reloaded. Dynamic partition overwrite stages the new files and swaps
    only the written partitions; other partitions' files are untouched, and rerunning after an
    interrupted write gives the same table.
    """
    chosen = [F.lit(d) for d in dates]
    versions = fact_jobs.packed_versions(fact_jobs.clean(inputs.feed(spark, tables_dir), as_of))
    # Only transactions with a version on a chosen date can land there; all their versions
    # (on any date) still compete, and the semi join shares the keep-latest partitioning.
    touched = versions.where(F.col("event_date").isin(*chosen)).select("transaction_id").distinct()
    candidates = versions.join(touched, "transaction_id", "left_semi")
    rows = fact_jobs.latest_facts(candidates, inputs.snapshot(spark, tables_dir)).where(F.col("event_date").isin(*chosen))
    written = Observation("reload")
    rows = rows.observe(written, *[F.count_if(F.col("event_date") == F.lit(d)).alias(d.isoformat()) for d in dates])
    (rows.hint("rebalance", "event_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("event_date")
         .parquet(facts_path, compression=config.TABLE_COMPRESSION))
    for d in [d for d, n in observed(written, lambda: {d.isoformat(): 0 for d in dates}).items() if not n]:  # dynamic overwrite leaves a partition without new rows as it was
        (fact_jobs.read_facts(spark, facts_path).drop("event_date").limit(0)
            .write.mode("overwrite").parquet(f"{facts_path.rstrip('/')}/event_date={d}"))
    return fact_jobs.read_facts(spark, facts_path).where(F.col("event_date").isin(*chosen))


def backfill_in_order(spark: SparkSession, tables_dir: str, state_root: str,
                      as_of: _dt.date = fact_jobs.AS_OF, compact_every: int = 8,
                      max_days: int | None = None) -> DataFrame:
    """Load the facts one delivery day at a time, oldest first, committing after each day.

    Each commit remembers how many rows the feed had for its day. A rerun loads the days that are not committed,
    and those for which rows have been delivered since. They are first laid out by delivery day in one pass, so
    each day reads only its own folder. Its clean rows are appended to a keyed table whose reads keep
    the highest-ranked version per transaction (``sources.upserts``): a day costs its own rows,
    not a rewrite of everything before it, and rows that come twice change nothing. The
    result, read after the last day and enriched once, is exactly the fact table's rows.
    """
    root = state_root.rstrip("/")
    by_day = f"{root}/feed_by_day-{uuid.uuid4().hex[:12]}"
    feed = inputs.feed(spark, tables_dir)
    commit = upserts.last_commit(spark, root) or {}
    loaded, batch = commit.get("rows_by_day", {}), commit.get("batch", -1)
    delivered = {r["day"]: r["count"] for r in feed.groupBy("day").count().collect()}
    days = sorted(day for day, n in delivered.items() if loaded.get(day.isoformat()) != n)[:max_days]
    feed.where(F.col("day").isin(days)).write.partitionBy("day").parquet(by_day)
    staged = spark.read.schema(schemas.FEED_WITH_DAY_SCHEMA).parquet(by_day)
    order = dedup.latest_first_order()
    for day in days:
        batch, loaded = batch + 1, loaded | {day.isoformat(): delivered[day]}
        todays = fact_jobs.clean(staged.where(F.col("day") == F.lit(day)), as_of)
        upserts.commit_batch(todays, root, batch, "transaction_id", order, None, compact_every,
                             {"day": day.isoformat(), "rows_by_day": loaded})
    snapshot = inputs.snapshot(spark, tables_dir)
    kept = upserts.read_latest(spark, root, "transaction_id", order)
    if kept is None:
        kept = fact_jobs.clean(staged.where(F.lit(False)), as_of)
    return fact_jobs.to_facts(kept, snapshot)


def backfill_days_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill_in_order(spark, tables_dir, new_dir(spark, "backfill"))


def sink_json_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed written as compressed JSON Lines by delivery day and read back under its schema."""
    path = new_dir(spark, "feed_json")
    write_json_by_day(inputs.feed(spark, tables_dir), path, compression="gzip")
    return read_json_by_day(spark, path, schemas.FEED_WITH_DAY_SCHEMA).select(*schemas.RAW_COLUMNS)


def scan_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fact table in the session catalog, then read it back by its qualified name."""
    save_fact_table(fact_jobs.fact_rows(spark, tables_dir), new_dir(spark, "fact_table"))
    return spark.table(FACT_TABLE).select(*schemas.FACT_COLUMNS)
