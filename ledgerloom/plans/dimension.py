"""The Type 2 customer dimension: initial load, change batches, publishing, and the queries
that read it."""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import reports, scd2
from ledgerloom.plans import facts as fact_jobs
from ledgerloom.plans import inputs
from ledgerloom.session import new_dir, observed, write_text_atomically
from ledgerloom.sources.tables import publish, read_published

LOAD_DATE = _dt.date(2025, 11, 3)
FIRST_BATCH = _dt.date(2025, 11, 10)


def _batch(spark: SparkSession, tables_dir: str, batch_date: _dt.date) -> DataFrame:
    return inputs.changes(spark, tables_dir).where(F.col("batch_date") == F.lit(batch_date))


def _reduced_batch(spark: SparkSession, tables_dir: str, batch_date: _dt.date) -> DataFrame:
    rows = scd2.latest_per_customer(_batch(spark, tables_dir, batch_date))
    return rows.select(*schemas.CUSTOMER_COLUMNS, "change_seq")


def dimension_rows(spark: SparkSession, tables_dir: str, load_date: _dt.date = LOAD_DATE) -> DataFrame:
    """The dimension after the initial load and every change batch, computed lazily."""
    return scd2.replay(inputs.snapshot(spark, tables_dir), inputs.changes(spark, tables_dir), load_date)


# ---------------------------------------------------------------- one batch, step by step

def scd2_initial_load(spark: SparkSession, tables_dir: str, load_date: _dt.date = LOAD_DATE) -> DataFrame:
    return scd2.initial_load(inputs.snapshot(spark, tables_dir), load_date)


def join_incoming_current(spark: SparkSession, tables_dir: str,
                          batch_date: _dt.date = FIRST_BATCH) -> DataFrame:
    """Each incoming record of a batch with its customer's current tracked values."""
    paired = scd2.incoming_vs_current(scd2_initial_load(spark, tables_dir),
                                      _reduced_batch(spark, tables_dir, batch_date))
    return paired.select("customer_id", "tier", "address", "city",
                         "old_tier", "old_address", "old_city", "matched")


def join_anti_new_members(spark: SparkSession, tables_dir: str,
                          batch_date: _dt.date = FIRST_BATCH) -> DataFrame:
    """Incoming customers without a current version."""
    cur = scd2.current(scd2_initial_load(spark, tables_dir)).select("customer_id")
    rows = _reduced_batch(spark, tables_dir, batch_date)
    return rows.join(cur, "customer_id", "left_anti").select(*schemas.CUSTOMER_COLUMNS)


def _classified(spark: SparkSession, tables_dir: str, batch_date: _dt.date) -> DataFrame:
    return scd2.classify(scd2_initial_load(spark, tables_dir), _reduced_batch(spark, tables_dir, batch_date))


def predicate_changed(spark: SparkSession, tables_dir: str, batch_date: _dt.date = FIRST_BATCH) -> DataFrame:
    """For matched incoming customers: whether a tracked attribute differs."""
    c = _classified(spark, tables_dir, batch_date).where("matched")
    return c.select("customer_id", "change_seq", (F.col("change_type") == "changed").alias("changed"))


def scd2_detect_changes(spark: SparkSession, tables_dir: str, batch_date: _dt.date = FIRST_BATCH) -> DataFrame:
    return _classified(spark, tables_dir, batch_date).select("customer_id", "change_seq", "change_type")


def scd2_expire(spark: SparkSession, tables_dir: str, batch_date: _dt.date = FIRST_BATCH) -> DataFrame:
    return scd2.expire(scd2_initial_load(spark, tables_dir),
                       _classified(spark, tables_dir, batch_date), batch_date)


def versions_to_close(spark: SparkSession, tables_dir: str, batch_date: _dt.date = FIRST_BATCH) -> DataFrame:
    """The current versions that the batch will close, as they stand before it."""
    changed = _classified(spark, tables_dir, batch_date).where(F.col("change_type") == "changed")
    return scd2.current(scd2_initial_load(spark, tables_dir)).join(changed.select("customer_id"), "customer_id", "left_semi")


def scd2_insert_versions(spark: SparkSession, tables_dir: str, batch_date: _dt.date = FIRST_BATCH) -> DataFrame:
    return scd2.insert_versions(_classified(spark, tables_dir, batch_date), batch_date)


def scd2_apply(spark: SparkSession, tables_dir: str, batch_date: _dt.date = FIRST_BATCH) -> DataFrame:
    return scd2.apply_batch(scd2_initial_load(spark, tables_dir), _batch(spark, tables_dir, batch_date),
                            batch_date)


# ---------------------------------------------------------------- the whole dimension

def build_and_publish(spark: SparkSession, tables_dir: str, table_root: str,
                      load_date: _dt.date = LOAD_DATE) -> DataFrame:
    """Build the dimension and publish it under ``table_root``; returns it read back.

    Its total, current and historical rows, counted while it is written, are in ``_stats.json`` beside it.
    """
    counted = Observation("dimension")
    rows = dimension_rows(spark, tables_dir, load_date).observe(
        counted, F.count(F.lit(1)).alias("total_rows"), F.count_if("is_current").alias("current_rows"),
        F.count_if(~F.col("is_current")).alias("historical_rows"))
    published = publish(rows, table_root, "dim_customer")
    write_text_atomically(spark, f"{table_root.rstrip('/')}/_stats.json", json.dumps(observed(counted, lambda: scd2.census(published).first().asDict())))
    return published


def dimension_build(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Initial load plus every batch in date order, written to a new location and published under ``table_root``
    (a fresh folder by default)."""
    return build_and_publish(spark, tables_dir, table_root or new_dir(spark, "dim_customer"))


def sink_dimension_replace(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Publish the built dimension under a stable name (repointing it if it already exists) and
    read it back by that name."""
    table_root = table_root or new_dir(spark, "dim_customer")
    build_and_publish(spark, tables_dir, table_root)
    return read_published(spark, table_root).select(*schemas.DIMENSION_COLUMNS)


def apply_next_batch(spark: SparkSession, tables_dir: str, table_root: str,
                     batch_date: _dt.date) -> DataFrame:
    """Apply the change batch of ``batch_date`` to the dimension published at ``table_root`` and
    publish the next state (written to a new folder, never over the one being read)."""
    state = read_published(spark, table_root)
    nxt = scd2.apply_batch(state, _batch(spark, tables_dir, batch_date), batch_date)
    return publish(nxt, table_root, "dim_customer").select(*schemas.DIMENSION_COLUMNS)


def dimension_apply_batch(spark: SparkSession, tables_dir: str, batch_date: _dt.date | None = None) -> DataFrame:
    """Publish the dimension built from the batches before ``batch_date`` (default: the newest
    batch date), then apply that batch as an upsert and publish the next state."""
    changes = inputs.changes(spark, tables_dir)
    if batch_date is None:
        batch_date = changes.agg(F.max("batch_date")).first()[0]
    root = new_dir(spark, "dim_customer")
    earlier = changes.where(F.col("batch_date") < F.lit(batch_date))
    publish(scd2.replay(inputs.snapshot(spark, tables_dir), earlier, LOAD_DATE), root)
    return apply_next_batch(spark, tables_dir, root, batch_date)


def filter_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd2.current(dimension_rows(spark, tables_dir))


def scd2_as_of(spark: SparkSession, tables_dir: str, d: _dt.date = _dt.date(2025, 11, 18)) -> DataFrame:
    return scd2.as_of(dimension_rows(spark, tables_dir), d)


def agg_dimension_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd2.census(dimension_rows(spark, tables_dir))


def agg_population_as_of(spark: SparkSession, tables_dir: str, d: _dt.date = _dt.date(2025, 11, 20)) -> DataFrame:
    return scd2.population_as_of(dimension_rows(spark, tables_dir), d, "tier")


def dimension_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd2.integrity(dimension_rows(spark, tables_dir))


def window_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scd2.change_history(dimension_rows(spark, tables_dir), "tier")


def scd2_batch_audit(spark: SparkSession, tables_dir: str, load_date: _dt.date = LOAD_DATE) -> DataFrame:
    return scd2.batch_audit(inputs.snapshot(spark, tables_dir), inputs.changes(spark, tables_dir), load_date)


# ---------------------------------------------------------------- facts at event time

def facts_at_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with the customer version valid on each event date."""
    return scd2.point_in_time(fact_jobs.fact_rows(spark, tables_dir), dimension_rows(spark, tables_dir))


def join_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts_at_event_time(spark, tables_dir).select(
        "transaction_id", "customer_id", "event_date", "customer_sk", "tier", "effective_from")


def tier_drift_load_vs_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose load-time tier differs from the tier valid on the event date."""
    pit = facts_at_event_time(spark, tables_dir)
    return (pit.where(~F.col("customer_tier").eqNullSafe(F.col("tier")))
               .select("transaction_id", "customer_id", "event_date",
                       F.col("customer_tier").alias("load_tier"), F.col("tier").alias("event_tier")))


def tier_spend_at_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekly_tier_spend(facts_at_event_time(spark, tables_dir))


def tier_transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers moving from one tier to another, per date the move took effect."""
    return scd2.transition_counts(dimension_rows(spark, tables_dir), "tier")


def changed_and_new_members(spark: SparkSession, tables_dir: str, batch_date: _dt.date = FIRST_BATCH) -> DataFrame:
    """The batch's changed members and its new members, each tagged with its kind, as one bag
    union by column name (the rows that open versions)."""
    c = _classified(spark, tables_dir, batch_date)
    cols = [*schemas.CUSTOMER_COLUMNS, "change_seq", "change_type"]
    changed = c.where(F.col("change_type") == "changed").select(*cols)
    new = c.where(F.col("change_type") == "new").select(*cols)
    return changed.unionByName(new)


def version_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dimension version's surrogate key: SHA-256 of the customer id and start date."""
    return dimension_rows(spark, tables_dir).select("customer_id", "effective_from", "customer_sk")


def validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version's closed validity interval: it ends the day before the next one starts, and
    open versions end on 9999-12-31."""
    return dimension_rows(spark, tables_dir).select("customer_id", "effective_from", "effective_to", "is_current")


def currency_mix_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer tier valid on the transaction date and currency: transactions, original
    amount total and US-dollar total, to see which segments drive foreign-currency volume."""
    pit = facts_at_event_time(spark, tables_dir)
    return pit.groupBy("tier", "currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast(schemas.TOTAL).alias("amount_total"),
        F.sum("amount_usd").cast(schemas.TOTAL).alias("usd_total"))
