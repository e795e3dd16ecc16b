"""Validation, the fact table, and the reports built on them.

Every job reads the feed once; rules are plain Column expressions, so column pruning and the
simple parts of the rules reach the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import config, schemas
from ledgerloom.functions import packed_id, unpacked_id
from ledgerloom.operators import dedup, enrich, quality, reports
from ledgerloom.plans import inputs
from ledgerloom.session import is_small, new_dir, observed, run_concurrently, write_text_atomically

AS_OF = _dt.date(2025, 12, 3)


def bronze(feed: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Every feed row with typed date and timestamp and its verdict (``is_clean``, ``failed_rules``)."""
    tagged = quality.tag_rows(quality.with_typed_temporal(feed), quality.default_rules(as_of))
    return tagged.select(*schemas.BRONZE_COLUMNS)


def clean(feed: DataFrame, as_of: _dt.date = AS_OF) -> DataFrame:
    """Rows passing every rule, raw columns plus ``event_dt`` and ``event_ts``."""
    return quality.clean_rows(feed, quality.default_rules(as_of)).select(
        *schemas.RAW_COLUMNS, "event_dt", "event_ts")


def to_facts(clean_rows: DataFrame, snapshot: DataFrame, by_date: bool = False) -> DataFrame:
    """Deduplicate, then enrich with load-time customer attributes, then convert to USD."""
    return latest_facts(packed_versions(clean_rows), snapshot, by_date=by_date)


def versions(clean_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean rows as versions of facts, ranked by :func:`fact_version_order`, with the columns ``keep``.

    The text of date and timestamp is left out, as the typed values say the same. ``event_timestamp_raw`` has what is
    left to rank equal timestamps by: the separator of a readable timestamp, the whole text of any other.
    """
    rest = F.when(F.col("event_ts").isNull(), F.col("event_timestamp")).otherwise(F.substring("event_timestamp", 11, 1))
    typed = {"event_date": F.col("event_dt").alias("event_date"), "event_timestamp": F.col("event_ts").alias("event_timestamp")}
    return clean_rows.select(*[typed.get(c, F.col(c)) for c in schemas.RAW_COLUMNS], rest.alias("event_timestamp_raw"), *keep)


def packed_versions(clean_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """:func:`versions` with packed transaction ids, as :func:`latest_facts` takes them."""
    return versions(clean_rows, keep).withColumn("transaction_id", packed_id(F.col("transaction_id")))


def latest_facts(packed: DataFrame, snapshot: DataFrame, order: Sequence[Column] | None = None,
                 keep: Sequence[str] = (), by_date: bool = False) -> DataFrame:
    """The facts of the first version of each transaction under ``order``, with the columns ``keep``.

    With ``by_date`` they come laid out for a table partitioned by date (see :func:`write_facts`). Rows are moved before
    customer attributes and dollars widen them, unless there are so many customers that joining them moves the rows again.
    """
    latest = dedup.keep_first(packed, ["transaction_id"], order or fact_version_order())
    attributes = enrich.customer_attributes(snapshot)
    early = by_date and is_small(attributes)
    latest = lay_out_by_date(latest) if early else latest
    facts = as_facts(latest.withColumn("transaction_id", unpacked_id(F.col("transaction_id"))), attributes, keep)
    return lay_out_by_date(facts) if by_date and not early else facts


def as_facts(latest: DataFrame, attributes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Versions with their customer's attributes and US dollars, and the columns ``keep``."""
    return enrich.with_usd(enrich.enrich(latest, attributes)).select(*schemas.FACT_COLUMNS, *keep)


def enriched_versions(clean_rows: DataFrame, snapshot: DataFrame | None = None,
                      attributes: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Clean rows enriched and converted like facts, not yet deduplicated, keeping the raw
    timestamp text as ``event_timestamp_raw`` (the last tie-breaker of the keep-latest order) and the columns ``keep``.
    Customer attributes come from ``attributes`` or are derived from ``snapshot``."""
    if attributes is None:
        attributes = enrich.customer_attributes(snapshot)
    enriched = enrich.enrich(clean_rows, attributes)
    typed = (enriched.withColumnRenamed("event_timestamp", "event_timestamp_raw").drop("event_date")
                     .withColumnRenamed("event_dt", "event_date")
                     .withColumnRenamed("event_ts", "event_timestamp"))
    return enrich.with_usd(typed).select(*schemas.FACT_COLUMNS, "event_timestamp_raw", *keep)


def fact_version_order():
    """The keep-latest order over fact columns: typed date and timestamp rank as their text."""
    cols = ["event_timestamp", "day", "amount", "merchant_category", "customer_id", "channel",
            "currency", "transaction_type", "event_date", "event_timestamp_raw"]
    return [F.col(c).desc_nulls_last() for c in cols]


def fact_rows(spark: SparkSession, tables_dir: str, as_of: _dt.date = AS_OF, by_date: bool = False) -> DataFrame:
    """The fact table's rows, computed lazily from the feed and the snapshot."""
    return to_facts(clean(inputs.feed(spark, tables_dir), as_of), inputs.snapshot(spark, tables_dir), by_date)


def lay_out_by_date(rows: DataFrame) -> DataFrame:
    """Rebalance by date, so that each date is written by a few tasks of even size rather than every task writing a small
    file for every date."""
    return rows.hint("rebalance", "event_date")


def write_facts(facts: DataFrame, path: str, by_date: bool = False) -> DataFrame:
    """Replace the table at ``path`` with ``facts``, one folder per ``event_date``. They are laid out by date first,
    unless ``by_date`` says that they are already."""
    rows = facts if by_date else lay_out_by_date(facts)
    rows.write.mode("overwrite").partitionBy("event_date").parquet(path, compression=config.TABLE_COMPRESSION)
    return facts.sparkSession.read.schema(facts.schema).parquet(path).select(*facts.columns)


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.FACT_SCHEMA).parquet(path).select(*schemas.FACT_COLUMNS)


# ---------------------------------------------------------------- validation jobs

def cast_temporal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows with their date and timestamp text parsed; bad text gives NULL."""
    df = quality.with_typed_temporal(inputs.feed(spark, tables_dir))
    return df.select("transaction_id", "day", "event_date", "event_timestamp", "event_dt", "event_ts")


def rule_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows lacking a transaction id, customer id or amount, naming the missing columns."""
    cols = ["transaction_id", "customer_id", "amount"]
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    df = inputs.feed(spark, tables_dir)
    return (df.where(~quality.not_null_rule(cols)[1])
              .select(*cols, "day", missing.alias("missing")))


def rule_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose amount is NULL, zero or negative."""
    df = inputs.feed(spark, tables_dir)
    return df.where(~quality.range_rule()[1]).select("transaction_id", "amount", "day")


def rule_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose currency or transaction type is not exactly an allowed value."""
    bad_currency = ~F.coalesce(F.col("currency").isin(list(config.CURRENCIES)), F.lit(False))
    bad_type = ~F.coalesce(F.col("transaction_type").isin(list(config.TRANSACTION_TYPES)), F.lit(False))
    df = inputs.feed(spark, tables_dir)
    return (df.select("transaction_id", "currency", "transaction_type", "day",
                      bad_currency.alias("bad_currency"), bad_type.alias("bad_type"))
              .where(F.col("bad_currency") | F.col("bad_type")))


def rule_temporal(spark: SparkSession, tables_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Feed rows whose business date is unreadable or after ``as_of``."""
    df = quality.with_typed_temporal(inputs.feed(spark, tables_dir))
    return (df.where(~quality.temporal_rule(as_of)[1])
              .select("transaction_id", "event_date", "event_dt", "day"))


def quality_split(spark: SparkSession, tables_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Per delivery day: rows, clean, quarantined and failures per rule."""
    tagged = bronze(inputs.feed(spark, tables_dir), as_of)
    return quality.rule_failure_counts(tagged, ["day"], config.RULE_ORDER)


def quarantine_reasons_daily(spark: SparkSession, tables_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Per delivery day and failed rule: quarantined rows and their share of the day's rows.

    One aggregation per day gives every rule's count and the day's total together; the counts
    are then unpivoted to one row per rule.
    """
    tagged = bronze(inputs.feed(spark, tables_dir), as_of)
    per_day = quality.rule_failure_counts(tagged, ["day"], config.RULE_ORDER)
    long = per_day.unpivot(["day", "rows"], list(config.RULE_ORDER), "rule", "failing")
    return (long.where(F.col("failing") > 0)
                .select("day", "rule", F.col("failing").alias("rows"),
                        (F.col("failing") / F.col("rows")).cast("double").alias("share")))


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Store quarantined rows with their raw values and failed rule names as JSON Lines,
    replacing whatever an earlier run left in ``path``."""
    (rows.select(*schemas.RAW_COLUMNS, "failed_rules")
         .write.mode("overwrite").option("ignoreNullFields", "false").json(path))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(schemas.FEED_WITH_DAY_SCHEMA.fields
                          + [T.StructField("failed_rules", T.ArrayType(T.StringType()))])
    return spark.read.schema(schema).json(path)


def bronze_ingest(spark: SparkSession, tables_dir: str, as_of: _dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Split the feed into clean and quarantined rows and store both under ``out`` (a fresh folder by default),
    replacing the rows and the quarantine that an earlier run left there.

    The feed is scanned once: the tagged rows are written to a bronze table partitioned by
    verdict (counted on the way with ``observe``); the quarantine JSON is then written from the
    small quarantined partition. Returns every row with its verdict, read back.
    """
    obs = Observation("bronze")
    tagged = bronze(inputs.feed(spark, tables_dir), as_of).observe(
        obs, F.count(F.lit(1)).alias("rows"), F.count_if("is_clean").alias("clean_rows"))
    out = out or new_dir(spark, "bronze")
    stored = write_bronze(tagged, f"{out}/rows")
    counts = obs.get
    counts["quarantined_rows"] = counts["rows"] - counts["clean_rows"]
    write_text_atomically(spark, f"{out}/_stats.json", json.dumps(counts))
    write_quarantine(stored.where(~F.col("is_clean")), f"{out}/quarantine")
    return stored


def write_bronze(tagged: DataFrame, path: str) -> DataFrame:
    tagged.write.mode("overwrite").partitionBy("is_clean").parquet(path, compression=config.TABLE_COMPRESSION)
    return tagged.sparkSession.read.schema(tagged.schema).parquet(path).select(*schemas.BRONZE_COLUMNS)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.BRONZE_SCHEMA).parquet(path).select(*schemas.BRONZE_COLUMNS)


def sink_quarantine(spark: SparkSession, tables_dir: str, path: str | None = None,
                    as_of: _dt.date = AS_OF) -> DataFrame:
    """Store the quarantined rows as JSON in ``path``, replacing an older run's files, and read
    the folder back."""
    path = path or new_dir(spark, "quarantine")
    tagged = bronze(inputs.feed(spark, tables_dir), as_of)
    write_quarantine(tagged.where(~F.col("is_clean")), path)
    return read_quarantine(spark, path)


def store_bronze_and_facts(spark: SparkSession, feed: DataFrame, snapshot: DataFrame, out: str,
                           as_of: _dt.date = AS_OF, alongside=()) -> dict:
    """Validate ``feed`` into ``out/bronze`` (one scan of the raw rows), then store the
    quarantine as JSON in ``out/quarantine`` and the fact table in ``out/facts`` as concurrent
    jobs (with any independent actions in ``alongside``); return the stage counts.

    Counts are taken with ``observe`` while the tables are written, so no extra pass is made.
    """
    tagged_obs = Observation("bronze")
    tagged = bronze(feed, as_of).observe(
        tagged_obs, F.count(F.lit(1)).alias("raw_rows"), F.count_if("is_clean").alias("clean_rows"))
    stored = write_bronze(tagged, f"{out}/bronze")
    clean_rows = stored.where(F.col("is_clean")).drop("is_clean", "failed_rules")
    facts_obs = Observation("facts")
    built = to_facts(clean_rows, snapshot, by_date=True).observe(facts_obs, F.count(F.lit(1)).alias("fact_rows"))
    run_concurrently(lambda: write_quarantine(stored.where(~F.col("is_clean")), f"{out}/quarantine"),
                     lambda: write_facts(built, f"{out}/facts", by_date=True), *alongside)
    b, f = tagged_obs.get, observed(facts_obs, lambda: {"fact_rows": read_facts(spark, f"{out}/facts").count()})
    return {"raw_rows": b["raw_rows"], "clean_rows": b["clean_rows"],
            "quarantined_rows": b["raw_rows"] - b["clean_rows"], "fact_rows": f["fact_rows"],
            "duplicates_removed": b["clean_rows"] - f["fact_rows"]}


def store_facts_with_counts(spark: SparkSession, feed: DataFrame, snapshot: DataFrame, path: str,
                            as_of: _dt.date = AS_OF) -> dict:
    """Write the fact table at ``path`` in one pass over ``feed`` and return the stage counts,
    observed while writing (no bronze copy is kept)."""
    rules = quality.default_rules(as_of)
    feed_obs, facts_obs = Observation("feed"), Observation("facts")
    watched = feed.observe(feed_obs, F.count(F.lit(1)).alias("raw_rows"),
                            F.count_if(quality.all_pass(rules)).alias("clean_rows"))
    built = to_facts(quality.clean_rows(watched, rules).select(*schemas.RAW_COLUMNS, "event_dt", "event_ts"),
                     snapshot, by_date=True).observe(facts_obs, F.count(F.lit(1)).alias("fact_rows"))
    write_facts(built, path, by_date=True)
    b = observed(feed_obs, lambda: feed.agg(F.count(F.lit(1)).alias("raw_rows"),
                                            F.count_if(quality.all_pass(rules)).alias("clean_rows")).first().asDict())
    f = observed(facts_obs, lambda: {"fact_rows": read_facts(spark, path).count()})
    return {"raw_rows": b["raw_rows"], "clean_rows": b["clean_rows"],
            "quarantined_rows": b["raw_rows"] - b["clean_rows"], "fact_rows": f["fact_rows"],
            "duplicates_removed": b["clean_rows"] - f["fact_rows"]}


# ---------------------------------------------------------------- fact jobs

def dedup_keep_latest(spark: SparkSession, tables_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """One clean row per transaction id: the latest delivered version."""
    return dedup.keep_latest(clean(inputs.feed(spark, tables_dir), as_of))


def project_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer with the attributes facts carry."""
    return enrich.customer_attributes(inputs.snapshot(spark, tables_dir))


def join_enrich_broadcast(spark: SparkSession, tables_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Deduplicated transactions with their customer's name, country and tier (NULL if unknown)."""
    latest = dedup_keep_latest(spark, tables_dir, as_of)
    joined = enrich.enrich(latest, project_attributes(spark, tables_dir))
    return joined.select("transaction_id", "customer_id", "customer_name", "customer_country", "customer_tier")


def fx_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with an amount, converted to US dollars at the fixed rates."""
    df = enrich.with_usd(inputs.feed(spark, tables_dir).where(F.col("amount").isNotNull()))
    return df.select("transaction_id", "day", "currency", "amount", "amount_usd")


def fact_build(spark: SparkSession, tables_dir: str, as_of: _dt.date = AS_OF, out: str | None = None) -> DataFrame:
    """Build the fact table (partitioned by event date) in one pass over the feed and store it under ``out`` (a fresh
    folder by default), replacing the table that an earlier run left there. The rows written and duplicates
    removed are recorded in ``_stats.json`` beside it. Returns the table read back."""
    out = out or new_dir(spark, "facts")
    counts = store_facts_with_counts(spark, inputs.feed(spark, tables_dir), inputs.snapshot(spark, tables_dir),
                                     f"{out}/table", as_of)
    write_text_atomically(spark, f"{out}/_stats.json", json.dumps(counts))
    return read_facts(spark, f"{out}/table")


# ---------------------------------------------------------------- reports over the facts

def daily_valid_usd_totals(spark: SparkSession, tables_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Valid, distinct transactions per day and their US-dollar value."""
    return reports.daily_usd_totals(fact_rows(spark, tables_dir, as_of))


def agg_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date, in order: fact rows and the sum of original amounts (a checksum)."""
    return reports.daily_amount_checksum(fact_rows(spark, tables_dir))


def currency_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.currency_daily_totals(fact_rows(spark, tables_dir))


def channel_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_mix_daily(fact_rows(spark, tables_dir))


def customer_spend_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.customer_spend(fact_rows(spark, tables_dir))


def top_customers_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers(fact_rows(spark, tables_dir), 10)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrivals(fact_rows(spark, tables_dir))


def unmatched_customer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unmatched_customers(fact_rows(spark, tables_dir), inputs.snapshot(spark, tables_dir))


def approx_distinct_customers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_daily_customers(fact_rows(spark, tables_dir))


def approx_amount_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_amount_percentiles(fact_rows(spark, tables_dir))


def sample_transactions_for_audit(spark: SparkSession, tables_dir: str,
                                  fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of fact rows for manual audit."""
    sample = reports.hash_sample(fact_rows(spark, tables_dir), "transaction_id", fraction, seed)
    return sample.select("transaction_id", "event_date", "customer_id", "amount", "currency", "amount_usd")


def duplicate_delivery_audit(spark: SparkSession, tables_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Transactions delivered more than once among clean rows: deliveries, distinct versions,
    first and last delivery day, and the kept version's amount, in one aggregation."""
    rows = clean(inputs.feed(spark, tables_dir), as_of)
    order_cols = ["event_ts", "day", "amount", *dedup.TIE_COLUMNS]
    return (rows.groupBy("transaction_id")
                .agg(F.count(F.lit(1)).alias("deliveries"),
                     F.count_distinct(F.struct(*schemas.RAW_COLUMNS)).alias("versions"),
                     F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                     F.max(F.struct(*order_cols)).alias("_kept"))
                .where(F.col("deliveries") > 1)
                .select("transaction_id", "deliveries", "versions", "first_day", "last_day",
                        F.col("_kept.amount").alias("kept_amount")))


def snapshot_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids repeated in the snapshot: exact repeats versus conflicting rows."""
    return reports.key_conflicts(inputs.snapshot(spark, tables_dir), "customer_id",
                                 list(config.CUSTOMER_ATTRIBUTES))


def stage_counts(tagged: DataFrame) -> DataFrame:
    """One row: raw, clean, quarantined and fact rows, and duplicates removed.

    Fact rows equal the distinct transaction ids among clean rows (enrichment neither drops nor
    repeats a row), so all figures come from one pass over the tagged feed.
    """
    counts = tagged.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("is_clean")).alias("clean_rows"),
        F.count_if(~F.col("is_clean")).alias("quarantined_rows"),
        F.count_distinct(F.when(F.col("is_clean"), F.col("transaction_id"))).alias("fact_rows"))
    return counts.withColumn("duplicates_removed", F.col("clean_rows") - F.col("fact_rows"))


def agg_stage_counts(spark: SparkSession, tables_dir: str, as_of: _dt.date = AS_OF) -> DataFrame:
    return stage_counts(bronze(inputs.feed(spark, tables_dir), as_of))
