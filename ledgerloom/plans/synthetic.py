"""Test-data jobs: a labelled dirty feed from the events table, its control manifest, and a
change batch from the customer snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import inputs
from ledgerloom.synth import customers, feeds


def inject_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.inject_defects(inputs.events(spark, tables_dir))


def inject_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.inject_duplicates(inject_defects(spark, tables_dir))


def agg_control_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.control_manifest(inject_duplicates(spark, tables_dir))


def generate_change_feed(spark: SparkSession, tables_dir: str, pct: float = 0.05, seed: int = 7) -> DataFrame:
    return customers.change_batch(inputs.snapshot(spark, tables_dir), pct, seed)


def generate_dimension(spark: SparkSession, tables_dir: str, seed: int = 11) -> DataFrame:
    """As many generated customers as the snapshot has distinct customers."""
    n = inputs.snapshot(spark, tables_dir).select("customer_id").distinct().count()
    return customers.generate_customers(spark, n, seed)


def generate_facts(spark: SparkSession, tables_dir: str, seed: int = 5) -> DataFrame:
    """A clean generated feed over the delivered feed's date span, with its average daily volume
    and the snapshot's customers."""
    feed = inputs.feed(spark, tables_dir)
    span = feed.agg(F.min("day").alias("first"), F.max("day").alias("last"), F.count(F.lit(1)).alias("rows")).first()
    days = (span["last"] - span["first"]).days + 1
    per_day = max(1, span["rows"] // days)
    members = inputs.snapshot(spark, tables_dir).select("customer_id").distinct()
    return feeds.generate_transactions(members, span["first"], days, per_day, seed)
