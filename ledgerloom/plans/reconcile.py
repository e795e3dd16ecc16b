"""Reconciliation jobs: manifest totals, manifest against sink, verdicts, the stored report."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import reconcile
from ledgerloom.plans import facts as fact_jobs
from ledgerloom.plans import inputs
from ledgerloom.schemas import TOTAL
from ledgerloom.session import new_dir
from ledgerloom.sources.reports import read_report, write_report


def agg_manifest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-delivery totals announced by the sources."""
    m = inputs.manifest(spark, tables_dir)
    return m.agg(F.sum("expected_row_count").cast("bigint").alias("total_rows"),
                 F.sum("bad_records_injected").cast("bigint").alias("total_bad"),
                 F.sum("duplicates_injected").cast("bigint").alias("total_duplicates"),
                 F.sum("expected_sum_amount").cast(TOTAL).alias("total_sum"),
                 F.count_distinct("date").alias("dates"),
                 F.count_distinct("source_name").alias("sources"))


def join_manifest_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile.manifest_vs_sink(inputs.manifest(spark, tables_dir),
                                      fact_jobs.fact_rows(spark, tables_dir))


def reconcile_daily(spark: SparkSession, tables_dir: str, tolerance: int = 1) -> DataFrame:
    return reconcile.daily_verdicts(join_manifest_sink(spark, tables_dir), tolerance)


def reconcile_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run totals over the daily verdicts with the run's quarantined and duplicate counts."""
    counts = fact_jobs.agg_stage_counts(spark, tables_dir).first()
    return reconcile.summary(reconcile_daily(spark, tables_dir),
                             counts.quarantined_rows, counts.duplicates_removed)


def reconcile_stored(spark: SparkSession, facts_path: str, manifest: DataFrame, report_path: str,
                     quarantined: int, duplicates_removed: int, tolerance: int = 1) -> DataFrame:
    """Compare the fact table as stored at ``facts_path`` with ``manifest``, store the report
    as one JSON document at ``report_path`` and return it read back. Mismatches are reported,
    never raised."""
    stored = fact_jobs.read_facts(spark, facts_path)
    daily = reconcile.daily_verdicts(reconcile.manifest_vs_sink(manifest, stored), tolerance)
    write_report(reconcile.report(daily, quarantined, duplicates_removed), report_path)
    return read_report(spark, report_path)


def reconcile_run(spark: SparkSession, tables_dir: str, as_of: _dt.date = fact_jobs.AS_OF) -> DataFrame:
    out = new_dir(spark, "reconcile")
    counts = fact_jobs.store_facts_with_counts(spark, inputs.feed(spark, tables_dir),
                                               inputs.snapshot(spark, tables_dir), f"{out}/facts", as_of)
    return reconcile_stored(spark, f"{out}/facts", inputs.manifest(spark, tables_dir), f"{out}/report",
                            counts["quarantined_rows"], counts["duplicates_removed"])


def control_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifest date: source minus sink rows, and source minus sink sum to the cent."""
    return reconcile_daily(spark, tables_dir).select("date", "row_delta", "sum_delta")
