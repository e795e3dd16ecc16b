"""The whole run: raw inputs to quarantine, fact table, customer dimension and report."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans import facts as fact_jobs
from ledgerloom.plans import inputs
from ledgerloom.plans.dimension import LOAD_DATE
from ledgerloom.plans.reconcile import reconcile_stored
from ledgerloom.operators import scd2
from ledgerloom.session import new_dir, observed, path_exists
from ledgerloom.sources.tables import publish, read_published

INPUT_TABLES = ("txn_feed", "cust_snapshot", "cust_changes", "day_manifest")


def end_to_end_run(spark: SparkSession, tables_dir: str, out: str | None = None,
                   as_of: _dt.date = fact_jobs.AS_OF, load_date: _dt.date = LOAD_DATE) -> DataFrame:
    """Run every stage and return the run's summary figures as one row.

    Inputs are checked before anything starts. After the single scan of the raw feed, the
    quarantine, the fact table and the dimension are written as concurrent jobs. Outputs go under
    ``out`` (a fresh folder by default); rerunning into the same folder replaces every output
    with the same result.
    """
    missing = [t for t in INPUT_TABLES if not path_exists(spark, f"{tables_dir.rstrip('/')}/{t}.parquet")]
    if missing:
        raise FileNotFoundError(f"missing inputs: {', '.join(missing)}")
    out = out or new_dir(spark, "run")
    snapshot = inputs.snapshot(spark, tables_dir)
    dim_obs = Observation("dimension")
    versions = scd2.replay(snapshot, inputs.changes(spark, tables_dir), load_date).observe(
        dim_obs, F.count(F.lit(1)).alias("total_rows"), F.count_if("is_current").alias("current_rows"))
    counts = fact_jobs.store_bronze_and_facts(spark, inputs.feed(spark, tables_dir), snapshot, out, as_of,
                                              alongside=[lambda: publish(versions, f"{out}/dim_customer")])
    census = observed(dim_obs, lambda: scd2.census(read_published(spark, f"{out}/dim_customer")).first().asDict())
    report = reconcile_stored(spark, f"{out}/facts", inputs.manifest(spark, tables_dir), f"{out}/report",
                              counts["quarantined_rows"], counts["duplicates_removed"])
    return report.select(
        F.lit(counts["raw_rows"]).cast("bigint").alias("raw_rows"),
        F.lit(counts["clean_rows"]).cast("bigint").alias("clean_rows"),
        F.lit(counts["quarantined_rows"]).cast("bigint").alias("quarantined_rows"),
        F.lit(counts["fact_rows"]).cast("bigint").alias("fact_rows"),
        F.lit(counts["duplicates_removed"]).cast("bigint").alias("duplicates_removed"),
        F.lit(census["total_rows"]).cast("bigint").alias("dimension_rows"),
        F.lit(census["current_rows"]).cast("bigint").alias("current_rows"),
        "total_source_rows", "total_sink_rows", "days_checked", "days_ok", "days_mismatch")
