"""Reconciliation of stored facts against the sources' control manifests.

Everything stays in DataFrames: per-date totals on both sides, a left join from the manifest,
verdict columns, and one-row summaries. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.schemas import TOTAL

DETAIL_COLUMNS = ["date", "source_rows", "sink_rows", "row_delta", "source_sum", "sink_sum",
                  "sum_delta", "status", "sum_status", "notes"]


def manifest_daily(manifest: DataFrame) -> DataFrame:
    """Control totals per business date, summed over the delivering sources."""
    return manifest.groupBy("date").agg(
        F.sum("expected_row_count").cast("bigint").alias("source_rows"),
        F.sum(F.col("expected_sum_amount").cast(TOTAL)).cast(TOTAL).alias("source_sum"),
        F.sum("bad_records_injected").cast("bigint").alias("bad"),
        F.sum("duplicates_injected").cast("bigint").alias("dupes"))


def sink_daily(facts: DataFrame) -> DataFrame:
    """Fact rows and original-amount sum per event date, keyed by ISO date text."""
    return (facts.groupBy("event_date")
                 .agg(F.count(F.lit(1)).alias("sink_rows"), F.sum("amount").cast(TOTAL).alias("sink_sum"))
                 .select(F.date_format("event_date", "yyyy-MM-dd").alias("date"), "sink_rows", "sink_sum"))


def manifest_vs_sink(manifest: DataFrame, facts: DataFrame, include_sink_only: bool = False) -> DataFrame:
    """One row per manifest date with the sink's totals; dates absent from the sink count as
    0 rows and 0.00. Sink dates absent from the manifest are not listed unless
    ``include_sink_only``, in which case they appear with NULL source figures, so both verdicts
    are MISMATCH whatever the tolerance."""
    how = "full" if include_sink_only else "left"
    joined = manifest_daily(manifest).join(sink_daily(facts), "date", how)
    return joined.select("date", "source_rows", "source_sum", "bad", "dupes",
                         F.coalesce("sink_rows", F.lit(0)).cast("bigint").alias("sink_rows"),
                         F.coalesce("sink_sum", F.lit(0).cast(TOTAL)).cast(TOTAL).alias("sink_sum"))


def daily_verdicts(paired: DataFrame, tolerance: int = 1, loss: Column | None = None) -> DataFrame:
    """Row and sum deltas with verdicts.

    ``status`` is OK when the row delta is within ``tolerance`` of the expected loss, by default
    bad records plus duplicates (pass ``F.col("bad")`` for manifests whose counts exclude
    copies); ``sum_status`` is OK when the sums agree to the cent and does not affect ``status``.
    """
    row_delta = F.col("source_rows") - F.col("sink_rows")
    loss = (F.col("bad") + F.col("dupes")) if loss is None else loss
    ok = F.abs(row_delta - loss) <= F.lit(tolerance)
    sum_delta = (F.col("source_sum") - F.col("sink_sum")).cast(TOTAL)
    return paired.select(
        "date", "source_rows", "sink_rows", row_delta.cast("bigint").alias("row_delta"),
        "source_sum", "sink_sum", sum_delta.alias("sum_delta"),
        F.when(ok, F.lit("OK")).otherwise(F.lit("MISMATCH")).alias("status"),
        F.when(sum_delta == 0, F.lit("OK")).otherwise(F.lit("MISMATCH")).alias("sum_status"),
        F.when(ok, F.format_string("expected loss ~%d (bad+dupes)", loss))
         .otherwise(F.lit("investigate")).alias("notes"))


def summary(daily: DataFrame, quarantined: int, duplicates_removed: int) -> DataFrame:
    """One row over the daily verdicts, with the run's stage counts as given."""
    return daily.agg(
        F.coalesce(F.sum("source_rows"), F.lit(0)).cast("bigint").alias("total_source_rows"),
        F.coalesce(F.sum("sink_rows"), F.lit(0)).cast("bigint").alias("total_sink_rows"),
        F.lit(quarantined).cast("bigint").alias("total_quarantined"),
        F.lit(duplicates_removed).cast("bigint").alias("total_duplicates_removed"),
        F.count(F.lit(1)).alias("days_checked"),
        F.count_if(F.col("status") == "OK").alias("days_ok"),
        F.count_if(F.col("status") != "OK").alias("days_mismatch"),
        F.count_if(F.col("sum_status") == "MISMATCH").alias("sum_mismatch"))


def report(daily: DataFrame, quarantined: int, duplicates_removed: int) -> DataFrame:
    """The run report: summary figures and the daily verdicts as a date-ordered array.

    The array holds one element per manifest date, so its size is bounded by the calendar,
    not by the data volume.
    """
    details = F.array_sort(F.collect_list(F.struct(*DETAIL_COLUMNS)))
    return daily.agg(
        F.coalesce(F.sum("source_rows"), F.lit(0)).cast("bigint").alias("total_source_rows"),
        F.coalesce(F.sum("sink_rows"), F.lit(0)).cast("bigint").alias("total_sink_rows"),
        F.lit(quarantined).cast("bigint").alias("total_quarantined"),
        F.lit(duplicates_removed).cast("bigint").alias("total_duplicates_removed"),
        F.count(F.lit(1)).alias("days_checked"),
        F.count_if(F.col("status") == "OK").alias("days_ok"),
        F.count_if(F.col("status") != "OK").alias("days_mismatch"),
        details.alias("details"))
