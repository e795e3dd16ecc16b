"""What each delivery day changed in the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import any_differs, to_usd
from ledgerloom.operators.dedup import TIE_COLUMNS

KEY = "transaction_id"
#: Columns in the order in which versions rank; the greatest struct of them is the version kept.
RANKED = ("event_ts", "day", "amount", *TIE_COLUMNS)
#: What a reader of the fact table sees of a version. Customer attributes and US dollars follow from these.
VISIBLE = ("customer_id", "amount", "currency", "transaction_type", "merchant_category", "event_dt", "event_ts", "channel")


def daily_changes(clean_rows: DataFrame) -> DataFrame:
    """Inserts and updates of the fact table per transaction and delivery day.

    ``clean_rows`` are valid versions with typed ``event_dt`` and ``event_ts``. The version that a day leaves in the table is
    the greatest of all delivered up to then, so it is a running maximum over the transaction's days. The rows of a day are
    reduced to their greatest first, in each task, so a transaction that is sent over and over costs one row a day.
    """
    versions = clean_rows.groupBy(KEY, "day").agg(F.max(F.struct(*RANKED, "event_dt")).alias("_sent"))
    by_day = Window.partitionBy(KEY).orderBy("day")
    states = (versions.withColumn("_new", F.max("_sent").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                      .withColumn("_old", F.lag("_new").over(by_day)))
    first = F.col("_old").isNull()
    differs = any_differs([(F.col(f"_new.{c}"), F.col(f"_old.{c}")) for c in VISIBLE])

    def shown(state: str, prefix: str) -> list[Column]:
        amount = F.col(f"{state}.amount")
        return [F.col(f"{state}.event_dt").alias(f"{prefix}event_date"), amount.alias(f"{prefix}amount"),
                to_usd(amount, F.col(f"{state}.currency")).alias(f"{prefix}amount_usd")]

    return states.where(first | differs).select(
        KEY, F.col("day").alias("change_day"), F.when(first, "insert").otherwise("update").alias("change_type"),
        *shown("_new", ""), *shown("_old", "old_"))
