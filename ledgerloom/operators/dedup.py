"""Keep-latest deduplication.

One row per key survives: the highest under a total order given as sort columns. Spark plans
``row_number() == 1`` as a per-partition group limit on both sides of the shuffle, so each map
task forwards at most one row per key and a hot key cannot flood one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tie-breaking order after the timestamp, delivery day and amount: these columns, greatest first.
TIE_COLUMNS = ("merchant_category", "customer_id", "channel", "currency", "transaction_type",
               "event_date", "event_timestamp")


def latest_first_order() -> list[Column]:
    """Latest parsed timestamp, then latest delivery day, greatest amount, then the tie columns;
    NULL and unreadable values rank last in each."""
    cols = ["event_ts", "day", "amount", *TIE_COLUMNS]
    return [F.col(c).desc_nulls_last() for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_latest(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row per transaction id: its latest delivered version."""
    return keep_first(df, [key], latest_first_order())


def ranks_higher(new: dict, old: dict) -> Column:
    """True when the row with columns ``new`` ranks strictly higher than ``old`` in
    :func:`latest_first_order` (NULL lowest); used when merging into stored rows."""
    cols = ["event_ts", "day", "amount", *TIE_COLUMNS]
    result = F.lit(False)
    for c in reversed(cols):
        a, b = new[c], old[c]
        gt = (a.isNotNull() & b.isNull()) | (a > b)
        eq = a.eqNullSafe(b)
        result = F.coalesce(gt, F.lit(False)) | (eq & result)
    return result
