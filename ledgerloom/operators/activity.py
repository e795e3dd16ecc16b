"""Customer activity over time, from one row per customer and date.

Facts are summed per customer and date before anything else, in each task first. Whatever follows handles at most one row a day
for a customer, however many transactions it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.schemas import TOTAL

KEY = "customer_id"


def daily_activity(facts: DataFrame) -> DataFrame:
    """``transactions`` and ``usd_total`` per customer and date."""
    return facts.groupBy(KEY, "event_date").agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount_usd").cast(TOTAL).alias("usd_total"))


def trailing_activity(daily: DataFrame, days: int = 7) -> DataFrame:
    """Add totals over ``days`` calendar days up to each date, and the days since the customer's previous date."""
    by_date = Window.partitionBy(KEY).orderBy("_date")
    recent = by_date.rangeBetween(1 - days, Window.currentRow)
    return (daily.withColumn("_date", F.unix_date("event_date"))
                 .withColumns({f"transactions_{days}d": F.sum("transactions").over(recent),
                               f"usd_{days}d": F.sum("usd_total").over(recent).cast(TOTAL),
                               "days_since_previous": F.col("_date") - F.lag("_date").over(by_date)})
                 .drop("_date"))


def activity_around(changes: DataFrame, daily: DataFrame, days: int = 7) -> DataFrame:
    """Add each change's totals over the ``days`` before ``changed_on`` and the ``days`` from it on.

    ``changes`` has one row per customer and ``changed_on``. Each change is laid out by date and meets the daily sums on
    customer and date, so a date counts for every change whose days it falls in, without comparing intervals.
    """
    offset = F.explode(F.sequence(F.lit(-days), F.lit(days - 1)))
    dated = (changes.withColumn("_offset", offset)
                    .withColumn("event_date", F.date_add("changed_on", F.col("_offset"))))
    joined = dated.join(daily, [KEY, "event_date"], "left")
    before, zero = F.col("_offset") < 0, F.lit(0)
    count = lambda side: F.coalesce(F.sum(F.when(side, F.col("transactions"))), zero)
    usd = lambda side: F.coalesce(F.sum(F.when(side, F.col("usd_total"))), zero).cast(TOTAL)
    return joined.groupBy(*changes.columns).agg(
        count(before).alias("transactions_before"), usd(before).alias("usd_before"),
        count(~before).alias("transactions_after"), usd(~before).alias("usd_after"))
