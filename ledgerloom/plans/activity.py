"""Jobs on how facts and customers change over time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import activity
from ledgerloom.operators.change_feed import daily_changes
from ledgerloom.plans import facts as fact_jobs
from ledgerloom.plans import inputs
from ledgerloom.plans.dimension import window_change_history


def fact_change_feed(spark: SparkSession, tables_dir: str, as_of: _dt.date = fact_jobs.AS_OF) -> DataFrame:
    """The inserts and updates that each delivery day makes in the fact table, for systems that keep a copy of it."""
    return daily_changes(fact_jobs.clean(inputs.feed(spark, tables_dir), as_of))


def customer_activity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's activity by date with trailing seven-day totals, for fraud, churn and limit checks."""
    return activity.trailing_activity(activity.daily_activity(fact_jobs.fact_rows(spark, tables_dir)))


def spend_around_tier_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tier change with the customer's spending in the week before it and in the week from it on."""
    return activity.activity_around(window_change_history(spark, tables_dir),
                                    activity.daily_activity(fact_jobs.fact_rows(spark, tables_dir)))
