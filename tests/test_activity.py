"""Changes of facts by delivery day and customers' activity, against SQL and on made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import activity
from ledgerloom.operators.change_feed import daily_changes
from ledgerloom.plans import activity as jobs
from ledgerloom.plans import activity_sql, facts
from tests.conftest import rows_of, same_rows

CASES = [(jobs.fact_change_feed, activity_sql.FACT_CHANGE_FEED_SQL),
         (jobs.customer_activity_features, activity_sql.CUSTOMER_ACTIVITY_FEATURES_SQL),
         (jobs.spend_around_tier_change, activity_sql.SPEND_AROUND_TIER_CHANGE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    same_rows(job(spark, tables), sql, tables)


def test_applying_all_changes_gives_the_fact_table(spark, odd):
    changes = jobs.fact_change_feed(spark, odd)
    shown = ["transaction_id", "event_date", "amount", "amount_usd"]
    last = changes.groupBy("transaction_id").agg(F.max_by(F.struct(*shown[1:]), "change_day").alias("x"), F.count_if(
        F.col("change_type") == "insert").alias("inserts"))
    assert last.where("inserts <> 1").isEmpty()
    assert rows_of(last.select("transaction_id", "x.*")) == rows_of(facts.fact_rows(spark, odd).select(*shown))


def _version(day, ts, amount, channel=None, customer="c", sent="2026-03-01"):
    at = dt.datetime.fromisoformat(f"2026-03-01T{ts}") if ts else None
    return ("t", customer, Decimal(amount), "EUR", "payment", "retail", sent, ts, channel, dt.date(2026, 3, day), dt.date.fromisoformat(sent), at)


def test_only_visible_changes_are_listed(spark):
    rows = [_version(1, "10:00:00", "5.00"), _version(1, "09:00:00", "9.00"),  # two versions on one day
            _version(2, "10:00:00", "5.00"),  # a copy
            _version(3, "08:00:00", "7.00"),  # an older version that comes late
            _version(4, "10:00:00", "5.00", "web"),  # NULL gets a value
            _version(6, "11:00:00", "5.00", "web", sent="2026-02-28")]  # another date, same amount
    schema = ("transaction_id string, customer_id string, amount decimal(18,2), currency string, transaction_type string, "
              "merchant_category string, event_date string, event_timestamp string, channel string, day date, event_dt date, event_ts timestamp")
    got = daily_changes(spark.createDataFrame(rows, schema)).orderBy("change_day").collect()
    assert [(r.change_day.day, r.change_type, str(r.event_date), str(r.amount_usd), r.old_event_date and str(r.old_event_date)) for r in got] == [
        (1, "insert", "2026-03-01", "5.40", None), (4, "update", "2026-03-01", "5.40", "2026-03-01"),
        (6, "update", "2026-02-28", "5.40", "2026-03-01")]


def _facts(spark, rows):
    return spark.createDataFrame([(c, dt.date(2026, 5, d), Decimal(usd)) for c, d, usd in rows],
                                 "customer_id string, event_date date, amount_usd decimal(20,2)")


def test_trailing_week_counts_calendar_days(spark):
    daily = activity.daily_activity(_facts(spark, [("a", 1, "1.00"), ("a", 1, "2.00"), ("a", 7, "4.00"), ("a", 8, "8.00"), ("a", 20, "16.00"),
                                                   ("", 8, "0.50")]))
    got = {(r.customer_id, r.event_date.day): (r.transactions_7d, str(r.usd_7d), r.days_since_previous)
           for r in activity.trailing_activity(daily).collect()}
    assert got == {("a", 1): (2, "3.00", None), ("a", 7): (3, "7.00", 6), ("a", 8): (2, "12.00", 1), ("a", 20): (1, "16.00", 12),
                   ("", 8): (1, "0.50", None)}


def test_a_fact_counts_for_all_changes_near_it(spark):
    changes = spark.createDataFrame([("a", dt.date(2026, 5, 10), None, "gold"), ("a", dt.date(2026, 5, 13), "gold", None),
                                     ("b", dt.date(2026, 5, 10), "gold", "silver")],
                                    "customer_id string, changed_on date, old_tier string, new_tier string")
    daily = activity.daily_activity(_facts(spark, [("a", 2, "1.00"), ("a", 3, "2.00"), ("a", 11, "4.00"), ("a", 16, "8.00"), ("a", 17, "16.00")]))
    got = {(r.customer_id, r.changed_on.day): (r.transactions_before, str(r.usd_before), r.transactions_after, str(r.usd_after))
           for r in activity.activity_around(changes, daily).collect()}
    assert got == {("a", 10): (1, "2.00", 2, "12.00"), ("a", 13): (1, "4.00", 2, "24.00"), ("b", 10): (0, "0.00", 0, "0.00")}
