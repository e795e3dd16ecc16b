"""The skew-safe left join gives the same rows whether it broadcasts or shuffles."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.operators import joins, scd2
from ledgerloom.plans import dimension, facts
from tests.conftest import rows_of


def test_shuffle_join_equals_broadcast(spark, sf001):
    f = facts.fact_rows(spark, sf001)
    dim = dimension.dimension_rows(spark, sf001)
    want = rows_of(scd2.point_in_time(f, dim))
    got = rows_of(scd2.point_in_time(f, dim, broadcast_limit=-1))
    assert got == want


def test_planning_a_join_above_the_limit_starts_no_job(spark, sf001):
    f, dim = facts.fact_rows(spark, sf001), dimension.dimension_rows(spark, sf001)
    spark.sparkContext.setJobGroup("planning", "planning")
    scd2.point_in_time(f, dim, broadcast_limit=-1)._jdf.queryExecution().optimizedPlan()
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setJobGroup("rest", "rest")


def test_shuffle_join_with_made_up_hot_key(spark):
    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}", dt.date(2026, 1, 1 + i % 20))
                                 for i in range(600)], "id int, k string, d date")
    small = spark.createDataFrame([("hot", "v1"), ("k3", "v2"), ("k6", None)], "k string, v string")
    plain = big.join(small, "k", "left")
    shuffled = joins.left_join(big, small, "k", broadcast_limit=-1)
    cols = ["id", "k", "d", "v"]
    assert rows_of(shuffled.select(*cols)) == rows_of(plain.select(*cols))
    assert shuffled.where(F.col("v") == "v1").count() == 400
