"""The reconciliation report, stored as one JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerloom.schemas import TOTAL

DETAIL_TYPE = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("source_rows", T.LongType()),
    T.StructField("sink_rows", T.LongType()),
    T.StructField("row_delta", T.LongType()),
    T.StructField("source_sum", TOTAL),
    T.StructField("sink_sum", TOTAL),
    T.StructField("sum_delta", TOTAL),
    T.StructField("status", T.StringType()),
    T.StructField("sum_status", T.StringType()),
    T.StructField("notes", T.StringType()),
])

REPORT_SCHEMA = T.StructType([
    T.StructField("total_source_rows", T.LongType()),
    T.StructField("total_sink_rows", T.LongType()),
    T.StructField("total_quarantined", T.LongType()),
    T.StructField("total_duplicates_removed", T.LongType()),
    T.StructField("days_checked", T.LongType()),
    T.StructField("days_ok", T.LongType()),
    T.StructField("days_mismatch", T.LongType()),
    T.StructField("details", T.ArrayType(DETAIL_TYPE)),
])


def write_report(report: DataFrame, path: str) -> None:
    """Store the one-row report as a single JSON document, replacing an earlier one."""
    report.coalesce(1).write.mode("overwrite").json(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).json(path)
