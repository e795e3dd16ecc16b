"""Declared schemas. Raw inputs are always read with these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)
USD_AMOUNT = T.DecimalType(20, 2)
TOTAL = T.DecimalType(38, 2)

# One delivered transaction, as the source writes it. Every field is text except amount.
FEED_FIELDS = [
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", AMOUNT),
    T.StructField("currency", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.StringType()),
    T.StructField("channel", T.StringType()),
]
FEED_SCHEMA = T.StructType(FEED_FIELDS)
FEED_COLUMNS = [f.name for f in FEED_FIELDS]

# The delivered feed with its delivery folder date.
FEED_WITH_DAY_SCHEMA = T.StructType(FEED_FIELDS + [T.StructField("day", T.DateType())])
RAW_COLUMNS = FEED_COLUMNS + ["day"]

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("tier", T.StringType()),
])
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_SCHEMA.fields]

CHANGE_SCHEMA = T.StructType(CUSTOMER_SCHEMA.fields + [
    T.StructField("batch_date", T.DateType()),
    T.StructField("change_seq", T.LongType()),
])

# Control totals as the sources store them (sum as an exact two-place decimal).
MANIFEST_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("expected_row_count", T.LongType()),
    T.StructField("expected_sum_amount", T.DecimalType(38, 2)),
    T.StructField("bad_records_injected", T.LongType()),
    T.StructField("duplicates_injected", T.LongType()),
])

DIMENSION_COLUMNS = CUSTOMER_COLUMNS + ["customer_sk", "effective_from", "effective_to", "is_current"]

FACT_COLUMNS = [
    "transaction_id", "customer_id", "amount", "currency", "transaction_type",
    "merchant_category", "event_date", "event_timestamp", "channel", "day",
    "customer_name", "customer_country", "customer_tier", "amount_usd",
]

# Stored facts are read with their types, so a table without rows reads like any other.
FACT_SCHEMA = T.StructType([
    *[f for f in FEED_FIELDS if f.name not in ("event_date", "event_timestamp", "channel")],
    T.StructField("event_date", T.DateType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_country", T.StringType()),
    T.StructField("customer_tier", T.StringType()),
    T.StructField("amount_usd", USD_AMOUNT),
])

# Bronze rows: raw columns, typed date and timestamp, and the validation verdict.
BRONZE_SCHEMA = T.StructType(FEED_WITH_DAY_SCHEMA.fields + [
    T.StructField("event_dt", T.DateType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("is_clean", T.BooleanType()),
    T.StructField("failed_rules", T.ArrayType(T.StringType())),
])
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]
