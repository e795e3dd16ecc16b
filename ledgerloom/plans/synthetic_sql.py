"""Expected-result SQL (DuckDB dialect) for the generated test feed."""

# The events table with one defect injected at fixed key positions.
INJECT_DEFECTS_SQL = """
SELECT event_id,
  CASE WHEN event_id % 200 = 1 THEN NULL ELSE 'T' || event_id END AS transaction_id,
  CASE WHEN event_id % 200 = 2 THEN NULL WHEN event_id % 200 = 11 THEN 'C-UNKNOWN' ELSE 'C' || user_id END AS customer_id,
  CASE WHEN event_id % 200 = 3 THEN NULL WHEN event_id % 200 = 4 THEN -CAST(value AS DECIMAL(18, 2))
       WHEN event_id % 200 = 5 THEN CAST(0 AS DECIMAL(18, 2)) ELSE CAST(value AS DECIMAL(18, 2)) END AS amount,
  CASE WHEN event_id % 200 = 6 THEN 'ZZZZZ' WHEN event_id % 200 = 7 THEN NULL
       ELSE ['USD', 'EUR', 'GBP', 'INR'][event_id % 4 + 1] END AS currency,
  CASE WHEN event_id % 200 = 8 THEN 'refund' WHEN event_type = 'signup' THEN 'deposit'
       WHEN event_type = 'view' THEN 'withdrawal' WHEN event_type = 'click' THEN 'transfer' ELSE 'payment' END AS transaction_type,
  ['retail', 'grocery', 'restaurant', 'travel', 'entertainment', 'utilities', 'healthcare', 'education',
   'bank_transfer', 'atm'][user_id % 10 + 1] AS merchant_category,
  CASE WHEN event_id % 200 = 9 THEN 'not-a-date' WHEN event_id % 200 = 10 THEN '2099-01-01'
       ELSE strftime(ts, '%Y-%m-%d') END AS event_date,
  CASE WHEN event_id % 200 = 12 THEN 'not-a-time' ELSE strftime(ts, '%Y-%m-%dT%H:%M:%S') END AS event_timestamp,
  CASE WHEN CAST(ts AS DATE) >= DATE '2024-01-16' THEN ['mobile', 'web', 'branch', 'atm'][user_id % 4 + 1] END AS channel,
  CAST(ts AS DATE) AS day,
  (event_id % 200 BETWEEN 1 AND 10) OR coalesce(value <= 0, false) AS is_bad
FROM events
"""

# The defective feed plus labelled copies and re-deliveries.
INJECT_DUPLICATES_SQL = f"""
WITH d AS ({INJECT_DEFECTS_SQL})
SELECT *, false AS is_copy FROM d
UNION ALL
SELECT *, true FROM d WHERE (event_id % 100 = 50 AND NOT is_bad) OR (event_id % 400 = 4 AND is_bad)
UNION ALL
SELECT event_id, transaction_id, customer_id, amount, currency, transaction_type, 'corrected',
       event_date,
       CASE WHEN try_strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S') IS NULL THEN event_timestamp
            ELSE strftime(strptime(event_timestamp, '%Y-%m-%dT%H:%M:%S') + INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M:%S') END,
       channel, day, is_bad, true
FROM d WHERE event_id % 250 = 99
"""

# The independent control manifest of the labelled feed.
CONTROL_MANIFEST_SQL = f"""
WITH f AS ({INJECT_DUPLICATES_SQL})
SELECT strftime(day, '%Y-%m-%d') AS date, count(*) AS expected_row_count,
       CAST(coalesce(sum(amount) FILTER (NOT is_bad AND NOT is_copy), 0) AS DECIMAL(38, 2)) AS expected_sum_amount,
       count(*) FILTER (is_bad AND NOT is_copy) AS bad_records_injected,
       count(*) FILTER (is_copy) AS duplicates_injected
FROM f GROUP BY day
"""
