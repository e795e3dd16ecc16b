"""Expected-result SQL (DuckDB dialect) stating what the validation and fact jobs return.

The tests run these over the same input tables, registered as views under their own names,
and compare the results with the Spark jobs row for row.
"""

# The feed with parsed date and timestamp and the names of the failed rules.
TAGGED_FEED_SQL = """
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(event_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(event_date, '%Y-%m-%d') AS DATE) END AS event_dt,
    CASE WHEN regexp_matches(event_timestamp, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(replace(event_timestamp, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS event_ts
  FROM txn_feed
)
SELECT *, list_filter([
    CASE WHEN transaction_id IS NULL OR customer_id IS NULL OR amount IS NULL THEN 'not_null' END,
    CASE WHEN NOT coalesce(amount > 0, false) THEN 'range' END,
    CASE WHEN NOT coalesce(currency IN ('USD', 'EUR', 'GBP', 'INR')
                           AND transaction_type IN ('deposit', 'withdrawal', 'transfer', 'payment'), false)
         THEN 'domain' END,
    CASE WHEN NOT coalesce(event_dt <= DATE '2025-12-03', false) THEN 'temporal' END
  ], lambda x: x IS NOT NULL) AS failed_rules
FROM parsed
"""

# One row per transaction id of the clean rows, enriched and converted.
FACT_ROWS_SQL = f"""
WITH tagged AS ({TAGGED_FEED_SQL}),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
      event_ts DESC NULLS LAST, day DESC NULLS LAST, amount DESC NULLS LAST,
      merchant_category DESC NULLS LAST, customer_id DESC NULLS LAST, channel DESC NULLS LAST,
      currency DESC NULLS LAST, transaction_type DESC NULLS LAST, event_date DESC NULLS LAST,
      event_timestamp DESC NULLS LAST) AS rn
    FROM tagged WHERE len(failed_rules) = 0) WHERE rn = 1
),
cust AS (
  SELECT customer_id, name, country, tier FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
      name DESC NULLS LAST, email DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
      country DESC NULLS LAST, tier DESC NULLS LAST) AS rn
    FROM cust_snapshot) WHERE rn = 1
)
SELECT l.transaction_id, l.customer_id, l.amount, l.currency, l.transaction_type, l.merchant_category,
       l.event_dt AS event_date, l.event_ts AS event_timestamp, l.channel, l.day,
       c.name AS customer_name, c.country AS customer_country, c.tier AS customer_tier,
       CAST(round(l.amount * CASE l.currency WHEN 'USD' THEN 1.000 WHEN 'EUR' THEN 1.080
                  WHEN 'GBP' THEN 1.270 WHEN 'INR' THEN 0.012 ELSE 1.000 END, 2) AS DECIMAL(20, 2)) AS amount_usd
FROM latest l LEFT JOIN cust c USING (customer_id)
"""

# Valid, distinct transactions per event date and their US-dollar value.
DAILY_VALID_USD_TOTALS_SQL = f"""
WITH facts AS ({FACT_ROWS_SQL})
SELECT event_date, count(*) AS transactions, CAST(sum(amount_usd) AS DECIMAL(38, 2)) AS usd_total
FROM facts GROUP BY event_date
"""

# Per event date: fact rows and the sum of original amounts.
DAILY_AMOUNT_CHECKSUM_SQL = f"""
WITH facts AS ({FACT_ROWS_SQL})
SELECT event_date, count(*) AS sink_rows, CAST(sum(amount) AS DECIMAL(38, 2)) AS sink_sum
FROM facts GROUP BY event_date ORDER BY event_date
"""

# Per event date and currency: rows, original and US-dollar totals.
CURRENCY_DAILY_TOTALS_SQL = f"""
WITH facts AS ({FACT_ROWS_SQL})
SELECT event_date, currency, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(38, 2)) AS amount_total, CAST(sum(amount_usd) AS DECIMAL(38, 2)) AS usd_total
FROM facts GROUP BY event_date, currency
"""

# Per event date and channel: rows and US-dollar total.
CHANNEL_MIX_DAILY_SQL = f"""
WITH facts AS ({FACT_ROWS_SQL})
SELECT event_date, channel, count(*) AS transactions, CAST(sum(amount_usd) AS DECIMAL(38, 2)) AS usd_total
FROM facts GROUP BY event_date, channel
"""

# Per customer: rows, US-dollar total, active days and latest timestamp.
CUSTOMER_SPEND_USD_SQL = f"""
WITH facts AS ({FACT_ROWS_SQL})
SELECT customer_id, count(*) AS transactions, CAST(sum(amount_usd) AS DECIMAL(38, 2)) AS usd_total,
       count(DISTINCT event_date) AS active_days, max(event_timestamp) AS last_ts
FROM facts GROUP BY customer_id
"""

# The ten largest customers by US-dollar total per merchant category.
TOP_CUSTOMERS_USD_SQL = f"""
WITH facts AS ({FACT_ROWS_SQL}),
totals AS (SELECT merchant_category, customer_id, CAST(sum(amount_usd) AS DECIMAL(38, 2)) AS usd_total
           FROM facts GROUP BY merchant_category, customer_id),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY merchant_category
                           ORDER BY usd_total DESC, customer_id ASC) AS INTEGER) AS rank FROM totals)
SELECT merchant_category, rank, customer_id, usd_total FROM ranked WHERE rank <= 10
"""

# Kept transactions delivered one or more days after their business date.
LATE_ARRIVAL_REPORT_SQL = f"""
WITH facts AS ({FACT_ROWS_SQL})
SELECT event_date, CAST(day - event_date AS INTEGER) AS lag_days, count(*) AS transactions
FROM facts WHERE day - event_date > 0 GROUP BY ALL
"""

# Fact totals of customer ids absent from the snapshot.
UNMATCHED_CUSTOMER_REPORT_SQL = f"""
WITH facts AS ({FACT_ROWS_SQL})
SELECT customer_id, count(*) AS transactions, CAST(sum(amount_usd) AS DECIMAL(38, 2)) AS usd_total,
       min(event_date) AS first_date, max(event_date) AS last_date
FROM facts WHERE customer_id NOT IN (SELECT customer_id FROM cust_snapshot) GROUP BY customer_id
"""

# Per delivery day: rows, clean, quarantined and failures per rule.
QUALITY_SPLIT_SQL = f"""
WITH tagged AS ({TAGGED_FEED_SQL})
SELECT day, count(*) AS rows, count(*) FILTER (len(failed_rules) = 0) AS clean,
       count(*) FILTER (len(failed_rules) > 0) AS quarantined,
       count(*) FILTER (list_contains(failed_rules, 'not_null')) AS not_null,
       count(*) FILTER (list_contains(failed_rules, 'range')) AS "range",
       count(*) FILTER (list_contains(failed_rules, 'domain')) AS domain,
       count(*) FILTER (list_contains(failed_rules, 'temporal')) AS temporal
FROM tagged GROUP BY day
"""

# One row of stage counts for a run.
STAGE_COUNTS_SQL = f"""
WITH tagged AS ({TAGGED_FEED_SQL}),
c AS (SELECT count(*) AS raw_rows, count(*) FILTER (len(failed_rules) = 0) AS clean_rows,
             count(*) FILTER (len(failed_rules) > 0) AS quarantined_rows,
             count(DISTINCT transaction_id) FILTER (len(failed_rules) = 0) AS fact_rows FROM tagged)
SELECT *, clean_rows - fact_rows AS duplicates_removed FROM c
"""

# Raw date and timestamp text beside their parsed values.
CAST_TEMPORAL_SQL = f"""
WITH tagged AS ({TAGGED_FEED_SQL})
SELECT transaction_id, day, event_date, event_timestamp, event_dt, event_ts FROM tagged
"""

# Rows lacking a required value, naming the missing columns.
RULE_NOT_NULL_SQL = """
SELECT transaction_id, customer_id, amount, day,
       list_filter([CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
                    CASE WHEN customer_id IS NULL THEN 'customer_id' END,
                    CASE WHEN amount IS NULL THEN 'amount' END], lambda x: x IS NOT NULL) AS missing
FROM txn_feed WHERE transaction_id IS NULL OR customer_id IS NULL OR amount IS NULL
"""

# Rows whose amount is not strictly positive.
RULE_RANGE_SQL = """
SELECT transaction_id, amount, day FROM txn_feed WHERE NOT coalesce(amount > 0, false)
"""

# Rows with a currency or transaction type outside the allowed values.
RULE_DOMAIN_SQL = """
WITH f AS (
  SELECT transaction_id, currency, transaction_type, day,
         NOT coalesce(currency IN ('USD', 'EUR', 'GBP', 'INR'), false) AS bad_currency,
         NOT coalesce(transaction_type IN ('deposit', 'withdrawal', 'transfer', 'payment'), false) AS bad_type
  FROM txn_feed)
SELECT * FROM f WHERE bad_currency OR bad_type
"""

# Rows whose business date is unreadable or after the as-of date.
RULE_TEMPORAL_SQL = f"""
WITH tagged AS ({TAGGED_FEED_SQL})
SELECT transaction_id, event_date, event_dt, day FROM tagged
WHERE NOT coalesce(event_dt <= DATE '2025-12-03', false)
"""

# Every row with an amount, converted to US dollars.
FX_NORMALIZE_SQL = """
SELECT transaction_id, day, currency, amount,
       CAST(round(amount * CASE currency WHEN 'USD' THEN 1.000 WHEN 'EUR' THEN 1.080
            WHEN 'GBP' THEN 1.270 WHEN 'INR' THEN 0.012 ELSE 1.000 END, 2) AS DECIMAL(20, 2)) AS amount_usd
FROM txn_feed WHERE amount IS NOT NULL
"""

# The kept clean version of each transaction.
DEDUP_KEEP_LATEST_SQL = f"""
WITH tagged AS ({TAGGED_FEED_SQL})
SELECT transaction_id, customer_id, amount, currency, transaction_type, merchant_category,
       event_date, event_timestamp, channel, day, event_dt, event_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY
    event_ts DESC NULLS LAST, day DESC NULLS LAST, amount DESC NULLS LAST,
    merchant_category DESC NULLS LAST, customer_id DESC NULLS LAST, channel DESC NULLS LAST,
    currency DESC NULLS LAST, transaction_type DESC NULLS LAST, event_date DESC NULLS LAST,
    event_timestamp DESC NULLS LAST) AS rn
  FROM tagged WHERE len(failed_rules) = 0) WHERE rn = 1
"""

# One row of customer attributes per customer id.
PROJECT_ATTRIBUTES_SQL = """
SELECT customer_id, name AS customer_name, country AS customer_country, tier AS customer_tier FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
    name DESC NULLS LAST, email DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
    country DESC NULLS LAST, tier DESC NULLS LAST) AS rn
  FROM cust_snapshot) WHERE rn = 1
"""

# Deduplicated transactions with their customer's attributes.
JOIN_ENRICH_BROADCAST_SQL = f"""
WITH facts AS ({FACT_ROWS_SQL})
SELECT transaction_id, customer_id, customer_name, customer_country, customer_tier FROM facts
"""

# Clean transactions delivered more than once.
DUPLICATE_DELIVERY_AUDIT_SQL = f"""
WITH tagged AS ({TAGGED_FEED_SQL}),
clean AS (SELECT * FROM tagged WHERE len(failed_rules) = 0),
kept AS ({DEDUP_KEEP_LATEST_SQL}),
g AS (SELECT transaction_id, count(*) AS deliveries,
             count(DISTINCT (transaction_id, customer_id, amount, currency, transaction_type,
                             merchant_category, event_date, event_timestamp, channel, day)) AS versions,
             min(day) AS first_day, max(day) AS last_day
      FROM clean GROUP BY transaction_id HAVING count(*) > 1)
SELECT g.*, kept.amount AS kept_amount FROM g JOIN kept USING (transaction_id)
"""

# Per delivery day and failed rule: quarantined rows and their share of the day.
QUARANTINE_REASONS_DAILY_SQL = f"""
WITH tagged AS ({TAGGED_FEED_SQL}),
per_day AS (SELECT day, count(*) AS total FROM tagged GROUP BY day),
failing AS (SELECT day, unnest(failed_rules) AS rule FROM tagged)
SELECT f.day, f.rule, count(*) AS rows, CAST(count(*) AS DOUBLE) / any_value(p.total) AS share
FROM failing f JOIN per_day p USING (day) GROUP BY f.day, f.rule
"""

# Customer ids repeated in the snapshot.
SNAPSHOT_KEY_CONFLICTS_SQL = """
WITH g AS (
  SELECT customer_id, count(*) AS rows,
         count(DISTINCT (customer_id, name, email, address, city, country, tier)) AS versions,
         list_filter([
           CASE WHEN count(DISTINCT name) > 1 OR (count(name) < count(*) AND count(name) > 0) THEN 'name' END,
           CASE WHEN count(DISTINCT email) > 1 OR (count(email) < count(*) AND count(email) > 0) THEN 'email' END,
           CASE WHEN count(DISTINCT address) > 1 OR (count(address) < count(*) AND count(address) > 0) THEN 'address' END,
           CASE WHEN count(DISTINCT city) > 1 OR (count(city) < count(*) AND count(city) > 0) THEN 'city' END,
           CASE WHEN count(DISTINCT country) > 1 OR (count(country) < count(*) AND count(country) > 0) THEN 'country' END,
           CASE WHEN count(DISTINCT tier) > 1 OR (count(tier) < count(*) AND count(tier) > 0) THEN 'tier' END
         ], lambda x: x IS NOT NULL) AS differing
  FROM cust_snapshot GROUP BY customer_id HAVING count(*) > 1)
SELECT customer_id, rows, versions, versions > 1 AS conflicting, differing FROM g
"""

# Every feed row with its typed date and timestamp and its verdict.
BRONZE_ROWS_SQL = f"""
WITH tagged AS ({TAGGED_FEED_SQL})
SELECT transaction_id, customer_id, amount, currency, transaction_type, merchant_category, event_date,
       event_timestamp, channel, day, event_dt, event_ts, len(failed_rules) = 0 AS is_clean, failed_rules
FROM tagged
"""

# Quarantined rows with their raw values and failed rules.
QUARANTINE_ROWS_SQL = f"""
WITH tagged AS ({TAGGED_FEED_SQL})
SELECT transaction_id, customer_id, amount, currency, transaction_type, merchant_category, event_date,
       event_timestamp, channel, day, failed_rules
FROM tagged WHERE len(failed_rules) > 0
"""

# The feed's raw rows (what a JSON round trip must give back).
FEED_ROWS_SQL = """
SELECT transaction_id, customer_id, amount, currency, transaction_type, merchant_category, event_date,
       event_timestamp, channel, day FROM txn_feed
"""

# Fact rows of 2025-11-10 to 2025-11-16.
FACT_DATE_RANGE_SQL = f"""
SELECT * FROM ({FACT_ROWS_SQL}) WHERE event_date BETWEEN DATE '2025-11-10' AND DATE '2025-11-16'
"""

# Fact rows of the reloaded dates 2025-11-10, 2025-11-11 and 2025-11-12.
FACT_RELOADED_DAYS_SQL = f"""
SELECT * FROM ({FACT_ROWS_SQL})
WHERE event_date IN (DATE '2025-11-10', DATE '2025-11-11', DATE '2025-11-12')
"""

# Per stored partition: rows, amount and USD sums.
FACT_PARTITION_TOTALS_SQL = f"""
SELECT event_date, count(*) AS rows, CAST(sum(amount) AS DECIMAL(38, 2)) AS amount_sum,
       CAST(sum(amount_usd) AS DECIMAL(38, 2)) AS usd_sum FROM ({FACT_ROWS_SQL}) GROUP BY event_date
"""

