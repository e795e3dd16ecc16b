"""Expected-result SQL (DuckDB dialect) for changes of facts and of customers' activity."""

from ledgerloom.plans.dimension_sql import CHANGE_HISTORY_SQL
from ledgerloom.plans.facts_sql import FACT_ROWS_SQL, TAGGED_FEED_SQL

# For each transaction and delivery day the best version sent up to then, kept where it differs from the day before.
FACT_CHANGE_FEED_SQL = f"""
WITH clean AS (
  SELECT *, CAST(round(amount * CASE currency WHEN 'EUR' THEN 1.080 WHEN 'GBP' THEN 1.270 WHEN 'INR' THEN 0.012
                                ELSE 1.000 END, 2) AS DECIMAL(20, 2)) AS amount_usd
  FROM ({TAGGED_FEED_SQL}) WHERE len(failed_rules) = 0),
states AS (
  SELECT v.*, d.day AS change_day, row_number() OVER (PARTITION BY d.transaction_id, d.day ORDER BY
      v.event_ts DESC NULLS LAST, v.day DESC NULLS LAST, v.amount DESC NULLS LAST, v.merchant_category DESC NULLS LAST,
      v.customer_id DESC NULLS LAST, v.channel DESC NULLS LAST, v.currency DESC NULLS LAST, v.transaction_type DESC NULLS LAST,
      v.event_date DESC NULLS LAST, v.event_timestamp DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT transaction_id, day FROM clean) d JOIN clean v ON v.transaction_id = d.transaction_id AND v.day <= d.day),
shown AS (
  SELECT transaction_id, change_day, event_dt, amount, amount_usd,
         {{'a': customer_id, 'b': amount, 'c': currency, 'd': transaction_type, 'e': merchant_category, 'f': event_dt, 'g': event_ts,
           'h': channel}} AS visible
  FROM states WHERE rn = 1),
compared AS (
  SELECT *, lag(visible) OVER w AS old, lag(event_dt) OVER w AS old_event_date, lag(amount) OVER w AS old_amount,
         lag(amount_usd) OVER w AS old_amount_usd
  FROM shown WINDOW w AS (PARTITION BY transaction_id ORDER BY change_day))
SELECT transaction_id, change_day, CASE WHEN old_event_date IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       event_dt AS event_date, amount, amount_usd, old_event_date, old_amount, old_amount_usd
FROM compared WHERE visible IS DISTINCT FROM old
"""

# Daily activity, each day joined with the customer's other days of the same week.
CUSTOMER_ACTIVITY_FEATURES_SQL = f"""
WITH daily AS (
  SELECT customer_id, event_date, count(*) AS transactions, CAST(sum(amount_usd) AS DECIMAL(38, 2)) AS usd_total
  FROM ({FACT_ROWS_SQL}) GROUP BY ALL)
SELECT d.customer_id, d.event_date, d.transactions, d.usd_total, CAST(sum(w.transactions) AS BIGINT) AS transactions_7d,
       CAST(sum(w.usd_total) AS DECIMAL(38, 2)) AS usd_7d,
       d.event_date - (SELECT max(p.event_date) FROM daily p WHERE p.customer_id = d.customer_id AND p.event_date < d.event_date)
         AS days_since_previous
FROM daily d JOIN daily w ON w.customer_id = d.customer_id AND w.event_date BETWEEN d.event_date - 6 AND d.event_date
GROUP BY ALL
"""

# Each tier change joined with the single facts of its two weeks.
SPEND_AROUND_TIER_CHANGE_SQL = f"""
SELECT c.customer_id, c.changed_on, c.old_tier, c.new_tier,
       count(*) FILTER (f.event_date < c.changed_on) AS transactions_before,
       CAST(coalesce(sum(f.amount_usd) FILTER (f.event_date < c.changed_on), 0) AS DECIMAL(38, 2)) AS usd_before,
       count(*) FILTER (f.event_date >= c.changed_on) AS transactions_after,
       CAST(coalesce(sum(f.amount_usd) FILTER (f.event_date >= c.changed_on), 0) AS DECIMAL(38, 2)) AS usd_after
FROM ({CHANGE_HISTORY_SQL}) c LEFT JOIN ({FACT_ROWS_SQL}) f
  ON f.customer_id = c.customer_id AND f.event_date BETWEEN c.changed_on - 7 AND c.changed_on + 6
GROUP BY ALL
"""
