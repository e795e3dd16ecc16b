"""Expected-result SQL (DuckDB dialect) for facts joined with the customer version of their date."""

from ledgerloom.plans.dimension_sql import DIMENSION_ROWS_SQL
from ledgerloom.plans.facts_sql import FACT_ROWS_SQL

# Each fact with the version valid on its event date.
POINT_IN_TIME_SQL = f"""
SELECT f.transaction_id, f.customer_id, f.event_date, d.customer_sk, d.tier, d.effective_from
FROM ({FACT_ROWS_SQL}) f LEFT JOIN ({DIMENSION_ROWS_SQL}) d
  ON f.customer_id = d.customer_id AND f.event_date BETWEEN d.effective_from AND d.effective_to
"""

# Facts whose load-time tier differs from the tier valid on the event date.
TIER_DRIFT_SQL = f"""
WITH p AS (
  SELECT f.transaction_id, f.customer_id, f.event_date, f.customer_tier, d.tier
  FROM ({FACT_ROWS_SQL}) f LEFT JOIN ({DIMENSION_ROWS_SQL}) d
    ON f.customer_id = d.customer_id AND f.event_date BETWEEN d.effective_from AND d.effective_to)
SELECT transaction_id, customer_id, event_date, customer_tier AS load_tier, tier AS event_tier
FROM p WHERE customer_tier IS DISTINCT FROM tier
"""

# US-dollar value per week (from Monday) and event-time tier.
TIER_SPEND_SQL = f"""
SELECT CAST(date_trunc('week', f.event_date) AS DATE) AS week_start, d.tier, count(*) AS transactions,
       CAST(sum(f.amount_usd) AS DECIMAL(38, 2)) AS usd_total
FROM ({FACT_ROWS_SQL}) f LEFT JOIN ({DIMENSION_ROWS_SQL}) d
  ON f.customer_id = d.customer_id AND f.event_date BETWEEN d.effective_from AND d.effective_to
GROUP BY ALL
"""

# Per event-time tier and currency: rows, original and US-dollar totals.
CURRENCY_MIX_BY_TIER_SQL = f"""
SELECT d.tier, f.currency, count(*) AS transactions, CAST(sum(f.amount) AS DECIMAL(38, 2)) AS amount_total,
       CAST(sum(f.amount_usd) AS DECIMAL(38, 2)) AS usd_total
FROM ({FACT_ROWS_SQL}) f LEFT JOIN ({DIMENSION_ROWS_SQL}) d
  ON f.customer_id = d.customer_id AND f.event_date BETWEEN d.effective_from AND d.effective_to
GROUP BY ALL
"""
