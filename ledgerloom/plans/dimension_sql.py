"""Expected-result SQL (DuckDB dialect) for the Type 2 dimension jobs.

The dimension is restated with window functions over the snapshot and the change batches: a
version opens at a customer's first record and wherever tier, address or city differ from the
record before (batches applied in date order, one record per customer and batch).
"""

# The initial load: one open version per customer from 2025-11-03.
INITIAL_LOAD_SQL = """
SELECT customer_id, name, email, address, city, country, tier,
       sha256(customer_id || '|' || '2025-11-03') AS customer_sk,
       DATE '2025-11-03' AS effective_from, DATE '9999-12-31' AS effective_to, true AS is_current
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
        name DESC NULLS LAST, email DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
        country DESC NULLS LAST, tier DESC NULLS LAST) AS rn FROM cust_snapshot) WHERE rn = 1
"""

# Every record in application order with its classification.
CHANGE_LOG_SQL = f"""
WITH base AS (SELECT customer_id, name, email, address, city, country, tier,
                     DATE '2025-11-03' AS effective_from, 0 AS src FROM ({INITIAL_LOAD_SQL})),
batch AS (SELECT customer_id, name, email, address, city, country, tier, batch_date AS effective_from, 1 AS src
          FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, batch_date ORDER BY change_seq DESC) AS rn
                FROM cust_changes) WHERE rn = 1),
log AS (SELECT * FROM base UNION ALL SELECT * FROM batch),
marked AS (
  SELECT *, lag(effective_from) OVER w IS NULL AS first,
         (tier IS DISTINCT FROM lag(tier) OVER w) OR (address IS DISTINCT FROM lag(address) OVER w)
           OR (city IS DISTINCT FROM lag(city) OVER w) AS differs
  FROM log WINDOW w AS (PARTITION BY customer_id ORDER BY src, effective_from))
SELECT *, CASE WHEN first THEN 'new' WHEN differs THEN 'changed' ELSE 'unchanged' END AS change_type FROM marked
"""

# The whole dimension after every batch.
DIMENSION_ROWS_SQL = f"""
WITH opened AS (SELECT * FROM ({CHANGE_LOG_SQL}) WHERE change_type IN ('new', 'changed')),
v AS (SELECT *, lead(effective_from) OVER (PARTITION BY customer_id ORDER BY effective_from) AS nxt FROM opened)
SELECT customer_id, name, email, address, city, country, tier,
       sha256(customer_id || '|' || strftime(effective_from, '%Y-%m-%d')) AS customer_sk,
       effective_from, coalesce(CAST(nxt - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS effective_to,
       nxt IS NULL AS is_current
FROM v
"""

# Current versions only.
FILTER_CURRENT_SQL = f"SELECT * FROM ({DIMENSION_ROWS_SQL}) WHERE is_current"

# The dimension as it stood on 2025-11-18.
AS_OF_SQL = f"""
SELECT * FROM ({DIMENSION_ROWS_SQL}) WHERE DATE '2025-11-18' BETWEEN effective_from AND effective_to
"""

# Customers per tier on 2025-11-20.
POPULATION_AS_OF_SQL = f"""
SELECT tier, count(*) AS customers FROM ({DIMENSION_ROWS_SQL})
WHERE DATE '2025-11-20' BETWEEN effective_from AND effective_to GROUP BY tier
"""

# Total, current and historical rows.
CENSUS_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (NOT is_current) AS historical_rows FROM ({DIMENSION_ROWS_SQL})
"""

# Tier changes per customer over time.
CHANGE_HISTORY_SQL = f"""
WITH d AS (SELECT customer_id, effective_from, tier,
                  lag(tier) OVER w AS old_tier, lag(effective_from) OVER w IS NOT NULL AS has_prev
           FROM ({DIMENSION_ROWS_SQL}) WINDOW w AS (PARTITION BY customer_id ORDER BY effective_from))
SELECT customer_id, effective_from AS changed_on, old_tier, tier AS new_tier FROM d
WHERE has_prev AND tier IS DISTINCT FROM old_tier
"""

# Per batch: records, customers, superseded, and classification counts.
BATCH_AUDIT_SQL = f"""
WITH log AS (SELECT * FROM ({CHANGE_LOG_SQL}) WHERE src = 1),
raw AS (SELECT batch_date, count(*) AS records, count(DISTINCT customer_id) AS customers
        FROM cust_changes GROUP BY batch_date)
SELECT r.batch_date, r.records, r.customers, r.records - r.customers AS superseded,
       count(*) FILTER (change_type = 'changed') AS changed,
       count(*) FILTER (change_type = 'new') AS new,
       count(*) FILTER (change_type = 'unchanged') AS unchanged
FROM raw r JOIN log l ON l.effective_from = r.batch_date
GROUP BY r.batch_date, r.records, r.customers
"""

# The batch of 2025-11-10, one record per customer (highest change_seq).
_FIRST_BATCH = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY change_seq DESC) AS rn
               FROM cust_changes WHERE batch_date = DATE '2025-11-10') WHERE rn = 1
"""

# Incoming records of the first batch paired with the initial load's current values.
INCOMING_VS_CURRENT_SQL = f"""
SELECT b.customer_id, b.tier, b.address, b.city, c.tier AS old_tier, c.address AS old_address,
       c.city AS old_city, c.customer_id IS NOT NULL AS matched
FROM ({_FIRST_BATCH}) b LEFT JOIN ({INITIAL_LOAD_SQL}) c USING (customer_id)
"""

# Classification of the first batch against the initial load.
DETECT_CHANGES_SQL = f"""
SELECT b.customer_id, b.change_seq,
       CASE WHEN c.customer_id IS NULL THEN 'new'
            WHEN b.tier IS DISTINCT FROM c.tier OR b.address IS DISTINCT FROM c.address
                 OR b.city IS DISTINCT FROM c.city THEN 'changed' ELSE 'unchanged' END AS change_type
FROM ({_FIRST_BATCH}) b LEFT JOIN ({INITIAL_LOAD_SQL}) c USING (customer_id)
"""

# Matched incoming customers and whether a tracked value changed.
PREDICATE_CHANGED_SQL = f"""
SELECT customer_id, change_seq, change_type = 'changed' AS changed FROM ({DETECT_CHANGES_SQL})
WHERE change_type <> 'new'
"""

# Incoming customers without a current version.
ANTI_NEW_MEMBERS_SQL = f"""
SELECT customer_id, name, email, address, city, country, tier FROM ({_FIRST_BATCH})
WHERE customer_id NOT IN (SELECT customer_id FROM ({INITIAL_LOAD_SQL}))
"""

# Current versions of the initial load whose tracked values the first batch changes.
VERSIONS_TO_CLOSE_SQL = f"""
SELECT * FROM ({INITIAL_LOAD_SQL})
WHERE is_current AND customer_id IN (SELECT customer_id FROM ({DETECT_CHANGES_SQL}) WHERE change_type = 'changed')
"""

# The initial load with changed customers' versions closed on 2025-11-09.
EXPIRE_SQL = f"""
SELECT i.customer_id, i.name, i.email, i.address, i.city, i.country, i.tier, i.customer_sk, i.effective_from,
       CASE WHEN d.change_type = 'changed' AND i.is_current THEN DATE '2025-11-09' ELSE i.effective_to END AS effective_to,
       i.is_current AND coalesce(d.change_type, '') <> 'changed' AS is_current
FROM ({INITIAL_LOAD_SQL}) i LEFT JOIN ({DETECT_CHANGES_SQL}) d USING (customer_id)
"""

# New open versions for changed and new customers of the first batch.
INSERT_VERSIONS_SQL = f"""
SELECT b.customer_id, b.name, b.email, b.address, b.city, b.country, b.tier,
       sha256(b.customer_id || '|2025-11-10') AS customer_sk, DATE '2025-11-10' AS effective_from,
       DATE '9999-12-31' AS effective_to, true AS is_current, d.change_type
FROM ({_FIRST_BATCH}) b JOIN ({DETECT_CHANGES_SQL}) d USING (customer_id)
WHERE d.change_type IN ('changed', 'new')
"""

# The next state after the first batch.
APPLY_SQL = f"""
SELECT * FROM ({EXPIRE_SQL})
UNION ALL
SELECT customer_id, name, email, address, city, country, tier, customer_sk, effective_from, effective_to, is_current
FROM ({INSERT_VERSIONS_SQL})
"""

# The stored initial load with the first batch's new versions appended.
APPENDED_SQL = f"""
SELECT * FROM ({INITIAL_LOAD_SQL})
UNION ALL
SELECT customer_id, name, email, address, city, country, tier, customer_sk, effective_from, effective_to, is_current
FROM ({INSERT_VERSIONS_SQL})
"""

# Each version's surrogate key.
VERSION_KEYS_SQL = f"SELECT customer_id, effective_from, customer_sk FROM ({DIMENSION_ROWS_SQL})"

# Each version's validity interval.
VALIDITY_INTERVALS_SQL = f"SELECT customer_id, effective_from, effective_to, is_current FROM ({DIMENSION_ROWS_SQL})"

# Changed and new members of the first batch with their kind.
CHANGED_AND_NEW_SQL = f"""
SELECT b.customer_id, b.name, b.email, b.address, b.city, b.country, b.tier, b.change_seq, d.change_type
FROM ({_FIRST_BATCH}) b JOIN ({DETECT_CHANGES_SQL}) d USING (customer_id)
WHERE d.change_type IN ('changed', 'new')
"""
