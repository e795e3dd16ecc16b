"""Expected-result SQL (DuckDB dialect) for the manifest and reconciliation jobs."""

from ledgerloom.plans.facts_sql import FACT_ROWS_SQL

# Whole-delivery totals announced by the sources.
MANIFEST_TOTALS_SQL = """
SELECT sum(expected_row_count) AS total_rows, sum(bad_records_injected) AS total_bad,
       sum(duplicates_injected) AS total_duplicates,
       CAST(sum(CAST(expected_sum_amount AS DECIMAL(18, 2))) AS DECIMAL(38, 2)) AS total_sum,
       count(DISTINCT date) AS dates, count(DISTINCT source_name) AS sources
FROM day_manifest
"""

# Manifest dates with the fact table's totals.
MANIFEST_VS_SINK_SQL = f"""
WITH facts AS ({FACT_ROWS_SQL}),
m AS (SELECT date, sum(expected_row_count) AS source_rows,
             CAST(sum(CAST(expected_sum_amount AS DECIMAL(18, 2))) AS DECIMAL(38, 2)) AS source_sum,
             sum(bad_records_injected) AS bad, sum(duplicates_injected) AS dupes
      FROM day_manifest GROUP BY date),
s AS (SELECT strftime(event_date, '%Y-%m-%d') AS date, count(*) AS sink_rows,
             CAST(sum(amount) AS DECIMAL(38, 2)) AS sink_sum FROM facts GROUP BY event_date)
SELECT m.date, m.source_rows, m.source_sum, m.bad, m.dupes, coalesce(s.sink_rows, 0) AS sink_rows,
       coalesce(s.sink_sum, CAST(0 AS DECIMAL(38, 2))) AS sink_sum
FROM m LEFT JOIN s USING (date)
"""

# Daily verdicts with a tolerance of one row.
RECONCILE_DAILY_SQL = f"""
WITH p AS ({MANIFEST_VS_SINK_SQL})
SELECT date, source_rows, sink_rows, source_rows - sink_rows AS row_delta, source_sum, sink_sum,
       CAST(source_sum - sink_sum AS DECIMAL(38, 2)) AS sum_delta,
       CASE WHEN abs(source_rows - sink_rows - (bad + dupes)) <= 1 THEN 'OK' ELSE 'MISMATCH' END AS status,
       CASE WHEN source_sum - sink_sum = 0 THEN 'OK' ELSE 'MISMATCH' END AS sum_status,
       CASE WHEN abs(source_rows - sink_rows - (bad + dupes)) <= 1
            THEN 'expected loss ~' || CAST(bad + dupes AS VARCHAR) || ' (bad+dupes)' ELSE 'investigate' END AS notes
FROM p
"""

# The manifest read back with its sum as an exact two-place decimal.
MANIFEST_ROWS_SQL = """
SELECT date, source_name, expected_row_count,
       CAST(CAST(expected_sum_amount AS DECIMAL(18, 2)) AS DECIMAL(38, 2)) AS expected_sum_amount,
       bad_records_injected, duplicates_injected FROM day_manifest
"""

# Per manifest date: row and sum deltas.
CONTROL_DELTAS_SQL = f"SELECT date, row_delta, sum_delta FROM ({RECONCILE_DAILY_SQL})"
