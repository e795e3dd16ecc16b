"""The validation and fact jobs against their expected-result SQL on the generated tables."""

import pytest

from ledgerloom.plans import facts, facts_sql, reconcile, reconcile_sql, synthetic, synthetic_sql
from tests.conftest import duck, same_rows

CASES = [
    ("daily_valid_usd_totals", facts.daily_valid_usd_totals, facts_sql.DAILY_VALID_USD_TOTALS_SQL),
    ("agg_daily_totals", facts.agg_daily_totals, facts_sql.DAILY_AMOUNT_CHECKSUM_SQL),
    ("currency_daily_totals", facts.currency_daily_totals, facts_sql.CURRENCY_DAILY_TOTALS_SQL),
    ("channel_mix_daily", facts.channel_mix_daily, facts_sql.CHANNEL_MIX_DAILY_SQL),
    ("customer_spend_usd", facts.customer_spend_usd, facts_sql.CUSTOMER_SPEND_USD_SQL),
    ("top_customers_usd", facts.top_customers_usd, facts_sql.TOP_CUSTOMERS_USD_SQL),
    ("late_arrival_report", facts.late_arrival_report, facts_sql.LATE_ARRIVAL_REPORT_SQL),
    ("unmatched_customer_report", facts.unmatched_customer_report, facts_sql.UNMATCHED_CUSTOMER_REPORT_SQL),
    ("quality_split", facts.quality_split, facts_sql.QUALITY_SPLIT_SQL),
    ("agg_stage_counts", facts.agg_stage_counts, facts_sql.STAGE_COUNTS_SQL),
    ("cast_temporal", facts.cast_temporal, facts_sql.CAST_TEMPORAL_SQL),
    ("rule_not_null", facts.rule_not_null, facts_sql.RULE_NOT_NULL_SQL),
    ("rule_range", facts.rule_range, facts_sql.RULE_RANGE_SQL),
    ("rule_domain", facts.rule_domain, facts_sql.RULE_DOMAIN_SQL),
    ("rule_temporal", facts.rule_temporal, facts_sql.RULE_TEMPORAL_SQL),
    ("fx_normalize", facts.fx_normalize, facts_sql.FX_NORMALIZE_SQL),
    ("dedup_keep_latest", facts.dedup_keep_latest, facts_sql.DEDUP_KEEP_LATEST_SQL),
    ("project_attributes", facts.project_attributes, facts_sql.PROJECT_ATTRIBUTES_SQL),
    ("join_enrich_broadcast", facts.join_enrich_broadcast, facts_sql.JOIN_ENRICH_BROADCAST_SQL),
    ("duplicate_delivery_audit", facts.duplicate_delivery_audit, facts_sql.DUPLICATE_DELIVERY_AUDIT_SQL),
    ("quarantine_reasons_daily", facts.quarantine_reasons_daily, facts_sql.QUARANTINE_REASONS_DAILY_SQL),
    ("snapshot_key_conflicts", facts.snapshot_key_conflicts, facts_sql.SNAPSHOT_KEY_CONFLICTS_SQL),
    ("agg_manifest_totals", reconcile.agg_manifest_totals, reconcile_sql.MANIFEST_TOTALS_SQL),
    ("join_manifest_sink", reconcile.join_manifest_sink, reconcile_sql.MANIFEST_VS_SINK_SQL),
    ("reconcile_daily", reconcile.reconcile_daily, reconcile_sql.RECONCILE_DAILY_SQL),
    ("inject_defects", synthetic.inject_defects, synthetic_sql.INJECT_DEFECTS_SQL),
    ("inject_duplicates", synthetic.inject_duplicates, synthetic_sql.INJECT_DUPLICATES_SQL),
    ("agg_control_manifest", synthetic.agg_control_manifest, synthetic_sql.CONTROL_MANIFEST_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    same_rows(job(spark, tables), sql, tables)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fact_rows_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    same_rows(facts.fact_rows(spark, tables), facts_sql.FACT_ROWS_SQL, tables)


def test_bronze_keeps_every_row(spark, sf001):
    out = facts.bronze_ingest(spark, sf001)
    raw = duck("SELECT count(*) FROM txn_feed", sf001)[0][0]
    assert out.count() == raw
    bad = out.where("NOT is_clean").count()
    assert bad == out.where("size(failed_rules) > 0").count()
    want = duck(f"WITH t AS ({facts_sql.TAGGED_FEED_SQL}) SELECT count(*) FROM t WHERE len(failed_rules) > 0", sf001)
    assert bad == want[0][0]
