"""Repair of quarantined rows, and runs that replace what earlier ones stored, on small feeds made for the test."""

import datetime as dt
import json
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.operators import quality
from ledgerloom.plans import dimension, facts, inputs, reconcile, replay, run, storage
from ledgerloom.session import read_text_file
from tests.conftest import rows_of

DAY = dt.date(2025, 11, 10)


def _row(key, currency="USD", kind="payment", amount="10.00", at="08:00:00", day=DAY, date="2025-11-10"):
    return (key, "C1", Decimal(amount), currency, kind, "travel", date, f"2025-11-10T{at}", "web", day)


#: Made-up deliveries: repairable, hopeless, and repaired rows that meet clean ones.
ROWS = [_row("clean"), _row("case", " usd "), _row("both", "eUr", "PAYMENT"), _row("other", "uſd"), _row("tab", "\tUSD"),
        _row("amount", "gbp", amount="-1.00"), _row("newer", "Usd", at="09:00:00", amount="12.00"), _row("newer"), _row("older", "Usd", at="07:00:00"),
        _row("older"), _row("same", "usd"), _row("same")]


def _tables(spark, feed_rows):
    root = tempfile.mkdtemp(prefix="ll-tables-")
    spark.createDataFrame(feed_rows, schemas.FEED_WITH_DAY_SCHEMA).write.parquet(f"{root}/txn_feed.parquet")
    spark.createDataFrame([("C1", "Ida Berg", None, "Quay 4", "Oslo", "NO", "gold")], schemas.CUSTOMER_SCHEMA).write.parquet(f"{root}/cust_snapshot.parquet")
    spark.createDataFrame([], schemas.CHANGE_SCHEMA).write.parquet(f"{root}/cust_changes.parquet")
    manifest = [("2025-11-10", "pos", 12, 1.0, 3, 1), ("2025-11-11", "pos", 1, 1.0, 1, 0)]
    spark.createDataFrame(manifest, "date string, source_name string, expected_row_count long, expected_sum_amount double, "
                                    "bad_records_injected long, duplicates_injected long").write.parquet(f"{root}/day_manifest.parquet")
    return root


def test_replay_recovers_case_and_padding_only(spark):
    tables, out = _tables(spark, ROWS), tempfile.mkdtemp(prefix="ll-replay-")
    table = rows_of(replay.quarantine_replay(spark, tables, out=out))
    got = {r[0]: (r[3], str(r[2]), r[-1]) for r in table}
    assert got == {"clean": ("USD", "10.00", False), "case": ("USD", "10.00", True), "both": ("EUR", "10.00", True), "newer": ("USD", "12.00", True),
                   "older": ("USD", "10.00", False), "same": ("USD", "10.00", False)}
    held = facts.read_quarantine(spark, f"{out}/quarantine").collect()
    assert sorted((r.transaction_id, r.currency, tuple(r.failed_rules)) for r in held) == [
        ("amount", "gbp", ("range", "domain")), ("other", "uſd", ("domain",)), ("tab", "\tUSD", ("domain",))]
    assert json.loads(read_text_file(spark, f"{out}/_replay.json")) == {"recovered_rows": 5}
    again = replay.replay_quarantine(spark, out, inputs.snapshot(spark, tables))
    assert rows_of(again) == table
    assert rows_of(facts.read_quarantine(spark, f"{out}/quarantine")) == rows_of(spark.createDataFrame(held))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_replay_equals_facts_of_a_repaired_feed(spark, request, which):
    tables = request.getfixturevalue(which)
    repaired = quality.with_repaired_domains(inputs.feed(spark, tables))
    want = facts.to_facts(facts.clean(repaired), inputs.snapshot(spark, tables))
    got = replay.quarantine_replay(spark, tables)
    assert rows_of(got.drop("recovered")) == rows_of(want)
    ids = {r[0] for r in facts.fact_rows(spark, tables).select("transaction_id").collect()}
    assert all(r.recovered for r in got.collect() if r.transaction_id not in ids)


def test_runs_replace_earlier_output(spark):
    many, few, out = _tables(spark, ROWS), _tables(spark, ROWS[:2]), tempfile.mkdtemp(prefix="ll-out-")
    for tables, rows, held in ((many, 12, 8), (few, 2, 1)):
        assert facts.bronze_ingest(spark, tables, out=out).count() == rows
        assert facts.read_quarantine(spark, f"{out}/quarantine").count() == held
        facts.fact_build(spark, tables, out=f"{out}/facts")
    assert facts.read_facts(spark, f"{out}/facts/table").count() == 1
    assert json.loads(read_text_file(spark, f"{out}/_stats.json")) == {"rows": 2, "clean_rows": 1, "quarantined_rows": 1}


def test_a_feed_of_bad_rows_gives_no_facts(spark):
    tables = _tables(spark, [_row("a", amount="-1.00"), _row("b", "XXX")])
    assert facts.fact_build(spark, tables).count() == 0
    report = reconcile.reconcile_run(spark, tables).first()
    assert (report.total_source_rows, report.total_sink_rows, report.days_checked) == (13, 0, 2)
    summary = run.end_to_end_run(spark, tables).first()
    assert (summary.raw_rows, summary.clean_rows, summary.quarantined_rows, summary.fact_rows, summary.dimension_rows) == (2, 0, 2, 0, 1)


def test_whole_run_on_rows_worked_out_by_hand(spark):
    summary = run.end_to_end_run(spark, _tables(spark, ROWS)).first().asDict()
    # 12 rows: clean, newer, older and same pass; 8 do not. The manifest expects 12 rows on the 10th, of which 4 are lost
    # as bad or repeated; 4 are stored.
    assert {k: summary[k] for k in ("raw_rows", "clean_rows", "quarantined_rows", "fact_rows", "duplicates_removed")} == {
        "raw_rows": 12, "clean_rows": 4, "quarantined_rows": 8, "fact_rows": 4, "duplicates_removed": 0}
    assert (summary["total_source_rows"], summary["total_sink_rows"], summary["days_checked"], summary["days_ok"], summary["days_mismatch"]) == (13, 4, 2, 1, 1)
    assert (summary["dimension_rows"], summary["current_rows"]) == (1, 1)


def test_dimension_build_reports_its_rows(spark, odd):
    root = tempfile.mkdtemp(prefix="ll-dim-")
    rows = dimension.dimension_build(spark, odd, root)
    census = json.loads(read_text_file(spark, f"{root}/_stats.json"))
    assert census == {"total_rows": rows.count(), "current_rows": rows.where("is_current").count(), "historical_rows": rows.where("NOT is_current").count()}


def test_reload_empties_a_date_without_facts(spark):
    path = tempfile.mkdtemp(prefix="ll-reload-")
    two_dates = [_row("a"), _row("b", date="2025-11-11"), _row("c", date="2025-11-12")]
    facts.write_facts(facts.fact_rows(spark, _tables(spark, two_dates)), path)
    left = storage.reload_fact_days(spark, _tables(spark, two_dates[:1]), path, [dt.date(2025, 11, 10), dt.date(2025, 11, 11)])
    assert [r.transaction_id for r in left.collect()] == ["a"]
    assert sorted(r.transaction_id for r in facts.read_facts(spark, path).collect()) == ["a", "c"]
