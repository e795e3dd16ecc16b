"""One fact table from the typed feed and JSON Lines. The lines are made up for these tests."""

import datetime as dt
import json

from ledgerloom.plans import both_feeds, facts, inputs
from ledgerloom.session import new_dir, read_text_file
from tests.conftest import rows_of

DAY = dt.date(2025, 11, 20)


def _line(transaction_id, amount, time="08:15:00"):
    return json.dumps({"transaction_id": transaction_id, "customer_id": "nobody", "amount": amount, "currency": "EUR",
                       "transaction_type": "purchase", "merchant_category": "books", "event_date": "2025-11-20",
                       "event_timestamp": f"2025-11-20T{time}", "channel": "web"})


def _build(spark, tables, lines):
    rows = [("part.json", n, DAY, line) for n, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, day date, line string")
    out = new_dir(spark, "both-feeds-test")
    table = both_feeds.build_facts(inputs.feed(spark, tables), lines, inputs.snapshot(spark, tables), out)
    return table, spark.read.json(f"{out}/quarantine"), json.loads(read_text_file(spark, f"{out}/_stats.json"))


def test_without_lines_the_table_is_the_feeds(spark, sf0001):
    table, _, _ = _build(spark, sf0001, [])
    assert rows_of(table) == rows_of(facts.fact_rows(spark, sf0001))


def test_good_broken_and_repeated_lines(spark, sf0001):
    kind = facts.fact_rows(spark, sf0001).select("transaction_type").first()[0]
    good = [_line("made-1", 10.5), _line("made-1", 10.5), _line("made-1", 20, "09:00:00"), _line("made-2", 1)]
    good = [x.replace('"purchase"', json.dumps(kind)) for x in good]
    table, rejected, stats = _build(spark, sf0001, [*good, "", '{"transaction_id": "made-3", ', _line("made-4", -1)])
    made = {r.transaction_id: (str(r.amount), str(r.amount_usd), r.day) for r in table.where("transaction_id LIKE 'made-%'").collect()}
    assert made == {"made-1": ("20.00", "21.60", DAY), "made-2": ("1.00", "1.08", DAY)}
    assert table.count() == facts.fact_rows(spark, sf0001).count() + 2 == stats["fact_rows"]
    broken = rejected.where("file_name IS NOT NULL").orderBy("line_no").collect()
    assert [r.line_no for r in broken] == [6, 7]
    assert broken[0].corrupt_record == '{"transaction_id": "made-3", ' and "parse" in broken[0].failed_rules
    assert "range" in broken[1].failed_rules and rejected.count() == stats["quarantined_rows"]
    assert stats["duplicates_removed"] == stats["clean_rows"] - stats["fact_rows"]
