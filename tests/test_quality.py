"""Validation, deduplication, enrichment and conversion on small rows built here, including the
odd cases: NULLs in checked values, zero amounts, bad dates, ties and unknown customers."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerloom import config, schemas
from ledgerloom.operators import dedup, enrich
from ledgerloom.plans import facts

GOOD = ("d3-58821", "CU000000417", Decimal("64.20"), "USD", "payment", "grocery",
        "2026-03-12", "2026-03-12T18:41:07", None, dt.date(2026, 3, 12))
AS_OF = dt.date(2026, 4, 30)


def _feed(spark, rows):
    return spark.createDataFrame(rows, schemas.FEED_WITH_DAY_SCHEMA)


def _vary(**kw):
    cols = schemas.RAW_COLUMNS
    row = list(GOOD)
    for k, v in kw.items():
        row[cols.index(k)] = v
    return tuple(row)


def _verdicts(spark, rows):
    out = facts.bronze(_feed(spark, rows), AS_OF).orderBy("transaction_id").collect()
    return [(r.is_clean, list(r.failed_rules)) for r in out]


def test_good_row_is_clean(spark):
    assert _verdicts(spark, [GOOD]) == [(True, [])]


def test_each_rule(spark):
    cases = {
        "a": _vary(transaction_id="a", amount=None),
        "b": _vary(transaction_id="b", amount=Decimal("-50")),
        "c": _vary(transaction_id="c", currency="ZZZZZ"),
        "d": _vary(transaction_id="d", customer_id=None),
        "e": _vary(transaction_id="e", event_date="2030-01-01"),
        "f": _vary(transaction_id="f", transaction_type="refund"),
        "g": _vary(transaction_id="g", currency=None),
        "h": _vary(transaction_id="h", transaction_type=None),
        "i": _vary(transaction_id="i", amount=Decimal("0")),
        "j": _vary(transaction_id="j", event_date="not-a-date"),
        "k": _vary(transaction_id="k", event_date="2026-04-30"),
        "l": _vary(transaction_id="l", currency="usd"),
        "m": _vary(transaction_id="m", currency=" GBP"),
        "n": _vary(transaction_id="n", customer_id=""),
        "o": _vary(transaction_id="o", event_date="2026-02-30"),
        "p": _vary(transaction_id="p", event_timestamp="not-a-time"),
    }
    got = dict(zip(sorted(cases), _verdicts(spark, [cases[k] for k in sorted(cases)])))
    assert got["a"] == (False, ["not_null", "range"])
    assert got["b"] == (False, ["range"])
    assert got["c"] == (False, ["domain"])
    assert got["d"] == (False, ["not_null"])
    assert got["e"] == (False, ["temporal"])
    assert got["f"] == (False, ["domain"])
    assert got["g"] == (False, ["domain"])
    assert got["h"] == (False, ["domain"])
    assert got["i"] == (False, ["range"])
    assert got["j"] == (False, ["temporal"])
    assert got["k"] == (True, [])
    assert got["l"] == (False, ["domain"])
    assert got["m"] == (False, ["domain"])
    assert got["n"] == (True, [])
    assert got["o"] == (False, ["temporal"])
    assert got["p"] == (True, [])


def test_null_transaction_id_and_channel_column(spark):
    rows = [_vary(transaction_id=None), _vary(channel="mobile")]
    out = facts.bronze(_feed(spark, rows), AS_OF)
    assert "channel" in out.columns
    assert sorted(r.is_clean for r in out.collect()) == [False, True]


def test_timestamp_parsing(spark):
    rows = [_vary(transaction_id=str(i), event_timestamp=t) for i, t in enumerate(
        ["2026-03-12T10:00:00", "2026-03-12 10:00:00", "2026-03-12T25:00:00", "2026-03-12T10:00", None])]
    got = [r.event_ts for r in facts.bronze(_feed(spark, rows), AS_OF).orderBy("transaction_id").collect()]
    ts = dt.datetime(2026, 3, 12, 10, 0, 0)
    assert [g.replace(tzinfo=None) if g else None for g in got] == [ts, ts, None, None, None]


#: For each transaction its versions as (time, delivery day, amount), the one to keep first.
VERSIONS = {
    "corrected twice": [("2026-03-12T17:41:08", 14, "38.15"), ("2026-03-12T17:40:55", 15, "83.15"), ("2026-03-12T06:02:31", 13, "381.50")],
    "sent again later": [("2026-03-12T11:27:44", 19, "6.40"), ("2026-03-12T11:27:44", 13, "6.90")],
    "amounts on one day": [("2026-03-12T20:15:00", 13, "410.00"), ("2026-03-12T20:15:00", 13, "401.00")],
    "time unreadable": [("2026-03-12T00:00:01", 13, "2.75"), ("soon", 20, "99.95"), (None, 21, "88.80")],
    "never a time": [(None, 16, "14.30"), ("", 15, "43.10")],
}


def test_latest_version_is_kept(spark):
    rows = [_vary(transaction_id=name, event_timestamp=at, day=dt.date(2026, 3, day), amount=Decimal(amount))
            for name, versions in VERSIONS.items() for at, day, amount in reversed(versions)]
    kept = dedup.keep_latest(facts.clean(_feed(spark, rows), AS_OF)).collect()
    assert {r.transaction_id: str(r.amount) for r in kept} == {name: versions[0][2] for name, versions in VERSIONS.items()}
    assert len(kept) == len(VERSIONS)


def test_enrich_matched_unmatched_and_repeated_snapshot_id(spark):
    snap = spark.createDataFrame([
        ("CU000000417", "Orla", "o@mail.example", "7 Quay Row", "Leith", "GB", "gold"),
        ("CU000000417", "Orla", "o@mail.example", "7 Quay Row", "Leith", "GB", "gold"),
        ("CUST-002", "Bob", "b@x", None, None, "GB", "silver"),
        ("CUST-002", "Bob", "b@x", None, None, "GB", None),
    ], schemas.CUSTOMER_SCHEMA)
    rows = [_vary(transaction_id="1"), _vary(transaction_id="2", customer_id="CUST-002"),
            _vary(transaction_id="3", customer_id="UNKNOWN"), _vary(transaction_id="4", customer_id="")]
    out = facts.to_facts(facts.clean(_feed(spark, rows), AS_OF), snap).orderBy("transaction_id").collect()
    assert [(r.customer_name, r.customer_tier) for r in out] == [
        ("Orla", "gold"), ("Bob", "silver"), (None, None), (None, None)]


@pytest.mark.parametrize("currency", [*config.USD_RATES, "CHF", " EUR", None])
def test_usd_conversion_rounds_half_away_from_zero(spark, currency):
    amounts = [Decimal(n) / 100 for n in (1, 37, 1250, 4125, 99_999, -4125, 123_456_789_012)]
    df = enrich.with_usd(_feed(spark, [_vary(amount=a, currency=currency) for a in amounts]))
    rate = Decimal(config.USD_RATES.get(currency, "1"))
    assert sorted(r.amount_usd for r in df.collect()) == sorted((a * rate).quantize(Decimal("0.01"), ROUND_HALF_UP) for a in amounts)
    assert df.schema["amount_usd"].dataType == schemas.USD_AMOUNT


def test_plan_shapes(spark, sf001):
    fact_plan = facts.fact_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in fact_plan or "BroadcastExchange" in fact_plan
    dedup_plan = facts.dedup_keep_latest(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in dedup_plan
    assert "PythonUDF" not in fact_plan and "ArrowEvalPython" not in fact_plan


def test_dates_with_a_line_end_are_no_dates(spark):
    rows = [_vary(event_date=f"2026-03-12{end}") for end in ("\n", "\r\n", "\r")]
    assert not any(clean for clean, _ in _verdicts(spark, rows))
