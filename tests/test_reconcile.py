"""Reconciliation verdicts on small manifests and fact tables built here."""

import datetime as dt
from decimal import Decimal

from ledgerloom.operators import reconcile
from ledgerloom.schemas import MANIFEST_SCHEMA


def _manifest(spark, rows):
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def _facts(spark, rows):
    return spark.createDataFrame(rows, "event_date date, amount decimal(18,2)")


def test_verdicts(spark):
    m = _manifest(spark, [
        ("2026-04-01", "a", 5, Decimal("30.00"), 1, 1),   # 3 stored: OK, sums agree
        ("2026-04-02", "a", 5, Decimal("30.00"), 0, 0),   # 2 stored: rows lost
        ("2026-04-03", "a", 2, Decimal("20.00"), 0, 0),   # 2 stored, amount altered
        ("2026-04-04", "a", 1, Decimal("10.00"), 0, 0),   # missing from the sink
        ("2026-04-04", "b", 1, Decimal("0.00"), 1, 0),    # second source on the same date
    ])
    d = dt.date
    f = _facts(spark, [(d(2026, 4, 1), Decimal("10.00"))] * 3 + [(d(2026, 4, 2), Decimal("15.00"))] * 2
               + [(d(2026, 4, 3), Decimal("10.00")), (d(2026, 4, 3), Decimal("11.00")), (d(2026, 4, 9), Decimal("1.00"))])
    daily = reconcile.daily_verdicts(reconcile.manifest_vs_sink(m, f))
    got = {r.date: r for r in daily.collect()}
    assert set(got) == {"2026-04-01", "2026-04-02", "2026-04-03", "2026-04-04"}
    assert (got["2026-04-01"].status, got["2026-04-01"].notes) == ("OK", "expected loss ~2 (bad+dupes)")
    assert got["2026-04-02"].status == "MISMATCH" and got["2026-04-02"].notes == "investigate"
    assert (got["2026-04-03"].status, got["2026-04-03"].sum_status) == ("OK", "MISMATCH")
    r4 = got["2026-04-04"]
    assert (r4.source_rows, r4.sink_rows, r4.sink_sum, r4.status) == (2, 0, Decimal("0.00"), "OK")
    s = reconcile.summary(daily, 7, 3).first()
    assert (s.total_source_rows, s.total_sink_rows, s.days_checked, s.days_ok, s.days_mismatch,
            s.sum_mismatch, s.total_quarantined) == (14, 7, 4, 3, 1, 2, 7)
    rep = reconcile.report(daily, 7, 3).first()
    assert [x.date for x in rep.details] == sorted(got)


def test_sink_only_dates_and_loss_expression(spark):
    from pyspark.sql import functions as F

    m = _manifest(spark, [("2026-04-01", "a", 3, Decimal("30.00"), 0, 1)])
    d = dt.date
    f = _facts(spark, [(d(2026, 4, 1), Decimal("10.00"))] * 3 + [(d(2026, 4, 2), Decimal("5.00"))])
    default = reconcile.daily_verdicts(reconcile.manifest_vs_sink(m, f)).collect()
    assert [r.date for r in default] == ["2026-04-01"]
    full = {r.date: r for r in reconcile.daily_verdicts(reconcile.manifest_vs_sink(m, f, True)).collect()}
    only = full["2026-04-02"]
    assert (only.status, only.sum_status, only.source_rows, only.sink_rows) == ("MISMATCH", "MISMATCH", None, 1)
    strict = reconcile.daily_verdicts(reconcile.manifest_vs_sink(m, f), tolerance=0, loss=F.col("bad")).first()
    assert (strict.row_delta, strict.status) == (0, "OK")
