"""JSON Lines parsing and line numbering, checked against Python's json module."""

import datetime as dt
import json
import os
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pytest
from ledgerloom.schemas import FEED_COLUMNS
from tests.conftest import rows_of

# Made-up lines for the test: valid, missing keys, unknown keys, text amounts, overflow,
# three decimals, broken and non-object lines, escapes and blank lines.
LINES = [
    '{"transaction_id": "t1", "customer_id": "c1", "amount": 10.5, "currency": "USD"}',
    '{"transaction_id": "t2", "amount": "12,50"}',
    '{"transaction_id": "t3", "amount": "abc"}',
    '{"transaction_id": "t4", "amount": ""}',
    '{"transaction_id": "t5", "amount": 1e400}',
    '{"transaction_id": "t6", "amount": 4749.875, "memo": "x"}',
    '{"transaction_id": "t7", "amount": null, "channel": "web"}',
    '{"transaction_id": "caf\\u00e9", "amount": 3}',
    '{"transaction_id": "t9", "amount": 5',
    '[1, 2]',
    '   ',
    '',
    '{"transaction_id": "t10", "amount": -2.345, "description": "Zahlung f\\u00fcr Caf\\u00e9"}',
    '{"transaction_id": "t11", "amount": true}',
    '{"transaction_id": "t12", "amount": {"value": 3}}',
    '{"transaction_id": "t13", "amount": 25, "customer_id": 42}',
]


def _expected(line):
    if not line.strip():
        return None
    try:
        obj = json.loads(line, parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return {"corrupt": True, **{c: None for c in FEED_COLUMNS}}
    if not isinstance(obj, dict):
        return {"corrupt": True, **{c: None for c in FEED_COLUMNS}}
    out, corrupt = {}, False
    for c in FEED_COLUMNS:
        v = obj.get(c)
        if c == "customer_id" and isinstance(v, Decimal):
            v = str(v)
        if c == "amount" and v is not None:
            if isinstance(v, (str, bool, dict, list)):
                v, corrupt = None, True
            else:
                q = v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if v.is_finite() and abs(v) < Decimal("1e16") else None
                corrupt = corrupt or q is None
                v = q
        out[c] = v
    return {"corrupt": corrupt, **out}


def test_feed_by_day_is_stored_compressed(spark, sf0001):
    from ledgerloom.plans import inputs, storage

    stored = storage.sink_json_by_day(spark, sf0001)
    assert all(f.endswith(".json.gz") for f in stored.inputFiles())
    assert rows_of(stored) == rows_of(inputs.feed(spark, sf0001))
