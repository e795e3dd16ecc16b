"""Currency conversion in exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom import config
from ledgerloom.schemas import USD_AMOUNT


def to_usd(amount: Column, currency: Column, rates: Mapping[str, str] = config.USD_RATES) -> Column:
    """``amount`` times its currency's rate, rounded half away from zero to cents.

    The currency must equal a rate's code exactly; any other value, NULL included, keeps the
    amount unconverted (rate 1).
    """
    rate = None
    for code, value in rates.items():
        lit_rate = F.lit(Decimal(value))
        rate = F.when(currency == code, lit_rate) if rate is None else rate.when(currency == code, lit_rate)
    rate = F.lit(Decimal("1")) if rate is None else rate.otherwise(F.lit(Decimal("1")))
    return F.round(amount * rate, 2).cast(USD_AMOUNT)
