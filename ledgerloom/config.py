"""Domain constants. Every operator takes these as parameters; the values here are defaults."""

from __future__ import annotations

import datetime as _dt

# Allowed ISO currency codes of the feed.
CURRENCIES = ("USD", "EUR", "GBP", "INR")

# Allowed transaction types of the feed.
TRANSACTION_TYPES = ("deposit", "withdrawal", "transfer", "payment")

# Fixed conversion rates to US dollars, one per allowed currency (decimal text, exact).
USD_RATES = {"USD": "1", "EUR": "1.08", "GBP": "1.27", "INR": "0.012"}

# Customer tiers, lowest to highest.
TIERS = ("bronze", "silver", "gold", "platinum")

# Merchant categories used by the test-feed generator.
MERCHANT_CATEGORIES = (
    "retail", "grocery", "restaurant", "travel", "entertainment",
    "utilities", "healthcare", "education", "bank_transfer", "atm",
)

# Delivery channels used by the test-feed generator.
CHANNELS = ("mobile", "web", "branch", "atm")

# Customer attributes carried by the snapshot, change batches and dimension, in table order.
CUSTOMER_ATTRIBUTES = ("name", "email", "address", "city", "country", "tier")

# Attributes whose change opens a new dimension version.
TRACKED_ATTRIBUTES = ("tier", "address", "city")

# End date of an open dimension version.
OPEN_END = _dt.date(9999, 12, 31)

# Rule names in the order they are reported.
RULE_ORDER = ("not_null", "range", "domain", "temporal")

# Compression of stored tables. Ids and other text take far less room than with Spark's default.
TABLE_COMPRESSION = "zstd"

# Default largest side, in bytes, that a join may broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
