"""Left joins of a large fact side to a keyed lookup side, safe against hot keys.

When the lookup side's estimated size is under the broadcast limit it is broadcast and skew does not
matter. Otherwise the join is a plain shuffle join: adaptive execution measures its partitions and splits
those that a hot key makes too large. No job runs while the join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from ledgerloom import config
from ledgerloom.session import broadcast_if_small


def left_join(big: DataFrame, small: DataFrame, key: str, extra: Column | None = None,
              broadcast_limit: int = config.BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``big LEFT JOIN small ON big.key = small.key [AND extra]``; ``small``'s columns other than
    the key must not clash with ``big``'s. ``extra`` may refer to columns of both sides."""
    same = big[key] == small[key]
    joined = big.join(broadcast_if_small(small, broadcast_limit), same if extra is None else same & extra, "left")
    return joined.drop(small[key])
