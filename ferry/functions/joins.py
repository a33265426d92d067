"""Joins whose small side is broadcast only after its size has been checked.

A broadcast join leaves the large side where it is, but a broadcast side must fit in every
executor's memory. Sides whose size is not bounded by construction are counted first; only
below ``limit`` rows are they broadcast, otherwise the caller's other plan is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys (a few bytes each) that may be broadcast: about 40 MB of longs at the limit.
BROADCAST_KEY_LIMIT = 5_000_000


def small_enough(df: DataFrame, limit: int = BROADCAST_KEY_LIMIT) -> bool:
    """Whether ``df`` has at most ``limit`` rows; reads at most ``limit + 1`` of them."""
    return df.limit(limit + 1).count() <= limit


def keep_keys(df: DataFrame, keys: DataFrame, key: str, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame | None:
    """Rows of ``df`` whose ``key`` (NULL included) is in ``keys``, by a checked broadcast.

    Returns None when ``keys`` has more than ``limit`` rows, so the caller can plan without
    the filter instead of shuffling the large side for a join.
    """
    if not small_enough(keys, limit):
        return None
    small = F.broadcast(keys.select(F.col(key).alias("_key")))
    return df.join(small, df[key].eqNullSafe(small["_key"]), "left_semi")
