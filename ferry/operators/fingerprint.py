"""Finding changed rows of a large copy without shuffling either side.

Every row has a fingerprint from the values of all its columns. The sums of the fingerprints of a range of keys
don't depend on the order or the number of files, so two sides are compared by the sums of a few thousand
ranges. Only ranges that differ are divided further, until they are small enough to compare their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.names import quoted

#: Ranges that one pass divides the keys of a differing range into.
BRANCHES = 4096
#: A range this narrow is not divided any more.
NARROW = 1024
#: Differing ranges that a pass looks into; with more, ranges are left as wide as they are.
MOST_RANGES = 512


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """The row count of a group and two 64-bit sums that, but for a vanishing chance, change with any value."""
    # Which values are NULL is hashed too, as hashing skips them.
    values = [F.col(quoted(c)) for c in columns]
    missing = F.concat(F.lit(""), *[F.when(v.isNull(), "1").otherwise("0") for v in values])
    return [
        F.sum(F.xxhash64(F.lit(seed), missing, *values).cast("decimal(20,0)")).cast("decimal(38,0)").alias(f"_sum{seed}") for seed in (1, 2)
    ] + [F.count(F.lit(1)).alias("_rows")]


def _sums(df: DataFrame, key: Column, columns: Sequence[str]) -> dict[int | None, tuple]:
    """Fingerprint sums by range number; one row for each range reaches the driver."""
    return {r[0]: tuple(r[1:]) for r in df.groupBy(key.alias("_range")).agg(*row_fingerprint(columns)).collect()}


def differing_ranges(source: DataFrame, copy: DataFrame, key: str, branches: int = BRANCHES, narrow: int = NARROW, most: int = MOST_RANGES) -> list[tuple[int, int] | None]:
    """Ranges of an integer ``key`` (first and last) whose rows differ between two sides with equal columns.

    None stands for the rows without a key. Each pass reads the key ranges in question once on both sides and
    shuffles only their sums. The ranges cover every difference; one holds ``narrow`` keys or fewer, unless
    more than ``most`` ranges differ, when there is little to gain from looking closer.
    """
    most = min(most, branches // 2)
    column, columns = F.col(quoted(key)).cast("decimal(20,0)"), source.columns
    ends = [r for r in (df.agg(F.min(key), F.max(key)).first() for df in (source, copy)) if r[0] is not None]
    found: list[tuple[int, int] | None] = []
    nulls = [_sums(df.where(F.col(quoted(key)).isNull()), F.lit(0), columns) for df in (source, copy)]
    if nulls[0] != nulls[1]:
        found.append(None)
    wide = [(int(min(r[0] for r in ends)), int(max(r[1] for r in ends)))] if ends else []
    while wide:
        width = max(narrow, -(-max(last - first + 1 for first, last in wide) // max(1, branches // len(wide))))
        number = F.floor((column - wide[0][0]) / F.lit(width).cast("decimal(20,0)")).cast("long")
        sides = [_sums(df.where(within(key, wide)), number, columns) for df in (source, copy)]
        apart = sorted(n for n in sides[0].keys() | sides[1].keys() if sides[0].get(n) != sides[1].get(n))
        wide = [(wide[0][0] + n * width, wide[0][0] + (n + 1) * width - 1) for n in apart]
        if width <= narrow or len(wide) > most:
            return found + wide
    return found


def within(key: str, ranges: Sequence[tuple[int, int] | None]) -> Column:
    """Whether a row's key lies in one of the ranges; neighbouring ranges are joined, so scans can skip files."""
    column, joined = F.col(quoted(key)), []
    for first, last in sorted(r for r in ranges if r):
        if joined and joined[-1][1] + 1 >= first:
            joined[-1][1] = max(last, joined[-1][1])
        else:
            joined.append([first, last])
    found = column.isNull() if None in ranges else F.lit(False)
    for first, last in joined:
        found = found | column.between(first, last)
    return F.coalesce(found, F.lit(False))


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Whether two tables with equal columns hold the same rows, repeated ones as often, in any order."""
    return one.agg(*row_fingerprint(one.columns)).first() == other.select(one.columns).agg(*row_fingerprint(one.columns)).first()
