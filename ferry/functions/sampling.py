"""Reproducible, exact-size samples of catalog objects, ranked by a seeded MD5.

The audit samples tables, not rows: a percentage ``pct`` of the schemas, then the same
percentage of the tables of each sampled schema. A group of ``n`` candidates keeps the ranks
``r`` with ``(r - 1) * 100 < n * pct``, or its only candidate when ``n = 1``; that is
``ceil(n * pct / 100)`` in exact integer arithmetic.

Ranks are computed without sending a whole group to one task. Candidates are spread over
``16 ** digits`` buckets by the leading hex digits of their MD5 key, which is uniform; a small
table of per-bucket counts gives each bucket its offset, and candidates are numbered inside
their bucket. A schema owning a third of all tables is thus ranked by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_pct(pct: int) -> int:
    """A sampling percentage must be a whole number from 0 to 100."""
    if isinstance(pct, bool) or not isinstance(pct, int) or not 0 <= pct <= 100:
        raise ValueError(f"sampling percentage must be an integer from 0 to 100, got {pct!r}")
    return pct


def quota(n: Column, pct: int) -> Column:
    """How many of ``n`` candidates a sample of ``pct`` percent keeps."""
    pct = check_pct(pct)
    return F.when(n == 1, F.lit(1).cast("bigint")).otherwise(
        ((n.cast("bigint") * F.lit(pct) + F.lit(99)) / F.lit(100)).cast("bigint")
    )


def keep_rank(rank: Column, n: Column, pct: int) -> Column:
    """True for the ranks a sample of ``pct`` percent keeps out of ``n``."""
    pct = check_pct(pct)
    return ((rank - 1) * F.lit(100) < n * F.lit(pct)) | (n == 1)


def draw_key(seed: int | str, *parts: Column | str, sep: str = ".") -> Column:
    """Lower-case hex MD5 of the UTF-8 text ``<seed>:<part1><sep><part2>...``."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    body = cols[0] if len(cols) == 1 else F.concat_ws(sep, *cols)
    return F.md5(F.encode(F.concat(F.lit(f"{seed}:"), body), "UTF-8"))


def exact_rank(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    within: Sequence[str] = (),
    digits: int = 3,
    rank_col: str = "rank",
    size_col: str = "group_size",
) -> DataFrame:
    """Number the rows of each ``within`` group 1..n by ``key`` then ``order``, and add n.

    ``key`` must be a uniformly distributed hex string (an MD5). The ranking runs as one
    aggregation of bucket counts, a window over those counts, and a window inside each bucket.
    """
    within = list(within)
    bucket = "_bucket"
    # Read by the counts and by the ranking, so the candidates are computed once.
    keyed = df.withColumn(bucket, F.substring(F.col(key), 1, digits)).persist()
    counts = keyed.groupBy(*within, bucket).agg(F.count(F.lit(1)).alias("_n"))
    # Offsets are summed over bucket counts, never over candidates: without groups that window
    # sees at most 16 ** digits rows (4,096 by default), whatever the size of the input.
    by_group = Window.partitionBy(*within) if within else Window.partitionBy()
    offsets = (
        counts.withColumn(
            "_offset",
            F.coalesce(F.sum("_n").over(by_group.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .withColumn(size_col, F.sum("_n").over(by_group))
        .drop("_n")
    )
    in_bucket = Window.partitionBy(*within, bucket).orderBy(F.col(key), *[F.col(c) for c in order])
    return (
        keyed.join(offsets, [*within, bucket])
        .withColumn(rank_col, (F.col("_offset") + F.row_number().over(in_bucket)).cast("bigint"))
        .drop(bucket, "_offset")
    )
