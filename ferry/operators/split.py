"""Cutting a table into key ranges that many readers can extract at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.names import quoted

# Values that the quantile sketch keeps: borders are off by at most one row in 10,000.
ACCURACY = 10_000


def id_ranges(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """``range_no, first_id, last_id, rows`` of ``ranges`` id ranges with nearly equal row counts.

    Borders are quantiles of the rows, so ids may lie in distant blocks. Where ids with many rows make
    borders coincide, quantiles of the distinct ids fill the gap: there are always ``ranges`` ranges, or
    one per distinct id if there are fewer. Rows with the same id stay together; rows without an id lie
    in no range. Only the borders reach the driver.
    """
    ids = df.select(F.col(quoted(key)).alias("id")).where("id is not null")
    # Just below each whole share, so that rounding never skips an id of a short table.
    shares = [(i - 1e-6) / ranges for i in range(1, ranges)] + [1.0]
    cuts = F.percentile_approx("id", shares, ACCURACY).alias("cuts")
    by_rows = set(ids.agg(cuts).first().cuts or ())
    if len(by_rows) < ranges:
        by_ids = ids.distinct().agg(cuts).first().cuts or ()
        by_rows |= set(sorted(set(by_ids) - by_rows)[: ranges - len(by_rows)])
    number = F.lit(1)
    for last in sorted(by_rows)[:-1]:
        number = number + (F.col("id") > last).cast("int")
    return ids.groupBy(number.alias("range_no")).agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("rows")
    )


#: Key types whose order is the same in every database; texts are sorted by collation.
ORDERED_TYPES = ("tinyint", "smallint", "int", "bigint", "decimal", "date", "timestamp", "timestamp_ntz")


def key_predicates(keys: DataFrame, name: str, parts: int) -> list[str]:
    """SQL conditions that share out a table's rows among ``parts`` readers: each row meets exactly one.

    ``keys`` has one column with some of the table's keys; ``name`` is the column as its database writes it.
    Borders are quantiles of these keys, so they only decide how even the parts are: no row is lost whatever the
    sample. Fewer different keys give fewer parts, and rows without a key go to the first one.
    """
    ((column, kind),) = keys.dtypes
    if kind.split("(")[0] not in ORDERED_TYPES:
        raise ValueError(f"{name} is of type {kind}, which databases may sort in other ways")
    shares = [i / parts for i in range(1, parts)]
    # Dates and times are ranked as microseconds, which no rounding changes.
    timed = kind.startswith(("date", "timestamp"))
    number = F.unix_micros(F.col(quoted(column)).cast("timestamp")) if timed else F.col(quoted(column))
    found = keys.agg(F.percentile_approx(number, shares, ACCURACY).alias("cuts")).first().cuts if parts > 1 else None
    cuts = sorted(set(found or ()))
    if timed and cuts:
        texts = keys.sparkSession.createDataFrame([(c,) for c in cuts], "c long").orderBy("c").select(F.timestamp_micros("c").cast(kind).cast("string").alias("t"))
        borders = [f"'{r.t}'" for r in texts.collect()]
    else:
        borders = [str(c) for c in cuts]
    if not borders:
        return ["1 = 1"]
    between = [f"{name} > {low} and {name} <= {high}" for low, high in zip(borders, borders[1:], strict=False)]
    return [f"{name} <= {borders[0]} or {name} is null", *between, f"{name} > {borders[-1]}"]
