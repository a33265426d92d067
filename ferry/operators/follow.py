"""A published copy that follows a stream of source rows until readers are moved over to it.

Rows arrive in batches. Each batch is added to the copy in one step, and a job that was stopped goes on from its
checkpoint: a batch that was already added is not added again, one that was cut off is added as a whole. Late
rows are rows like any other, so no watermark is needed and none is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ferry.functions.names import quoted


def follow_source(
    rows: DataFrame, copy: str, aside: str, checkpoint: str, required: Sequence[str] = (), fmt: str = "parquet", until_now: bool = False,
) -> list[StreamingQuery]:
    """Add the rows of a stream to the copy at ``copy``; those with a NULL in a required column go to ``aside``.

    Start it again with the same three folders to resume. With ``until_now`` it takes what has arrived, returns
    when all of it is stored and leaves the copy complete for the cut-over; otherwise it keeps running until the
    returned queries are stopped. Both folders are read as usual, by path.
    """
    broken = reduce(Column.__or__, [F.col(quoted(c)).isNull() for c in required], F.lit(False))
    queries = []
    try:
        for name, side, path in (("copy", rows.where(~broken), copy), ("aside", rows.where(broken), aside)):
            writer = side.writeStream.format(fmt).option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}").outputMode("append")
            queries.append((writer.trigger(availableNow=True) if until_now else writer).start(path))
        if until_now:
            for query in queries:
                query.awaitTermination()
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries


def sides_by_month(loaded: DataFrame, aside: DataFrame, date: str, amount: str) -> DataFrame:
    """Per calendar month of ``date``: rows loaded, rows set aside and the loaded rows' total of ``amount``."""
    month = F.trunc(quoted(date), "month").alias("month")
    sides = [df.select(month, F.lit(side).alias("loaded"), F.col(quoted(amount)).alias("amount")) for df, side in ((loaded, True), (aside, False))]
    return sides[0].unionByName(sides[1]).groupBy("month").agg(
        F.count_if("loaded").alias("loaded_rows"), F.count_if(~F.col("loaded")).alias("set_aside_rows"),
        F.sum(F.when(F.col("loaded"), F.col("amount"))).alias(f"{amount}_total"))
