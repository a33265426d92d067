"""Helpers shared by the text operators: written work tables, batches of texts, linked groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.session import fresh_dir

#: The ASCII white space that separates words: space, tab, line feed, vertical tab, form feed, return.
ASCII_SPACE = " \t\n\x0b\x0c\r"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared work folder and read it back.

    Cuts the lineage at a table every executor can read, so that later steps neither compute
    ``df`` again nor depend on the executors that made it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.work_folder = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the folder that :func:`written` made for this table, once nothing reads it any more."""
    jvm, session = table.sparkSession._jvm, table.sparkSession._jsparkSession
    path = jvm.org.apache.hadoop.fs.Path(table.work_folder)
    path.getFileSystem(session.sessionState().newHadoopConf()).delete(path, True)


def text_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = 1_000_000) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split Arrow batches so that each holds about ``most`` bytes of text, or one longer text.

    Yields each part with its texts in UTF-8; a null text is empty.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
        ends = np.cumsum(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start), texts.slice(start, stop - start).to_pylist()
            start = stop


def whole_groups(batches: Iterator[pa.RecordBatch], key: list[str], most: int = 200_000) -> Iterator[pa.Table]:
    """Join sorted Arrow batches into tables of about ``most`` rows that cut no group of ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < most:
            continue
        table = pa.Table.from_batches(held)
        last = np.ones(table.num_rows, dtype=bool)
        for name in key:
            values = table.column(name).to_numpy()
            last &= values == values[-1]
        cut = table.num_rows - int(np.argmin(last[::-1])) if not last.all() else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def smallest_reachable(links: DataFrame, label: str) -> DataFrame:
    """Map every node of an undirected graph to the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one type. Returns ``node`` and ``root``, one row for
    each node that has a link to another.

    Stars are contracted in turns: each node hands its larger neighbours to its smallest one, then
    each keeps only its smallest. The links shrink to one star per component in about as many turns
    as the logarithm of the longest path. Minima are taken by partial aggregation and a hub's
    neighbours are spread over tasks by the join, so no task holds a component.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = written(links, label)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(down, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        turned = written(small.where("a <> b").distinct(), label)
        discard(links)
        if _settled(turned):
            return turned.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = turned


def _settled(links: DataFrame) -> bool:
    """True when every node has one link and none of their ends has a smaller one."""
    ends = links.select(F.col("a").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or (up > 0 and down > 0)").isEmpty()
