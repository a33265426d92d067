"""Finishing and mending published copies: only what is missing or differs is written."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.names import folder_path, quoted
from ferry.operators.audit import count_frames
from ferry.operators.compare import diff_partitions
from ferry.operators.load import COPY_THREADS, DEFAULT_FORMAT, copy_to_folder, spread_by
from ferry.sources.listing import folder_state
from ferry.sources.published import read_copy

#: What is done with a table, by the state of its folder.
ACTIONS = {"stored": "kept", "interrupted": "redone", "absent": "copied"}


def finish_copies(spark: SparkSession, mount: str, tables: Mapping[tuple[str, str], DataFrame],
                  fmt: str = DEFAULT_FORMAT, threads: int = COPY_THREADS) -> DataFrame:
    """Copy the tables whose folder under ``mount`` is absent or holds no data file; keep the others.

    One row per table: lower-cased ``schema_name`` and ``table_name``, ``action`` (``kept``, ``redone`` or
    ``copied``), ``source_rows`` and ``dest_rows``, both counted after the run.
    """
    twins = len(tables) - len({(s.lower(), t.lower()) for s, t in tables})
    if twins:
        raise ValueError(f"{twins} tables would share a folder with another")

    def one(pair: tuple[str, str]) -> tuple[str, DataFrame]:
        path = folder_path(mount, *pair)
        action = ACTIONS[folder_state(spark, path)]
        if action == "kept":
            return action, read_copy(spark, path, fmt)
        return action, copy_to_folder(tables[pair], path, fmt)

    pairs = sorted(tables)
    with ThreadPoolExecutor(max_workers=threads) as pool:
        done = dict(zip(pairs, pool.map(one, pairs), strict=True))
    keys = ["schema_name", "table_name"]
    low = {p: (p[0].lower(), p[1].lower()) for p in pairs}
    actions = spark.createDataFrame([(*low[p], done[p][0]) for p in pairs], "schema_name string, table_name string, action string")
    source = count_frames(spark, [(*low[p], tables[p]) for p in pairs]).withColumnRenamed("row_count", "source_rows")
    copies = count_frames(spark, [(*low[p], done[p][1]) for p in pairs]).withColumnRenamed("row_count", "dest_rows")
    return actions.join(source, keys).join(copies, keys).select(*keys, "action", "source_rows", "dest_rows")


def repair_partitions(source: DataFrame, path: str, by: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Rewrite the partitions of the copy at ``path`` whose rows differ from the source's.

    ``path`` holds the files themselves (for a versioned copy: ``current_copy``). The copy is partitioned by the
    column ``by`` and has the source's columns. Partitions that the source
    lacks are emptied; files of sound ones stay. One row per value of ``by``: ``by, source_rows,
    rows_before, rows_after`` and ``rewritten``. One small row per partition reaches the driver.
    """
    spark = source.sparkSession

    def copy() -> DataFrame:
        return spark.read.format(fmt).schema(source.schema).load(path)

    found = diff_partitions(source, copy(), by)
    parts = found.collect()
    wrong = [p for p in parts if p.lost_rows or p.extra_rows]
    refill, clear = [p[by] for p in wrong if p.source_rows], [p[by] for p in wrong if not p.source_rows]
    # Folders are looked up before anything is written; storage paths come URL-encoded.
    folder = F.url_decode(F.replace(F.regexp_extract("_metadata.file_path", "^(.*)/", 1), F.lit("+"), F.lit("%2B")))
    emptied = [r[0] for r in copy().where(_is_one_of(by, clear)).select(folder).distinct().collect()] if clear else []
    if refill:
        rows = spread_by(source.where(_is_one_of(by, refill)), [by])
        rows.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).save(path)
    for place in emptied:
        spark.createDataFrame([], source.drop(by).schema).write.format(fmt).mode("overwrite").save(place)
    after = copy().groupBy(quoted(by)).agg(F.count(F.lit(1)).alias("rows_after"))
    before = spark.createDataFrame(parts, found.schema).withColumnRenamed(by, "_by")
    return before.join(after, F.col("_by").eqNullSafe(F.col(quoted(by))), "left").select(
        F.col("_by").alias(by), "source_rows", F.col("copy_rows").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"), ((F.col("lost_rows") > 0) | (F.col("extra_rows") > 0)).alias("rewritten"),
    )


def _is_one_of(name: str, values: list) -> Column:
    column = F.col(quoted(name))
    known = column.isin([v for v in values if v is not None])
    return F.coalesce(known, F.lit(False)) | column.isNull() if None in values else known
