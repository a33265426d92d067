"""The row-count audit: sample tables, count both sides, reconcile, total and report.

The sample is of tables, not rows; a sampled table is counted in full, repeated rows included,
by scanning it (statistics may be stale). A copy that does not exist is reported as a row with
NULL count, never raised. Only counts are compared, so changed values pass; totals can hide a
loss that cancels an excess, so the verdict is per table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferry.functions.names import folder_path
from ferry.functions.sampling import check_pct, draw_key, exact_rank, keep_rank, quota
from ferry.operators.compare import side_counts
from ferry.sources.published import read_copy

COUNT_SCHEMA = "schema_name string, table_name string, row_count bigint"
# Tables counted per Spark job; one job per batch keeps plans small for large catalogs.
COUNT_BATCH = 64
COUNT_THREADS = 4


def sample_schemas(schemas: DataFrame, pct: int, seed: int = 42) -> DataFrame:
    """``ceil(n * pct / 100)`` schemas (one if n is 1), ranked by MD5 of ``<seed>:<schema>``."""
    check_pct(pct)
    if pct == 100:
        return schemas
    ranked = exact_rank(
        schemas.withColumn("_key", draw_key(seed, "schema_name")), "_key", ["schema_name", "schema_id"]
    )
    return ranked.where(keep_rank(F.col("rank"), F.col("group_size"), pct)).select(*schemas.columns)


def sample_tables(sampled: DataFrame, tables: DataFrame, pct: int, seed: int = 42) -> DataFrame:
    """The same share of the tables of each sampled schema, by MD5 of ``<seed>:<schema>.<table>``."""
    check_pct(pct)
    candidates = tables.join(sampled.select("schema_id"), "schema_id", "left_semi")
    if pct == 100:
        return candidates.select("object_id", "schema_name", "table_name")
    keyed =candidates.withColumn("_key", draw_key(seed, "schema_name", "table_name"))
    ranked = exact_rank(keyed, "_key", ["table_name", "object_id"], within=["schema_id"])
    return ranked.where(keep_rank(F.col("rank"), F.col("group_size"), pct)).select(
        "object_id", "schema_name", "table_name"
    )


def audit_quota(schemas: DataFrame, tables: DataFrame, pct: int) -> DataFrame:
    """Per discovered schema: its tables and how many a sample of ``pct`` percent draws."""
    per = tables.groupBy("schema_id").agg(F.count(F.lit(1)).alias("tables"))
    return schemas.join(per, "schema_id", "left").select(
        "schema_name",
        F.coalesce("tables", F.lit(0)).cast("bigint").alias("tables"),
        F.when(F.coalesce("tables", F.lit(0)) == 0, F.lit(0).cast("bigint"))
        .otherwise(quota(F.col("tables"), pct))
        .alias("quota"),
    )


def count_frames(
    spark: SparkSession, frames: Sequence[tuple[str, str, DataFrame | None]], counted: bool = False
) -> DataFrame:
    """Exact row counts of many tables: one union job per batch, batches run concurrently.

    With ``counted`` each frame already holds its count in one row (column ``row_count``),
    e.g. a count the source database computed.
    """
    present = [(s, t, df) for s, t, df in frames if df is not None]
    missing = [(s, t, None) for s, t, df in frames if df is None]

    def total(df: DataFrame) -> DataFrame:
        if counted:
            return df.select(F.col("row_count").cast("bigint").alias("row_count"))
        return df.agg(F.count(F.lit(1)).alias("row_count"))

    def run(batch):
        parts = [total(df).select(
            F.lit(s).alias("schema_name"), F.lit(t).alias("table_name"), "row_count") for s, t, df in batch]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        return [tuple(r) for r in union.collect()]

    batches = [present[i:i + COUNT_BATCH] for i in range(0, len(present), COUNT_BATCH)]
    rows: list[tuple] = []
    if batches:
        with ThreadPoolExecutor(max_workers=min(COUNT_THREADS, len(batches))) as pool:
            for got in pool.map(run, batches):
                rows.extend(got)
    return spark.createDataFrame(rows + missing, COUNT_SCHEMA)


def count_source(
    spark: SparkSession, tables: Iterable[tuple[str, str]], read: Callable[[str, str], DataFrame],
    table_label: Callable[[str], str] = str.lower,
    count: Callable[[str, str], DataFrame] | None = None,
) -> DataFrame:
    """``schema_name, table_name, row_count`` of each source table, counted in full.

    ``count``, when given, returns a one-row ``row_count`` frame that the source computes
    itself (a ``select count(*)`` sent to a database), so rows never travel to be counted.
    """
    if count is not None:
        return count_frames(spark, [(s, table_label(t), count(s, t)) for s, t in tables], counted=True)
    return count_frames(spark, [(s, table_label(t), read(s, t)) for s, t in tables])


def count_destination(
    spark: SparkSession,
    tables: Iterable[tuple[str, str]],
    mount: str,
    fmt: str = "parquet",
    locate: Callable[[str, str], str] | None = None,
    schemas: Mapping[tuple[str, str], StructType] | None = None,
) -> DataFrame:
    """Row count of each table's published copy, NULL when the copy is missing.

    The copy of ``schema.table`` is ``<mount>/<schema lower>/<table lower>`` unless ``locate``
    names another path. A copy is read with its table's schema when ``schemas`` has it.
    """
    where = locate or (lambda s, t: folder_path(mount, s, t))
    known = schemas or {}
    return count_frames(
        spark, [(s, t.lower(), read_copy(spark, where(s, t), fmt, known.get((s, t)))) for s, t in tables]
    )


def reconcile_counts(source: DataFrame, copy: DataFrame, keys: Sequence[str], count_col: str = "row_count") -> DataFrame:
    """Per key of ``source``: both counts, their absolute difference and a status.

    ``source`` and ``copy`` hold counts in ``count_col``. Source tables whose names differ only in case
    share a key and one copy: their rows are added up and the copy counts once. ``status`` is ``ok``,
    ``short`` (fewer at the copy), ``excess`` (more) or ``absent`` (no copy, NULL count).
    """
    keys = list(keys)
    src = source.groupBy(*keys).agg(F.sum(count_col).alias("source_rows"))
    dst = copy.groupBy(*keys).agg(F.max(count_col).alias("dest_rows"))
    return _verdict(src.join(dst, keys, "left"), keys)


def _verdict(joined: DataFrame, keys: Sequence[str]) -> DataFrame:
    diff = F.abs(F.col("source_rows") - F.coalesce(F.col("dest_rows"), F.lit(0)))
    status = (
        F.when(F.col("dest_rows").isNull(), "absent")
        .when(F.col("dest_rows") == F.col("source_rows"), "ok")
        .when(F.col("dest_rows") < F.col("source_rows"), "short")
        .otherwise("excess")
    )
    return joined.select(
        *keys,
        F.col("source_rows").cast("bigint"),
        F.col("dest_rows").cast("bigint"),
        diff.cast("bigint").alias("missing_rows"),
        status.alias("status"),
    )


def reconcile_keys(source: DataFrame, copy: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``reconcile_counts`` of two raw tables, counted per key of the source (NULL is a key too).

    Both sides are counted in one aggregation of tagged rows, so the plan has a single shuffle
    of pre-aggregated rows and no join; a key holding a tenth of the rows costs one partial row
    per task.
    """
    counts = side_counts(source, copy, keys).where(F.col("source_count") > 0)
    return _verdict(
        counts.select(
            *keys,
            F.col("source_count").alias("source_rows"),
            F.when(F.col("copy_count") > 0, F.col("copy_count")).alias("dest_rows"),
        ),
        keys,
    )


def reconcile_totals(audit: DataFrame) -> DataFrame:
    """Total rows at the source and at the destination, a missing copy counting 0."""
    return audit.agg(
        F.coalesce(F.sum("source_rows"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum(F.coalesce("dest_rows", F.lit(0))), F.lit(0)).cast("bigint").alias("dest_rows"),
    )


def audit_report(audit: DataFrame) -> DataFrame:
    """One row, column ``report``: compact JSON of the source and destination counts.

    ``{"destination_data": {schema: {table: rows}}, "source_data": {...}}`` with keys sorted at
    every level; tables without a copy, and schemas left without any, are not in
    ``destination_data``.
    """

    def tables(count_col: str):
        entry = F.when(F.col(count_col).isNotNull(), F.struct("table_name", F.col(count_col).cast("bigint")))
        return F.map_from_entries(F.sort_array(F.collect_list(entry)))

    per_schema = audit.groupBy("schema_name").agg(
        tables("source_rows").alias("src"), tables("dest_rows").alias("dst")
    )

    def by_name(left, right):
        return F.when(left["k"] < right["k"], -1).when(left["k"] > right["k"], 1).otherwise(0)

    def schemas(col: str):
        entry = F.when(F.size(col) > 0, F.struct(F.col("schema_name").alias("k"), F.col(col).alias("v")))
        return F.map_from_entries(F.array_sort(F.collect_list(entry), by_name))

    empty = F.create_map().cast("map<string,map<string,bigint>>")
    return per_schema.agg(schemas("dst").alias("dst"), schemas("src").alias("src")).select(
        F.to_json(
            F.struct(
                F.coalesce(F.col("dst"), empty).alias("destination_data"),
                F.coalesce(F.col("src"), empty).alias("source_data"),
            )
        ).alias("report")
    )


def write_report(report: DataFrame, path: str) -> str:
    """Write the one-row report as a text file under ``path`` and return the path."""
    report.coalesce(1).write.mode("overwrite").text(path)
    return path
