"""Jobs for a destination in use: add what is new, audit a share of it, type texts, follow changes.

They take any source with ``pairs()`` and ``read(schema, table)``; ``migrate_new_tables`` also needs its catalog
relations (see ``ferry.sources.frames``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.names import folder_path, mount_root, quoted
from ferry.operators import audit as A
from ferry.operators import catalog as C
from ferry.operators import load as W
from ferry.operators.fingerprint import differing_ranges, same_rows, within
from ferry.operators.infer import as_text, narrowest_types
from ferry.plans.migration import migrate
from ferry.sources.frames import FrameTables
from ferry.sources.listing import folder_state, mounted_tables
from ferry.sources.published import read_copy
from ferry.sources.versions import replace_copy

LOG = logging.getLogger("ferry")
KEYS = ["schema_name", "table_name"]


def _actions(source: FrameTables, mount: str) -> dict[tuple[str, str], str]:
    """What a migration does with each table now: ``empty`` and ``stored`` ones are skipped, others ``copied``."""
    tables = C.known_tables(source.schemas, source.tables)
    empty = C.find_empty_tables(source.schemas, source.tables, source.partitions).select("object_id", F.lit(True).alias("empty"))
    new = C.new_tables(tables, mounted_tables(source.spark, mount)).select("object_id", F.lit(True).alias("new"))
    action = F.when(F.col("empty"), "empty").when(F.col("new"), "copied").otherwise("stored")
    rows = tables.join(empty, "object_id", "left").join(new, "object_id", "left").select(*KEYS, action.alias("action"))
    return {(r.schema_name, r.table_name): r.action for r in rows.collect()}


def migrate_new_tables(source: FrameTables, mount: str, fmt: str = W.DEFAULT_FORMAT) -> DataFrame:
    """Copy the tables that have rows and no folder under ``mount`` yet; a second run copies nothing.

    A table is empty when its partition statistics sum to 0, and stored when the mount has its folder, whatever that
    holds. One row per table: ``action``, the rows on both sides after the run (``dest_rows`` is NULL without a
    data file) and ``next_action``, what the next run would do. LoadRefused names copies with other rows.
    """
    spark = source.spark
    actions = _actions(source, mount)
    _, results = migrate(spark, source, mount, by_type=source.own_types(), fmt=fmt, skip_empty=True, skip_stored=True)
    failed = [f"{r.schema}.{r.table} {r.problems}" for r in results if r.status != "loaded"]
    after = _actions(source, mount)
    # Both sides are counted under their own names, since names that differ in case share a folder.
    ours = A.count_source(spark, source.pairs(), source.read, table_label=str)
    copies = {pair: folder_path(mount, *pair) for pair in source.pairs()}
    theirs = A.count_frames(spark, [
        (*pair, read_copy(spark, path, fmt, source.read(*pair).schema) if folder_state(spark, path) == "stored" else None) for pair, path in copies.items()])
    audit = A.reconcile_counts(ours, theirs, KEYS)
    failed += [f"{r.schema_name}.{r.table_name} {r.status}" for r in audit.where("status <> 'ok'").collect() if actions[r.schema_name, r.table_name] == "copied"]
    if failed:
        raise W.LoadRefused(f"not copied in full: {', '.join(failed)}")
    done = spark.createDataFrame([(*pair, actions[pair], after[pair]) for pair in source.pairs()], "schema_name string, table_name string, action string, next_action string")
    return done.join(audit, KEYS).select(*KEYS, "action", "source_rows", "dest_rows", "next_action")


def audit_sample(spark: SparkSession, source, mount: str, pct: int, seed: int = 42, report: str | None = None, fmt: str = W.DEFAULT_FORMAT) -> DataFrame:
    """Audit the copies of ``pct`` percent of a source's tables, the same ones for the same ``seed``.

    Schemas are sampled first, then tables in each. Every sampled table is counted in full on both sides; a missing
    copy is a row with status ``absent``. With ``report`` the counts are written there as JSON text.
    """
    mount_root(mount)
    catalog = FrameTables(spark, {pair: None for pair in source.pairs()})
    schemas = A.sample_schemas(catalog.schemas, pct, seed)
    sampled = A.sample_tables(schemas, C.known_tables(catalog.schemas, catalog.tables), pct, seed)
    pairs = sorted((r.schema_name, r.table_name) for r in sampled.collect())
    audit = A.reconcile_counts(A.count_source(spark, pairs, source.read), A.count_destination(spark, pairs, mount, fmt), KEYS)
    totals = A.reconcile_totals(audit).first()
    LOG.info("%d tables sampled: %d rows at the source, %d at the destination", len(pairs), totals.source_rows, totals.dest_rows)
    if report:
        A.write_report(A.audit_report(audit), report)
    return audit


def copy_texts(texts: DataFrame, path: str, fmt: str = W.DEFAULT_FORMAT) -> DataFrame:
    """Copy a table whose columns arrive as text, each with the narrowest type that keeps its values.

    The copy is published at ``path`` only when all its values, read back and written as text, are the source's. Returns
    ``column_name, filled_rows, target_type``.
    """
    found = narrowest_types(texts).collect()
    kinds = {r.column_name: r.target_type for r in found}
    typed = texts.select([F.col(quoted(c)).cast(kind).alias(c) for c, kind in kinds.items()])

    def unchanged(copy: DataFrame) -> bool:
        return same_rows(texts, copy.select([as_text(F.col(quoted(c)), kind).alias(c) for c, kind in kinds.items()]))

    replace_copy(typed, path, fmt, accept=unchanged)
    return texts.sparkSession.createDataFrame(found, "column_name string, filled_rows bigint, target_type string")


def find_changes(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """What changed at the source since a copy was made: ``key``, ``change``, ``changed_columns`` and ``new_row``.

    ``change`` is ``added``, ``removed`` or ``changed``; ``new_row`` has the source's values, NULL for removed rows. Only
    key ranges whose fingerprints differ are compared row by row. The key is a whole number, unique and never
    NULL; LoadRefused tells when it isn't.
    """
    ranges, others = differing_ranges(source, copy, key), [c for c in source.columns if c != key]
    sides = [
        df.where(within(key, ranges)).groupBy(F.col(quoted(key)).alias("_key")).agg(F.count(F.lit(1)).alias(f"_{side}"), F.first(F.struct(*map(quoted, source.columns))).alias(side))
        for side, df in (("new", source), ("old", copy))
    ]
    both = sides[0].join(sides[1], "_key", "full")
    repeated = both.where((F.col("_new") > 1) | (F.col("_old") > 1))
    if None in ranges or not repeated.isEmpty():
        raise W.LoadRefused(f"{key} is NULL or not unique, so changes cannot be told by it")
    differs = [F.when(~F.col("new")[c].eqNullSafe(F.col("old")[c]), F.lit(c)) for c in sorted(others)]
    columns = F.when(F.col("_new").isNotNull() & F.col("_old").isNotNull(), F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(F.size("changed_columns") > 0, "changed")
    return both.withColumn("changed_columns", columns).withColumn("change", change).where("change is not null").select(
        F.col("_key").alias(key), "change", "changed_columns", F.col("new").alias("new_row"))


def refresh_copy(source: DataFrame, path: str, key: str, changes: str, fmt: str = W.DEFAULT_FORMAT) -> DataFrame:
    """Bring the copy published at ``path`` up to date, and return the changes, written to the new folder ``changes``.

    Readers find the old copy until the refreshed one is complete and has the source's rows.
    """
    spark = source.sparkSession
    copy = read_copy(spark, path, fmt, source.schema)
    find_changes(source, copy, key).write.parquet(changes)
    table = spark.read.parquet(changes)
    if not table.isEmpty():
        kept = copy.join(table.select(key), key, "left_anti").select(source.columns)
        new = table.where("new_row is not null").select("new_row.*").select(source.columns)
        replace_copy(kept.unionByName(new), path, fmt, accept=lambda found: same_rows(source, found))
    return table
