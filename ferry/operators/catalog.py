"""Catalog discovery: which schemas, tables and columns to copy, and which to skip.

Inputs are catalog relations as DataFrames:

* ``schemas``    - ``schema_id, schema_name``
* ``tables``     - ``object_id, schema_id, table_name, type_desc`` (``USER_TABLE`` or ``VIEW``)
* ``columns``    - information-schema columns (``table_schema, table_name, column_name, ...``)
* ``partitions`` - partition statistics ``object_id, index_id, rows``

Names are matched exactly except where a rule says case-insensitively. Pruning is a join, so an
object that was never selected can be "removed" without error, and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.names import TABLE_NAME_BAD, folder_path_col
from ferry.functions.predicates import name_filter
from ferry.functions.types import DECIMAL_TYPES

BASE_TABLE = "USER_TABLE"
# Partition statistics of the heap (0) and the clustered index (1) count a table's rows.
ROW_INDEXES = (0, 1)

Filter = str | Iterable[str] | Column | None


def discover_schemas(schemas: DataFrame, tables: DataFrame, names: Filter = None, op: str = "in") -> DataFrame:
    """Schemas that own at least one table or view: ``schema_id, schema_name``."""
    owners = tables.select("schema_id")
    found = schemas.join(owners, "schema_id", "left_semi").select("schema_id", "schema_name")
    pred = name_filter("schema_name", names, op)
    return found if pred is None else found.where(pred)


def discover_tables(
    schemas: DataFrame,
    tables: DataFrame,
    schema_names: Filter = None,
    schema_op: str = "in",
    names: Filter = None,
    op: str = "in",
) -> DataFrame:
    """Tables and views of the selected schemas, one name filter applied to all of them.

    Returns ``object_id, schema_id, schema_name, table_name, type_desc`` plus any other
    column of ``tables``.
    """
    selected = discover_schemas(schemas, tables, schema_names, schema_op)
    found = tables.join(selected, "schema_id")
    pred = name_filter("table_name", names, op)
    found = found if pred is None else found.where(pred)
    first = ["object_id", "schema_id", "schema_name", "table_name", "type_desc"]
    return found.select(*first, *[c for c in tables.columns if c not in first])


def known_tables(schemas: DataFrame, tables: DataFrame) -> DataFrame:
    """Every object whose schema_id is in ``schemas``, whether or not the schema is selected."""
    return tables.join(schemas.select("schema_id", "schema_name"), "schema_id")


def discover_columns(columns: DataFrame, tables: DataFrame, types: Filter = None, op: str = "not in") -> DataFrame:
    """Columns of the discovered tables, matched on exact schema and table names.

    ``types`` leaves data types out (``not in``) or keeps only them (``in``).
    """
    keys = tables.select(F.col("schema_name").alias("table_schema"), "table_name").distinct()
    found = columns.join(keys, ["table_schema", "table_name"], "left_semi")
    pred = name_filter("data_type", types, op)
    found = found if pred is None else found.where(pred)
    return found.select(
        F.col("table_schema").alias("schema_name"),
        "table_name",
        "column_name",
        F.col("ordinal_position").cast("int").alias("ordinal"),
        "data_type",
        (F.col("is_nullable") == "YES").alias("nullable"),
        F.col("character_maximum_length").cast("int").alias("max_length"),
        F.col("numeric_precision").cast("int").alias("num_precision"),
        F.col("numeric_scale").cast("int").alias("num_scale"),
    )


def row_statistics(partitions: DataFrame) -> DataFrame:
    """Per object: ``estimated_rows`` (sum over heap and clustered partitions) and ``partitions``."""
    return (
        partitions.where(F.col("index_id").isin(*ROW_INDEXES))
        .groupBy("object_id")
        .agg(F.sum("rows").cast("bigint").alias("estimated_rows"), F.count(F.lit(1)).alias("partitions"))
    )


def base_tables(schemas: DataFrame, tables: DataFrame) -> DataFrame:
    """Base tables of known schemas: ``object_id, schema_id, schema_name, table_name``."""
    return known_tables(schemas, tables.where(F.col("type_desc") == BASE_TABLE)).select(
        "object_id", "schema_id", "schema_name", "table_name"
    )


def table_row_estimates(schemas: DataFrame, tables: DataFrame, partitions: DataFrame) -> DataFrame:
    """Statistics-based size of each base table that has heap or clustered statistics."""
    return base_tables(schemas, tables).join(row_statistics(partitions), "object_id").select(
        "object_id", "schema_name", "table_name", "estimated_rows", "partitions"
    )


def find_empty_tables(schemas: DataFrame, tables: DataFrame, partitions: DataFrame) -> DataFrame:
    """Base tables whose heap and clustered statistics sum to 0 rows.

    A table without such statistics, and every view, is never empty.
    """
    empty = row_statistics(partitions).where(F.col("estimated_rows") == 0).select("object_id")
    return base_tables(schemas, tables).join(empty, "object_id").select("object_id", "schema_name", "table_name")


def drop_empty_tables(tables: DataFrame, empty: DataFrame, keys: Iterable[str] = ("object_id",)) -> DataFrame:
    """``tables`` without the rows of ``empty``; keys absent from ``tables`` are ignored."""
    keys = list(keys)
    return tables.join(empty.select(*keys), keys, "left_anti")


def tables_without_statistics(schemas: DataFrame, tables: DataFrame, partitions: DataFrame) -> DataFrame:
    """Base tables with no heap or clustered statistics; their schema name is NULL if unknown."""
    with_stats = partitions.where(F.col("index_id").isin(*ROW_INDEXES)).select("object_id")
    base = tables.where(F.col("type_desc") == BASE_TABLE).join(with_stats, "object_id", "left_anti")
    return base.join(schemas.select("schema_id", "schema_name"), "schema_id", "left").select(
        "object_id", "schema_name", "table_name"
    )


def orphan_objects(schemas: DataFrame, tables: DataFrame) -> DataFrame:
    """Objects whose schema_id matches no schema; discovery can never name them."""
    return tables.join(schemas.select("schema_id"), "schema_id", "left_anti").select(
        "object_id", "schema_id", "table_name", "type_desc"
    )


def new_schemas(schemas: DataFrame, stored: DataFrame) -> DataFrame:
    """Schemas whose lower-cased name has no stored folder (``stored.schema_name``, lower case)."""
    names = stored.select(F.col("schema_name").alias("_stored")).distinct()
    return schemas.join(names, F.lower(F.col("schema_name")) == F.col("_stored"), "left_anti")


def new_tables(tables: DataFrame, stored: DataFrame) -> DataFrame:
    """Tables whose lower-cased (schema, table) pair has no stored folder."""
    pairs = stored.select(F.col("schema_name").alias("_s"), F.col("table_name").alias("_t")).distinct()
    cond = (F.lower(F.col("schema_name")) == F.col("_s")) & (F.lower(F.col("table_name")) == F.col("_t"))
    return tables.join(pairs, cond, "left_anti")


def catalog_summary(schemas: DataFrame, tables: DataFrame) -> DataFrame:
    """Per schema: 1, its table count and sorted table names; plus a grand-total row.

    ``schemas`` are the discovered schemas, ``tables`` the discovered (maybe filtered) tables
    with their ``schema_id``. A schema left without tables reports 0 and an empty list.
    """
    per = tables.groupBy("schema_id").agg(
        F.count(F.lit(1)).alias("table_count"), F.sort_array(F.collect_list("table_name")).alias("table_names")
    )
    rows = schemas.select("schema_id", "schema_name").join(per, "schema_id", "left").select(
        "schema_name",
        F.lit(1).cast("bigint").alias("schema_count"),
        F.coalesce(F.col("table_count"), F.lit(0)).cast("bigint").alias("table_count"),
        F.coalesce(F.col("table_names"), F.array().cast("array<string>")).alias("table_names"),
    )
    total = rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("schema_count"),
        F.coalesce(F.sum("table_count"), F.lit(0)).cast("bigint").alias("table_count"),
    ).select(
        F.lit(None).cast("string").alias("schema_name"),
        "schema_count",
        "table_count",
        F.lit(None).cast("array<string>").alias("table_names"),
    )
    return rows.unionByName(total)


def schema_name_collisions(schemas: DataFrame) -> DataFrame:
    """Schemas whose names are equal once lower-cased, so they would share one destination."""
    return (
        schemas.groupBy(F.lower(F.col("schema_name")).alias("lower_name"))
        .agg(F.count(F.lit(1)).alias("schemas"), F.sort_array(F.collect_list("schema_name")).alias("schema_names"))
        .where(F.col("schemas") >= 2)
    )


def table_name_problems(tables: DataFrame) -> DataFrame:
    """Tables whose names cannot be target names, or equal another table's once lower-cased."""
    same = tables.groupBy("schema_id", F.lower(F.col("table_name")).alias("_lower")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    flagged = (
        tables.withColumn("_lower", F.lower(F.col("table_name")))
        .join(same, ["schema_id", "_lower"])
        .select(
            "object_id",
            "schema_name",
            "table_name",
            F.col("table_name").rlike(TABLE_NAME_BAD).alias("unusable"),
            (F.col("_n") > 1).alias("collides"),
        )
    )
    return flagged.where(F.col("unusable") | F.col("collides"))


def preflight(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Judge each table or view before a migration: ``object_id, schema_name, table_name, ready, reasons``.

    ``columns`` are catalog columns with ``data_type``, ``target_name`` and ``target_type``. Reasons, sorted:
    ``column_collision`` (two columns get one target name), ``no_columns``, ``shared_target`` (another
    object has the same lower-cased names), ``unmapped_type`` and ``unusable_name``.
    """
    # A decimal without a precision in the catalog has no target type either, yet its source type has one.
    unmapped = F.col("target_type").isNull() & ~F.col("data_type").isin(*DECIMAL_TYPES)
    names = columns.groupBy("table_schema", "table_name", F.lower("target_name").alias("_target")).agg(
        F.count(F.lit(1)).alias("_columns"), F.bool_or(unmapped).alias("_unmapped")
    )
    found = names.groupBy(F.col("table_schema").alias("schema_name"), "table_name").agg(
        (F.max("_columns") > 1).alias("_collide"), F.bool_or("_unmapped").alias("_unmapped")
    )
    pair = [F.lower("schema_name").alias("_schema"), F.lower("table_name").alias("_table")]
    shared = tables.groupBy(*pair).agg(F.count(F.lit(1)).alias("_objects"))
    judged = tables.select("object_id", "schema_name", "table_name", *pair).join(shared, ["_schema", "_table"]).join(
        found, ["schema_name", "table_name"], "left"
    )
    reasons = F.array_compact(F.array(
        F.when(F.col("_collide"), "column_collision"),
        F.when(F.col("_collide").isNull(), "no_columns"),
        F.when(F.col("_objects") > 1, "shared_target"),
        F.when(F.col("_unmapped"), "unmapped_type"),
        F.when(F.col("schema_name").rlike(TABLE_NAME_BAD) | F.col("table_name").rlike(TABLE_NAME_BAD), "unusable_name"),
    ))
    return judged.select("object_id", "schema_name", "table_name", (F.size(reasons) == 0).alias("ready"), reasons.alias("reasons"))


def publish_paths(tables: DataFrame, mount: str) -> DataFrame:
    """Destination folder of each table, and whether another table gets the same folder."""
    with_path = tables.withColumn("path", folder_path_col(mount, "schema_name", "table_name"))
    counts = with_path.groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
    return with_path.join(counts, "path").select(
        "object_id", "schema_name", "table_name", "path", (F.col("_n") > 1).alias("shared")
    )

