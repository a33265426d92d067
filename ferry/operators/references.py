"""References between tables that no catalog declares, found in the values themselves.

Every column is reduced to its distinct values with their row counts before anything travels, and texts travel as
128-bit hashes. Then each value meets the columns that hold it, of which there are never more than the tables
have columns, so a value that fills a third of all rows costs one row per task and column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.names import quoted
from ferry.operators.load import copy_to_folder
from ferry.session import fresh_dir

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
#: A reference may be broken in one row of a hundred.
LEAST_PERCENT = 99


def _cell(number: int, name: str, kind: str) -> Column:
    """One column's value as two numbers that are equal only for equal values of the same kind."""
    value, text = F.col(quoted(name)), kind == "string"
    first = F.when(value.isNotNull(), F.xxhash64(value)) if text else value.cast("bigint")
    second = F.when(value.isNotNull(), F.xxhash64(F.lit(1), value) if text else F.lit(0).cast("bigint"))
    return F.struct(F.lit(number).alias("column"), F.lit(text).alias("is_text"), first.alias("v1"), second.alias("v2"))


def value_counts(tables: Mapping[str, DataFrame], columns: list[tuple[str, str, str]]) -> DataFrame:
    """Rows of each distinct value (NULL included) of each column, with one scan per table."""
    out = None
    for table, df in tables.items():
        cells = [_cell(i, name, kind) for i, (owner, name, kind) in enumerate(columns) if owner == table]
        if cells:
            found = df.select(F.inline(F.array(*cells))).groupBy("column", "is_text", "v1", "v2").agg(F.count(F.lit(1)).alias("rows"))
            out = found if out is None else out.unionByName(found)
    return copy_to_folder(out, fresh_dir(out.sparkSession, "value-counts"))


def find_references(tables: Mapping[str, DataFrame], least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Which integer and text columns refer to which key columns, chance matches included.

    A key has rows, no NULL and no value twice. One row per column and key of which at least ``least_percent`` of
    the column's filled rows hold a value: ``filled_rows`` of the column, ``matched_rows`` among them,
    ``parent_rows`` of the key and ``used_rows``, those the column refers to. Texts must be equal exactly.
    """
    if not tables:
        raise ValueError("no tables to look for references in")
    spark = next(iter(tables.values())).sparkSession
    columns = [(table, name, kind) for table, df in tables.items() for name, kind in df.dtypes if kind == "string" or kind in INTEGER_TYPES]
    ends = "child_table string, child_column string, parent_table string, parent_column string"
    if not columns:
        return spark.createDataFrame([], f"{ends}, filled_rows bigint, matched_rows bigint, parent_rows bigint, used_rows bigint")
    counts = value_counts(tables, columns)
    filled = F.col("v1").isNotNull()
    # One row per column of the tables.
    about = counts.groupBy("column").agg(
        F.coalesce(F.sum(F.when(filled, F.col("rows"))), F.lit(0)).alias("filled"), (F.bool_and(filled) & (F.max("rows") == 1)).alias("is_key")).collect()
    keys = [r.column for r in about if r.is_key]
    known = spark.createDataFrame([(r.column, *columns[r.column][:2], r.filled) for r in about], "column int, table string, name string, filled bigint")

    holders = counts.where(filled).groupBy("is_text", "v1", "v2").agg(F.sort_array(F.collect_list(F.struct("column", "rows"))).alias("held"))
    holders = holders.where((F.size("held") > 1) & F.exists("held", lambda h: h["column"].isin(keys)))
    # Values held by the same columns are added up first: there are few such sets of columns.
    sets = holders.select(F.col("held.column").alias("columns"), F.inline("held")).groupBy("columns", "column").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("used"))
    parents = F.explode(F.filter("columns", lambda c: c.isin(keys))).alias("parent")
    pairs = sets.select(F.col("column").alias("child"), "rows", "used", parents).where("child <> parent").groupBy("child", "parent").agg(
        F.sum("rows").alias("matched_rows"), F.sum("used").alias("used_rows"))
    child = known.toDF("child", "child_table", "child_column", "filled_rows")
    parent = known.toDF("parent", "parent_table", "parent_column", "parent_rows")
    found = pairs.join(child, "child").join(parent, "parent").where(F.col("matched_rows") * 100 >= F.col("filled_rows") * least_percent)
    return found.select("child_table", "child_column", "parent_table", "parent_column", "filled_rows", "matched_rows", "parent_rows", "used_rows")
