"""Conforming tables to their target definition: names, types, NOT NULL and partition values.

Catalog-level operators work on information-schema columns (``table_schema, table_name,
column_name, ordinal_position, is_nullable, data_type, numeric_precision, numeric_scale``).
Table-level operators check or convert the rows of one table in a single aggregation pass,
before anything is written.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DecimalType, IntegralType, StringType, TimestampNTZType, TimestampType

from ferry.functions.names import Replacements, quoted, quoted_col, target_name
from ferry.functions.predicates import name_filter
from ferry.functions.types import MAPPED_TYPES, base_target_type, cast_can_fail, target_type, with_column_overrides

#: Types whose values can name a partition folder and read back unchanged.
PARTITION_TYPES = (BooleanType, DateType, DecimalType, IntegralType, StringType, TimestampNTZType, TimestampType)


def normalize_columns(columns: DataFrame, replacements: Replacements | None = None) -> DataFrame:
    """Add ``target_name`` to each catalog column."""
    return columns.withColumn("target_name", target_name("column_name", replacements))


def conform_types(
    columns: DataFrame,
    by_type: Mapping[str, str] | None = None,
    by_column: Mapping[tuple[str, str, str], str] | None = None,
) -> DataFrame:
    """Add ``target_type`` (NULL when unmapped) and ``nullable`` to each catalog column.

    ``by_type`` overrides the type of every column of a source type; ``by_column`` overrides
    single columns keyed by exact (schema, table, column).
    """
    typed = target_type("data_type", "numeric_precision", "numeric_scale", by_type)
    return columns.withColumn("target_type", with_column_overrides(typed, by_column)).withColumn(
        "nullable", F.col("is_nullable") == "YES"
    )


def column_mapping(
    columns: DataFrame,
    replacements: Replacements | None = None,
    by_type: Mapping[str, str] | None = None,
    by_column: Mapping[tuple[str, str, str], str] | None = None,
) -> DataFrame:
    """Catalog columns with both ``target_name`` and ``target_type``."""
    return conform_types(normalize_columns(columns, replacements), by_type, by_column)


def unmapped_columns(columns: DataFrame) -> DataFrame:
    """Columns whose source type has no target type."""
    return columns.where(~F.col("data_type").isin(*MAPPED_TYPES)).select(
        "table_schema", "table_name", "column_name", F.col("ordinal_position").alias("ordinal"), "data_type"
    )


def column_name_collisions(columns: DataFrame, replacements: Replacements | None = None) -> DataFrame:
    """Groups of two or more columns of one table that get the same target name."""
    return (
        normalize_columns(columns, replacements)
        .groupBy("table_schema", "table_name", "target_name")
        .agg(F.count(F.lit(1)).alias("columns"), F.sort_array(F.collect_list("column_name")).alias("column_names"))
        .where(F.col("columns") >= 2)
    )


def type_inventory(columns: DataFrame) -> DataFrame:
    """Per source type: how many columns and tables have it, and its target type family."""
    return columns.groupBy("data_type").agg(
        F.count(F.lit(1)).alias("columns"),
        F.count_distinct("table_schema", "table_name").alias("tables"),
    ).withColumn("target_type", base_target_type("data_type"))


def target_table_schemas(tables: DataFrame, columns: DataFrame, replacements: Replacements | None = None) -> DataFrame:
    """One DDL column list per discovered table with mapped columns.

    ``ddl`` lists the kept columns in ordinal order as ```name` type [NOT NULL]``, and is NULL
    when two kept columns share a target name.
    """
    keys = tables.select(F.col("schema_name").alias("table_schema"), "table_name").distinct()
    mapped = column_mapping(columns.join(keys, ["table_schema", "table_name"], "left_semi"), replacements)
    kept = mapped.where(F.col("target_type").isNotNull())
    item = F.concat(
        quoted_col("target_name"),
        F.lit(" "),
        F.col("target_type"),
        F.when(F.col("is_nullable") == "NO", F.lit(" NOT NULL")).otherwise(F.lit("")),
    )
    per = kept.groupBy("table_schema", "table_name").agg(
        F.count(F.lit(1)).alias("column_count"),
        F.count_distinct("target_name").alias("_names"),
        F.sort_array(F.collect_list(F.struct(F.col("ordinal_position").alias("o"), item.alias("i")))).alias("_items"),
    )
    return per.select(
        F.col("table_schema").alias("schema_name"),
        "table_name",
        "column_count",
        F.when(
            F.col("_names") == F.col("column_count"), F.array_join(F.transform("_items", lambda x: x["i"]), ", ")
        ).alias("ddl"),
    )


def select_columns_by_type(
    df: DataFrame, table_columns: DataFrame, types: Iterable[str] | str | None, op: str = "not in"
) -> DataFrame:
    """``df`` projected to the columns whose catalog type passes the filter, in ordinal order.

    ``table_columns`` are the catalog columns of this table only; their short list is collected.
    The projection reaches the scan, so left-out columns are never read.
    """
    pred = name_filter("data_type", types, op)
    kept = table_columns if pred is None else table_columns.where(pred)
    rows = kept.select("column_name", "ordinal_position").collect()
    return df.select([quoted(r.column_name) for r in sorted(rows, key=lambda r: r.ordinal_position)])


def normalize_table(df: DataFrame, replacements: Replacements | None = None) -> DataFrame:
    """``df`` with every column renamed to its target name; two columns that would merge are refused."""
    spark = df.sparkSession
    names = spark.createDataFrame([(i, c) for i, c in enumerate(df.columns)], "i int, column_name string")
    targets = [r.target_name for r in sorted(normalize_columns(names, replacements).collect(), key=lambda r: r.i)]
    merged = sorted({t for t in targets if targets.count(t) > 1})
    if merged:
        raise ValueError(f"columns would share target names: {', '.join(merged)}")
    return df.select([F.col(quoted(c)).alias(t) for c, t in zip(df.columns, targets)])


def null_counts(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """``column_name, null_rows`` for each required column, in one pass over ``df``."""
    if not required:
        return df.sparkSession.createDataFrame([], "column_name string, null_rows bigint")
    aggs = [F.count_if(F.col(quoted(c)).isNull()).alias(f"_{i}") for i, c in enumerate(required)]
    stack = ", ".join(f"{sql_text(c)}, `_{i}`" for i, c in enumerate(required))
    return df.agg(*aggs).selectExpr(f"stack({len(required)}, {stack}) as (column_name, null_rows)").select(
        "column_name", F.col("null_rows").cast("bigint")
    )


def enforce_not_null(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """``column_name, null_rows`` of the columns declared NOT NULL; a load is refused when any is above 0.

    Spark file tables accept a NOT NULL declaration without checking values, so the check runs
    here, as one aggregation, before anything is written.
    """
    return null_counts(df, required)


# A type that holds more of a text than the target does, to see what the target would drop.
WIDER = {"float": "double", "double": "decimal(38,18)", "date": "timestamp_ntz"}


def _altered(value: Column, source: str, target: str) -> Column:
    """Whether casting a value to ``target`` fails or changes it.

    A text may spell its value in many ways, so it is compared with the result by value, in a wider type.
    Anything else must come back unchanged.
    """
    cast = value.try_cast(target)
    if source != "string":
        return cast.isNull() | ~cast.try_cast(source).eqNullSafe(value)
    wide = WIDER.get(target)
    if target.startswith("decimal("):
        precision, scale = (int(n) for n in target[len("decimal("):-1].split(","))
        wide = f"decimal(38,{38 - precision + scale})"
    return cast.isNull() | ~value.try_cast(wide).eqNullSafe(cast.cast("string").try_cast(wide)) if wide else cast.isNull()


def row_checks(df: DataFrame, required: Sequence[str], targets: Mapping[str, str]) -> list[tuple[str, str, Column]]:
    """The checks that a table's rows need: column, check (``not_null`` or ``fits_type``) and the count of bad rows.

    Only casts that can fail are checked, so that a scan for the checks alone reads few columns.
    """
    current = dict(df.dtypes)
    casts = {c: t for c, t in targets.items() if cast_can_fail(current.get(c, ""), t)}
    if df.sparkSession.conf.get("spark.sql.session.timeZone") == "UTC":
        # Without summer time every local time exists, so these casts keep their values.
        casts = {c: t for c, t in casts.items() if (current[c], t) != ("timestamp_ntz", "timestamp")}
    found = [(c, "not_null", F.count_if(F.col(quoted(c)).isNull())) for c in required]
    for c, t in casts.items():
        value = F.col(quoted(c))
        found.append((c, "fits_type", F.count_if(value.isNotNull() & _altered(value, current[c], t))))
    return found


def table_checks(df: DataFrame, required: Sequence[str], targets: Mapping[str, str]) -> DataFrame:
    """``column_name, check, bad_rows`` of every check that the table's rows need, computed in a single scan."""
    found = row_checks(df, required, targets)
    if not found:
        return df.sparkSession.createDataFrame([], "column_name string, check string, bad_rows bigint")
    entries = ", ".join(f"{sql_text(c)}, '{check}', `_{i}`" for i, (c, check, _) in enumerate(found))
    return df.agg(*[bad.alias(f"_{i}") for i, (_, _, bad) in enumerate(found)]).selectExpr(
        f"stack({len(found)}, {entries}) as (column_name, check, bad_rows)"
    ).select("column_name", "check", F.col("bad_rows").cast("bigint"))


def conform_table(df: DataFrame, mapping: Sequence[tuple[str, str, str]], checked: bool = False) -> DataFrame:
    """Select ``(source column, target name, target type)`` in order, casting each column.

    A value that doesn't fit stops the job; with ``checked``, when the rows are checked as they are written, it
    becomes NULL instead.
    """
    return df.select([(F.col(quoted(src)).try_cast(typ) if checked else F.col(quoted(src)).cast(typ)).alias(name) for src, name, typ in mapping])


def partition_column_check(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """For each candidate partition column: distinct values, NULLs, empty strings, usable.

    An empty string cannot be stored as a partition value (it reads back as NULL), so such a
    column is not usable. All counts come from one aggregation over the table.
    """
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    aggs, entries = [], []
    for i, c in enumerate(candidates):
        col = F.col(quoted(c))
        empty = F.count_if(col == F.lit("")) if c in string_cols else F.lit(0)
        aggs += [
            F.count_distinct(col).alias(f"_d{i}"),
            F.count_if(col.isNull()).alias(f"_n{i}"),
            empty.cast("bigint").alias(f"_e{i}"),
        ]
        entries.append(f"{sql_text(c)}, `_d{i}`, `_n{i}`, `_e{i}`")
    out = df.agg(*aggs).selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) as (column_name, distinct_values, null_rows, empty_rows)"
    )
    return out.select(
        "column_name",
        F.col("distinct_values").cast("bigint"),
        F.col("null_rows").cast("bigint"),
        F.col("empty_rows").cast("bigint"),
        (F.col("empty_rows") == 0).alias("usable"),
    )


def rank_partition_columns(df: DataFrame, most: int = 1000) -> DataFrame:
    """Which columns suit a partitioned copy of a table, best first, from one scan without a shuffle of rows.

    One row per column whose type can name a folder (no binary, floating or nested types): ``partitions``,
    ``largest_rows`` (rows of the largest one), ``null_rows``, ``empty_rows``, ``usable`` and ``rank``. A usable
    column gives 2 to ``most`` partitions and holds no empty string. The best one has the smallest largest
    partition, then the fewest partitions. ``partitions`` and ``largest_rows`` are NULL beyond ``most`` partitions.

    Each task keeps a sketch of frequent values per column, and these are merged. A sketch holds ten times
    ``most`` values before it drops any, so whatever it says about a usable column is exact.
    """
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, PARTITION_TYPES)]
    if not names:
        raise ValueError("no column of this table can name a partition")
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    aggs, entries = [F.count(F.lit(1)).alias("_rows")], []
    for i, c in enumerate(names):
        col = F.col(quoted(c))
        aggs += [
            F.expr(f"approx_top_k({quoted(c)}, {most + 1}, {10 * most})").alias(f"_v{i}"),
            F.approx_count_distinct(col).alias(f"_d{i}"),
            F.count_if(col.isNull()).alias(f"_n{i}"),
            (F.count_if(col == F.lit("")) if c in texts else F.lit(0)).cast("bigint").alias(f"_e{i}"),
        ]
        entries.append(f"{sql_text(c)}, transform(`_v{i}`, v -> v.count), `_d{i}`, `_n{i}`, `_e{i}`")
    found = df.agg(*aggs).selectExpr(
        "_rows", f"stack({len(entries)}, {', '.join(entries)}) as (column_name, counts, about, null_rows, empty_rows)"
    )
    held = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n)
    # All values are known when their rows add up; the second estimate rules out a chance match.
    known = (F.size("counts") <= most) & (held == F.col("_rows")) & (F.col("about") <= 2 * most)
    found = found.select(
        "column_name",
        F.when(known, F.size("counts").cast("bigint")).alias("partitions"),
        F.when(known, F.coalesce(F.array_max("counts"), F.lit(0))).alias("largest_rows"),
        "null_rows",
        "empty_rows",
    ).withColumn("usable", F.coalesce(F.col("partitions") >= 2, F.lit(False)) & (F.col("empty_rows") == 0))
    best = Window.partitionBy("usable").orderBy("largest_rows", "partitions", "column_name")
    return found.withColumn("rank", F.when(F.col("usable"), F.row_number().over(best)))


def sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
