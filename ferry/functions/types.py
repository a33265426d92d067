"""Source column types to Spark types, as Column expressions.

Types are narrowed to the ones the copy can carry without losing values. ``tinyint`` holds 0-255
at the source, beyond Spark's signed byte, so it becomes ``smallint``; the source ``float`` is
double precision, so it becomes ``double``. Any other source type maps to NULL and must be
excluded or overridden before a copy.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source type (as the catalog writes it, lower case) -> Spark type.
TYPE_MAP = {
    "char": "string",
    "varchar": "string",
    "nvarchar": "string",
    "bit": "boolean",
    "datetime": "timestamp",
    "varbinary": "binary",
    "smallint": "smallint",
    "int": "int",
    "bigint": "bigint",
    "date": "date",
    "tinyint": "smallint",
    "float": "double",
}

# Source types that carry precision and scale.
DECIMAL_TYPES = ("decimal", "numeric")

MAPPED_TYPES = tuple(TYPE_MAP) + DECIMAL_TYPES

# Spark types that count as the same when a copy is compared with its definition.
EQUIVALENT_TYPES = {"timestamp_ntz": "timestamp"}


def _case(column: Column, mapping: Mapping[str, str], otherwise: Column) -> Column:
    expr = None
    for source, target in mapping.items():
        expr = (F.when(column == F.lit(source), F.lit(target)) if expr is None
                else expr.when(column == F.lit(source), F.lit(target)))
    return otherwise if expr is None else expr.otherwise(otherwise)


def base_target_type(data_type: Column | str) -> Column:
    """Target type without precision and scale: decimal and numeric give ``decimal``."""
    dt = F.col(data_type) if isinstance(data_type, str) else data_type
    return _case(dt, {**TYPE_MAP, **{d: "decimal" for d in DECIMAL_TYPES}}, F.lit(None).cast("string"))


def target_type(
    data_type: Column | str = "data_type",
    precision: Column | str = "numeric_precision",
    scale: Column | str = "numeric_scale",
    by_type: Mapping[str, str] | None = None,
) -> Column:
    """Target Spark type name of a source column, NULL when the type has no mapping.

    ``by_type`` maps a source type to the Spark type to use instead of the default.
    """
    dt = F.col(data_type) if isinstance(data_type, str) else data_type
    p = F.col(precision) if isinstance(precision, str) else precision
    s = F.col(scale) if isinstance(scale, str) else scale
    decimal = F.when(
        dt.isin(*DECIMAL_TYPES),
        F.concat(F.lit("decimal("), p.cast("string"), F.lit(","), s.cast("string"), F.lit(")")),
    )
    mapped = _case(dt, TYPE_MAP, decimal)
    if by_type:
        mapped = _case(dt, dict(by_type), mapped)
    return mapped


def with_column_overrides(
    current: Column,
    by_column: Mapping[tuple[str, str, str], str] | None,
    schema: str = "table_schema",
    table: str = "table_name",
    column: str = "column_name",
) -> Column:
    """Replace the type of single columns, keyed by exact (schema, table, column) names."""
    if not by_column:
        return current
    expr = None
    for (s, t, c), target in by_column.items():
        cond = (F.col(schema) == F.lit(s)) & (F.col(table) == F.lit(t)) & (F.col(column) == F.lit(c))
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(current)


# Integral types by width, and the decimal digits each can hold.
INTEGRAL_ORDER = ("tinyint", "smallint", "int", "bigint")
INTEGRAL_DIGITS = {"tinyint": 3, "smallint": 5, "int": 10, "bigint": 20}


def _decimal(type_name: str) -> tuple[int, int] | None:
    if type_name.startswith("decimal(") and type_name.endswith(")"):
        p, s = type_name[len("decimal("):-1].split(",")
        return int(p), int(s)
    return None


def cast_can_fail(source: str, target: str) -> bool:
    """Whether casting a ``source``-typed value to ``target`` can fail or change it.

    Only these casts keep every value: the same type, to string, a wider integral type, float to
    double, date to timestamp, and to a decimal with at least as many integer and fraction digits.
    A timestamp without time zone may name an hour that the session's zone skips.
    """
    if source == target or target == "string":
        return False
    if source in INTEGRAL_ORDER and target in INTEGRAL_ORDER:
        return INTEGRAL_ORDER.index(target) < INTEGRAL_ORDER.index(source)
    if (source, target) in {("float", "double"),
                            ("date", "timestamp"), ("date", "timestamp_ntz")}:
        return False
    to_dec = _decimal(target)
    if to_dec is not None:
        p2, s2 = to_dec
        from_dec = _decimal(source)
        if from_dec is not None:
            p, s = from_dec
            return not (s2 >= s and p2 - s2 >= p - s)
        if source in INTEGRAL_DIGITS:
            return p2 - s2 < INTEGRAL_DIGITS[source]
    return True


def comparable_type(type_name: Column) -> Column:
    """A Spark type name with equivalent names merged, for definition checks."""
    return _case(type_name, EQUIVALENT_TYPES, type_name)
