"""The narrowest type for text columns: one that gives every value back exactly as it was written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.names import quoted

#: How a timestamp is written, to the microsecond.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
#: A bit for each type that holds a text. One that fits smallint has those of int and bigint too.
BITS = {"smallint": 1, "int": 2, "bigint": 4, "decimal": 8, "date": 16, "timestamp": 32}
MOST_DIGITS = 38
#: How a type writes its values. Casting a text of another form is slow, as each failure is an exception within Spark.
FORMS = {
    "bigint": r"^-?[0-9]{1,19}$",
    "date": r"^[-+]?[0-9]{4,}-[0-9]{2}-[0-9]{2}$",
    "timestamp": r"^[-+]?[0-9]{4,}-[0-9]{2}-[0-9]{2} [0-9:]{8}\.[0-9]{6}$",
}
#: A number with decimals, without needless zeros or signs in front.
DECIMAL = r"^-?(0|[1-9][0-9]*)\.[0-9]+$"


def as_text(value: Column, kind: str) -> Column:
    """A typed value in the form that its text had."""
    return F.date_format(value, TIMESTAMP_FORMAT) if kind == "timestamp" else value.cast("string")


def _converted(text: Column, kind: str) -> Column:
    return F.when(text.rlike(FORMS[kind]), text).try_cast(kind)


def _holding(text: Column) -> Column:
    """BITS of the types that write a text back as it was; NULL for NULL.

    No text belongs to two kinds of numbers or times, so the costly tests are only made where the cheaper ones fail.
    """
    number = _converted(text, "bigint")
    size = F.when(number.between(-(2**15), 2**15 - 1), 7).when(number.between(-(2**31), 2**31 - 1), 6).otherwise(4)
    # A negative zero would lose its sign.
    decimal = text.contains(".") & text.rlike(DECIMAL) & ~text.rlike(r"^-0\.0+$")
    found = F.when(text.isNull(), None).when(number.cast("string") == text, size).when(decimal, BITS["decimal"])
    for kind in ("date", "timestamp"):
        found = found.when(as_text(_converted(text, kind), kind) == text, BITS[kind])
    return found.otherwise(0)


def narrowest_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, filled_rows, target_type`` of text columns, from one scan.

    The type is the first of smallint, int, bigint, decimal, date, timestamp and string that holds every value that
    isn't NULL and writes it back as the identical text: ``007``, ``+7``, `` 7``, ``-0`` and empty texts need string. A
    decimal has as many decimals as all its values have (they must agree, with one at least) and the smallest
    precision that fits. A column without values is a string. What tasks send on is one row of figures each.
    """
    columns = df.columns if columns is None else columns
    texts = [F.col(quoted(name)) for name in columns]
    held = df.select([text.alias(f"_v{i}") for i, text in enumerate(texts)] + [_holding(text).alias(f"_h{i}") for i, text in enumerate(texts)])
    figures, entries = [], []
    for i, name in enumerate(columns):
        text = F.when(F.col(f"_h{i}") == BITS["decimal"], F.col(f"_v{i}"))
        whole, decimals = F.instr(F.ltrim(text, F.lit("-0")), ".") - 1, F.length(text) - F.instr(text, ".")
        figures += [F.count(f"_h{i}").alias(f"_n{i}"), F.bit_and(f"_h{i}").alias(f"_all{i}")]
        figures += [F.min(decimals).alias(f"_s{i}"), F.max(decimals).alias(f"_t{i}"), F.max(whole).alias(f"_w{i}")]
        scale, digits = F.col(f"_s{i}"), F.col(f"_w{i}") + F.col(f"_s{i}")
        holds = {kind: F.col(f"_all{i}").bitwiseAND(bit) > 0 for kind, bit in BITS.items()}
        holds["decimal"] &= (scale == F.col(f"_t{i}")) & (digits <= MOST_DIGITS)
        written = {kind: F.lit(kind) for kind in BITS} | {"decimal": F.format_string("decimal(%d,%d)", digits, scale)}
        first = F.coalesce(*[F.when(test, written[kind]) for kind, test in holds.items()], F.lit("string"))
        entries.append(F.struct(F.lit(name).alias("column_name"), F.col(f"_n{i}").alias("filled_rows"), first.alias("target_type")))
    return held.agg(*figures).select(F.inline(F.array(*entries)))
