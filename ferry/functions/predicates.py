"""Name filters for discovery, compared case-insensitively.

A filter is empty (select everything), a single name, a list of names, or any Column predicate.
The operator is one of ``in``, ``not in``, ``=``, ``<>``, ``like`` and ``not like``; ``like``
patterns use ``%`` and ``_``. Values are never pasted into SQL text, so quotes, commas and
one-item lists need no special care.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

OPERATORS = ("in", "not in", "=", "<>", "!=", "like", "not like")


def name_filter(column: Column | str, names: str | Iterable[str] | Column | None, op: str = "in") -> Column | None:
    """A predicate over ``column``, or None when the filter selects everything."""
    if names is None:
        return None
    if isinstance(names, Column):
        return names
    values = [n for n in ([names] if isinstance(names, str) else names) if n]
    if not values:
        return None
    operator = " ".join(op.lower().split())
    if operator not in OPERATORS:
        raise ValueError(f"unknown filter operator {op!r}; use one of {', '.join(OPERATORS)}")
    col = F.lower(F.col(column) if isinstance(column, str) else column)
    lows = [F.lower(F.lit(v)) for v in values]
    if operator in ("in", "="):
        return col.isin(*lows)
    if operator in ("not in", "<>", "!="):
        return ~col.isin(*lows)
    likes = [col.ilike(v) for v in values]
    if operator == "like":
        return reduce(lambda a, b: a | b, likes)
    return ~reduce(lambda a, b: a | b, likes)
