"""The JDBC source quotes every identifier it sends, so spaces, keywords and numbers are safe.

No database is started: only the text the source would send is checked.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ferry.operators.split import key_predicates
from ferry.sources.jdbc import JdbcSource


def test_relations_are_quoted_in_the_source_dialect(spark):
    src = JdbcSource(spark, {"url": "jdbc:example://unused"})
    assert src.relation("Contabilidad", "Fecha Alta") == '"Contabilidad"."Fecha Alta"'
    assert src.relation('we"ird', "2020") == '"we""ird"."2020"'
    bracketed = JdbcSource(spark, {"url": "jdbc:example://unused"}, quote="`")
    assert bracketed.relation("select", "from") == "`select`.`from`"


@pytest.mark.parametrize(("kind", "value"), [
    ("long", lambda i: 10**15 * (i % 7) + i), ("decimal(20,2)", lambda i: Decimal(i) / 4), ("date", lambda i: dt.date(1999, 1, 1) + dt.timedelta(i)),
    ("timestamp_ntz", lambda i: dt.datetime(2020, 1, 1, 0, 0, 0, i) + dt.timedelta(hours=i)), ("long", lambda i: 5 if i % 3 else i)])
def test_each_row_goes_to_one_reader_whatever_was_sampled(spark, kind, value):
    rows = spark.createDataFrame([(value(i),) for i in range(1000)] + [(None,)] * 3, f"`a b` {kind}")
    for sampled, uneven in ((rows, 1.6), (rows.limit(7), 1000), (rows.where("false"), 1000)):
        parts = key_predicates(sampled, "`a b`", 8)
        met = rows.select(*[F.coalesce(F.expr(p), F.lit(False)).cast("int").alias(f"p{i}") for i, p in enumerate(parts)])
        assert met.where(" + ".join(met.columns) + " <> 1").isEmpty()
        sizes = met.agg(*[F.sum(c) for c in met.columns]).first()
        assert max(sizes) <= uneven * 1003 / 8 or kind == "long" and value(1) == 5
    assert len(key_predicates(rows, "`a b`", 1)) == 1


def test_texts_are_not_split_since_databases_sort_them_differently(spark):
    with pytest.raises(ValueError, match="string"):
        key_predicates(spark.createDataFrame([("a",)], "k string"), "k", 4)
