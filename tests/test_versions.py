"""Replacing copies as a whole, and loading tables in one pass. All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ferry.operators import load
from ferry.operators.conform import table_checks
from ferry.session import fresh_dir, unique_name


def failing(rows):
    """The same rows, but reading the last of them stops the job."""
    return rows.select(F.when(F.col("id") >= 90, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))


def ids(df) -> tuple[int, int]:
    return tuple(df.agg(F.count("*"), F.sum("id")).first())


@pytest.fixture()
def schema(spark):
    name = unique_name("versions_test")
    load.ensure_schema(spark, name, f"{fresh_dir(spark, 'wh')}/{name}.db")
    return name


def test_a_failed_overwrite_keeps_the_old_rows(spark, schema):
    name = f"{schema}.t"
    load.load_table(spark, spark.range(10), name, "id bigint")
    with pytest.raises(Exception, match="stopped"):
        load.overwrite_table(failing(spark.range(0, 100, 1, 4)), name)
    assert ids(spark.table(name)) == (10, 45)
    load.overwrite_table(spark.table(name).where("id > 7"), name)
    assert ids(spark.table(name)) == (2, 17)


@pytest.mark.parametrize(("text", "target", "bad"), [
    ("1.25", "decimal(2,1)", 1), ("1.20", "decimal(2,1)", 0), ("123456789.12", "float", 1), ("0.1", "float", 0), ("0.1", "double", 0),
    ("0.1234567890123456", "double", 0), ("1234567890.123456789", "double", 1), ("2024-05-01 10:00:00", "date", 1), ("2024-05-01", "date", 0), ("1.5", "int", 1),
])
def test_texts_that_a_cast_would_alter_are_refused(spark, text, target, bad):
    rows = spark.range(1).select(F.lit(text).alias("v"))
    assert [r.bad_rows for r in table_checks(rows, [], {"v": target}).collect()] == [bad]


def test_a_decimal_without_precision_refuses_its_table(spark, schema):
    columns = "table_schema string, table_name string, column_name string, ordinal_position int, data_type string, target_name string, target_type string, nullable boolean"
    mapping = spark.createDataFrame([(schema, "t", "id", 1, "int", "id", "int", True), (schema, "t", "Saldo", 2, "decimal", "saldo", None, True), (schema, "t", "x", 3, "xml", "x", None, True)], columns)
    plan = load.plan_tables(mapping, [(schema, "t")])[schema, "t"]
    result = load.replicate_table(spark, lambda s, t: pytest.fail("must not read"), plan)
    assert result.status == "refused" and result.problems == [("Saldo", "no_precision", 0)] and plan.unmapped == [("x", "xml")]
