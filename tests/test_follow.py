"""References found in values, and copies that follow a stream. All rows are made up for the tests."""

from __future__ import annotations

import pytest

from ferry.operators.follow import follow_source, sides_by_month
from ferry.operators.references import find_references
from ferry.session import fresh_dir

KINDS = "id long, amount decimal(18,2), day date"


def test_references_match_values_not_widths_case_or_kinds(spark):
    parent = spark.createDataFrame([(1, "a", "1"), (2, "A", "2"), (3, "a ", "3")], "id long, `text key` string, digits string")
    child = spark.createDataFrame([(1, "a"), (1, "A"), (3, None), (None, "a")], "ref smallint, label string")
    found = {tuple(r)[:4]: tuple(r)[4:] for r in find_references({"p": parent, "c": child, "none": parent.where("false")}).collect()}
    assert found == {("c", "ref", "p", "id"): (3, 3, 3, 2), ("c", "label", "p", "text key"): (3, 3, 3, 2)}


def test_a_reference_may_be_broken_in_one_row_of_a_hundred(spark):
    parent = spark.range(1, 50)
    for broken, expected in ((1, [(100, 99, 49, 49)]), (2, [])):
        child = spark.range(100).selectExpr(f"if(id < {broken}, -5, id % 49 + 1) as ref")
        assert [tuple(r)[4:] for r in find_references({"p": parent, "c": child}).where("child_column = 'ref'").collect()] == expected


def test_tables_without_keys_or_fitting_columns_have_no_references(spark):
    twice = spark.createDataFrame([(1,), (1,)], "id int")
    assert find_references({"a": twice, "b": twice}).isEmpty()
    assert find_references({"a": spark.createDataFrame([(1.0,)], "x double")}).isEmpty()
    with pytest.raises(ValueError, match="no tables"):
        find_references({})


def test_a_followed_copy_takes_each_batch_once_and_late_rows_too(spark):
    source, copy, aside, progress = (fresh_dir(spark, name) for name in ("source", "copy", "aside", "progress"))

    def arrive(*rows):
        spark.createDataFrame(rows, "id long, amount string, day string").selectExpr("id", "cast(amount as decimal(18,2)) amount", "cast(day as date) day").write.mode("append").parquet(source)

    def follow():
        follow_source(spark.readStream.schema(KINDS).option("maxFilesPerTrigger", 1).parquet(source), copy, aside, progress, ["amount"], until_now=True)
        loaded, broken = (spark.read.schema(KINDS).parquet(path) for path in (copy, aside))
        return {str(r.month): tuple(r)[1:] for r in sides_by_month(loaded, broken, "day", "amount").selectExpr("month", "loaded_rows", "set_aside_rows", "cast(amount_total as double)").collect()}

    arrive((1, "1.50", "2024-03-31"), (1, "1.50", "2024-03-31"), (2, None, "2024-04-01"))
    assert follow() == follow() == {"2024-03-01": (2, 0, 3.0), "2024-04-01": (0, 1, None)}
    arrive((3, "2.00", "2023-01-09"), (4, None, "2024-03-05"))
    assert follow() == {"2023-01-01": (1, 0, 2.0), "2024-03-01": (2, 1, 3.0), "2024-04-01": (0, 1, None)}


def test_a_follower_that_fails_stops_and_says_so(spark):
    with pytest.raises(Exception):
        follow_source(spark.readStream.format("rate").load(), fresh_dir(spark, "copy"), fresh_dir(spark, "aside"), fresh_dir(spark, "progress"), ["no such column"])
    assert not spark.streams.active
