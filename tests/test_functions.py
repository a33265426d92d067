"""Column rules: target names, target types, name filters and sample quotas."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ferry.functions.names import folder_path, mount_root, quoted, target_name
from ferry.functions.predicates import name_filter
from ferry.functions.sampling import check_pct, quota
from ferry.functions.types import target_type

NAME_CASES = [
    ("AÑO", "ano"),
    ("Pingüino", "pinguino"),
    ("2020", "C_2020"),
    ("-5", "C_-5"),
    ("1_000", "C_1_000"),
    ("01", "C_01"),
    (" 42 ", "C_ 42 "),
    ("1__0", "1__0"),
    ("1.5", "1.5"),
    ("2020Año", "2020ano"),
    ("Français", "français"),
    ("Fecha Alta", "fecha alta"),
    ("Última Modificación", "ultima modificacion"),
]


def names_of(spark, values, replacements=None):
    df = spark.createDataFrame([(v,) for v in values], "n string")
    return [r[0] for r in df.select(target_name("n", replacements)).collect()]


def test_target_names(spark):
    got = names_of(spark, [a for a, _ in NAME_CASES])
    assert got == [b for _, b in NAME_CASES]


def test_custom_replacements_replace_the_accent_map_and_chain(spark):
    assert names_of(spark, ["Año Alta"], [(" ", "_")]) == ["año_alta"]
    assert names_of(spark, ["a"], [("a", "b"), ("b", "c")]) == ["c"]
    assert names_of(spark, ["2020"], [("2", "x")]) == ["C_2020"]


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet="abcÁÉÍÓÚÑñüÜ 0123456789_-", min_size=1, max_size=8))
def test_upper_and_lower_case_give_the_same_name(spark, text):
    assert names_of(spark, [text])[0] == names_of(spark, [text.upper()])[0] == names_of(spark, [text.lower()])[0]


def python_target_name(name: str) -> str:
    """The naming rule in plain Python, as a brute-force statement to compare with."""
    low = name.lower()
    if re.fullmatch(r"[ \t\n\r\f\v]*[+-]?[0-9]+(_[0-9]+)*[ \t\n\r\f\v]*", low):
        return "C_" + low
    return low.translate(str.maketrans("áéíóúäëïöüñ", "aeiouaeioun"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aAñÑüÜçÇé É 0129_+-.\t`", min_size=0, max_size=10), min_size=1, max_size=20))
def test_target_names_match_the_rule_stated_in_python(spark, names):
    assert names_of(spark, names) == [python_target_name(n) for n in names]


def test_quoting_doubles_backticks():
    assert quoted("a`b") == "`a``b`"
    assert quoted("fecha alta") == "`fecha alta`"


def test_mount_rule():
    assert folder_path("/mnt/x/", "Ventas", "Clientes") == folder_path("/mnt/x", "Ventas", "Clientes") == "/mnt/x/ventas/clientes"
    for bad in ("", "   ", "/"):
        with pytest.raises(ValueError):
            mount_root(bad)


TYPE_CASES = [
    ("char", None, None, "string"),
    ("varchar", None, None, "string"),
    ("nvarchar", None, None, "string"),
    ("bit", None, None, "boolean"),
    ("tinyint", 3, 0, "smallint"),
    ("smallint", 5, 0, "smallint"),
    ("int", 10, 0, "int"),
    ("bigint", 19, 0, "bigint"),
    ("float", 53, None, "double"),
    ("numeric", 12, 2, "decimal(12,2)"),
    ("decimal", 38, 10, "decimal(38,10)"),
    ("date", None, None, "date"),
    ("datetime", None, None, "timestamp"),
    ("varbinary", None, None, "binary"),
    ("xml", None, None, None),
    ("money", 19, 4, None),
    ("datetime2", None, None, None),
]


def test_target_types(spark):
    df = spark.createDataFrame([c[:3] for c in TYPE_CASES], "data_type string, numeric_precision int, numeric_scale int")
    assert [r[0] for r in df.select(target_type()).collect()] == [c[3] for c in TYPE_CASES]


@pytest.mark.parametrize(
    "source, target, can_fail",
    [
        ("int", "int", False), ("smallint", "bigint", False), ("bigint", "int", True), ("float", "double", False),
        ("double", "float", True), ("timestamp_ntz", "timestamp", True), ("string", "int", True),
        ("int", "string", False), ("decimal(18,2)", "decimal(20,2)", False), ("decimal(18,2)", "decimal(18,3)", True),
        ("decimal(18,2)", "decimal(18,1)", True), ("int", "decimal(10,0)", False), ("bigint", "decimal(18,0)", True),
        ("double", "decimal(38,10)", True), ("binary", "boolean", True),
    ],
)
def test_which_casts_can_fail(source, target, can_fail):
    from ferry.functions.types import cast_can_fail

    assert cast_can_fail(source, target) is can_fail


def test_type_overrides(spark):
    df = spark.createDataFrame([("money", 19, 4), ("tinyint", 3, 0)], "data_type string, numeric_precision int, numeric_scale int")
    got = [r[0] for r in df.select(target_type(by_type={"money": "decimal(19,4)", "tinyint": "tinyint"})).collect()]
    assert got == ["decimal(19,4)", "tinyint"]


def test_name_filters(spark):
    df = spark.createDataFrame([("Ventas",), ("VENTAS",), ("dbo",), ("Ventas_2",)], "n string")

    def pick(names, op):
        pred = name_filter("n", names, op)
        return sorted(r[0] for r in (df if pred is None else df.where(pred)).collect())

    assert pick(None, "in") == pick((), "in") == ["VENTAS", "Ventas", "Ventas_2", "dbo"]
    assert pick("ventas", "in") == ["VENTAS", "Ventas"]
    assert pick(("ventas",), "in") == ["VENTAS", "Ventas"]
    assert pick(["dbo", "VENTAS"], "not in") == ["Ventas_2"]
    assert pick("dbo", "=") == ["dbo"]
    assert pick("dbo", "<>") == ["VENTAS", "Ventas", "Ventas_2"]
    assert pick("ven%", "like") == ["VENTAS", "Ventas", "Ventas_2"]
    assert pick("ventas__", "like") == ["Ventas_2"]
    assert pick("ventas_", "like") == []
    assert pick("ven%", "not like") == ["dbo"]
    assert pick(F.col("n") == "dbo", "in") == ["dbo"]
    with pytest.raises(ValueError):
        name_filter("n", "x", "between")


QUOTA_CASES = [(1, 0, 1), (10, 0, 0), (10, 25, 3), (14, 100, 14), (100, 7, 7), (0, 50, 0), (3, 34, 2)]


def test_quotas(spark):
    df = spark.createDataFrame([(n, p) for n, p, _ in QUOTA_CASES], "n bigint, p int")
    got = [df.where((F.col("n") == n) & (F.col("p") == p)).select(quota(F.col("n"), p)).first()[0] for n, p, _ in QUOTA_CASES]
    assert got == [q if n else 0 for n, _, q in QUOTA_CASES]


@pytest.mark.parametrize("bad", [-1, 101, 150, 2.5, "10", True])
def test_percentage_must_be_0_to_100(bad):
    with pytest.raises(ValueError):
        check_pct(bad)


def test_table_columns_are_renamed_and_collisions_refused(spark):
    from ferry.operators.conform import normalize_table

    df = spark.createDataFrame([(1, 2, 3)], "`AÑO` int, `2020` int, `Fecha Alta` int")
    assert normalize_table(df).columns == ["ano", "C_2020", "fecha alta"]
    with pytest.raises(ValueError, match="ano"):
        normalize_table(spark.createDataFrame([(1, 2)], "`Año` int, `ano` int"))


def test_columns_of_unwanted_types_are_left_out_of_the_scan(spark, sf001, capsys):
    from ferry.operators.conform import select_columns_by_type

    lineitem = spark.read.parquet(f"{sf001}/lineitem.parquet")
    cols = spark.createDataFrame(
        [(c, i, t) for i, (c, t) in enumerate(lineitem.dtypes, 1)], "column_name string, ordinal_position int, data_type string"
    )
    kept = select_columns_by_type(lineitem, cols, "double")
    assert kept.columns == [c for c, t in lineitem.dtypes if t != "double"]
    capsys.readouterr()
    kept.explain(mode="formatted")
    read_schema = [line for line in capsys.readouterr().out.splitlines() if "ReadSchema" in line]
    assert read_schema and "l_quantity" not in read_schema[0] and "l_orderkey" in read_schema[0]
