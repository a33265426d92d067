"""Loads that would lose or change rows are refused, and the old rows stay. All rows are made up."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from ferry.__main__ import typed
from ferry.functions.predicates import name_filter
from ferry.operators import load
from ferry.operators.conform import table_checks
from ferry.plans import estate
from ferry.session import fresh_dir, unique_name


def plan(schema: str, table: str, *columns: tuple[str, str]) -> load.TablePlan:
    return load.TablePlan(schema, table, [(c, c.lower(), kind, True) for c, kind in columns])


def test_tables_that_share_a_target_are_all_refused(spark):
    schema = unique_name("twins")
    plans = {(schema, t): plan(schema, t, ("id", "bigint")) for t in ("Cuentas", "CUENTAS", "otra")}
    found = load.replicate_database(spark, lambda s, t: spark.range(3), plans, warehouse=fresh_dir(spark, "wh"))
    assert {r.table: r.status for r in found} == {"Cuentas": "refused", "CUENTAS": "refused", "otra": "loaded"}


def test_a_column_that_the_old_table_lacks_is_refused(spark):
    schema, where = unique_name("columns"), fresh_dir(spark, "wh")
    old = {(schema, "t"): plan(schema, "t", ("id", "bigint"))}
    new = {(schema, "t"): plan(schema, "t", ("id", "bigint"), ("extra", "int"))}
    load.replicate_database(spark, lambda s, t: spark.range(3), old, warehouse=where)
    rows = spark.range(9).withColumn("extra", F.lit(1))
    result = load.replicate_database(spark, lambda s, t: rows, new, warehouse=where)[0]
    assert result.status == "refused" and "extra" in result.problems[0][0]
    assert spark.table(f"{schema}.t").count() == 3


@pytest.mark.parametrize(("value", "source", "target", "bad"), [
    ("1.7", "double", "int", 1), ("2.0", "double", "int", 0), ("1.25", "decimal(5,2)", "decimal(5,1)", 1),
    ("123456789.12", "double", "float", 1), ("2024-05-01 10:00:00", "timestamp", "date", 1),
    ("2024-05-01 00:00:00", "timestamp", "date", 0), ("007", "string", "int", 0), ("x", "string", "int", 1),
])
def test_values_that_a_cast_would_change_are_counted(spark, value, source, target, bad):
    rows = spark.range(1).select(F.lit(value).cast(source).alias("v"))
    assert [r.bad_rows for r in table_checks(rows, [], {"v": target}).collect()] == [bad]


def test_an_hour_that_the_session_zone_skips_is_refused(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        rows = spark.sql("select timestamp_ntz'2021-03-28 02:30:00' as v")
        assert table_checks(rows, [], {"v": "timestamp"}).first().bad_rows == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_names_that_differ_only_in_case_collide():
    assert load.TablePlan("s", "t", [("2020", "C_2020", "int", True), ("C_2020", "c_2020", "int", True)]).collisions() == ["c_2020"]


def test_an_empty_text_filters_nothing():
    assert name_filter("schema_name", "") is None and name_filter("schema_name", [""]) is None


def test_command_line_arguments_get_their_parameters_types():
    assert typed(lambda a, b: None, "a", "25") == "25"
    assert typed(estate.sample_tables, "pct", "25") == 25


def test_an_older_copy_does_not_count_as_published(spark, sf0001):
    mount = fresh_dir(spark, "mount")
    spark.range(5).write.parquet(f"{mount}/contabilidad/movimientos")
    audit = {r.table_name: r.status for r in estate.migrate_estate(spark, sf0001, mount).collect()}
    assert audit["movimientos"] == "absent"


def rebuild(spark, schema, read, plans, where):
    def reload(prefix):
        new = {key: dataclasses.replace(p, prefix=prefix) for key, p in plans.items()}
        return load.replicate_database(spark, read, new, warehouse=where, partitions={(schema, "parts"): ["id"]})

    return load.rebuild_database(spark, [schema], reload, confirm=True)


def test_a_rebuild_replaces_all_tables_or_none(spark):
    schema, where = unique_name("rebuilt"), fresh_dir(spark, "wh")
    old = {(schema, t): plan(schema, t, ("id", "bigint")) for t in ("t", "gone")}
    load.replicate_database(spark, lambda s, t: spark.range(3), old, warehouse=where)
    spark.sql(f"CREATE VIEW {schema}.seen AS SELECT 1 AS one")
    new = {(schema, t): plan(schema, t, ("id", "bigint"), ("more", "string")) for t in ("t", "parts", "seen")}
    good = spark.range(5).selectExpr("id", "'x' as more")
    bad = good.selectExpr("'no number' as id", "more")
    known = {d.name for d in spark.catalog.listDatabases()}
    with pytest.raises(load.LoadRefused, match="nothing was replaced.*\\.t "):
        rebuild(spark, schema, lambda s, t: bad if t == "t" else good, new, where)
    assert spark.table(f"{schema}.t").count() == spark.table(f"{schema}.gone").count() == 3
    for _ in range(2):
        assert rebuild(spark, schema, lambda s, t: good, new, where)
        assert {t.name for t in spark.catalog.listTables(schema)} == {"t", "parts", "seen"}
        assert all(sorted(map(tuple, spark.table(f"{schema}.{t}").select("id", "more").collect())) == [(i, "x") for i in range(5)] for t in ("t", "parts", "seen"))
    assert load.partition_columns(spark, f"{schema}.parts") == ["id"]
    assert {d.name for d in spark.catalog.listDatabases()} == known


def test_a_rebuild_that_cannot_switch_a_table_puts_the_old_one_back(spark, monkeypatch):
    schema, where = unique_name("rebuilt"), fresh_dir(spark, "wh")
    plans = {(schema, "parts"): plan(schema, "parts", ("id", "bigint"), ("more", "string"))}
    read = lambda rows: lambda s, t: spark.range(rows).selectExpr("id", "'x' as more")
    load.replicate_database(spark, read(3), plans, warehouse=where)
    recover = type(spark.catalog).recoverPartitions
    monkeypatch.setattr(type(spark.catalog), "recoverPartitions", lambda self, name: 1 / 0 if name.startswith(f"`{schema}") else recover(self, name))
    with pytest.raises(ZeroDivisionError):
        rebuild(spark, schema, read(9), plans, where)
    assert spark.table(f"{schema}.parts").count() == 3 and [t.name for t in spark.catalog.listTables(schema)] == ["parts"]


def test_a_rebuild_tells_which_tables_did_not_load(spark):
    lost = [load.TableResult("sales", "orders", None, "failed", [("", "OSError", 0)])]
    with pytest.raises(load.LoadRefused, match="sales.orders"):
        load.rebuild_database(spark, [unique_name("gone")], lambda prefix: lost, confirm=True)
