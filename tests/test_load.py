"""Loading and publishing: typed tables, by-name overwrites, refusals that keep old rows."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from ferry.operators import load as W
from ferry.operators.conform import partition_column_check, rank_partition_columns
from ferry.session import fresh_dir, unique_name

ORDERS_DDL = ("o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
              "o_orderdate timestamp_ntz, o_orderpriority string")


@pytest.fixture()
def schema(spark):
    name = unique_name("load_test")
    W.ensure_schema(spark, name, f"{fresh_dir(spark, 'wh')}/{name}.db")
    return name


@pytest.fixture(scope="module")
def orders(spark, sf001):
    return spark.read.parquet(f"{sf001}/orders.parquet")


def test_partitioned_load_keeps_every_value_in_its_column(spark, schema, orders):
    name = f"{schema}.orders"
    written = W.load_partitioned(spark, orders, name, ORDERS_DDL, ["o_orderstatus"])
    assert written == orders.count()
    back = spark.table(name)
    assert sorted(r[0] for r in back.select("o_orderstatus").distinct().collect()) == ["F", "O", "P"]
    assert back.select(*orders.columns).exceptAll(orders).count() == 0
    assert orders.exceptAll(back.select(*orders.columns)).count() == 0


def test_format_is_applied_to_partitioned_tables(spark, schema, orders):
    name = f"{schema}.orders_orc"
    W.load_partitioned(spark, orders, name, ORDERS_DDL, ["o_orderstatus"], fmt="orc")
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()[1]
    files = glob.glob(f"{location.replace('file:', '')}/**/part-*", recursive=True)
    assert files and all(f.endswith(".orc") for f in files)


def test_overwrite_replaces_rows_so_a_rerun_adds_no_duplicates(spark, schema, orders):
    name = f"{schema}.orders_rerun"
    W.load_table(spark, orders, name, ORDERS_DDL)
    W.load_table(spark, orders, name, ORDERS_DDL)
    assert spark.table(name).count() == orders.count()
    W.load_table(spark, orders.where("o_orderstatus = 'F'"), name, ORDERS_DDL)
    assert [r[0] for r in spark.table(name).select("o_orderstatus").distinct().collect()] == ["F"]


def test_overwrite_matches_columns_by_name(spark, schema, orders):
    name = f"{schema}.orders_by_name"
    W.load_table(spark, orders, name, ORDERS_DDL)
    shuffled = orders.select(*reversed(orders.columns))
    W.overwrite_table(shuffled, name)
    assert spark.table(name).exceptAll(orders).count() == 0


def test_refused_load_keeps_the_old_rows(spark, schema, orders):
    name = "orders_nn"
    plan = W.TablePlan(schema, name, [(c, c, t, c != "o_custkey") for c, t in orders.dtypes])
    assert W.replicate_table(spark, lambda s, t: orders, plan).status == "loaded"
    broken = orders.withColumn("o_custkey", F.when(F.col("o_orderkey") % 1000 == 0, None).otherwise(F.col("o_custkey")))
    result = W.replicate_table(spark, lambda s, t: broken, plan)
    assert result.status == "refused" and result.rows_written is None
    assert result.problems == [("o_custkey", "not_null", 15)]
    assert spark.table(f"{schema}.{name}").where("o_custkey is null").count() == 0
    assert spark.table(f"{schema}.{name}").count() == orders.count()


def test_values_that_do_not_fit_are_refused(spark, schema):
    df = spark.createDataFrame([(1, "200"), (2, "x")], "id bigint, v string")
    plan = W.TablePlan(schema, "fits", [("id", "id", "bigint", True), ("v", "v", "smallint", True)])
    result = W.replicate_table(spark, lambda s, t: df, plan)
    assert result.status == "refused" and result.problems == [("v", "fits_type", 1)]


def test_a_table_that_cannot_be_read_fails_alone(spark, schema, orders):
    good = W.TablePlan(schema, "good", [(c, c, t, True) for c, t in orders.dtypes])
    broken = W.TablePlan(schema, "broken", [("x", "x", "int", True)])

    def read(s, t):
        if t == "broken":
            raise ValueError("export has other columns")
        return orders

    results = {r.table: r.status for r in W.replicate_database(spark, read, {(schema, "good"): good, (schema, "broken"): broken})}
    assert results == {"good": "loaded", "broken": "failed"}
    assert spark.table(f"{schema}.good").count() == orders.count()


def test_the_largest_tables_start_first(spark, schema):
    df = spark.createDataFrame([(1,)], "id bigint")
    plans = {(schema, t): W.TablePlan(schema, t, [("id", "id", "bigint", True)]) for t in ("a", "b", "c")}
    started = []

    def read(s, t):
        started.append(t)
        return df

    results = W.replicate_database(spark, read, plans, threads=1, sizes={(schema, "b"): 900, (schema, "c"): 50})
    assert started == ["b", "c", "a"]
    assert [r.table for r in results] == ["a", "b", "c"]


def test_colliding_names_are_refused_before_reading(spark, schema):
    plan = W.TablePlan(schema, "collide", [("Año", "ano", "int", True), ("ano", "ano", "int", True)])
    result = W.replicate_table(spark, lambda s, t: pytest.fail("must not read"), plan)
    assert result.status == "refused" and result.problems[0][:2] == ("ano", "name_collision")


def test_empty_tables_read_back_with_their_schema(spark, schema, orders):
    empty = orders.limit(0)
    for parts in ([], ["o_orderstatus"]):
        name = f"{schema}.empty_{len(parts)}"
        W.load_table(spark, empty, name, ORDERS_DDL, partition_by=parts)
        assert spark.table(name).count() == 0
        assert sorted(spark.table(name).columns) == sorted(orders.columns)


def test_partition_values_keep_strings_and_refuse_empty_ones(spark, schema):
    df = spark.createDataFrame([(1, "007"), (2, "1"), (3, "007")], "id bigint, code string")
    W.load_partitioned(spark, df, f"{schema}.codes", "id bigint, code string", ["code"])
    assert sorted(r[0] for r in spark.table(f"{schema}.codes").select("code").collect()) == ["007", "007", "1"]
    bad = spark.createDataFrame([(1, ""), (2, "a")], "id bigint, code string")
    assert [tuple(r) for r in partition_column_check(bad, ["code"]).collect()] == [("code", 2, 0, 1, False)]
    with pytest.raises(W.LoadRefused):
        W.load_partitioned(spark, bad, f"{schema}.bad_codes", "id bigint, code string", ["code"])


def test_partition_columns_are_ranked_by_their_largest_partition(spark):
    rows = spark.range(0, 6000, 1, 7).selectExpr(
        "id", "if(id % 3 = 0, null, id % 4) as `a b`", "cast(id % 5 as string) as code", "id % 2 = 0 as flag", "1 as one", "cast(id as double) as x",
        "if(id % 50 = 0, '', 'y') as blank", "if(id < 5950, 0, id) as skewed", "cast(null as date) as never")
    found = {r.column_name: tuple(r)[1:] for r in rank_partition_columns(rows, most=20).collect()}
    assert found == {
        "code": (5, 1200, 0, 0, True, 1), "a b": (5, 2000, 2000, 0, True, 2), "flag": (2, 3000, 0, 0, True, 3),
        "id": (None, None, 0, 0, False, None), "skewed": (None, None, 0, 0, False, None), "one": (1, 6000, 0, 0, False, None),
        "blank": (2, 5880, 0, 120, False, None), "never": (1, 6000, 6000, 0, False, None)}
    assert {(r.partitions, r.usable) for r in rank_partition_columns(rows.limit(0)).collect()} == {(0, False)}
    with pytest.raises(ValueError):
        rank_partition_columns(rows.select("x"))


def test_publish_paths_ignore_a_trailing_slash_and_refuse_an_empty_mount(spark, schema, orders):
    W.load_table(spark, orders, f"{schema}.orders_pub", ORDERS_DDL)
    mount = fresh_dir(spark, "mount")
    a = W.publish_database(spark, [(schema, "orders_pub")], mount).collect()
    b = W.publish_database(spark, [(schema, "orders_pub")], mount + "/").collect()
    assert a == b and a[0].path == f"{mount}/{schema}/orders_pub" and a[0].rows == orders.count()
    with pytest.raises(ValueError):
        W.publish_database(spark, [(schema, "orders_pub")], "")


def test_rebuild_does_nothing_without_confirmation(spark, schema, orders):
    W.load_table(spark, orders, f"{schema}.keep", ORDERS_DDL)
    assert not W.rebuild_database(spark, [schema], lambda prefix: pytest.fail("must not reload"))
    assert spark.table(f"{schema}.keep").count() == orders.count()
    other = unique_name("other")
    W.ensure_schema(spark, other, f"{fresh_dir(spark, 'wh')}/{other}.db")
    W.load_table(spark, orders.limit(3), f"{other}.t", ORDERS_DDL)
    reloaded = []
    assert W.rebuild_database(spark, [schema, "no_such_schema"], lambda prefix: reloaded.append(True), confirm=True)
    assert reloaded == [True]
    assert not spark.catalog.databaseExists(schema)
    assert spark.table(f"{other}.t").count() == 3


def test_a_hot_partition_value_is_written_by_several_tasks(spark, schema):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        rows = spark.range(0, 200000, 1, 8).select(
            F.when(F.col("id") % 3 == 0, "hot").otherwise((F.col("id") % 20).cast("string")).alias("code"),
            F.col("id"),
            F.sha2(F.col("id").cast("string"), 256).alias("pad"),
        )
        name = f"{schema}.skewed"
        W.load_partitioned(spark, rows, name, "code string, id bigint, pad string", ["code"])
    finally:
        spark.conf.set(key, before)
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()[1]
    hot = glob.glob(f"{location.replace('file:', '')}/code=hot/part-*")
    assert len(hot) > 1
    assert spark.table(name).count() == 200000
