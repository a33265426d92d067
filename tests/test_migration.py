"""Migrations of a selection, quarantine, repairs and id ranges, on small rows made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ferry.operators.catalog import preflight
from ferry.operators.repair import finish_copies, repair_partitions
from ferry.operators.split import id_ranges
from ferry.plans import estate, migration
from ferry.session import fresh_dir
from ferry.sources.listing import folder_state


def files_of(path: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.startswith("part-")}


def test_selection_leaves_out_overrides_and_partitions_columns(spark, sf001):
    mount = fresh_dir(spark, "mount")
    rows = migration.migrate_selection(spark, sf001, mount=mount).collect()
    columns = {r.column_name: r for r in rows if r.table_name == "movimientos"}
    assert "importe" not in columns and columns["hash legado"].column_type == "string"
    assert [name for name, r in columns.items() if r.is_partition] == ["ano"]
    source = spark.read.parquet(f"{sf001}/acct_movements.parquet")
    filled = source.select([F.count(c) for c in ("ano", "sucursal", "hash_legado", "c_2020")]).first()
    assert tuple(columns[c].filled_rows for c in ("ano", "sucursal", "hash legado", "C_2020")) == tuple(filled)
    assert any(f.startswith("ano=") for f in os.listdir(f"{mount}/contabilidad/movimientos"))
    again = migration.migrate_selection(spark, sf001, mount=mount).collect()
    assert sorted(again) == sorted(rows)


def test_a_selection_that_matches_nothing_gives_no_rows(spark, sf001):
    assert migration.migrate_selection(spark, sf001, schemas=("nowhere",)).count() == 0


def test_partition_column_with_empty_strings_is_refused(spark, sf001):
    e, mount = estate.estate(spark, sf001), fresh_dir(spark, "mount")
    _, (result,) = migration.migrate(
        spark, e, mount, tables="titulares", partitions={("Contabilidad", "Titulares"): ("Sucursal",)},
        read=lambda *pair: e.read(*pair).fillna("", ["Sucursal"]))
    assert result.status == "refused" and "empty strings" in result.problems[0][0] and not files_of(mount)


def test_quarantined_rows_keep_their_values_and_name_the_violated_columns(spark, sf001):
    aside = fresh_dir(spark, "quarantine")
    migration.migrate_with_quarantine(spark, sf001, quarantine=aside).collect()
    rows = spark.read.parquet(f"{aside}/contabilidad/movimientos")
    assert {tuple(r.violated_columns) for r in rows.collect()} == {("Importe",)}
    ids = {r[0] for r in rows.select("source_row.MovimientoID").collect()}
    source = spark.read.parquet(f"{sf001}/acct_movements.parquet").where("importe is null")
    assert ids == {r.movimientoid for r in source.collect()}


@pytest.mark.parametrize(("ids", "ranges"), [
    ([*range(500), *range(10**12, 10**12 + 500)], 16), ([7] * 900 + list(range(100)), 16), ([3, 3, 5, 9], 16), (list(range(10)), 10), ([], 4)])
def test_id_ranges_cover_every_row_evenly(spark, ids, ranges):
    df = spark.createDataFrame([(i,) for i in [*ids, None]], "id long")
    rows = sorted(id_ranges(df, "id", ranges).collect())
    assert [r.range_no for r in rows] == list(range(1, min(ranges, len(set(ids))) + 1))
    for r in rows:
        assert r.first_id in ids and r.last_id in ids and r.rows == sum(r.first_id <= i <= r.last_id for i in ids)
    assert sum(r.rows for r in rows) == len(ids)
    assert all(r.rows <= 1.5 * len(ids) / ranges + max(map(ids.count, set(ids))) for r in rows)


def test_only_unfinished_copies_are_written(spark):
    mount = fresh_dir(spark, "mount")
    one, two = spark.range(1), spark.range(2)
    one.write.parquet(f"{mount}/s/kept")
    os.makedirs(f"{mount}/s/stopped/_temporary/0")
    open(f"{mount}/s/stopped/_temporary/0/part-0", "w").close()
    assert folder_state(spark, f"{mount}/s/stopped") == "interrupted"
    tables = {("S", "Kept"): two, ("S", "Stopped"): two, ("S", "New"): two}
    first = {tuple(r) for r in finish_copies(spark, mount, tables).collect()}
    assert first == {("s", "kept", "kept", 2, 1), ("s", "stopped", "redone", 2, 2), ("s", "new", "copied", 2, 2)}
    stored = files_of(mount)
    assert {r.action for r in finish_copies(spark, mount, tables).collect()} == {"kept"} and files_of(mount) == stored


def test_only_differing_partitions_are_rewritten(spark):
    path = fresh_dir(spark, "copy")
    kinds = "x int, part string"
    source = spark.createDataFrame([(1, "a b+c"), (2, "short"), (2, "short"), (3, None), (4, "new")], kinds)
    spark.createDataFrame([(1, "a b+c"), (2, "short"), (9, None), (5, "gone %20+"), (5, "gone too")], kinds).write.partitionBy("part").parquet(path)
    sound = files_of(f"{path}/part=a b+c")
    got = {tuple(r) for r in repair_partitions(source, path, "part").collect()}
    assert got == {("a b+c", 1, 1, 1, False), ("short", 2, 1, 2, True), (None, 1, 1, 1, True), ("new", 1, 0, 1, True), ("gone %20+", 0, 1, 0, True), ("gone too", 0, 1, 0, True)}
    assert sound and files_of(f"{path}/part=a b+c") == sound
    assert not any(r.rewritten for r in repair_partitions(source, path, "part").collect())


def test_preflight_names_every_reason(spark):
    tables = spark.createDataFrame([(1, "S", "ok"), (2, "S", "T"), (3, "s", "t"), (4, "S", "a b")], "object_id long, schema_name string, table_name string")
    columns = spark.createDataFrame(
        [("S", "ok", "a", "int", "int"), ("S", "ok", "b", "decimal", None), ("S", "T", "a", "int", "int"), ("S", "T", "A", "xml", None), ("S", "a b", "a", "int", "int")],
        "table_schema string, table_name string, target_name string, data_type string, target_type string")
    got = {r.object_id: (r.ready, r.reasons) for r in preflight(tables, columns).collect()}
    assert got == {1: (True, []), 2: (False, ["column_collision", "shared_target", "unmapped_type"]), 3: (False, ["no_columns", "shared_target"]), 4: (False, ["unusable_name"])}
