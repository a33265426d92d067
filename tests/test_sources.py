"""Sources: folder listings, file tables, exported estates and catalog edge cases."""

from __future__ import annotations

import os

import pytest

from ferry.operators import catalog as C
from ferry.sources.export import ExportedEstate
from ferry.sources.files import tables_in_folder


def test_file_tables_describe_their_columns(spark, sf0001):
    src = tables_in_folder(spark, sf0001, {"geo": ["region", "nation"]})
    cols = {(r.table_name, r.column_name, r.ordinal, r.data_type) for r in src.columns.collect()}
    assert ("region", "r_regionkey", 1, "int") in cols and ("nation", "n_name", 2, "string") in cols


def test_exports_get_their_catalog_names_by_position(spark, sf001):
    e = ExportedEstate(spark, sf001, {("Contabilidad", "Titulares"): "acct_holders"})
    assert e.read("Contabilidad", "Titulares").columns == [
        "TitularID", "Cuenta", "Nombre", "Sucursal", "Fecha Alta", "Saldo", "Activo"
    ]
    with pytest.raises(KeyError):
        e.read("Contabilidad", "Nada")


def test_pruning_ignores_objects_that_were_never_selected(spark):
    schemas = spark.createDataFrame([(1, "a"), (2, "b")], "schema_id bigint, schema_name string")
    tables = spark.createDataFrame(
        [(10, 1, "t", "USER_TABLE"), (20, 2, "u", "USER_TABLE"), (30, 9, "orphan", "USER_TABLE")],
        "object_id bigint, schema_id bigint, table_name string, type_desc string",
    )
    parts = spark.createDataFrame([(10, 0, 0), (20, 1, 0), (30, 0, 0), (99, 0, 0)], "object_id bigint, index_id int, rows bigint")
    selected = C.discover_tables(schemas, tables, schema_names="a")
    empty = C.find_empty_tables(schemas, tables, parts)
    assert {r.object_id for r in empty.collect()} == {10, 20}
    assert C.drop_empty_tables(selected, empty).count() == 0
    stored = spark.createDataFrame([("zzz", "never")], "schema_name string, table_name string")
    assert C.new_tables(selected, stored).count() == 1


def test_statistics_decide_emptiness_only_for_heap_and_clustered_rows(spark):
    schemas = spark.createDataFrame([(1, "a")], "schema_id bigint, schema_name string")
    tables = spark.createDataFrame(
        [(1, 1, "stale", "USER_TABLE"), (2, 1, "none", "USER_TABLE"), (3, 1, "v", "VIEW"), (4, 1, "full", "USER_TABLE")],
        "object_id bigint, schema_id bigint, table_name string, type_desc string",
    )
    parts = spark.createDataFrame(
        [(1, 0, 0), (1, 2, 500), (3, 0, 0), (4, 1, 0), (4, 1, 7)], "object_id bigint, index_id int, rows bigint"
    )
    assert [r.table_name for r in C.find_empty_tables(schemas, tables, parts).collect()] == ["stale"]
    assert [r.table_name for r in C.tables_without_statistics(schemas, tables, parts).collect()] == ["none"]
    summary = {r.schema_name: (r.table_count, r.table_names) for r in C.catalog_summary(
        C.discover_schemas(schemas, tables), C.discover_tables(schemas, tables, names="zzz")).collect()}
    assert summary == {"a": (0, []), None: (0, None)}
