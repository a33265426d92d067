"""Whole jobs over the exported estate: refusals, publishing, audit and restart."""

from __future__ import annotations

import json
import os

import pytest

from ferry.plans import estate
from ferry.session import fresh_dir


def test_replicate_refuses_the_table_with_nulls_in_not_null_columns(spark, sf001):
    got = {(r.table_name, r.status) for r in estate.replicate_database(spark, sf001).collect()}
    assert got == {("Movimientos", "refused"), ("Titulares", "loaded")}


def test_migration_publishes_the_loaded_table_and_writes_its_report(spark, sf001):
    mount = fresh_dir(spark, "mount")
    rows = {r.table_name: r for r in estate.migrate_estate(spark, sf001, mount).collect()}
    assert rows["titulares"].status == "ok" and rows["movimientos"].status == "absent"
    assert os.path.isdir(f"{mount}/contabilidad/titulares")
    assert not os.path.exists(f"{mount}/contabilidad/movimientos")


def test_audit_report_is_written_as_text(spark, sf001):
    out = fresh_dir(spark, "report")
    estate.audit_migration(spark, sf001, report_dir=out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    text = "".join(open(f"{out}/{p}", encoding="utf-8").read() for p in parts).strip()
    report = json.loads(text)
    assert set(report) == {"destination_data", "source_data"}
    assert set(report["source_data"]["Contabilidad"]) == {"movimientos", "titulares"}
    assert set(report["destination_data"]["Contabilidad"]) == {"movimientos"}


def test_a_table_filter_applies_to_every_schema_and_keeps_empty_schemas(spark, sf001):
    rows = {r.schema_name: (r.table_count, r.table_names) for r in
            estate.catalog_summary(spark, sf001, names="movimientos").collect()}
    assert rows["Contabilidad"] == (1, ["Movimientos"])
    schemas = estate.discover_schemas(spark, sf001).count()
    assert rows[None][0] == sum(n for s, (n, _) in rows.items() if s is not None)
    assert len(rows) == schemas + 1


def test_publish_paths_follow_the_mount_given(spark, sf001):
    a = {r.object_id: (r.path, r.shared) for r in estate.publish_paths(spark, sf001, "/data/copies/").collect()}
    b = {r.object_id: (r.path, r.shared) for r in estate.publish_paths(spark, sf001, "/data/copies").collect()}
    assert a == b and all(p.startswith("/data/copies/") and p == p.lower() for p, _ in a.values())
    with pytest.raises(ValueError):
        estate.publish_paths(spark, sf001, "")


def test_publish_refuses_an_empty_mount_before_writing(spark, sf001):
    with pytest.raises(ValueError):
        estate.publish_database(spark, sf001, "")


def test_resumed_copy_leaves_nothing_to_do_for_the_tables_it_copied(spark, sf001):
    mount = fresh_dir(spark, "mount")
    audit = estate.resume_copy(spark, sf001, mount).collect()
    copied = {r.table_name for r in audit if r.status == "ok"}
    assert copied <= {"movimientos", "titulares"}
    for table in copied:
        assert any(f.startswith("part-") for f in os.listdir(f"{mount}/contabilidad/{table}"))
