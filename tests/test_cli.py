"""The command line runs any job over a folder and writes or shows its result."""

from __future__ import annotations

import pytest

from ferry.__main__ import jobs, main
from ferry.session import fresh_dir


def test_every_job_is_offered():
    names = set(jobs())
    assert {"migrate_estate", "audit_migration", "copy_sales_schema", "discover_tables", "diff_published_ranges"} <= names
    assert "estate" not in names


def test_a_job_writes_its_result(spark, sf0001):
    out = fresh_dir(spark, "cli")
    assert main(["discover_tables", sf0001, "--arg", "names=Movimientos", "--out", out], spark=spark) == 0
    rows = spark.read.parquet(out).collect()
    assert [(r.schema_name, r.table_name) for r in rows] == [("Contabilidad", "Movimientos")]


def test_a_malformed_argument_is_refused(spark, sf0001):
    with pytest.raises(SystemExit):
        main(["discover_tables", sf0001, "--arg", "names"], spark=spark)
