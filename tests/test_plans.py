"""Physical plans: no Python in any job, and scans that read only the columns a job needs."""

from __future__ import annotations

import inspect
import re

import pytest

from ferry.operators.conform import enforce_not_null
from ferry.plans import estate, migration, shared


def _is_job(fn, module) -> bool:
    return (
        inspect.isfunction(fn)
        and fn.__module__ == module.__name__
        and not fn.__name__.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] in (["spark", "root"], ["spark", "folder"])
    )


JOBS = {name: fn for module in (estate, shared, migration) for name, fn in vars(module).items() if _is_job(fn, module)}
# Helpers, and jobs that need more than a folder.
SKIP = {"estate", "replicate_tables", "source_key_sums", "resume_copy", "finish_interrupted_copy"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def formatted(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(set(JOBS) - SKIP))
def test_jobs_run_without_python_in_the_plan(spark, sf0001, capsys, name):
    plan = formatted(JOBS[name](spark, sf0001), capsys)
    assert not [n for n in PYTHON_NODES if n in plan]


def test_not_null_check_reads_only_the_required_columns(spark, sf0001, capsys):
    e = estate.estate(spark, sf0001)
    checked = enforce_not_null(e.read(*estate.MOVEMENTS), estate.required_columns(e, *estate.MOVEMENTS))
    plan = formatted(checked, capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert len(schemas) == 1
    for col in ("movimientoid", "cuenta", "fecha_alta", "importe"):
        assert col in schemas[0]
    for col in ("descripcion", "observaciones", "firma", "hash_legado"):
        assert col not in schemas[0]


def test_the_pre_load_check_reads_only_columns_that_can_fail(spark, sf0001, capsys):
    from ferry.operators.conform import column_mapping, table_checks
    from ferry.operators.load import plan_tables

    e = estate.estate(spark, sf0001)
    plan = plan_tables(column_mapping(e.columns), [estate.MOVEMENTS])[estate.MOVEMENTS]
    required = [src for src, _, _, nullable in plan.columns if not nullable]
    targets = {src: typ for src, _, typ, _ in plan.columns}
    checks = formatted(table_checks(e.read(*estate.MOVEMENTS), required, targets), capsys)
    read_schema = [line for line in checks.splitlines() if "ReadSchema" in line][0]
    assert sorted(re.findall(r"(\w+):", read_schema.split("struct<")[1])) == [
        "cuenta", "fecha_alta", "importe", "movimientoid"
    ]


def test_the_destination_root_filter_reaches_the_listing_scan(spark, sf0001, capsys):
    plan = formatted(estate.stored_objects(spark, sf0001), capsys)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all("StringStartsWith(path,/mnt/replica/)" in line for line in pushed)


def test_per_id_diff_has_one_shuffle_and_no_join(spark, sf0001, capsys):
    plan = formatted(estate.diff_published_ids(spark, sf0001), capsys)
    tree = plan.split("\n\n")[0]
    assert tree.count("Exchange (") == 1
    assert "Join" not in plan
