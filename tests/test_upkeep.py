"""Upkeep of a destination: new tables, sampled audits, typed texts and refreshed copies. All rows are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from ferry.operators.fingerprint import differing_ranges, same_rows
from ferry.operators.infer import FORMS, as_text
from ferry.operators.load import LoadRefused
from ferry.plans import upkeep
from ferry.session import fresh_dir
from ferry.sources.frames import FrameTables
from ferry.sources.listing import mounted_tables


def files_of(path: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}


def test_a_second_run_copies_nothing_and_changes_no_file(spark):
    mount = fresh_dir(spark, "mount")
    frames = {("Sales", "New"): spark.range(5), ("Sales", "Stopped"): spark.range(3), ("Sales", "None"): spark.range(0), ("geo", "x"): spark.range(2)}
    source = FrameTables(spark, frames, {("Sales", "None"): 0, ("geo", "x"): 7})
    os.makedirs(f"{mount}/sales/stopped")
    first = {r.table_name: tuple(r)[2:] for r in upkeep.migrate_new_tables(source, mount).collect()}
    assert first == {"New": ("copied", 5, 5, "stored"), "Stopped": ("stored", 3, None, "stored"), "None": ("empty", 0, None, "empty"), "x": ("copied", 2, 2, "stored")}
    assert {tuple(r) for r in mounted_tables(spark, mount).collect()} == {("sales", "new"), ("sales", "stopped"), ("geo", "x")}
    before = files_of(mount)
    assert {r.action for r in upkeep.migrate_new_tables(source, mount).collect()} == {"stored", "empty"} and files_of(mount) == before


def test_a_sampled_audit_reports_damage_and_is_the_same_for_a_seed(spark):
    mount, report = fresh_dir(spark, "mount"), fresh_dir(spark, "report")
    source = FrameTables(spark, {("s", f"t{i}"): spark.range(i + 1) for i in range(6)})
    for i in range(5):
        spark.range(i if i % 2 else i + 1).write.parquet(f"{mount}/s/t{i}")
    whole = {r.table_name: r.status for r in upkeep.audit_sample(spark, source, mount, 100, report=report).collect()}
    assert whole == {"t0": "ok", "t1": "short", "t2": "ok", "t3": "short", "t4": "ok", "t5": "absent"}
    assert '"source_data":{"s":{"t0":1,' in spark.read.text(report).first()[0]
    half = [sorted(upkeep.audit_sample(spark, source, mount, 50, seed=9).collect()) for _ in range(2)]
    assert half[0] == half[1] and len(half[0]) == 3


TEXTS = {
    "smallint": ["1", "-32768", None], "int": ["40000", "0"], "bigint": ["2147483648"], "decimal(4,2)": ["12.50", "-0.05"], "decimal(2,2)": ["0.05", "0.00"],
    "decimal(38,1)": ["1" * 37 + ".5"], "date": ["2024-02-29", "0001-01-01"], "timestamp": ["2024-02-29 01:02:03.000004"], "string": [None, None],
}
ODD_TEXTS = ["007", "+7", " 7", "-0", "", "-0.00", "1" * 38 + ".5", "2023-02-29", "2024-2-1", "2024-02-29 01:02:03", "1e3", ".5", "5.", "9" * 20, "NaN"]


def test_only_texts_in_the_form_of_a_type_are_converted_to_it(spark):
    """A text that cannot be cast costs an exception, so it must not get that far; whatever a type writes must."""
    texts = {"bigint": ["-9223372036854775808", "0"], "date": ["0001-01-01", "+10000-01-01", "-0044-03-15"], "timestamp": ["2024-02-29 01:02:03.000004", "0001-01-01 00:00:00.000000"]}
    for kind, values in texts.items():
        df = spark.createDataFrame([(t,) for t in values], "t string")
        assert df.where(as_text(F.col("t").cast(kind), kind) == F.col("t")).count() == df.where(F.col("t").rlike(FORMS[kind])).count() == len(values)
        others = spark.createDataFrame([(t,) for k, v in texts.items() if k != kind for t in [*v, "word", "1.5", ""]], "t string")
        assert others.where(F.col("t").rlike(FORMS[kind])).isEmpty()


def test_differing_ranges_cover_every_difference_and_little_else(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(-(10**12), 10**12), rng.choice(["a", "b", None]), rng.choice([0.5, None, float("nan")])) for _ in range(3000)]
    kinds = "id long, t string, x double"
    source = spark.createDataFrame([*rows, (None, "n", 1.0)], kinds)
    assert same_rows(source, source.repartition(7)) and not differing_ranges(source, source.repartition(5), "id")
    changed = {rows[5][0], rows[900][0]}
    copy = spark.createDataFrame([(i, "changed" if i in changed else t, x) for i, t, x in rows[1:]] + [(None, "n", 1.0)], kinds)
    ranges = differing_ranges(source, copy, "id", branches=64, narrow=10)
    assert all(any(a <= i <= b for a, b in ranges) for i in changed | {rows[0][0]}) and len(ranges) == 3 and all(b - a < 10 for a, b in ranges)
    assert differing_ranges(source, source.where("id is not null"), "id") == [None] and not same_rows(source, copy)
    # A value that moves to another column, and one row in place of another, are differences.
    one, two = spark.createDataFrame([(1, "a", None), (1, "a", None)], "id long, t string, u string"), spark.createDataFrame([(1, None, "a"), (1, "a", None)], "id long, t string, u string")
    assert not same_rows(one, two) and differing_ranges(one, two, "id") and differing_ranges(one.where("false"), two, "id") and not differing_ranges(one.where("false"), one.where("false"), "id")
