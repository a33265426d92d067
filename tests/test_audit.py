"""The audit: exact stratified samples, reconciliation statuses, totals and the JSON report."""

from __future__ import annotations

import hashlib
import json
import math
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ferry.functions.sampling import exact_rank
from ferry.operators import audit as A
from pyspark.sql import functions as F

AUDIT_SCHEMA = "schema_name string, table_name string, source_rows bigint, dest_rows bigint, missing_rows bigint, status string"


def md5(text: str) -> str:
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def expected_sample(tables, pct, seed):
    """Brute force: the schemas and tables a sample keeps, computed in plain Python."""
    schemas = sorted({(sid, s) for _, sid, s, _ in tables}, key=lambda x: (md5(f"{seed}:{x[1]}"), x[1], x[0]))
    n = len(schemas)
    kept = {sid for r, (sid, _) in enumerate(schemas, 1) if (r - 1) * 100 < n * pct or n == 1}
    out = set()
    for sid in kept:
        mine = sorted([t for t in tables if t[1] == sid], key=lambda t: (md5(f"{seed}:{t[2]}.{t[3]}"), t[3], t[0]))
        m = len(mine)
        out |= {t[0] for r, t in enumerate(mine, 1) if (r - 1) * 100 < m * pct or m == 1}
    return kept, out


catalogs = st.lists(
    st.tuples(st.integers(0, 6), st.sampled_from(["Clientes", "CLIENTES", "Año", "t", "T_1", "x y"])),
    min_size=0, max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(catalogs, st.integers(0, 100), st.integers(0, 99))
def test_samples_are_exact_and_match_brute_force(spark, rows, pct, seed):
    tables = [(i, sid, f"S{sid}" if sid % 2 else f"s{sid}", name) for i, (sid, name) in enumerate(rows)]
    df = spark.createDataFrame(tables, "object_id bigint, schema_id bigint, schema_name string, table_name string")
    schemas = df.select("schema_id", "schema_name").distinct()
    sampled = A.sample_schemas(schemas, pct, seed)
    drawn = A.sample_tables(sampled, df, pct, seed)
    kept, out = expected_sample(tables, pct, seed)
    assert {r.schema_id for r in sampled.collect()} == kept
    assert {r.object_id for r in drawn.collect()} == out
    again = A.sample_tables(A.sample_schemas(schemas.repartition(5), pct, seed), df.repartition(3), pct, seed)
    assert {r.object_id for r in again.collect()} == out


def test_exact_rank_spreads_a_hot_group_and_numbers_it_fully(spark):
    n = 5000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50).alias("g"),
        F.md5(F.col("id").cast("string")).alias("k"),
        F.col("id"),
    )
    ranked = exact_rank(df, "k", ["id"], within=["g"], digits=2).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append(r)
    for g, rows in by_group.items():
        assert sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
        assert all(r.group_size == len(rows) for r in rows)
        assert [r.id for r in sorted(rows, key=lambda r: r.rank)] == [r.id for r in sorted(rows, key=lambda r: (r.k, r.id))]


def test_empty_input_gives_an_empty_sample(spark):
    empty = spark.createDataFrame([], "schema_id bigint, schema_name string")
    assert A.sample_schemas(empty, 50).count() == 0


def test_reconcile_reports_short_excess_absent_and_ok(spark):
    src = spark.createDataFrame([("a", 5), ("b", 5), ("c", 5), ("d", 5)], "k string, row_count bigint")
    dst = spark.createDataFrame([("a", 5), ("b", 3), ("c", 9), ("z", 1)], "k string, row_count bigint")
    got = sorted(tuple(r) for r in A.reconcile_counts(src, dst, ["k"]).collect())
    assert got == [("a", 5, 5, 0, "ok"), ("b", 5, 3, 2, "short"), ("c", 5, 9, 4, "excess"), ("d", 5, None, 5, "absent")]


def test_reconcile_keys_counts_hot_keys_exactly(spark):
    src = spark.range(10000).select(F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("k"))
    dst = src.where(F.col("k") != "1").unionByName(src.where(F.col("k") == "2"))
    got = {r.k: tuple(r)[1:] for r in A.reconcile_keys(src, dst, ["k"]).collect()}
    want_src = Counter(r.k for r in src.collect())
    want_dst = Counter(r.k for r in dst.collect())
    for k, n in want_src.items():
        assert got[k][0] == n and (got[k][1] or 0) == want_dst.get(k, 0)


F7 = [
    ("sales", "lineitem", 60000, 60000, 0, "ok"),
    ("sales", "orders", 15000, 14850, 150, "short"),
    ("sales", "customer", 1500, 1530, 30, "excess"),
    ("geo", "region", 5, None, 5, "absent"),
]


def test_totals_count_a_missing_copy_as_zero(spark):
    audit = spark.createDataFrame(F7, AUDIT_SCHEMA)
    assert tuple(A.reconcile_totals(audit).first()) == (76505, 76380)


def test_report_json_is_compact_sorted_and_leaves_out_absent_copies(spark):
    audit = spark.createDataFrame(F7, AUDIT_SCHEMA)
    report = A.audit_report(audit).first().report
    assert report == (
        '{"destination_data":{"sales":{"customer":1530,"lineitem":60000,"orders":14850}},'
        '"source_data":{"geo":{"region":5},"sales":{"customer":1500,"lineitem":60000,"orders":15000}}}'
    )


def test_report_keeps_non_ascii_and_escapes_quotes(spark):
    rows = [("Año", 'ta"b', 1, None, 1, "absent"), ("Archivo Histórico", "ñandú", 2, 2, 0, "ok")]
    report = A.audit_report(spark.createDataFrame(rows, AUDIT_SCHEMA)).first().report
    assert "Histórico" in report and "ñandú" in report
    assert json.loads(report) == {
        "destination_data": {"Archivo Histórico": {"ñandú": 2}},
        "source_data": {"Año": {'ta"b': 1}, "Archivo Histórico": {"ñandú": 2}},
    }


def test_report_of_an_audit_without_copies(spark):
    report = A.audit_report(spark.createDataFrame([("s", "t", 3, None, 3, "absent")], AUDIT_SCHEMA)).first().report
    assert report == '{"destination_data":{},"source_data":{"s":{"t":3}}}'


def test_quota_preview(spark):
    schemas = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "schema_id bigint, schema_name string")
    tables = spark.createDataFrame([(i, 1) for i in range(100)] + [(100, 2)], "object_id bigint, schema_id bigint")
    got = sorted(tuple(r) for r in A.audit_quota(schemas, tables, 7).collect())
    assert got == [("a", 100, 7), ("b", 1, 1), ("c", 0, 0)]
    assert math.ceil(100 * 7 / 100) == 7


def test_counts_computed_by_the_source_are_taken_as_they_are(spark):
    tables = [("s", "A"), ("s", "B")]
    pushed = {"A": 7, "B": 0}
    got = A.count_source(
        spark, tables, read=lambda s, t: pytest.fail("rows must not be read"),
        count=lambda s, t: spark.createDataFrame([(pushed[t],)], "row_count long"),
    )
    assert sorted(tuple(r) for r in got.collect()) == [("s", "a", 7), ("s", "b", 0)]


def test_tables_that_differ_in_case_are_audited_as_one(spark):
    source = spark.createDataFrame([("S", "t", 10), ("S", "t", 3)], "schema_name string, table_name string, row_count long")
    copy = spark.createDataFrame([("S", "t", 3), ("S", "t", 3)], source.schema)
    audit = A.reconcile_counts(source, copy, ["schema_name", "table_name"])
    assert [tuple(r) for r in audit.collect()] == [("S", "t", 13, 3, 10, "short")]
    assert A.audit_report(audit).first().report == '{"destination_data":{"S":{"t":3}},"source_data":{"S":{"t":13}}}'
