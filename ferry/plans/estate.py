"""Jobs over an exported source estate: discovery, planning, copy, publish and audit.

Each job takes a Spark session and the folder holding the estate's exports, and returns a
DataFrame. The estate's catalog views are read once per job; row exports exist for the tables
listed in ``ESTATE_ROWS``, and an earlier run's published copies for those in
``ESTATE_PUBLISHED``. Jobs that write use a fresh folder under the session's shared folder.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.names import folder_path, mount_root
from ferry.functions.types import MAPPED_TYPES
from ferry.operators import audit as A
from ferry.operators import catalog as C
from ferry.operators import compare as X
from ferry.operators import conform as T
from ferry.operators import destination as D
from ferry.operators import load as W
from ferry.session import fresh_dir, unique_name
from ferry.sources.export import ExportedEstate

LOG = logging.getLogger("ferry")

# Source tables whose rows the estate exports, and the export file of each.
ESTATE_ROWS = {
    ("Contabilidad", "Movimientos"): "acct_movements",
    ("Contabilidad", "Titulares"): "acct_holders",
}
# Copies published by an earlier run, by lower-cased (schema, table) folder, and their export file.
ESTATE_PUBLISHED = {("contabilidad", "movimientos"): "pub_movements"}

ESTATE_SCHEMA = "Contabilidad"
MOVEMENTS = ("Contabilidad", "Movimientos")
DEFAULT_MOUNT = "/mnt/replica/"
AUDIT_PCT = 100
SAMPLE_PCT = 25
SEED = 42
# Candidate partition columns of the movements table, by catalog name.
PARTITION_CANDIDATES = ("Sucursal", "Cuenta", "AÑO")
# The movements table declares Importe NOT NULL, yet its rows hold NULLs; publishing it as it
# is requires relaxing that one check.
RELAXED_FOR_PUBLISH = {MOVEMENTS: ("Importe",)}


def estate(spark: SparkSession, root: str) -> ExportedEstate:
    return ExportedEstate(spark, root, ESTATE_ROWS)


def _export(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _published_path(root: str, schema: str, table: str) -> str | None:
    name = ESTATE_PUBLISHED.get((schema.lower(), table.lower()))
    return f"{root.rstrip('/')}/{name}.parquet" if name else None


def _tables(e: ExportedEstate, **filters) -> DataFrame:
    return C.discover_tables(e.schemas, e.tables, **filters)


# --- discovery -------------------------------------------------------------------------------


def discover_schemas(spark: SparkSession, root: str, names=None, op: str = "in") -> DataFrame:
    """Schemas owning at least one table or view, optionally filtered by name."""
    e = estate(spark, root)
    return C.discover_schemas(e.schemas, e.tables, names, op)


def discover_tables(spark: SparkSession, root: str, schema_names=None, names=None, op: str = "in") -> DataFrame:
    """Tables and views of the selected schemas."""
    e = estate(spark, root)
    return _tables(e, schema_names=schema_names, names=names, op=op).select(
        "object_id", "schema_name", "table_name", "type_desc"
    )


def discover_columns(spark: SparkSession, root: str, types=None, op: str = "not in") -> DataFrame:
    """Columns of the discovered tables, optionally leaving some data types out."""
    e = estate(spark, root)
    return C.discover_columns(e.columns, _tables(e), types, op)


def find_empty_tables(spark: SparkSession, root: str) -> DataFrame:
    """Base tables whose statistics say they hold no rows."""
    e = estate(spark, root)
    return C.find_empty_tables(e.schemas, e.tables, e.partitions)


def drop_empty_tables(spark: SparkSession, root: str) -> DataFrame:
    """Discovered tables and views without the empty base tables."""
    e = estate(spark, root)
    empty = C.find_empty_tables(e.schemas, e.tables, e.partitions)
    return C.drop_empty_tables(_tables(e), empty).select("object_id", "schema_name", "table_name", "type_desc")


def new_schemas(spark: SparkSession, root: str, mount: str = DEFAULT_MOUNT) -> DataFrame:
    """Discovered schemas with no folder at the destination yet."""
    e = estate(spark, root)
    found = C.discover_schemas(e.schemas, e.tables)
    return C.new_schemas(found, D.schema_folders(e.listing, mount)).select("schema_id", "schema_name")


def new_tables(spark: SparkSession, root: str, mount: str = DEFAULT_MOUNT) -> DataFrame:
    """Discovered tables with no folder at the destination yet."""
    e = estate(spark, root)
    return C.new_tables(_tables(e), D.table_folders(e.listing, mount)).select("object_id", "schema_name", "table_name")


def catalog_summary(spark: SparkSession, root: str, names=None, op: str = "in") -> DataFrame:
    """Per discovered schema its table count and sorted names, plus a grand total."""
    e = estate(spark, root)
    schemas = C.discover_schemas(e.schemas, e.tables)
    return C.catalog_summary(schemas, _tables(e, names=names, op=op))


def orphan_objects(spark: SparkSession, root: str) -> DataFrame:
    """Objects whose owning schema is missing from the catalog."""
    e = estate(spark, root)
    return C.orphan_objects(e.schemas, e.tables)


def tables_without_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Base tables that the empty-table check cannot judge."""
    e = estate(spark, root)
    return C.tables_without_statistics(e.schemas, e.tables, e.partitions)


def table_row_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Statistics-based size of each base table, without reading it."""
    e = estate(spark, root)
    return C.table_row_estimates(e.schemas, e.tables, e.partitions)


def schema_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Schemas that would share one destination folder."""
    return C.schema_name_collisions(estate(spark, root).schemas)


def table_name_problems(spark: SparkSession, root: str) -> DataFrame:
    """Tables whose names are unusable as target names or collide once lower-cased."""
    return C.table_name_problems(_tables(estate(spark, root)))


def publish_paths(spark: SparkSession, root: str, mount: str = DEFAULT_MOUNT) -> DataFrame:
    """Destination folder of every discovered table, flagging shared folders."""
    return C.publish_paths(_tables(estate(spark, root)), mount)


def audit_quota(spark: SparkSession, root: str, pct: int = SAMPLE_PCT) -> DataFrame:
    """Per schema: tables and how many an audit of ``pct`` percent would sample."""
    e = estate(spark, root)
    return A.audit_quota(C.discover_schemas(e.schemas, e.tables), _tables(e), pct)


def discover_catalog(spark: SparkSession, root: str, schema_names=None, names=None, types=None,
                     mount: str = DEFAULT_MOUNT) -> DataFrame:
    """The copy work list: columns of selected, non-empty, not yet stored tables with targets."""
    e = estate(spark, root)
    # Each catalog view is scanned once; discovery and pruning reuse the cached rows.
    schemas, tables, partitions = e.schemas.cache(), e.tables.cache(), e.partitions
    found = C.discover_tables(schemas, tables, schema_names=schema_names, names=names).cache()
    found_counts = found.agg(F.count_distinct("schema_id").alias("s"), F.count(F.lit(1)).alias("t")).first()
    LOG.info("discovered %d schemas and %d tables or views", found_counts.s, found_counts.t)
    kept = C.drop_empty_tables(found, C.find_empty_tables(schemas, tables, partitions))
    kept = C.new_tables(kept, D.table_folders(e.listing, mount))
    cols = T.column_mapping(e.columns)
    keys = kept.select(F.col("schema_name").alias("table_schema"), "table_name")
    cols = cols.join(keys, ["table_schema", "table_name"], "left_semi")
    if types:
        cols = cols.where(~F.col("data_type").isin(*types))
    return cols.select(
        F.col("table_schema").alias("schema_name"),
        "table_name",
        "column_name",
        F.col("ordinal_position").cast("int").alias("ordinal"),
        "data_type",
        "nullable",
        "target_name",
        "target_type",
    )


# --- conforming ------------------------------------------------------------------------------


def normalize_columns(spark: SparkSession, root: str, replacements=None) -> DataFrame:
    """Target name of every catalog column."""
    cols = estate(spark, root).columns
    return T.normalize_columns(cols, replacements).select("table_schema", "table_name", "column_name", "target_name")


def conform_types(spark: SparkSession, root: str, by_type=None, by_column=None) -> DataFrame:
    """Target type and nullability of every catalog column."""
    cols = estate(spark, root).columns
    return T.conform_types(cols, by_type, by_column).select(
        "table_schema", "table_name", "column_name", "data_type", "target_type", "nullable"
    )


def column_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Columns of one table that would merge under one target name."""
    return T.column_name_collisions(estate(spark, root).columns)


def unmapped_columns(spark: SparkSession, root: str) -> DataFrame:
    """Columns whose source type has no target type."""
    return T.unmapped_columns(estate(spark, root).columns)


def type_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Columns and tables per source type, with the target type family."""
    return T.type_inventory(estate(spark, root).columns)


def target_table_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Target column definitions of every discovered table."""
    e = estate(spark, root)
    return T.target_table_schemas(_tables(e), e.columns)


def required_columns(e: ExportedEstate, schema: str, table: str) -> list[str]:
    """Catalog names of the NOT NULL columns of one table, in ordinal order."""
    rows = (
        e.columns.where((F.col("table_schema") == schema) & (F.col("table_name") == table) & (F.col("is_nullable") == "NO"))
        .select("column_name", "ordinal_position")
        .collect()
    )
    return [r.column_name for r in sorted(rows, key=lambda r: r.ordinal_position)]


def enforce_not_null(spark: SparkSession, root: str, load: bool = True) -> DataFrame:
    """NULLs per NOT NULL column of the movements table, and the load decision they imply.

    Any NULL refuses the load: nothing is written and earlier target rows stay. Without
    violations (and with ``load``) the table is loaded.
    """
    e = estate(spark, root)
    counts = T.enforce_not_null(e.read(*MOVEMENTS), required_columns(e, *MOVEMENTS))
    rows = counts.collect()
    bad = [(r.column_name, r.null_rows) for r in rows if r.null_rows]
    if bad:
        LOG.warning("%s.%s refused: NULLs in NOT NULL columns %s", *MOVEMENTS, bad)
    elif load:
        replicate_tables(spark, root, [MOVEMENTS])
    return spark.createDataFrame(rows, counts.schema)


def extract_table(spark: SparkSession, root: str, schema: str = MOVEMENTS[0], table: str = MOVEMENTS[1]) -> DataFrame:
    """Every row of one source table, projected to the columns the copy can carry.

    Columns of unmapped types are left out of the scan; the rest keep their catalog names.
    """
    e = estate(spark, root)
    cols = e.columns.where((F.col("table_schema") == schema) & (F.col("table_name") == table))
    return T.select_columns_by_type(e.read(schema, table), cols, list(MAPPED_TYPES), "in")


def partition_column_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether candidate partition columns of the movements table can be partition values."""
    return T.partition_column_check(estate(spark, root).read(*MOVEMENTS), PARTITION_CANDIDATES)


# --- destination -----------------------------------------------------------------------------


def stored_objects(spark: SparkSession, root: str, mount: str = DEFAULT_MOUNT) -> DataFrame:
    """Table folders at the destination with their data files, bytes and last change."""
    return D.stored_objects(estate(spark, root).listing, mount)


def stale_destination_tables(spark: SparkSession, root: str, mount: str = DEFAULT_MOUNT) -> DataFrame:
    """Table folders whose table is no longer at the source."""
    e = estate(spark, root)
    return D.stale_destination_tables(e.listing, _tables(e), mount)


def incomplete_copies(spark: SparkSession, root: str, mount: str = DEFAULT_MOUNT) -> DataFrame:
    """Table folders left without data files by a stopped copy."""
    return D.incomplete_copies(estate(spark, root).listing, mount)


def changed_since_copy(spark: SparkSession, root: str, mount: str = DEFAULT_MOUNT) -> DataFrame:
    """Copied tables whose source definition changed after the copy."""
    e = estate(spark, root)
    return D.changed_since_copy(e.listing, _tables(e), mount)


def resume_migration(spark: SparkSession, root: str, mount: str = DEFAULT_MOUNT, copy_to: str | None = None) -> DataFrame:
    """Tables a restarted migration still has to copy, per the destination listing.

    The run then copies the listed tables whose rows are available to ``copy_to`` (a fresh
    folder by default), replacing any interrupted folder there, and audits what it copied.
    """
    todo = D.tables_to_resume(*_estate_views(spark, root), mount)
    for r in resume_copy(spark, root, copy_to or fresh_dir(spark, "mount"), mount).collect():
        LOG.info("resumed %s.%s: %s source rows, %s copied (%s)", r.schema_name, r.table_name,
                 r.source_rows, r.dest_rows, r.status)
    return todo


def _estate_views(spark: SparkSession, root: str):
    e = estate(spark, root)
    return e.schemas, e.tables, e.partitions, e.listing


# --- comparisons of the movements table and its published copy -------------------------------


def find_repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Movements that occur more than once, identical in every column."""
    return X.find_repeated_rows(_export(spark, root, ESTATE_ROWS[MOVEMENTS]), "movimientoid")


def diff_published_ids(spark: SparkSession, root: str) -> DataFrame:
    """Movement ids whose number of rows differs between source and published copy."""
    src = _export(spark, root, ESTATE_ROWS[MOVEMENTS])
    pub = _export(spark, root, ESTATE_PUBLISHED[("contabilidad", "movimientos")])
    return X.diff_key_counts(src, pub, "movimientoid")


def diff_published_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive movement ids that the published copy lacks or holds too often."""
    src = _export(spark, root, ESTATE_ROWS[MOVEMENTS])
    pub = _export(spark, root, ESTATE_PUBLISHED[("contabilidad", "movimientos")])
    return X.diff_ranges(src, pub, "movimientoid")


def approx_distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct movement ids on both sides of the copy."""
    src = _export(spark, root, ESTATE_ROWS[MOVEMENTS])
    pub = _export(spark, root, ESTATE_PUBLISHED[("contabilidad", "movimientos")])
    return X.approx_distinct_keys([("source", src), ("copy", pub)], "movimientoid")


def detect_source_drift(spark: SparkSession, root: str) -> DataFrame:
    """Rows lost in the copy versus rows the source gained or lost after the copy."""
    src = _export(spark, root, ESTATE_ROWS[MOVEMENTS])
    pub = _export(spark, root, ESTATE_PUBLISHED[("contabilidad", "movimientos")])
    return X.source_drift(src, pub, "movimientoid")


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per account at the source and in the published copy."""
    src = _export(spark, root, ESTATE_ROWS[MOVEMENTS])
    pub = _export(spark, root, ESTATE_PUBLISHED[("contabilidad", "movimientos")])
    return A.reconcile_keys(src, pub, ["cuenta"])


def published_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Columns and types of the published movements copy against the catalog's definition."""
    e = estate(spark, root)
    schema, table = MOVEMENTS
    mapping = T.column_mapping(
        e.columns.where((F.col("table_schema") == schema) & (F.col("table_name") == table))
    ).where(F.col("target_type").isNotNull())
    plan = sorted(mapping.select("ordinal_position", "target_name").collect())
    expected = mapping.select(F.col("target_name").alias("column_name"), F.col("target_type").alias("expected_type"))
    pub = _export(spark, root, ESTATE_PUBLISHED[("contabilidad", "movimientos")])
    actual = X.actual_columns(spark, pub, [r.target_name for r in plan])
    return X.published_schema_check(expected, actual)


def statistics_drift(spark: SparkSession, root: str) -> DataFrame:
    """Statistics estimates against exact counts for the tables with row exports."""
    e = estate(spark, root)
    counts = A.count_source(spark, sorted(ESTATE_ROWS), e.read_export, table_label=str)
    ids = C.known_tables(e.schemas, e.tables).select("schema_name", "table_name", "object_id")
    actual = counts.join(ids, ["schema_name", "table_name"]).select(
        "object_id", "table_name", F.col("row_count").alias("actual_rows")
    )
    # The tables with row exports are known base tables, so their heap and clustered statistics
    # are their estimates; only the partition statistics need to be read.
    return X.statistics_drift(C.row_statistics(e.partitions), actual)


# --- the audit -------------------------------------------------------------------------------


def sample_schemas(spark: SparkSession, root: str, pct: int = SAMPLE_PCT, seed: int = SEED) -> DataFrame:
    """A reproducible sample of the discovered schemas."""
    e = estate(spark, root)
    return A.sample_schemas(C.discover_schemas(e.schemas, e.tables), pct, seed)


def sample_tables(spark: SparkSession, root: str, pct: int = SAMPLE_PCT, seed: int = SEED) -> DataFrame:
    """The same share of the tables of each sampled schema."""
    e = estate(spark, root)
    sampled = A.sample_schemas(C.discover_schemas(e.schemas, e.tables), pct, seed)
    return A.sample_tables(sampled, _tables(e), pct, seed)


def count_source(spark: SparkSession, root: str) -> DataFrame:
    """Exact row count of each audited source table."""
    return A.count_source(spark, sorted(ESTATE_ROWS), estate(spark, root).read_export)


def _audited(spark: SparkSession, root: str, pct: int, seed: int) -> list[tuple[str, str]]:
    """Sampled tables that have row exports (a short list, collected)."""
    e = estate(spark, root)
    sampled = A.sample_schemas(C.discover_schemas(e.schemas, e.tables), pct, seed)
    drawn = A.sample_tables(sampled, _tables(e), pct, seed)
    available = e.available()
    return sorted((r.schema_name, r.table_name) for r in drawn.join(available, ["schema_name", "table_name"]).collect())


def count_destination(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each audited table's published copy, NULL when there is none."""
    absent = fresh_dir(spark, "no-copy")
    return A.count_destination(
        spark, sorted(ESTATE_ROWS), absent, locate=lambda s, t: _published_path(root, s, t) or folder_path(absent, s, t)
    )


def _audit(spark: SparkSession, root: str, pct: int = AUDIT_PCT, seed: int = SEED) -> DataFrame:
    tables = _audited(spark, root, pct, seed)
    absent = fresh_dir(spark, "no-copy")
    src = A.count_source(spark, tables, estate(spark, root).read_export)
    dst = A.count_destination(
        spark, tables, absent, locate=lambda s, t: _published_path(root, s, t) or folder_path(absent, s, t)
    )
    return A.reconcile_counts(src, dst, ["schema_name", "table_name"]).cache()


def audit_migration(spark: SparkSession, root: str, pct: int = AUDIT_PCT, seed: int = SEED,
                    report_dir: str | None = None) -> DataFrame:
    """Sample, count both sides, reconcile per table, total, and write the JSON report."""
    audit = _audit(spark, root, pct, seed)
    A.write_report(A.audit_report(audit), report_dir or fresh_dir(spark, "audit-report"))
    totals = A.reconcile_totals(audit).first()
    LOG.info("audit totals: %d source rows, %d destination rows", totals.source_rows, totals.dest_rows)
    return audit


def reconcile_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total rows at the source and at the destination over the audited tables."""
    return A.reconcile_totals(_audit(spark, root))


def audit_report(spark: SparkSession, root: str) -> DataFrame:
    """The audit's JSON payload; also written as a text file."""
    report = A.audit_report(_audit(spark, root))
    A.write_report(report, fresh_dir(spark, "audit-report"))
    return report


# --- copy, publish and migrate ---------------------------------------------------------------


def _work_list(e: ExportedEstate, schema: str = ESTATE_SCHEMA) -> list[tuple[str, str]]:
    """Base tables of ``schema`` whose rows are available.

    Rows that are there are copied even when stale statistics call the table empty.
    """
    found = C.discover_tables(e.schemas, e.tables, schema_names=schema, schema_op="=").where(
        F.col("type_desc") == C.BASE_TABLE
    )
    rows = found.join(e.available(), ["schema_name", "table_name"]).select("schema_name", "table_name").collect()
    return sorted({(r.schema_name, r.table_name) for r in rows})


def _sizes(spark: SparkSession, e: ExportedEstate, plans) -> dict | None:
    """Statistics row estimates of the planned tables, to start the largest first.

    Ordering only speeds a run up, so an estate exported without partition statistics is
    copied in work-list order.
    """
    if len(plans) < 2:
        return None
    keys = spark.createDataFrame(sorted(plans), "schema_name string, table_name string")
    try:
        estimates = C.table_row_estimates(e.schemas, e.tables, e.partitions).join(keys, ["schema_name", "table_name"])
        return {(r.schema_name, r.table_name): r.estimated_rows for r in estimates.collect()}
    except AnalysisException:
        return None


def _replicate(spark: SparkSession, e: ExportedEstate, warehouse: str, relax=None, pairs=None, mount: str | None = None, prefix: str = ""):
    """Check and load tables; with ``mount`` their files go straight to the published folders.

    Such tables get a target schema of their own run, as an existing table would keep its old place.
    """
    prefix = f"{unique_name('run')}_" if mount else prefix
    plans = W.plan_tables(T.column_mapping(e.columns), _work_list(e) if pairs is None else pairs, prefix)
    for p in plans.values():
        if p.unmapped:
            LOG.info("%s.%s: columns of unmapped types left out: %s", p.schema, p.table, p.unmapped)
    results = W.replicate_database(
        spark, e.read, plans, relax_not_null=relax, warehouse=warehouse, sizes=_sizes(spark, e, plans), mount=mount
    )
    for r in results:
        for column, check, bad in r.problems:
            LOG.warning("%s.%s refused: %s fails %s in %d rows", r.schema, r.table, column, check, bad)
    return results


def replicate_tables(spark: SparkSession, root: str, pairs, warehouse: str | None = None, relax=None, prefix: str = ""):
    """Check and load the given source tables of the estate, into schemas named with ``prefix``; one result per table."""
    return _replicate(spark, estate(spark, root), warehouse or fresh_dir(spark, "warehouse"), relax, sorted(pairs), prefix=prefix)


def replicate_database(spark: SparkSession, root: str) -> DataFrame:
    """Copy every table of the estate's schema into typed target tables, refusing unsafe ones."""
    e = estate(spark, root)
    results = _replicate(spark, e, fresh_dir(spark, "warehouse"))
    return W.results_frame(spark, results)


def publish_database(spark: SparkSession, root: str, mount: str | None = None, fmt: str = W.DEFAULT_FORMAT) -> DataFrame:
    """Load the estate's tables, then publish them as ``fmt`` folders under ``mount``."""
    target = mount if mount is not None else fresh_dir(spark, "mount")
    mount_root(target)
    e = estate(spark, root)
    results = _replicate(spark, e, fresh_dir(spark, "warehouse"), relax=RELAXED_FOR_PUBLISH)
    loaded = [(r.schema, r.table) for r in results if r.status == "loaded"]
    return W.publish_database(spark, loaded, target, fmt)


def migrate_estate(spark: SparkSession, root: str, mount: str | None = None) -> DataFrame:
    """Discover, copy, publish and audit the estate's schema; one audit row per table."""
    target = mount if mount is not None else fresh_dir(spark, "mount")
    mount_root(target)
    e = estate(spark, root)
    results = _replicate(spark, e, fresh_dir(spark, "warehouse"), mount=target)
    loaded = [(r.schema, r.table) for r in results if r.status == "loaded"]
    tables = sorted((r.schema, r.table) for r in results)
    src = A.count_source(spark, tables, e.read_export)
    dst = A.count_destination(spark, loaded, target)
    audit = A.reconcile_counts(src, dst, ["schema_name", "table_name"]).cache()
    A.write_report(A.audit_report(audit), fresh_dir(spark, "audit-report"))
    return audit


def resume_copy(spark: SparkSession, root: str, mount: str, listing_root: str = DEFAULT_MOUNT) -> DataFrame:
    """Finish a stopped migration: copy and publish the tables still to do, then audit them.

    The to-do list is ``resume_migration``'s, limited to tables whose rows are available; a
    folder left by a stopped copy is replaced by the new copy. One audit row per copied table.
    """
    mount_root(mount)
    e = estate(spark, root)
    todo = D.tables_to_resume(e.schemas, e.tables, e.partitions, e.listing, listing_root)
    rows = todo.join(e.available(), ["schema_name", "table_name"]).select("schema_name", "table_name").collect()
    pairs = sorted({(r.schema_name, r.table_name) for r in rows})
    results = _replicate(spark, e, fresh_dir(spark, "warehouse"), pairs=pairs, mount=mount)
    loaded = [(r.schema, r.table) for r in results if r.status == "loaded"]
    src = A.count_source(spark, pairs, e.read_export)
    dst = A.count_destination(spark, loaded, mount)
    return A.reconcile_counts(src, dst, ["schema_name", "table_name"])
