"""Loading tables into Spark and publishing them as folders.

A table is copied in one pass over its source: its columns are planned from the catalog mapping, and
its rows are checked while they are written to a staging folder (NOT NULL violations and values that do
not fit their target type). A sound copy then becomes the target table; a table that fails a check is
refused and its staged rows are deleted, so the previous target rows survive. Tables are independent,
so they are copied as concurrent Spark jobs.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferry.functions.names import TABLE_NAME_BAD, folder_path, quoted
from ferry.functions.types import DECIMAL_TYPES
from ferry.operators.conform import sql_text, conform_table, row_checks
from ferry.session import unique_name
from ferry.sources import storage
from ferry.sources.published import read_copy
from ferry.sources.versions import is_versioned, replace_copy

LOG = logging.getLogger("ferry")

DEFAULT_FORMAT = "parquet"
COPY_THREADS = 4

RESULT_SCHEMA = "schema_name string, table_name string, rows_written bigint, status string"


class LoadRefused(Exception):
    """A table cannot be copied without losing or corrupting data."""


@dataclass
class TablePlan:
    """How one source table maps to its target table."""

    schema: str
    table: str
    columns: list[tuple[str, str, str, bool]] = field(default_factory=list)  # source, target, type, nullable
    unmapped: list[tuple[str, str]] = field(default_factory=list)  # source, data_type
    unsized: list[str] = field(default_factory=list)  # decimals whose precision or scale the catalog lacks
    prefix: str = ""  # of the target schema's name, to keep one run's tables apart from another's

    @property
    def target_schema(self) -> str:
        return f"{self.prefix}{self.schema.lower()}"

    @property
    def target(self) -> str:
        return f"{quoted(self.target_schema)}.{quoted(self.table.lower())}"

    def collisions(self) -> list[str]:
        seen: dict[str, int] = {}
        for _, name, _, _ in self.columns:
            seen[name.lower()] = seen.get(name.lower(), 0) + 1
        return sorted(n for n, k in seen.items() if k > 1)

    def ddl(self) -> str:
        return ", ".join(
            f"{quoted(name)} {typ}{'' if nullable else ' NOT NULL'}" for _, name, typ, nullable in self.columns
        )


def plan_tables(mapping: DataFrame, pairs: Iterable[tuple[str, str]], prefix: str = "") -> dict[tuple[str, str], TablePlan]:
    """Column plans of the work list, from a catalog mapping (``column_mapping`` output).

    Only the mapping rows of the listed tables are collected: a few rows per table.
    """
    wanted = sorted(set(pairs))
    plans = {p: TablePlan(*p, prefix=prefix) for p in wanted}
    if not wanted:
        return plans
    keys = mapping.sparkSession.createDataFrame(wanted, "table_schema string, table_name string")
    rows = (
        mapping.join(keys, ["table_schema", "table_name"], "left_semi")
        .select("table_schema", "table_name", "column_name", "ordinal_position", "data_type",
                "target_name", "target_type", "nullable")
        .collect()
    )
    for r in sorted(rows, key=lambda r: (r.table_schema, r.table_name, r.ordinal_position)):
        plan = plans[(r.table_schema, r.table_name)]
        if r.target_type is None and r.data_type in DECIMAL_TYPES:
            plan.unsized.append(r.column_name)
        elif r.target_type is None:
            plan.unmapped.append((r.column_name, r.data_type))
        else:
            plan.columns.append((r.column_name, r.target_name, r.target_type, bool(r.nullable)))
    return plans


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create the target schema if absent, with its tables under ``location`` when given."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}{where}")


def create_table(spark: SparkSession, name: str, ddl: str, fmt: str = DEFAULT_FORMAT,
                 partition_by: Sequence[str] = (), location: str | None = None) -> None:
    """Create a typed table if it does not exist; an existing table keeps its definition.

    With ``location`` the table's files live there, so loading it publishes it.
    """
    parts = f" PARTITIONED BY ({', '.join(quoted(c) for c in partition_by)})" if partition_by else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt}{parts}{where}")


def own_folder(spark: SparkSession, name: str) -> str | None:
    """Where to put new files of a table that may move: an unpartitioned one inside its schema's folder.

    A table that was given another location, such as its published folder, must stay there.
    """
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name in ('Location', 'Database')").collect()}
    schema = spark.catalog.getDatabase(quoted(about["Database"])).locationUri.rstrip("/")
    if partition_columns(spark, name) or not about["Location"].startswith(f"{schema}/"):
        return None
    return f"{re.sub('[.]rows-[0-9a-f]{12}$', '', about['Location'].rstrip('/'))}.rows-{uuid.uuid4().hex[:12]}"


def point_table(spark: SparkSession, name: str, folder: str) -> None:
    """Let a table read its rows from ``folder`` from now on: one step in the catalog."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(folder)}")


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace all rows of an existing table, matching columns by name, not position.

    Refused, with the old rows untouched, when the table and ``df`` don't have the same columns. Where
    ``own_folder`` allows it, the rows go to a new folder and the table is pointed at it, so readers find the old
    rows or the new, also after a failed write; the old files are kept for queries that still read them.
    Other tables are overwritten in place.
    """
    spark = df.sparkSession
    table = spark.table(name).schema
    apart = sorted({c.lower() for c in table.names} ^ {c.lower() for c in df.columns})
    if apart:
        raise LoadRefused(f"columns that only the rows or only {name} has: {', '.join(apart)}")
    folder = own_folder(spark, name)
    if not folder:
        df.select([F.col(quoted(c)) for c in table.names]).write.insertInto(name, overwrite=True)
        return
    fmt = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Provider'").first().data_type
    try:
        df.select([F.col(quoted(f.name)).cast(f.dataType).alias(f.name) for f in table]).write.format(fmt).save(folder)
        point_table(spark, name, folder)
    except BaseException:
        storage.remove_own(spark, folder)
        raise


def spread_by(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by partition value, so each value is written as few, well-sized files.

    The ``rebalance`` hint hash-partitions on the partition columns and lets adaptive execution
    split a partition that grew too large (a value holding a third of the rows is written by
    many tasks) and merge small ones. Placement depends only on the rows, so a retried task
    writes the same rows again.
    """
    return df.hint("rebalance", *[quoted(c) for c in partition_by])


def check_partition_values(df: DataFrame, partition_by: Sequence[str]) -> None:
    """Refuse partition columns holding empty strings, which would read back as NULL."""
    strings = [c for c in partition_by if dict(df.dtypes).get(c) == "string"]
    if not strings:
        return
    counts = df.agg(*[F.count_if(F.col(quoted(c)) == F.lit("")).alias(f"_{i}") for i, c in enumerate(strings)]).first()
    bad = [c for i, c in enumerate(strings) if counts[f"_{i}"]]
    if bad:
        raise LoadRefused(f"partition columns with empty strings: {', '.join(bad)}")


def load_table(spark: SparkSession, df: DataFrame, name: str, ddl: str, fmt: str = DEFAULT_FORMAT,
               partition_by: Sequence[str] = (), location: str | None = None) -> int:
    """Create ``name`` if absent and replace its rows with ``df``; return the rows written.

    The rows written are counted on the stored table, which for columnar formats reads only
    file footers.
    """
    check_partition_values(df, partition_by)
    create_table(spark, name, ddl, fmt, partition_by, location)
    overwrite_table(spread_by(df, partition_by) if partition_by else df, name)
    return spark.table(name).count()


def load_partitioned(spark: SparkSession, df: DataFrame, name: str, ddl: str, partition_by: Sequence[str],
                     fmt: str = DEFAULT_FORMAT) -> int:
    """``load_table`` partitioned by ``partition_by``; empty partition strings are refused."""
    if not partition_by:
        raise ValueError("a partitioned load needs partition columns")
    return load_table(spark, df, name, ddl, fmt, partition_by)


@dataclass
class TableResult:
    schema: str
    table: str
    rows_written: int | None
    status: str
    problems: list[tuple[str, str, int]] = field(default_factory=list)  # column, check, bad rows
    checks: list[tuple[str, str, int]] = field(default_factory=list)  # every check run, passing ones too


def plan_problems(plan: TablePlan) -> list[tuple[str, str, int]]:
    """What stands against a table's copy before any row is read."""
    problems = [(name, "name_collision", 0) for name in plan.collisions()]
    problems += [(name, "no_precision", 0) for name in plan.unsized]
    if not plan.table or re.search(TABLE_NAME_BAD, plan.table):
        problems.append((plan.table, "table_name", 0))
    if not plan.columns and not problems:
        problems.append(("", "no_columns", 0))
    return problems


def _required(plan: TablePlan, relax_not_null: Iterable[str]) -> list[str]:
    relaxed = set(relax_not_null)
    return [src for src, _, _, nullable in plan.columns if not nullable and src not in relaxed]


def _judged(plan: TablePlan, checks: list[tuple[str, str, int]], good: str, written: int | None = None) -> TableResult:
    problems = [c for c in checks if c[2]]
    return TableResult(plan.schema, plan.table, None if problems else written, "refused" if problems else good, problems, checks)


def stage_table(
    df: DataFrame, plan: TablePlan, folder: str, fmt: str = DEFAULT_FORMAT, partition_by: Sequence[str] = (),
    relax_not_null: Iterable[str] = (),
) -> tuple[StructType, list[tuple[str, str, int]]]:
    """Write a table's rows under their target names and types to ``folder``, checking them on the way.

    Returns the written schema and every check with its bad rows. The source is read once, and the rows checked
    are the rows written. A check counts a row again when Spark repeats its task, so counts above 0 may be too
    high after a lost executor, but 0 stays 0.
    """
    source = df.select([F.col(quoted(src)) for src, _, _, _ in plan.columns])
    checks = row_checks(df, _required(plan, relax_not_null), {src: typ for src, _, typ, _ in plan.columns})
    names = {name: src for src, name, _, _ in plan.columns}
    # An empty string in a partition column would read back as NULL.
    texts = [names[c] for c in partition_by if source.schema[names[c]].dataType.simpleString() == "string"]
    checks += [(f"partition column with empty strings: {c}", "partition_value", F.count_if(F.col(quoted(c)) == "")) for c in texts]
    watch = Observation()
    if checks:
        source = source.observe(watch, *[bad.alias(f"_{i}") for i, (_, _, bad) in enumerate(checks)])
    rows = conform_table(source, [(src, name, typ) for src, name, typ, _ in plan.columns], checked=True)
    (spread_by(rows, partition_by) if partition_by else rows).write.format(fmt).partitionBy(*partition_by).save(folder)
    counts = watch.get if checks else {}
    return rows.schema, [(name, check, int(counts[f"_{i}"])) for i, (name, check, _) in enumerate(checks)]


def _take_over(spark: SparkSession, name: str, staged: str, struct: StructType, fmt: str) -> None:
    """Replace an existing table's rows by staged ones, without writing them again where that is possible."""
    kinds = lambda schema: [(f.name, f.dataType) for f in schema]
    folder = own_folder(spark, name)
    if folder and kinds(spark.table(name).schema) == kinds(struct):
        storage.move(spark, staged, folder)
        point_table(spark, name, folder)
    else:
        rows, parts = spark.read.format(fmt).schema(struct).load(staged), partition_columns(spark, name)
        overwrite_table(spread_by(rows, parts) if parts else rows, name)


def replicate_table(
    spark: SparkSession,
    read: Callable[[str, str], DataFrame],
    plan: TablePlan,
    fmt: str = DEFAULT_FORMAT,
    partition_by: Sequence[str] = (),
    relax_not_null: Iterable[str] = (),
    warehouse: str | None = None,
    mount: str | None = None,
) -> TableResult:
    """Copy one table in a single pass; refuse it, keeping nothing, when a check fails.

    Rows are staged beside the table's folder. A new table takes the staged folder over by a rename; an existing
    one keeps its definition and gets its rows replaced from there. A new target schema is placed under
    ``warehouse`` when given. With ``mount`` a new table's folder is its published folder.
    """
    if problems := plan_problems(plan):
        return TableResult(plan.schema, plan.table, None, "refused", problems)
    df = read(plan.schema, plan.table)
    target_schema = plan.target_schema
    ensure_schema(spark, target_schema, f"{warehouse.rstrip('/')}/{target_schema}.db" if warehouse else None)
    targets_by_name = {src: name for src, name, _, _ in plan.columns}
    parts = [targets_by_name.get(c, c) for c in partition_by]
    home = folder_path(mount, plan.schema, plan.table) if mount else f"{spark.catalog.getDatabase(target_schema).locationUri.rstrip('/')}/{plan.table.lower()}"
    beside, _, name = home.rpartition("/")
    staged = f"{beside}/.staged-{name}-{uuid.uuid4().hex[:12]}"
    try:
        struct, checks = stage_table(df, plan, staged, fmt, parts, relax_not_null)
        if any(bad for _, _, bad in checks):
            return _judged(plan, checks, "loaded")
        if not spark.catalog.tableExists(plan.target) and not storage.exists(spark, home):
            storage.move(spark, staged, home)
            create_table(spark, plan.target, plan.ddl(), fmt, parts, home)
            if parts:
                spark.catalog.recoverPartitions(plan.target)
        else:
            create_table(spark, plan.target, plan.ddl(), fmt, parts, home if mount else None)
            _take_over(spark, plan.target, staged, struct, fmt)
    finally:
        storage.remove_own(spark, staged)
    return _judged(plan, checks, "loaded", spark.table(plan.target).count())


def replicate_database(
    spark: SparkSession,
    read: Callable[[str, str], DataFrame],
    plans: Mapping[tuple[str, str], TablePlan],
    fmt: str = DEFAULT_FORMAT,
    partitions: Mapping[tuple[str, str], Sequence[str]] | None = None,
    relax_not_null: Mapping[tuple[str, str], Iterable[str]] | None = None,
    threads: int = COPY_THREADS,
    warehouse: str | None = None,
    sizes: Mapping[tuple[str, str], int] | None = None,
    mount: str | None = None,
) -> list[TableResult]:
    """Copy every planned table as concurrent Spark jobs; one result per table.

    With ``sizes`` (e.g. row estimates from statistics) the largest tables start first, so a
    large table does not begin last and stretch the run; results keep the work-list order.
    Tables whose names differ only in case would overwrite each other, so all of them are refused.
    """
    partitions = partitions or {}
    relax_not_null = relax_not_null or {}

    def one(key):
        if key in twins:
            return TableResult(*key, None, "refused", [(key[1], "shared_target", 0)])
        try:
            return replicate_table(
                spark, read, plans[key], fmt, partitions.get(key, ()), relax_not_null.get(key, ()), warehouse, mount
            )
        except LoadRefused as err:
            return TableResult(*key, None, "refused", [(str(err), "refused_load", 0)])
        except Exception as err:
            # One table that cannot be read or written must not stop the others.
            LOG.exception("copy of %s.%s failed", *key)
            return TableResult(key[0], key[1], None, "failed", [("", type(err).__name__, 0)])

    keys = sorted(plans)
    if not keys:
        return []
    targets: dict[str, list[tuple[str, str]]] = {}
    for key in keys:
        targets.setdefault(plans[key].target, []).append(key)
    twins = {key for shared in targets.values() if len(shared) > 1 for key in shared}
    known = sizes or {}
    start_order = sorted(keys, key=lambda k: -(known.get(k) or 0))
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(keys)))) as pool:
        futures = {k: pool.submit(one, k) for k in start_order}
        return [futures[k].result() for k in keys]


def results_frame(spark: SparkSession, results: Sequence[TableResult]) -> DataFrame:
    """``schema_name, table_name, rows_written, status`` of a replication run."""
    return spark.createDataFrame([(r.schema, r.table, r.rows_written, r.status) for r in results], RESULT_SCHEMA)


def problems_frame(spark: SparkSession, results: Sequence[TableResult]) -> DataFrame:
    """``schema_name, table_name, column_name, check, bad_rows`` of refused tables."""
    rows = [(r.schema, r.table, c, k, n) for r in results for c, k, n in r.problems]
    return spark.createDataFrame(
        rows, "schema_name string, table_name string, column_name string, check string, bad_rows bigint"
    )


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Partition columns of a catalog table."""
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def publish_table(spark: SparkSession, name: str, path: str, fmt: str = DEFAULT_FORMAT, versioned: bool = False) -> int:
    """Write a catalog table to ``path``, replacing what is there and keeping its partitioning.

    With ``versioned``, and always where the copy at ``path`` already is, readers through ``read_copy`` find the
    old copy until the new one is complete. Otherwise a failed write leaves the folder without a whole copy.
    """
    parts, table = partition_columns(spark, name), spark.table(name)
    if versioned or is_versioned(spark, path):
        return replace_copy(table, path, fmt, parts).count()
    table.write.format(fmt).mode("overwrite").partitionBy(*parts).save(path)
    return read_copy(spark, path, fmt, table.schema).count()


def publish_database(
    spark: SparkSession, tables: Iterable[tuple[str, str]], mount: str, fmt: str = DEFAULT_FORMAT,
    threads: int = COPY_THREADS, versioned: bool = False,
) -> DataFrame:
    """Publish loaded tables to ``<mount>/<schema>/<table>``; one row per table with rows read back.

    An empty mount is refused before anything is written. ``versioned`` as for ``publish_table``.
    """
    pairs = [(s.lower(), t.lower()) for s, t in tables]
    paths = {p: folder_path(mount, *p) for p in pairs}

    def one(pair):
        s, t = pair
        return (s, t, paths[pair], publish_table(spark, f"{quoted(s)}.{quoted(t)}", paths[pair], fmt, versioned))

    rows = []
    if pairs:
        with ThreadPoolExecutor(max_workers=max(1, min(threads, len(pairs)))) as pool:
            rows = list(pool.map(one, pairs))
    return spark.createDataFrame(rows, "schema_name string, table_name string, path string, rows bigint")


def schema_ddl(struct: StructType) -> str:
    """Column definitions of a Spark schema, for a table that keeps its names and types."""
    return ", ".join(
        f"{quoted(f.name)} {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}" for f in struct.fields
    )


def copy_to_folder(df: DataFrame, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the copy read back with the same schema."""
    df.write.format(fmt).mode("overwrite").save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path)


def rebuild_database(
    spark: SparkSession, schemas: Iterable[str], reload: Callable[[str], Iterable[TableResult] | None], confirm: bool = False,
) -> bool:
    """Replace the selected target schemas' tables by newly loaded ones, only when confirmed.

    ``reload`` gets a prefix, loads the current tables into schemas whose names start with it and returns their
    results. Readers keep the old tables meanwhile. When a table did not load, LoadRefused names it and nothing
    is replaced. Otherwise the new tables take the old ones' names, and tables that were not loaded again are
    dropped. A schema that does not exist is no error; others are not touched. Returns whether anything was done.
    """
    if not confirm:
        return False
    prefix = f"{unique_name('rebuilt')}_"
    names = sorted({schema.lower() for schema in schemas})
    try:
        _refuse_if_any("nothing was replaced, as these tables did not load", reload(prefix) or (), "loaded")
        for schema in names:
            _switch_schema(spark, schema, f"{prefix}{schema}")
    finally:
        for schema in names:
            spark.sql(f"DROP SCHEMA IF EXISTS {quoted(prefix + schema)} CASCADE")
    return True


def _stored_tables(spark: SparkSession, schema: str) -> dict[str, str]:
    """Names and kinds (``TABLE`` or ``VIEW``) of what a schema holds; nothing when it doesn't exist."""
    if not spark.catalog.databaseExists(quoted(schema)):
        return {}
    return {t.name: "VIEW" if t.tableType == "VIEW" else "TABLE" for t in spark.catalog.listTables(quoted(schema)) if not t.isTemporary}


def _switch_schema(spark: SparkSession, schema: str, new: str) -> None:
    """Let the tables of ``new`` take over in ``schema``, whose other tables are dropped."""
    old, loaded = _stored_tables(spark, schema), _stored_tables(spark, new)
    if loaded and not spark.catalog.databaseExists(quoted(schema)):
        beside = spark.catalog.getDatabase(quoted(new)).locationUri.rstrip("/").rpartition("/")[0]
        ensure_schema(spark, schema, f"{beside}/{schema}.db")
    for table in loaded:
        _switch_table(spark, schema, new, table, old.pop(table, None))
    for table, kind in old.items():
        spark.sql(f"DROP {kind} {quoted(schema)}.{quoted(table)}")
    if old and not loaded:
        spark.sql(f"DROP SCHEMA {quoted(schema)} CASCADE")


def _switch_table(spark: SparkSession, schema: str, new: str, table: str, kind: str | None) -> None:
    """Put a new table in an old one's place by changes of the catalog alone, undone when they fail."""
    name, source = f"{quoted(schema)}.{quoted(table)}", f"{quoted(new)}.{quoted(table)}"
    token = uuid.uuid4().hex[:12]
    aside = f"{quoted(schema)}.{quoted(f'replaced_{token}')}"
    folder = f"{spark.catalog.getDatabase(quoted(schema)).locationUri.rstrip('/')}/{table}.rows-{token}"
    staged = spark.sql(f"DESCRIBE TABLE EXTENDED {source}").where("col_name = 'Location'").first().data_type
    parts = partition_columns(spark, source)
    storage.move(spark, staged, folder)
    if kind:
        spark.sql(f"ALTER {kind} {name} RENAME TO {aside}")
    try:
        spark.sql(f"CREATE TABLE {name} LIKE {source} LOCATION {sql_text(folder)}")
        if parts:
            spark.catalog.recoverPartitions(name)
    except BaseException:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        if kind:
            spark.sql(f"ALTER {kind} {aside} RENAME TO {name}")
        storage.remove_own(spark, folder)
        raise
    if kind:
        spark.sql(f"DROP {kind} {aside}")


def _refuse_if_any(what: str, results: Iterable[TableResult], good: str) -> None:
    bad = [f"{r.schema}.{r.table} {r.problems}" for r in results if r.status != good]
    if bad:
        raise LoadRefused(f"{what}: {', '.join(bad)}")


def target_tables(spark: SparkSession, schemas: Iterable[str]) -> DataFrame:
    """``schema_name, table_name, columns, rows`` of every table in the given target schemas."""
    rows = []
    for schema in schemas:
        if not spark.catalog.databaseExists(schema):
            continue
        for t in spark.catalog.listTables(schema):
            name = f"{quoted(schema)}.{quoted(t.name)}"
            df = spark.table(name)
            rows.append((schema.lower(), t.name.lower(), len(df.columns), df.count()))
    return spark.createDataFrame(rows, "schema_name string, table_name string, columns int, rows bigint")
