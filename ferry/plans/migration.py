"""Migrations of a chosen part of a source, and checks of single copies.

``migrate`` works on any source with catalog relations (``schemas``, ``tables``, ``columns``) and a
``read(schema, table)``. The other jobs take a Spark session and the folder of an exported estate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.names import folder_path, mount_root, quoted
from ferry.operators import catalog as C
from ferry.operators import compare as X
from ferry.operators import conform as T
from ferry.operators import load as W
from ferry.operators.references import find_references
from ferry.operators.repair import finish_copies
from ferry.operators.split import id_ranges
from ferry.plans.estate import ESTATE_PUBLISHED, ESTATE_ROWS, ESTATE_SCHEMA, MOVEMENTS, RELAXED_FOR_PUBLISH, estate
from ferry.plans.shared import SALES
from ferry.session import fresh_dir, unique_name
from ferry.sources.files import tables_in_folder
from ferry.sources.listing import mounted_tables

Pair = tuple[str, str]

#: Tables among which references are looked for.
REFERRING = ("customer", "supplier", "part", "orders", "lineitem", "nation", "region", "acct_holders", "acct_movements")


def migrate(
    spark: SparkSession, source, mount: str, schemas: C.Filter = None, tables: C.Filter = None,
    without_types: Iterable[str] = (), by_type: Mapping[str, str] | None = None,
    by_column: Mapping[tuple[str, str, str], str] | None = None, partitions: Mapping[Pair, Sequence[str]] | None = None,
    relax_not_null: Mapping[Pair, Iterable[str]] | None = None, fmt: str = W.DEFAULT_FORMAT,
    threads: int = W.COPY_THREADS, read: Callable[[str, str], DataFrame] | None = None, prefix: str | None = None,
    skip_empty: bool = False, skip_stored: bool = False,
) -> tuple[dict[Pair, W.TablePlan], list[W.TableResult]]:
    """Discover the selected base tables, create typed tables over their folders under ``mount``, and load them.

    Filters ignore case; one that matches nothing selects nothing. ``without_types`` leaves out columns by
    source type; ``by_type`` and ``by_column`` override target types; ``partitions`` names source columns.
    ``skip_empty`` leaves out tables whose partition statistics sum to 0 rows (``source.partitions``), ``skip_stored``
    those that have a folder under ``mount``. Target schemas are called ``prefix`` and the source schema's name; without a prefix each run makes its own.
    Returns the plan of each table and its result; refused tables write nothing.
    """
    mount_root(mount)
    found = C.discover_tables(source.schemas, source.tables, schema_names=schemas, names=tables).where(F.col("type_desc") == C.BASE_TABLE)
    if hasattr(source, "available"):
        found = found.join(source.available(), ["schema_name", "table_name"], "left_semi")
    if skip_empty:
        found = C.drop_empty_tables(found, C.find_empty_tables(source.schemas, source.tables, source.partitions))
    if skip_stored:
        found = C.new_tables(found, mounted_tables(spark, mount))
    pairs = [(r.schema_name, r.table_name) for r in found.select("schema_name", "table_name").collect()]
    columns = source.columns.where(~F.col("data_type").isin(*without_types)) if without_types else source.columns
    mapping = T.column_mapping(columns, by_type=by_type, by_column=by_column)
    plans = W.plan_tables(mapping, pairs, unique_name("run") + "_" if prefix is None else prefix)
    results = W.replicate_database(
        spark, read or source.read, plans, fmt, partitions, relax_not_null, threads, fresh_dir(spark, "warehouse"), mount=mount
    )
    return plans, results


def read_published(spark: SparkSession, mount: str, plan: W.TablePlan, fmt: str = W.DEFAULT_FORMAT) -> DataFrame:
    """The published copy of a migrated table, read by path with the table's own types."""
    return spark.read.format(fmt).schema(spark.table(plan.target).schema).load(folder_path(mount, plan.schema, plan.table))


def copy_figures(moments: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, different ids and total amount of the movements as read at each ``moment``."""
    out = None
    for moment, df in moments.items():
        figures = df.agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct("movimientoid").alias("distinct_ids"), F.sum("importe").cast("decimal(28,2)").alias("importe_total"),
        ).select(F.lit(moment).alias("moment"), "*")
        out = figures if out is None else out.unionByName(figures)
    return out


def _loaded(plans: Mapping[Pair, W.TablePlan], results: Iterable[W.TableResult]) -> list[W.TablePlan]:
    """Plans of the loaded tables; LoadRefused names any other."""
    bad = [f"{r.schema}.{r.table} {r.problems}" for r in results if r.status != "loaded"]
    if bad:
        raise W.LoadRefused(f"not loaded: {', '.join(bad)}")
    return [plans[key] for key in sorted(plans)]


def migrate_selection(
    spark: SparkSession, root: str, schemas: C.Filter = ("contabilidad",), tables: C.Filter = ("movimientos", "titulares"),
    without_types: Iterable[str] = ("decimal",), by_type: Mapping[str, str] | None = None,
    partitions: Mapping[Pair, Sequence[str]] | None = None, fmt: str = W.DEFAULT_FORMAT, mount: str | None = None,
    threads: int = W.COPY_THREADS,
) -> DataFrame:
    """Migrate the selected tables and describe each column of the published copies.

    By default unique identifiers become strings and the movements are partitioned by year. One row per
    column: its target name and type, whether it is a partition column, the copy's rows, and those filled.
    """
    mount = mount or fresh_dir(spark, "mount")
    by_type = {"uniqueidentifier": "string"} if by_type is None else by_type
    partitions = {MOVEMENTS: ("AÑO",)} if partitions is None else partitions
    plans, results = migrate(spark, estate(spark, root), mount, schemas, tables, without_types, by_type, partitions=partitions, fmt=fmt, threads=threads)
    out = spark.createDataFrame([], "schema_name string, table_name string, column_name string, column_type string, is_partition boolean, rows bigint, filled_rows bigint")
    for plan in _loaded(plans, results):
        split = partitions.get((plan.schema, plan.table), ())
        counts = [F.count(F.lit(1)).alias("_rows"), *[F.count(quoted(name)).alias(f"_{i}") for i, (_, name, _, _) in enumerate(plan.columns)]]
        rows = [
            F.struct(
                F.lit(plan.schema.lower()).alias("schema_name"), F.lit(plan.table.lower()).alias("table_name"), F.lit(name).alias("column_name"),
                F.lit(kind).alias("column_type"), F.lit(column in split).alias("is_partition"), F.col("_rows").alias("rows"), F.col(f"_{i}").alias("filled_rows"),
            )
            for i, (column, name, kind, _) in enumerate(plan.columns)
        ]
        out = out.unionByName(read_published(spark, mount, plan, fmt).agg(*counts).select(F.inline(F.array(*rows))))
    return out


def partitioned_publish_check(spark: SparkSession, root: str, by: str = "AÑO", mount: str | None = None) -> DataFrame:
    """Publish the movements partitioned by ``by`` and match every row read back with the source's.

    One row per partition value: its rows at the source and in its partition, and those without an equal row
    on the other side. A partition column with empty strings is refused, as they would read back as NULL.
    """
    e, mount = estate(spark, root), mount or fresh_dir(spark, "mount")
    plans, results = migrate(spark, e, mount, MOVEMENTS[0], MOVEMENTS[1], partitions={MOVEMENTS: (by,)}, relax_not_null=RELAXED_FOR_PUBLISH)
    (plan,) = _loaded(plans, results)
    source = T.conform_table(e.read(*MOVEMENTS), [c[:3] for c in plan.columns])
    target = next(name for column, name, _, _ in plan.columns if column == by)
    return X.diff_partitions(source, read_published(spark, mount, plan), target)


def migrate_with_quarantine(spark: SparkSession, root: str, mount: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Migrate the estate's schema, setting aside rows with a NULL in a column declared NOT NULL.

    The quarantine holds a folder per table with ``violated_columns`` and ``source_row``, all source values
    under their catalog names. A rerun replaces both sides. One row per table with the rows on each side.
    """
    e = estate(spark, root)
    mount, quarantine = mount or fresh_dir(spark, "mount"), quarantine or fresh_dir(spark, "quarantine")
    declared = e.columns.where(F.col("is_nullable") == "NO").join(
        e.available().withColumnRenamed("schema_name", "table_schema"), ["table_schema", "table_name"], "left_semi")
    required: dict[Pair, list[str]] = {}
    for r in declared.select("table_schema", "table_name", "column_name").collect():
        required.setdefault((r.table_schema, r.table_name), []).append(r.column_name)

    def complete(schema: str, table: str) -> DataFrame:
        # Not dropna, which would drop NaN as well.
        rows = e.read(schema, table)
        for name in required.get((schema, table), []):
            rows = rows.where(F.col(quoted(name)).isNotNull())
        return rows

    plans, results = migrate(spark, e, mount, ESTATE_SCHEMA, read=complete)
    out = spark.createDataFrame([], "schema_name string, table_name string, source_rows bigint, loaded_rows bigint, quarantined_rows bigint")
    for plan in _loaded(plans, results):
        key = plan.schema, plan.table
        violated = F.array_compact(F.array(*[F.when(F.col(quoted(c)).isNull(), c) for c in sorted(required.get(key, []))]).cast("array<string>"))
        rows = e.read(*key).select(violated.alias("violated_columns"), F.struct("*").alias("source_row")).where(F.size("violated_columns") > 0)
        aside = W.copy_to_folder(rows, folder_path(quarantine, *key))
        sides = {"source_rows": e.read_export(*key), "loaded_rows": read_published(spark, mount, plan), "quarantined_rows": aside}
        ones = None
        for side, df in sides.items():
            count = df.select(*[F.lit(int(side == name)).alias(name) for name in sides]).agg(*[F.sum(name).alias(name) for name in sides])
            ones = count if ones is None else ones.unionByName(count)
        totals = ones.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sides])
        out = out.unionByName(totals.select(F.lit(plan.schema).alias("schema_name"), F.lit(plan.table.lower()).alias("table_name"), *sides))
    return out


def preflight_estate(spark: SparkSession, root: str) -> DataFrame:
    """Every table and view worth copying: ready, or what stands against its migration."""
    e = estate(spark, root)
    tables = C.drop_empty_tables(C.discover_tables(e.schemas, e.tables), C.find_empty_tables(e.schemas, e.tables, e.partitions))
    return C.preflight(tables, T.column_mapping(e.columns))


def compare_copied_values(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the published movements whose values differ from the source's, by movement id."""
    source, copy = (spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet") for name in (ESTATE_ROWS[MOVEMENTS], ESTATE_PUBLISHED["contabilidad", "movimientos"]))
    return X.diff_values(source, copy, "movimientoid")


def joins_lost_by_collation(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of movements that find their holder at the source, which ignores case and trailing blanks, but not in the copy."""
    movements, holders = (spark.read.parquet(f"{root.rstrip('/')}/{ESTATE_ROWS[pair]}.parquet") for pair in (MOVEMENTS, (ESTATE_SCHEMA, "Titulares")))
    found = X.joins_lost(movements, holders, "cuenta", "titularid")
    return found.select("cuenta", F.col("rows").alias("movements"), F.col("parents").alias("titularids"))


def discover_references(spark: SparkSession, root: str, tables: Iterable[str] = REFERRING) -> DataFrame:
    """Which columns refer to which key columns across the copied tables, as a migration carries over no foreign keys."""
    return find_references({name: spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet") for name in tables})


def rank_partition_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which columns of the movements table suit a partitioned copy, best first."""
    return T.rank_partition_columns(estate(spark, root).read_export(*MOVEMENTS))


def plan_parallel_extract(spark: SparkSession, root: str, ranges: int = 16) -> DataFrame:
    """Id ranges of the movements table with nearly equal row counts, one for each parallel reader."""
    return id_ranges(estate(spark, root).read_export(*MOVEMENTS), "movimientoid", ranges)


def finish_interrupted_copy(spark: SparkSession, root: str, mount: str) -> DataFrame:
    """Finish a stopped migration of the estate's schema and the sales tables on the mount itself.

    Tables whose folder holds a data file stay as they are; the others are copied in full. One row per table.
    """
    e, sales = estate(spark, root), tables_in_folder(spark, root, SALES)
    plans = W.plan_tables(T.column_mapping(e.columns), [p for p in e.rows if p[0] == ESTATE_SCHEMA])
    tables = {key: T.conform_table(e.read(*key), [c[:3] for c in plan.columns]) for key, plan in plans.items()}
    return finish_copies(spark, mount, tables | {pair: sales.read(*pair) for pair in sales.pairs()})
