"""Jobs that copy file tables grouped into schemas and prove that every row arrived.

The tables already carry Spark names and types, so a copy is a direct write of each table to
``<root>/<schema>/<table>``, read back by path with the source schema. Tables are written as
concurrent Spark jobs; the audit counts both sides per table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.names import folder_path
from ferry.operators import audit as A
from ferry.operators import load as W
from ferry.operators.conform import select_columns_by_type as project_by_type
from ferry.operators.load import COPY_THREADS, copy_to_folder
from ferry.session import fresh_dir, unique_name
from ferry.sources.files import FileTables, tables_in_folder
from ferry.sources.published import scan_published as read_published

# The shared tables grouped into the five schemas of the source estate.
SHARED_LAYOUT = {
    "sales": ["customer", "orders", "lineitem"],
    "supply": ["part", "supplier"],
    "geo": ["region", "nation"],
    "web": ["events", "pages"],
    "corpus": ["documents", "embeddings", "benchmark", "labels", "conversations"],
}
SALES = {"sales": SHARED_LAYOUT["sales"]}


def copy_tables(source: FileTables, root: str, fmt: str = "parquet", threads: int = COPY_THREADS) -> dict:
    """Write every table of ``source`` under ``root``; return each copy read back by path."""

    def one(pair):
        schema, table = pair
        return pair, copy_to_folder(source.read(schema, table), folder_path(root, schema, table), fmt)

    pairs = source.pairs()
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(pairs)))) as pool:
        return dict(pool.map(one, pairs))


def copy_sales_schema(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Copy customer, orders and lineitem as schema ``sales`` and audit the copy per table."""
    source = tables_in_folder(spark, folder, SALES)
    target = root or fresh_dir(spark, "sales-copy")
    copies = copy_tables(source, target)
    src = A.count_source(spark, source.pairs(), source.read)
    dst = A.count_frames(spark, [(s, t.lower(), df) for (s, t), df in copies.items()])
    return A.reconcile_counts(src, dst, ["schema_name", "table_name"])


def key_sums(frames: dict) -> DataFrame:
    """Rows and the sum of the first column of each table, one union job."""
    parts = []
    for (schema, table), df in sorted(frames.items()):
        first = df.columns[0]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(first).cast("decimal(38,0)")).alias("key_sum")).select(
                F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"),
                F.col("rows").cast("bigint"), F.col("key_sum").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replicate_shared_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Copy all fourteen shared tables to a fresh folder; rows and key sums of each copy."""
    source = tables_in_folder(spark, folder, SHARED_LAYOUT)
    copies = copy_tables(source, root or fresh_dir(spark, "shared-copy"))
    return key_sums(copies)


def source_key_sums(spark: SparkSession, folder: str) -> DataFrame:
    """The same figures computed on the source tables, to compare with a copy."""
    source = tables_in_folder(spark, folder, SHARED_LAYOUT)
    return key_sums({p: source.read(*p) for p in source.pairs()})


def select_columns_by_type(spark: SparkSession, folder: str, types=("double",)) -> DataFrame:
    """lineitem without its columns of the given Spark types; the scan reads only the rest."""
    source = tables_in_folder(spark, folder, SALES)
    cols = source.columns.where(F.col("table_name") == "lineitem").withColumnRenamed("ordinal", "ordinal_position")
    return project_by_type(source.read("sales", "lineitem"), cols, list(types), "not in")


def scan_published(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish orders as ``sales/orders`` under a fresh folder and read it back by path."""
    source = tables_in_folder(spark, folder, {"sales": ["orders"]})
    target = root or fresh_dir(spark, "published")
    orders = source.read("sales", "orders")
    copy_to_folder(orders, folder_path(target, "sales", "orders"))
    return read_published(spark, target, "sales", "orders", struct=orders.schema)


def _target_schema(spark: SparkSession) -> str:
    name = unique_name("sales")
    W.ensure_schema(spark, name, f"{fresh_dir(spark, 'warehouse')}/{name}.db")
    return name


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders into a new typed table and return its rows as stored."""
    orders = tables_in_folder(spark, folder, {"sales": ["orders"]}).read("sales", "orders")
    name = f"{_target_schema(spark)}.orders"
    W.load_table(spark, orders, name, W.schema_ddl(orders.schema))
    return spark.table(name)


def load_partitioned(spark: SparkSession, folder: str, by=("o_orderstatus",)) -> DataFrame:
    """Load orders into a table partitioned by ``by``; rows read back in the source's column order."""
    orders = tables_in_folder(spark, folder, {"sales": ["orders"]}).read("sales", "orders")
    name = f"{_target_schema(spark)}.orders"
    W.load_partitioned(spark, orders, name, W.schema_ddl(orders.schema), list(by))
    return spark.table(name).select(*orders.columns)
