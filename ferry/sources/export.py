"""A source database delivered as exported files.

Copy jobs often receive a database as a folder of Parquet exports instead of a live connection:
the catalog views (schemas, objects, information-schema columns, partition statistics), a
listing of the destination folder, and one export per table whose rows are available. A row
export stores its columns in catalog order under plain names; ``read`` gives them back their
catalog names by position, so the rest of the pipeline sees the table as the database has it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# File names of the exported catalog views, by role.
CATALOG_FILES = {
    "schemas": "src_schemas",
    "tables": "src_tables",
    "columns": "src_columns",
    "partitions": "src_partitions",
    "listing": "dest_listing",
}


@dataclass
class ExportedEstate:
    """Catalog views and row exports of one source database, read from ``root``.

    ``rows`` maps an exact (schema, table) pair to the export file name holding its rows.
    """

    spark: SparkSession
    root: str
    rows: Mapping[tuple[str, str], str] = field(default_factory=dict)
    files: Mapping[str, str] = field(default_factory=lambda: dict(CATALOG_FILES))
    fmt: str = "parquet"
    _names: dict | None = field(default=None, init=False, repr=False)

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.{self.fmt}"

    def _view(self, role: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self._path(self.files[role]))

    @property
    def schemas(self) -> DataFrame:
        return self._view("schemas")

    @property
    def tables(self) -> DataFrame:
        return self._view("tables")

    @property
    def columns(self) -> DataFrame:
        """Information-schema columns, one row per column."""
        return self._view("columns")

    @property
    def partitions(self) -> DataFrame:
        return self._view("partitions")

    @property
    def listing(self) -> DataFrame:
        """Destination listing as exported; operators read an entry listed twice once."""
        return self._view("listing")

    def available(self) -> DataFrame:
        """The (schema_name, table_name) pairs whose rows this estate can read."""
        pairs = sorted(self.rows)
        return self.spark.createDataFrame(pairs, "schema_name string, table_name string")

    def export_path(self, schema: str, table: str) -> str:
        try:
            return self._path(self.rows[(schema, table)])
        except KeyError:
            raise KeyError(f"no rows exported for {schema}.{table}") from None

    def catalog_names(self, schema: str, table: str) -> list[str]:
        """Column names of one exported table in ordinal order.

        The names of every exported table are read in one job on first use: a few rows per
        table, the only catalog rows brought to the driver.
        """
        if self._names is None:
            keys = self.available().select(
                F.col("schema_name").alias("table_schema"), F.col("table_name").alias("table_name")
            )
            rows = (
                self.columns.join(keys, ["table_schema", "table_name"], "left_semi")
                .select("table_schema", "table_name", "column_name", "ordinal_position")
                .collect()
            )
            names: dict[tuple[str, str], list[str]] = {}
            for r in sorted(rows, key=lambda r: (r.table_schema, r.table_name, r.ordinal_position)):
                names.setdefault((r.table_schema, r.table_name), []).append(r.column_name)
            self._names = names
        return list(self._names.get((schema, table), []))

    def read_export(self, schema: str, table: str) -> DataFrame:
        """Rows of one table under the export's own column names (enough for counting)."""
        return self.spark.read.format(self.fmt).load(self.export_path(schema, table))

    def read(self, schema: str, table: str) -> DataFrame:
        """Rows of one table under its catalog column names."""
        df = self.read_export(schema, table)
        names = self.catalog_names(schema, table)
        if len(names) != len(df.columns):
            raise ValueError(
                f"{schema}.{table}: the export has {len(df.columns)} columns, the catalog {len(names)}"
            )
        return df.toDF(*names)
