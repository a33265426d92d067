"""A source made of file tables grouped into schemas.

Each table is one file or folder of a Spark format; its columns already carry Spark types, so
no type conversion applies. The catalog relations (``tables`` and ``columns``) are derived from
the files' own schemas, which Spark reads from metadata without scanning rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class FileTables:
    """``layout`` maps schema -> table -> path; ``fmt`` is the files' format."""

    spark: SparkSession
    layout: Mapping[str, Mapping[str, str]]
    fmt: str = "parquet"

    def pairs(self) -> list[tuple[str, str]]:
        return [(s, t) for s, tables in self.layout.items() for t in tables]

    def read(self, schema: str, table: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.layout[schema][table])

    @property
    def tables(self) -> DataFrame:
        """``schema_name, table_name`` of every table."""
        return self.spark.createDataFrame(self.pairs(), "schema_name string, table_name string")

    @property
    def columns(self) -> DataFrame:
        """``schema_name, table_name, column_name, ordinal, data_type, nullable`` from file metadata."""
        rows = []
        for schema, table in self.pairs():
            for i, f in enumerate(self.read(schema, table).schema.fields, start=1):
                rows.append((schema, table, f.name, i, f.dataType.simpleString(), f.nullable))
        return self.spark.createDataFrame(
            rows,
            "schema_name string, table_name string, column_name string, ordinal int, "
            "data_type string, nullable boolean",
        )


def tables_in_folder(spark: SparkSession, root: str, layout: Mapping[str, list[str]], fmt: str = "parquet") -> FileTables:
    """File tables stored as ``<root>/<table>.<fmt>``, grouped into schemas by ``layout``."""
    base = root.rstrip("/")
    return FileTables(
        spark,
        {schema: {t: f"{base}/{t}.{fmt}" for t in tables} for schema, tables in layout.items()},
        fmt,
    )
