"""A source made of DataFrames, with the catalog relations that discovery and migrations read."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

Pair = tuple[str, str]


@dataclass
class FrameTables:
    """``frames`` maps (schema, table) to its rows; ``statistics`` has row counts of the tables that have some."""

    spark: SparkSession
    frames: Mapping[Pair, DataFrame]
    statistics: Mapping[Pair, int] = field(default_factory=dict)

    def pairs(self) -> list[Pair]:
        return sorted(self.frames)

    def read(self, schema: str, table: str) -> DataFrame:
        return self.frames[schema, table]

    def _ids(self) -> dict[str, int]:
        return {schema: i for i, schema in enumerate(sorted({s for s, _ in self.frames}))}

    @property
    def schemas(self) -> DataFrame:
        return self.spark.createDataFrame([(i, s) for s, i in self._ids().items()], "schema_id long, schema_name string")

    @property
    def tables(self) -> DataFrame:
        ids = self._ids()
        return self.spark.createDataFrame(
            [(i, ids[s], t, "USER_TABLE") for i, (s, t) in enumerate(self.pairs())], "object_id long, schema_id long, table_name string, type_desc string")

    @property
    def partitions(self) -> DataFrame:
        """Partition statistics: one row for each table that has some."""
        rows = [(i, 1, self.statistics[pair]) for i, pair in enumerate(self.pairs()) if pair in self.statistics]
        return self.spark.createDataFrame(rows, "object_id long, index_id int, rows long")

    @property
    def columns(self) -> DataFrame:
        """Information-schema columns whose ``data_type`` is the Spark type; see ``own_types``."""
        rows = [
            (s, t, f.name, i, "YES" if f.nullable else "NO", f.dataType.simpleString(), None, None)
            for (s, t), df in sorted(self.frames.items()) for i, f in enumerate(df.schema, start=1)
        ]
        return self.spark.createDataFrame(
            rows, "table_schema string, table_name string, column_name string, ordinal_position int, is_nullable string, data_type string, numeric_precision int, numeric_scale int")

    def own_types(self) -> dict[str, str]:
        """Type overrides for a migration that keeps the Spark types as they are."""
        return {kind: kind for df in self.frames.values() for _, kind in df.dtypes}
