"""A live source database reached over JDBC.

``scan_jdbc`` runs a caller's query as an aliased subquery; filters that Spark adds on top are
pushed into the database. ``extract_table`` reads one table in parallel ranges of a key, given or found
from a sample of its keys, so a large table is not pulled through a single task. Catalog relations are read with
one query each, in the dialect of the source: the information schema and ``sys`` views by
default, the ``SYS`` tables for embedded Derby.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.names import quoted
from ferry.operators.split import key_predicates

DEFAULT_FETCHSIZE = "10000"


def _reader(spark: SparkSession, options: Mapping[str, str]):
    reader = spark.read.format("jdbc")
    opts = {"fetchsize": DEFAULT_FETCHSIZE, **dict(options)}
    return reader.options(**opts)


def scan_jdbc(spark: SparkSession, options: Mapping[str, str], query: str) -> DataFrame:
    """Rows of ``query`` run by the database.

    ``query`` is either an aliased subquery ``(select ...) alias`` or a plain ``select``;
    ``options`` are Spark's JDBC options (``url``, ``driver``, ``user``, ``password``...).
    """
    text = query.strip()
    if text.startswith("("):
        return _reader(spark, options).option("dbtable", text).load()
    return _reader(spark, options).option("query", text).load()


def _sql_name(name: str, quote: str) -> str:
    return quote + name.replace(quote, quote * 2) + quote


@dataclass
class JdbcSource:
    """A source database: JDBC options plus the dialect of its catalog.

    ``splits`` maps an exact (schema, table) pair to ``(column, lower, upper, parts)`` for a
    parallel range read; the bounds only place the splits, so no row is left out. For a table in ``keys`` the
    ranges are found instead: its key column is sampled by the database with the clause ``sample``, and the table is
    read in ``parts`` ranges with about as many rows each.
    """

    spark: SparkSession
    options: Mapping[str, str]
    dialect: str = "information_schema"
    quote: str = '"'
    splits: Mapping[tuple[str, str], tuple[str, int, int, int]] = field(default_factory=dict)
    keys: Mapping[tuple[str, str], str] = field(default_factory=dict)
    parts: int = 64
    sample: str = "tablesample (1 percent)"

    def relation(self, schema: str, table: str) -> str:
        return f"{_sql_name(schema, self.quote)}.{_sql_name(table, self.quote)}"

    def read(self, schema: str, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        return extract_table(self, schema, table, columns, self.splits.get((schema, table)), self.predicates(schema, table))

    def predicates(self, schema: str, table: str) -> list[str] | None:
        """Conditions for a parallel read of a table in ``keys``, from a sample of its keys."""
        if (schema, table) not in self.keys:
            return None
        key = _sql_name(self.keys[schema, table], self.quote)
        return key_predicates(self._query(f"select {key} from {self.relation(schema, table)} {self.sample}"), key, self.parts)

    def count(self, schema: str, table: str) -> DataFrame:
        """One row, ``row_count``: the exact count computed by the database itself."""
        return self._query(f"select count(*) as row_count from {self.relation(schema, table)}")

    def _query(self, sql: str) -> DataFrame:
        return scan_jdbc(self.spark, self.options, sql)

    @property
    def schemas(self) -> DataFrame:
        if self.dialect == "derby":
            return self._query("select schemaid as schema_id, schemaname as schema_name from sys.sysschemas")
        return self._query("select schema_id, name as schema_name from sys.schemas")

    @property
    def tables(self) -> DataFrame:
        if self.dialect == "derby":
            return self._query(
                "select tableid as object_id, schemaid as schema_id, tablename as table_name, "
                "case tabletype when 'V' then 'VIEW' else 'USER_TABLE' end as type_desc "
                "from sys.systables where tabletype in ('T', 'V')"
            )
        return self._query(
            "select object_id, schema_id, name as table_name, type_desc, modify_date from sys.objects "
            "where type in ('U', 'V')"
        )

    @property
    def columns(self) -> DataFrame:
        if self.dialect == "derby":
            raw = self._query(
                "select s.schemaname as table_schema, t.tablename as table_name, c.columnname as column_name, "
                "c.columnnumber as ordinal_position, cast(c.columndatatype as varchar(128)) as type_text "
                "from sys.syscolumns c join sys.systables t on c.referenceid = t.tableid "
                "join sys.sysschemas s on t.schemaid = s.schemaid"
            )
            # Derby writes a type as e.g. "VARCHAR(20) NOT NULL" or "DECIMAL(18,2)".
            text = F.upper(F.col("type_text"))
            args = F.regexp_extract(text, r"\(([0-9]+)(,([0-9]+))?\)", 1)
            second = F.regexp_extract(text, r"\(([0-9]+),([0-9]+)\)", 2)
            return raw.select(
                "table_schema", "table_name", "column_name", "ordinal_position",
                F.when(text.contains("NOT NULL"), F.lit("NO")).otherwise(F.lit("YES")).alias("is_nullable"),
                F.lower(F.trim(F.regexp_extract(text, r"^([A-Z ]+?)\s*(\(|NOT NULL|$)", 1))).alias("data_type"),
                F.when(text.rlike("CHAR"), args.cast("int")).alias("character_maximum_length"),
                F.when(text.rlike("DECIMAL|NUMERIC"), args.cast("int")).alias("numeric_precision"),
                F.when(text.rlike("DECIMAL|NUMERIC"), second.cast("int")).alias("numeric_scale"),
            )
        return self._query(
            "select table_schema, table_name, column_name, ordinal_position, is_nullable, data_type, "
            "character_maximum_length, numeric_precision, numeric_scale from information_schema.columns"
        )

    @property
    def partitions(self) -> DataFrame:
        if self.dialect == "derby":
            raise NotImplementedError("embedded Derby keeps no partition statistics")
        return self._query("select partition_id, object_id, index_id, partition_number, rows from sys.partitions")


def extract_table(
    source: JdbcSource,
    schema: str,
    table: str,
    columns: Sequence[str] | None = None,
    split: tuple[str, int, int, int] | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Every row of one table, projected to ``columns``.

    Read in ``split`` ranges, or by one task for each of ``predicates``, which must share out all rows.
    """
    projection = ", ".join(_sql_name(c, source.quote) for c in columns) if columns else "*"
    sub = f"(select {projection} from {source.relation(schema, table)}) src"
    reader = _reader(source.spark, source.options).option("dbtable", sub)
    if split:
        col, lower, upper, parts = split
        reader = reader.options(
            partitionColumn=_sql_name(col, source.quote),
            lowerBound=str(lower),
            upperBound=str(upper),
            numPartitions=str(parts),
        )
    if predicates and not split:
        options = {"fetchsize": DEFAULT_FETCHSIZE, **source.options}
        df = source.spark.read.jdbc(options.pop("url"), sub, predicates=list(predicates), properties=options)
    else:
        df = reader.load()
    if columns:
        df = df.select([quoted(c) for c in columns])
    return df
