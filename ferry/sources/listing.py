"""Listings of a destination folder as a DataFrame.

A listing has one row per entry: ``path`` (folders end in ``/``), ``name`` (the last part,
folders ending in ``/``), ``size`` and ``modification_time``. ``list_destination`` builds it
from a real folder with Spark's ``binaryFile`` source without reading file contents, so the
listing itself is a distributed scan; folders are derived from the files' paths.

Spark's file sources skip entries whose names start with ``_`` or ``.``, so a folder holding
only such entries (a log folder) or nothing at all does not appear. ``mounted_tables`` asks the storage for
the table folders themselves, so it also finds copies left empty by a stopped run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.names import mount_root
from ferry.sources import storage
from ferry.sources.versions import is_versioned


def list_destination(spark: SparkSession, root: str, depth: int = 3) -> DataFrame:
    """Files under ``root`` and the folders that hold them, up to ``depth`` levels of folders."""
    base = root.rstrip("/") + "/"
    path = F.col("path")
    if "://" not in base and not base.startswith("file:"):
        # A local root comes back as a file: URI; compare it as the plain path it was given.
        path = F.regexp_replace(path, r"^file:(//)?", "")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select(
            path.alias("path"),
            F.col("length").alias("size"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        )
        .where(F.col("path").startswith(base))
    )
    rel = F.substring(F.col("path"), len(base) + 1, 1 << 30)
    parts = F.split(rel, "/")
    folders = []
    for level in range(1, depth + 1):
        prefix = F.array_join(F.slice(parts, 1, level), "/")
        folders.append(
            files.where(F.size(parts) > level).select(
                F.concat(F.lit(base), prefix, F.lit("/")).alias("path"),
                F.lit(0).cast("bigint").alias("size"),
                F.col("modification_time"),
            )
        )
    entries = files
    for f in folders:
        entries = entries.unionByName(f)
    entries = entries.groupBy("path").agg(F.max("size").alias("size"), F.max("modification_time").alias("modification_time"))
    name = F.regexp_extract(F.col("path"), r"([^/]+/?)$", 1)
    return entries.select("path", name.alias("name"), "size", "modification_time")


def mounted_tables(spark: SparkSession, mount: str) -> DataFrame:
    """Lower-cased ``schema_name, table_name`` of every table folder that the mount holds now, empty ones too.

    The storage lists all folders in one request; only their names reach the driver. Hidden folders, such as
    staged rows of a running copy, are no tables.
    """
    found = [tuple(path.lower().split("/")[-2:]) for path in storage.folders(spark, f"{mount_root(mount)}/*/*")]
    shown = {(s, t) for s, t in found if s[0] not in "._" and t[0] not in "._"}
    return spark.createDataFrame(sorted(shown), "schema_name string, table_name string")


def folder_state(spark: SparkSession, path: str) -> str:
    """What a table's folder holds: ``absent``, ``interrupted`` (no data file) or ``stored``.

    Asks the storage itself, so it also sees folders that hold nothing. Files that a stopped write
    left in hidden folders such as ``_temporary`` are no data files.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(folder):
        return "absent"
    if is_versioned(spark, path):
        return "stored"
    base = len(system.getFileStatus(folder).getPath().toUri().getPath())
    files = system.listFiles(folder, True)
    while files.hasNext():
        *parents, name = files.next().getPath().toUri().getPath()[base:].strip("/").split("/")
        hidden = any(p.startswith(".") or (p.startswith("_") and "=" not in p) for p in parents)
        if name.startswith("part-") and not hidden:
            return "stored"
    return "interrupted"
