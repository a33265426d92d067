"""Folders of the storage that Spark itself uses, for names and renames that no DataFrame can do."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), folder


def exists(spark: SparkSession, path: str) -> bool:
    storage, folder = _open(spark, path)
    return storage.exists(folder)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly in a folder, sorted; none when there is no such folder."""
    storage, folder = _open(spark, path)
    return sorted(s.getPath().getName() for s in storage.listStatus(folder)) if storage.exists(folder) else []


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the folders that match a pattern such as ``/data/*/*``, hidden ones too."""
    storage, folder = _open(spark, pattern)
    return sorted(s.getPath().toUri().getPath() for s in storage.globStatus(folder) or [] if s.isDirectory())


def create_marker(spark: SparkSession, path: str) -> None:
    """Make an empty file, with its folders; an existing one is an error."""
    storage, file = _open(spark, path)
    storage.create(file, False).close()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a folder to one that doesn't exist yet."""
    storage, folder = _open(spark, path)
    _, new = _open(spark, target)
    storage.mkdirs(new.getParent())
    if storage.exists(new) or not storage.rename(folder, new):
        raise OSError(f"cannot rename {path} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    storage, folder = _open(spark, path)
    storage.delete(folder, True)
