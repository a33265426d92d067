"""Helpers shared by the vector operators: which rows take part, and vectors as arrays in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def usable(rows: DataFrame, vector_col: str, *others: str) -> DataFrame:
    """The ``others`` and ``vector`` (doubles) of the rows whose vector has only finite entries.

    Vectors must have one length: of several lengths only the most frequent stays, the longest of equally
    frequent ones. Null and empty vectors are dropped.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    found = rows.select(*others, F.col(vector_col).cast("array<double>").alias("vector")).where(F.size("vector") > 0).where(finite)
    sizes = found.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return found.where(F.size("vector") == (sizes["size"] if sizes else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as one array with a row for each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def different(ids: pa.Array | pa.ChunkedArray, vectors: np.ndarray) -> np.ndarray:
    """Numbers of the rows that don't repeat the id and vector of an earlier row, in order."""
    if isinstance(ids, pa.ChunkedArray):
        ids = ids.combine_chunks()
    codes = ids.dictionary_encode().indices.to_numpy().astype(np.int64)
    rows = np.ascontiguousarray(np.hstack([codes[:, None], np.ascontiguousarray(vectors).view(np.int64)]))
    return np.sort(np.unique(rows.view(f"V{rows.shape[1] * 8}").ravel(), return_index=True)[1])
