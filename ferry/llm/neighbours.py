"""Approximate nearest neighbours by inner product, through a few stable projections and a kd-tree.

The largest inner product becomes the smallest distance when every vector gets one more entry that brings
it to the length of the longest, and queries get that length. Projected on a few random normal directions,
a squared distance becomes the true one times a chi-square value. So rows are looked at by their
projected distance, the nearest first, and compared in full, until the chi-square test holds: a row still
further away would be nearer in truth than the last one wanted only with a small, chosen probability.

A kd-tree over the projected rows deals them to cells, and each cell to parts of bounded size. A query first
searches the part where it would lie itself, which tells how far it must look; then it visits the
parts of all cells that the test does not exclude.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.common import written
from ferry.llm.vectors import different, matrix, read_vectors, usable

NEIGHBOURS = 20
#: Random directions; an even number.
DIRECTIONS = 8
#: Probability that a neighbour lies within the projected distance that is searched.
SURE = 0.95
#: About so many rows are brought to the driver, projected, to fit the tree; all rows are indexed.
SAMPLE_ROWS = 50_000
PART_ROWS = 4096
ASKED_ROWS = 4096
LEAF_ROWS = 256
#: The tree has 2 ** 12 cells at most; larger cells have more parts.
DEEPEST = 12


def chi_square_quantile(share: float, freedom: int) -> float:
    """The value that a chi-square variable with an even number of degrees of freedom exceeds in ``1 - share`` of cases."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if 1 - above < share else (low, x)
    return high


@dataclass
class KdTree:
    """A complete binary tree: each node splits one coordinate of its points at their median."""

    axes: np.ndarray
    cuts: np.ndarray
    depth: int

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> KdTree:
        inner = 2**depth - 1
        axes, cuts, own = np.zeros(inner, dtype=np.int64), np.zeros(inner), {0: points}
        for node in range(inner):
            here = own.pop(node)
            if len(here):
                axes[node] = np.argmax(np.ptp(here, axis=0))
                cuts[node] = np.median(here[:, axes[node]])
            above = here[:, axes[node]] > cuts[node]
            own[2 * node + 1], own[2 * node + 2] = here[~above], here[above]
        return cls(axes, cuts, depth)

    def cells(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), dtype=np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axes[node]] > self.cuts[node])
        return node - (2**self.depth - 1)


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box, 0 inside it."""
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        at = points[:, axis, None]
        total += np.maximum(np.maximum(low[:, axis] - at, at - high[:, axis]), 0) ** 2
    return total


@dataclass
class Space:
    """The projected space: its random directions, the longest vector's length and the stopping test."""

    directions: np.ndarray
    longest: float
    limit: float

    def rows(self, vectors: np.ndarray) -> np.ndarray:
        missing = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return (vectors @ self.directions[:-1] + missing[:, None] * self.directions[-1]).round(9)

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        return (self.stretch(vectors)[:, None] * vectors @ self.directions[:-1]).round(9)

    def stretch(self, vectors: np.ndarray) -> np.ndarray:
        return self.longest / np.sqrt((vectors**2).sum(axis=1))

    def reach(self, vectors: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Squared projected distance at which a query with this last score may stop."""
        far = 2 * self.longest**2 - 2 * self.stretch(vectors) * scores
        return self.limit * np.maximum(far, 1e-9 * self.longest**2)


def nearest(
    space: Space, rows: np.ndarray, ids: np.ndarray, asked: np.ndarray, own: np.ndarray, least: np.ndarray, most: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` nearest rows of one part for each query: query numbers, row numbers and scores.

    A row whose id is the query's ``own`` doesn't count, nor do rows scoring below ``least``. Of equal scores
    the first rows win.
    """
    # Equal vectors tie, so no query can name more than the first of them (and one may be its own).
    _, group = np.unique(np.ascontiguousarray(rows).view(f"V{rows.shape[1] * 8}").ravel(), return_inverse=True)
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    useful = np.sort(order[place <= most])
    points = space.rows(rows[useful])
    tree = KdTree.fit(points, max(0, math.ceil(math.log2(len(useful) / LEAF_ROWS))))
    leaf = tree.cells(points)
    leaves = [useful[leaf == i] for i in range(2**tree.depth)]
    leaves = [x for x in leaves if len(x)]
    inside = [space.rows(rows[x]) for x in leaves]
    away = box_distances(space.queries(asked), np.array([p.min(axis=0) for p in inside]), np.array([p.max(axis=0) for p in inside]))
    visits = np.argsort(away, axis=1, kind="stable")
    slack = 1e-9 * space.longest * np.sqrt((asked**2).sum(axis=1))
    best = np.repeat((least - slack)[:, None], most, axis=1)
    left, found = np.arange(len(asked)), []
    for turn in range(len(leaves)):
        # A query whose next leaf passes the test is done: all its other leaves are further away.
        left = left[away[left, visits[left, turn]] < space.reach(asked[left], best[left].min(axis=1))]
        if not len(left):
            break
        for i in np.unique(visits[left, turn]):
            ask = left[visits[left, turn] == i]
            scores = asked[ask] @ rows[leaves[i]].T
            scores[own[ask][:, None] == ids[leaves[i]]] = -np.inf
            best[ask] = np.partition(np.hstack([best[ask], scores]), -most, axis=1)[:, -most:]
            query, row = np.nonzero(scores >= (best[ask].min(axis=1) - slack[ask])[:, None])
            found.append((ask[query], leaves[i][row], scores[query, row]))
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
    query, row, score = (np.concatenate(x) for x in zip(*found, strict=True))
    near = (score >= best.min(axis=1)[query] - slack[query]) & (score > -np.inf)
    query, row = query[near], row[near]
    # Summed row by row, so that equal vectors have equal scores.
    score = np.concatenate([(rows[row[i : i + 65_536]] * asked[query[i : i + 65_536]]).sum(axis=1) for i in range(0, max(1, len(row)), 65_536)])
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    starts = np.flatnonzero(np.diff(query, prepend=-1))
    first = np.arange(len(query)) - np.repeat(starts, np.diff(starts, append=len(query))) < most
    return query[first], row[first], score[first]


def search(rows: DataFrame, is_query: Column, most: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``most`` nearest rows by inner product of every row that is a query.

    ``is_query`` is a condition on ``vec_id``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    nearest first and equal scores by the smaller id. A neighbour is missed with a probability of
    ``1 - SURE`` at most.

    Rows with a null id, and null or zero vectors or those with an entry that isn't finite, take no part.
    Rows with the query's own id are not its neighbours. Rows that repeat an id and vector count once. An id
    that names several queries stands for the smallest vector. A table without rows or queries gives no
    row. Extra columns are ignored.
    """
    spark = rows.sparkSession
    named = rows.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).where("vec_id is not null")
    kind = named.schema["vec_id"].dataType.simpleString()
    vectors = usable(named, "vector", "vec_id").where(F.exists("vector", lambda x: x != 0))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    size = vectors.agg(F.count("*").alias("rows"), F.max(length).alias("longest"), F.max(F.size("vector")).alias("entries")).first()
    if not size.rows:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    directions = np.random.default_rng(size.entries).standard_normal((size.entries + 1, DIRECTIONS))
    space = Space(directions, size.longest, chi_square_quantile(SURE, DIRECTIONS))

    sample = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(-(-size.rows // SAMPLE_ROWS))) == 0)
    points = space.rows(matrix(sample.select("vector").toArrow().column("vector")))
    depth = min(DEEPEST, max(0, math.ceil(math.log2(size.rows / PART_ROWS))))
    tree = KdTree.fit(points if len(points) else np.zeros((0, DIRECTIONS)), depth)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = space.rows(matrix(batch.column("vector")))
                ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * DIRECTIONS)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(at.ravel())), pa.array(tree.cells(at))], ["vec_id", "vector", "point", "cell"])

    index = written(vectors.mapInArrow(place, f"vec_id {kind}, vector array<double>, point array<double>, cell long"), "projected")
    ends = [f(F.col("point")[i]).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i in range(DIRECTIONS)]
    # One row for each cell, 2 ** DEEPEST at most.
    cells = index.groupBy("cell").agg(F.count("*").alias("rows"), *ends).orderBy("cell").toPandas()
    numbers, parts = cells["cell"].to_numpy(), -(-cells["rows"].to_numpy() // PART_ROWS)
    low, high = (cells[[f"{f}{i}" for i in range(DIRECTIONS)]].to_numpy() for f in ("min", "max"))
    queries = index.where(is_query).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("vector"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                own = batch.slice(start, 256)
                asked, least = matrix(own.column("vector")), own.column("least").to_numpy(zero_copy_only=False)
                away = box_distances(space.queries(asked), low, high)
                first = np.isnan(least)
                near = away < space.reach(asked, np.where(first, 0, least))[:, None]
                near[first] = False
                near[first, away[first].argmin(axis=1)] = True
                query, cell = np.nonzero(near)
                # A first look is at one part, chosen by the query's number; later ones are at all parts.
                times = np.where(first[query], 1, parts[cell])
                part = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                query, cell = np.repeat(query, times), np.repeat(cell, times)
                part = np.where(first[query], (query + start) % parts[cell], part)
                taken = own.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(numbers[cell]), pa.array(part)], [*taken.schema.names, "cell", "part"])

    def look(asked: DataFrame) -> DataFrame:
        routed = written(asked.mapInArrow(visit, f"query_id {kind}, vector array<double>, least double, cell long, part long"), "visits")
        met = routed.groupBy("cell", "part").count().groupBy("cell").agg(F.max("count").alias("asked"))
        dealt = spark.createDataFrame(list(zip(numbers.tolist(), parts.tolist(), strict=True)), "cell long, parts long").join(met, "cell")
        dealt = dealt.select("cell", "parts", F.ceil(F.col("asked") / ASKED_ROWS).alias("turns"))
        here = index.join(dealt, "cell").select(
            "vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("turn"))
        there = routed.join(dealt, "cell").select("query_id", F.col("vector").alias("asked"), "least", "cell", "part", F.pmod(F.xxhash64("query_id"), "turns").alias("turn"))

        def compare(left: pa.Table, right: pa.Table) -> pa.Table:
            ids, asking = left.column("vec_id").combine_chunks(), right.column("query_id").combine_chunks()
            query, row, score = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
            if len(ids) and len(asking):
                order = pa.compute.sort_indices(ids)
                ids, vectors = ids.take(order), matrix(left.column("vector"))[order.to_numpy()]
                once = different(ids, vectors)
                ids, vectors = ids.take(pa.array(once)), vectors[once]
                least = np.nan_to_num(right.column("least").to_numpy(), nan=-np.inf)
                codes = pa.chunked_array([ids, asking]).dictionary_encode().combine_chunks().indices.to_numpy()
                query, row, score = nearest(space, vectors, codes[: len(ids)], matrix(right.column("asked")), codes[len(ids) :], least, most)
            return pa.Table.from_arrays([asking.take(pa.array(query)), ids.take(pa.array(row)), pa.array(score)], ["query_id", "vec_id", "score"])

        group = ["cell", "part", "turn"]
        return here.groupBy(*group).cogroup(there.groupBy(*group)).applyInArrow(compare, f"query_id {kind}, vec_id {kind}, score double")

    first = look(queries.withColumn("least", F.lit(None).cast("double")))
    reached = first.groupBy("query_id").agg(F.when(F.count("*") >= most, F.min("score")).otherwise(F.lit(float("-inf"))).alias("least"))
    found = look(queries.join(reached, "query_id", "left").select("query_id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all others."""
    return search(read_vectors(spark, folder), F.col("vec_id") % 20 == 0)
