"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Vectors are taken as whole numbers, so that scores are exact. Anchors meet the rows in blocks. Inside a
block Fagin's threshold algorithm finds each anchor's best rows: one list per dimension holds the rows in
order of their entry, and is read from the end where the anchor's sign makes entries count most. Every
row met is scored in full. What the lists hold next bounds the score of all rows not met yet, and the
search ends once this bound lies below the last score still wanted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.common import written
from ferry.llm.vectors import different, matrix, read_vectors, usable

#: Steps that a whole-number entry has to the unit.
STEPS = 256
POSITIVES = NEGATIVES = 5
#: A negative's score in percent of the positive's: at least and at most.
LEAST, MOST = 80, 100
BLOCK_ROWS = 2048
ASKED_ROWS = 2048
_FAR = 2**62


class SortedLists:
    """The rows of a block with, for each dimension, their order by its entry."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.rising = np.argsort(values, axis=0, kind="stable")
        self.falling = self.rising[::-1]

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], most: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores its ``most`` best allowed rows and their scores, best first.

        Rows with equal scores stand in their order in the block.
        """
        total = len(self.values)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met = np.full(total, not len(up) + len(down))
        scored = np.zeros(total, dtype=bool)
        scores = np.zeros(total, dtype=self.values.dtype)
        depth = 0
        while True:
            start, depth = depth, min(total, max(32, 3 * depth))
            met[self.falling[start:depth, up]] = True
            met[self.rising[start:depth, down]] = True
            new = np.flatnonzero(met & ~scored)
            scores[new] = self.values[new] @ anchor
            scored[new] = True
            known = np.flatnonzero(scored & allowed)
            inside = [known[(scores[known] >= low) & (scores[known] <= high)] for low, high in windows]
            if scored.all():
                break
            edge = np.concatenate([self.values[self.falling[depth - 1, up], up], self.values[self.rising[depth - 1, down], down]])
            bound = edge @ anchor[np.concatenate([up, down])]
            wanted = [np.partition(scores[rows], -most)[-most] if len(rows) >= most else low for rows, (low, _) in zip(inside, windows, strict=True)]
            if bound < min(wanted):
                break
        found = []
        for rows in inside:
            rows = rows[np.argsort(-scores[rows], kind="stable")[:most]]
            found.append((rows, scores[rows]))
        return found


def _search(rows: DataFrame, asked: DataFrame, same: bool, most: int) -> DataFrame:
    """The best rows of each window of each anchor, over all blocks: ``found_id`` and ``score`` with their ``rank``.

    ``asked`` has ``anchor_id``, ``label``, ``x`` and ``windows``; ``same`` asks for rows of the anchor's label,
    else for all others.
    """
    blocks, turns = -(-max(1, rows.count()) // BLOCK_ROWS), -(-max(1, asked.count()) // ASKED_ROWS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    here = rows.withColumn("block", deal("vec_id", blocks)).withColumn("turn", every(turns))
    there = asked.withColumn("turn", deal("anchor_id", turns)).withColumn("block", every(blocks))
    kind = rows.schema["vec_id"].dataType.simpleString()
    names = ["anchor_id", "positive_id", "positive_score", "found_id", "score"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        columns: list[list] = [[] for _ in names]
        if left.num_rows and right.num_rows:
            left = left.sort_by([("vec_id", "ascending"), ("label", "ascending")])
            left = left.take(different(left.column("vec_id"), matrix(left.column("x"))))
            values, anchors = matrix(left.column("x")), matrix(right.column("x"))
            # Doubles hold these sums exactly and multiply faster; very large entries need Python's integers.
            exact = float(np.abs(values).max()) * float(np.abs(anchors).max()) * values.shape[1] < 2.0**53
            values, anchors = (v.astype(float if exact else object) for v in (values, anchors))
            lists = SortedLists(values)
            ids, labels = left.column("vec_id").to_numpy(), left.column("label").to_numpy()
            for anchor, own, label, windows in zip(anchors, right.column("anchor_id").to_pylist(), right.column("label").to_pylist(), right.column("windows").to_pylist(), strict=True):
                allowed = ((labels == label) == same) & (ids != own)
                for window, (at, scores) in zip(windows, lists.best(anchor, allowed, [(w["low"], w["high"]) for w in windows], most), strict=True):
                    found = [own] * len(at), [window["positive_id"]] * len(at), [window["positive_score"]] * len(at), ids[at].tolist(), [int(s) for s in scores]
                    for column, values_found in zip(columns, found, strict=True):
                        column += values_found
        ids_kind = left.schema.field("vec_id").type
        kinds = [ids_kind, ids_kind, pa.int64(), ids_kind, pa.int64()]
        return pa.Table.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    met = here.groupBy("block", "turn").cogroup(there.groupBy("block", "turn")).applyInArrow(
        search, f"anchor_id {kind}, positive_id {kind}, positive_score long, found_id {kind}, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(
    rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Find hard negatives for the first ``positives`` rows of each anchor's label.

    ``is_anchor`` is a condition on ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``: for each positive the best ``negatives`` rows of
    other labels that score ``least`` to ``most`` percent of it. Equal scores go by the smaller id.

    Rows with a null id, label or vector, or an entry that isn't finite, take no part. Rows with an anchor's
    own id are not its partners. Rows that repeat an id and vector count once, with their smallest label. An id
    that names several anchors stands for the one with the smallest label, then vector. A table without
    rows, without anchors or with one label gives no row. Extra columns are ignored.
    """
    named = rows.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    found = usable(named.where("vec_id is not null and label is not null"), "vector", "vec_id", "label")
    points = written(found.select("vec_id", "label", F.transform("vector", lambda c: F.floor(c * STEPS)).alias("x")), "whole-vectors")
    anchors = points.where(is_anchor).groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "x")).alias("own")).select("anchor_id", "own.*")
    kind = points.schema["vec_id"].dataType.simpleString()
    anywhere = F.expr(f"array(named_struct('positive_id', cast(null as {kind}), 'positive_score', 0L, 'low', {-_FAR}L, 'high', {_FAR}L))")
    best = written(_search(points, anchors.withColumn("windows", anywhere), True, positives), "positives")
    score = F.col("score")
    low, high = F.ceil(score * least / F.lit(100).cast("decimal(3,0)")), F.floor(score * most / F.lit(100).cast("decimal(3,0)"))
    window = F.struct(F.col("found_id").alias("positive_id"), score.alias("positive_score"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    windows = best.groupBy("anchor_id").agg(F.collect_list(window).alias("windows"))
    hard = _search(points, anchors.join(windows, "anchor_id"), False, negatives)
    return hard.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh has been given a wrong label."""
    wrong = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(read_vectors(spark, folder).withColumn("label", wrong), F.col("vec_id") % 100 == 0)
