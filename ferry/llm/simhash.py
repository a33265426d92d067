"""Near copies by SimHash: fingerprints that differ in a few bits, found without comparing all pairs.

Covering bit masks make the search exact. Give every bit of a fingerprint a vector of ``r + 1`` bits,
and every vector ``v`` but zero a mask that keeps the bits whose vector has an odd overlap with ``v``.
Any ``r`` differing bits leave some ``v`` with an even overlap to all of them, and under its mask the
two fingerprints are equal. So all pairs within ``r`` bits share a bucket in at least one of the
``2 ** (r + 1) - 1`` tables, while each table still compares about half of the bits.

Fingerprints in one bucket can differ only in the bits that its mask leaves out. Where a bucket is
crowded, those bits are covered by masks in the same way, which leaves about 16 bits to differ in.
So even the most crowded bucket is bounded, and the work grows with the fingerprints, not their pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.common import read_documents, smallest_reachable, text_batches, whole_groups, written

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
_SPACE = re.compile(rb"[\x20\x09-\x0d]")
#: A bucket with more fingerprints is cut into blocks of this size, and all pairs of blocks are compared.
BLOCK = 4096
#: A bucket with more fingerprints is divided by further masks, which then costs less than its pairs of blocks.
CROWDED = 31 * BLOCK


def _shingle_hashes(parts: list[bytes], words: int) -> np.ndarray:
    joined = memoryview(b" ".join(parts))
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(parts) - words + 1].tolist(), ends[words - 1 :].tolist(), strict=True)
    return np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")


def fingerprint(text: bytes, words: int = SHINGLE_WORDS, most: int = 250_000) -> int:
    """The SimHash of a text's word shingles, A-Z in lower case; 0 without a word.

    The text is worked through in slices of about ``most`` bytes, so a long one needs little memory.
    """
    ones, total, start, parts = np.zeros(64, dtype=np.int64), 0, 0, []
    while start < len(text):
        space = _SPACE.search(text, start + most)
        stop = space.start() if space else len(text)
        # The last words of a slice begin shingles that end in the next one.
        parts = parts[max(0, len(parts) - words + 1) :] + text[start:stop].lower().split()
        start = stop
        last = start == len(text)
        if len(parts) >= words or (last and parts and not total):
            hashes = _shingle_hashes(parts, min(words, len(parts)))
            total += len(hashes)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint as a signed long) of every row."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            prints = np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints)], ["doc_id", "print"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(take, f"doc_id {kind}, print long")


def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """The masks of all tables, as signed 64-bit numbers.

    ``fixed`` is a mask whose bits are already known to be equal: every mask keeps them all and covers
    the others.
    """
    vectors = 2 ** (radius + 1)
    bits = [bit for bit in range(64) if not fixed >> bit & 1]
    masks = [(fixed & (1 << 64) - 1) + sum(1 << bit for i, bit in enumerate(bits) if ((i % (vectors - 1) + 1) & v).bit_count() % 2) for v in range(1, vectors)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within the radius that connect what all such links connect: at most one a fingerprint."""
    links = []
    left = np.arange(1, len(prints))
    front = [0]
    while len(left):
        if not front:
            front, left = [int(left[0])], left[1:]
            continue
        at = front.pop()
        near = np.bitwise_count(prints[left] ^ prints[at]) <= radius
        found = left[near].tolist()
        links += [(at, x) for x in found]
        front += found
        left = left[~near]
    return links


def _shared_buckets(rows: DataFrame) -> DataFrame:
    """The buckets with two fingerprints or more, and how many each has.

    A table of its own: only between two plain exchanges can Spark split a bucket that many share.
    """
    return written(rows.groupBy("t", "key").agg(F.count("*").alias("n")).where("n > 1"), "shared-buckets")


def link_fingerprints(prints: DataFrame, radius: int = MOST_BITS, crowded: int = CROWDED) -> DataFrame:
    """Connect distinct fingerprints at ``radius`` bits or fewer; returns their nodes as ``a`` and ``b``.

    ``prints`` has ``print`` and ``node``, one row per fingerprint. Not every pair is returned, but the
    returned ones connect all that the pairs within the radius connect. ``crowded`` is the number of
    fingerprints above which a bucket is divided by further masks; it changes no group.
    """
    masks = covering_masks(radius)
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("t"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)]))
    rows = prints.select("print", "node", tables.alias("x")).select("x.t", "x.key", "print", "node")
    shared = _shared_buckets(rows)
    met = rows.join(shared.where(F.col("n") <= crowded), ["t", "key"])
    full = shared.where(F.col("n") > crowded)
    if not full.isEmpty():
        further = F.array(*[F.array(*map(F.lit, covering_masks(radius, m))) for m in masks])
        inner = rows.join(full, ["t", "key"]).select("t", "print", "node", F.posexplode(further[F.col("t")]).alias("i", "mask"))
        inner = inner.select((F.col("t") * len(masks) + F.col("i") + len(masks)).alias("t"), F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print", "node")
        met = met.union(inner.join(_shared_buckets(inner), ["t", "key"]))
    met = met.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    met = met.withColumn("own", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("t", "key", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "print", "node")
    group = ["t", "key", "p", "q"]

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, group):
            keys = np.stack([table.column(c).to_numpy().astype(np.int64) for c in group])
            values = table.column("print").to_numpy().view(np.uint64)
            edges = np.concatenate(([0], np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1, [len(values)]))
            sizes = np.diff(edges)
            two = edges[:-1][sizes == 2]
            two = two[np.bitwise_count(values[two] ^ values[two + 1]) <= radius]
            links = [np.stack([two, two + 1], axis=1)]
            for start, size in zip(edges[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                links.append(np.array(_spanning_links(values[start : start + size], radius), dtype=np.int64).reshape(-1, 2) + start)
            both = np.concatenate(links)
            nodes = table.column("node").combine_chunks()
            yield pa.RecordBatch.from_arrays([nodes.take(pa.array(both[:, 0])), nodes.take(pa.array(both[:, 1]))], ["a", "b"])

    kind = prints.schema["node"].dataType.simpleString()
    return met.repartition(*group).sortWithinPartitions(*group).mapInArrow(connect, f"a {kind}, b {kind}").distinct()


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``print`` and ``component_id``, the smallest id in the
    group. Texts without a word have fingerprint 0 and are linked like others. Rows with a null id
    take part, and their group is named by the ids that are not null. Extra columns are ignored.
    """
    prints = written(fingerprints(docs, words, id_col, text_col), "fingerprints")
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    roots = smallest_reachable(link_fingerprints(nodes.where("node is not null"), radius), "fingerprint-links")
    # A table of its own, so that Spark can split the rows of a fingerprint that many documents have.
    named = written(nodes.join(roots, "node", "left").select("print", F.coalesce("root", "node").alias("component_id")), "fingerprint-groups")
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    found = near_copies(read_documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
