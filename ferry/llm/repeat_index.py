"""Long repeated byte strings, removed exactly, over all documents at once.

Every string of ``least`` bytes is assigned to its anchor, the short gram with the smallest hash in it.
Equal strings have equal anchors, so a document is cut into regions, each holding the strings of one
anchor, and only regions with a common anchor need comparing. Regions that are equal as a whole are
settled by counting. What is left, mostly the edges of repeated passages, is indexed: the regions of
many anchors form one text, whose Burrows-Wheeler transform has few runs where texts repeat. The
length of the longest match is measured only at the ends of runs; from there it falls by one with each
byte, so one pass over the text gives the matching statistics of all its positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.common import discard, read_documents, text_batches, whole_groups, written

LEAST_BYTES = 200
GRAM_BYTES = 48
#: Regions that one index holds, if no anchor alone has more.
INDEXED_TOGETHER = 4_000
#: An anchor with more different regions than this is split into single strings, which are counted.
MOST_REGIONS = 20_000
_PIECE = 1 << 21
_PLACE = np.uint64((1 << 24) - 1)
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` bytes, joined from hashes of runs whose lengths are powers of two."""
    run = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    run ^= run >> np.uint64(32)
    power, length, found, done = np.array([_PRIME]), 1, None, 0
    while size:
        if size & 1:
            if found is None:
                found = run
            else:
                many = len(data) - done - length + 1
                found = found[:many] * power + run[done : done + many]
            done += length
        size >>= 1
        if size:
            run = run[:-length] * power + run[length:]
            power, length = power * power, 2 * length
    found = found * _PRIME
    return found ^ (found >> np.uint64(31))


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if span < width else values


def find_regions(pieces: list[bytes], least: int, gram: int) -> tuple[np.ndarray, ...]:
    """Cut pieces, each of ``least`` bytes or more, into regions of strings with one anchor.

    Returns for each region its piece, start, stop and the hash of its anchor.
    """
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    ends = np.cumsum([len(p) for p in pieces])
    hashes = gram_hashes(data, gram)
    keyed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (_sliding_min(keyed, least - gram + 1) & _PLACE).astype(np.int64)
    inside = np.ones(len(anchors), dtype=bool)
    for end in ends[:-1].tolist():
        inside[end - least + 1 : end] = False
    strings = np.flatnonzero(inside)
    anchors = anchors[strings]
    first = np.flatnonzero((np.diff(anchors, prepend=-1) != 0) | (np.diff(strings, prepend=-9) != 1))
    start, stop = strings[first], strings[np.append(first[1:], len(strings)) - 1] + least
    piece = np.searchsorted(ends, start, side="right")
    base = np.concatenate(([0], ends[:-1]))[piece]
    return piece, start - base, stop - base, hashes[anchors[first]]


def match_lengths(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the bodies in a row, the longest match that starts there and at another place.

    No match reaches past the end of its body. Also returns where each body begins.
    """
    sizes = np.array([len(b) for b in bodies])
    begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    data = np.frombuffer(b"".join(bodies) + bytes(8), dtype=np.uint8)
    total = int(sizes.sum())
    room = np.repeat(begins + sizes, sizes) - np.arange(total)
    words = np.zeros(total, dtype=np.uint64)
    for i in range(8):
        words = (words << np.uint64(8)) | data[i : i + total]
    # Suffix array by prefix doubling. A suffix that ends within the compared length sorts first and is
    # unique: the ends of bodies differ, in the order of their places.
    depth = 7
    shift = np.uint64(8) * (np.uint64(8) - np.minimum(room, depth).astype(np.uint64))
    key = ((words >> shift) << shift) | np.minimum(room, depth + 1).astype(np.uint64)
    order = np.argsort(key, kind="stable")
    key = key[order]
    fresh = np.ones(total, dtype=bool)
    fresh[1:] = (key[1:] != key[:-1]) | (room[order[1:]] <= depth)
    slots = np.arange(total)
    rank = np.empty(total, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, slots, 0))
    while True:
        single = fresh & np.append(fresh[1:], True)
        open_slots = np.flatnonzero(~single)
        if not len(open_slots):
            break
        places = order[open_slots]
        key = (rank[places] << 32) | rank[places + depth]
        by = np.argsort(key, kind="stable")
        places, key = places[by], key[by]
        order[open_slots] = places
        fresh[open_slots[1:]] |= key[1:] != key[:-1]
        rank[places] = np.maximum.accumulate(np.where(fresh, slots, 0))[open_slots]
        depth *= 2
    # Runs of the transform: equal bytes before neighbouring suffixes. Nothing stands before a body.
    before = np.where(room == np.repeat(sizes, sizes), -1, np.roll(data[:total], 1).astype(np.int16))[order]
    breaks = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0)) + 1
    left, right = order[breaks - 1], order[breaks]
    common = _common_length(words, room, left, right)
    longest = np.zeros(total, dtype=np.int64)
    for ends, edge in ((right, order[0]), (left, order[-1])):
        sampled = np.full(total, -1, dtype=np.int64)
        sampled[ends] = common
        sampled[edge] = 0
        at = np.maximum.accumulate(np.where(sampled >= 0, slots, 0))
        longest = np.maximum(longest, sampled[at] - (slots - at))
    return longest, begins


def _common_length(words: np.ndarray, room: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, eight bytes at a time."""
    most = np.minimum(room[a], room[b])
    found = np.zeros(len(a), dtype=np.int64)
    open_pairs = np.arange(len(a))
    while len(open_pairs):
        at = found[open_pairs]
        differ = words[a[open_pairs] + at] ^ words[b[open_pairs] + at]
        same = np.full(len(at), 8)
        for i in range(8):
            same[(differ >> np.uint64(8 * i)) > 0] = 7 - i
        found[open_pairs] += same
        open_pairs = open_pairs[(same == 8) & (found[open_pairs] < most[open_pairs])]
    return np.minimum(found, most)


_REGION = "gram long, body long, row long, row2 int, start int, stop int"


def _regions(rows: DataFrame, least: int, gram: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text", _PIECE):
            whose = [(i, at) for i, t in enumerate(texts) for at in range(0, len(t) - least + 1, _PIECE)]
            for low in range(0, len(whose), 1 if len(whose) > len(texts) else len(whose)):
                some = whose[low : low + (1 if len(whose) > len(texts) else len(whose))]
                pieces = [texts[i][at : at + _PIECE + least - 1] for i, at in some]
                piece, start, stop, hashes = find_regions(pieces, least, gram)
                digest = xxhash.xxh3_64_intdigest
                views = [memoryview(p) for p in pieces]
                bodies = np.array([digest(views[p][a:b]) for p, a, b in zip(piece.tolist(), start.tolist(), stop.tolist(), strict=True)], dtype=np.uint64)
                index, offset = np.array(some, dtype=np.int64).T
                own = pa.array(index[piece])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(bodies.view(np.int64)), batch.column("row").take(own), batch.column("row2").take(own),
                     pa.array((start + offset[piece]).astype(np.int32)), pa.array((stop + offset[piece]).astype(np.int32))], ["gram", "body", "row", "row2", "start", "stop"])

    return rows.mapInArrow(cut, _REGION)


def _settle(regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Regions that occur twice or more as a whole, and one of each kind where an anchor has several.

    Deletes the written table ``regions`` when it has been read.
    """
    grams = regions.groupBy("gram").agg(F.count("*").alias("n"), F.min("body").alias("lo"), F.max("body").alias("hi")).where("n > 1")
    # A table of its own: only between two plain exchanges can Spark split an anchor that is everywhere.
    grams = written(grams.select("gram", (F.col("lo") != F.col("hi")).alias("mixed")), "shared-anchors")
    shared = written(regions.join(grams, "gram"), "shared-regions")
    discard(regions)
    discard(grams)
    mixed = shared.where("mixed")
    place = F.struct("row", "row2", "start", "stop")
    bodies = written(mixed.groupBy("gram", "body").agg(F.count("*").alias("n"), F.min(place).alias("place")), "region-bodies")
    again = mixed.join(bodies.where("n > 1").select("gram", "body"), ["gram", "body"])
    where = ["row", "row2", "start", "stop"]
    return shared.where("not mixed").select(*where).union(again.select(*where)), bodies.select("gram", "place.*")


def _bodies(rows: DataFrame, kinds: DataFrame, single: int = 0) -> DataFrame:
    """The bytes of regions: as a whole, or with ``single`` each string of that many bytes as a region."""
    per_row = kinds.groupBy("row", "row2").agg(F.collect_list(F.struct("gram", "start", "stop")).alias("regions"))
    schema = _REGION if single else "gram long, row long, row2 int, start int, bytes binary"

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            lists = batch.column("regions")
            own = pa.compute.list_parent_indices(lists)
            flat = lists.flatten()
            gram, start, stop = (flat.field(i) for i in range(3))
            spans = list(zip(own.to_pylist(), start.to_pylist(), stop.to_pylist(), strict=True))
            if not single:
                yield pa.RecordBatch.from_arrays(
                    [gram, batch.column("row").take(own), batch.column("row2").take(own), start, pa.array([texts[i][a:b] for i, a, b in spans], pa.binary())],
                    ["gram", "row", "row2", "start", "bytes"])
                continue
            each = [(i, s) for i, a, b in spans for s in range(a, b - single + 1)]
            both = np.frombuffer(b"".join(xxhash.xxh3_128_digest(texts[i][s : s + single]) for i, s in each), dtype=np.int64).reshape(-1, 2)
            index, at = np.array(each, dtype=np.int64).reshape(-1, 2).T
            own = pa.array(index)
            yield pa.RecordBatch.from_arrays(
                [pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy()), batch.column("row").take(own), batch.column("row2").take(own), pa.array(at.astype(np.int32)), pa.array((at + single).astype(np.int32))],
                ["gram", "body", "row", "row2", "start", "stop"])

    return rows.join(per_row, ["row", "row2"]).select("row", "row2", "text", "regions").mapInArrow(fetch, schema)


def _indexed(bodies: DataFrame, least: int) -> DataFrame:
    """Index the regions of each anchor together and return the spans whose strings occur twice."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["gram"], INDEXED_TOGETHER):
            texts = table.column("bytes").to_pylist()
            longest, begins = match_lengths(texts)
            found = np.concatenate(([False], longest >= least, [False]))
            body = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
            step = np.diff(found.astype(np.int8))
            first, last = np.flatnonzero(step == 1), np.flatnonzero(step == -1) - 1
            own = body[first]
            start = table.column("start").to_numpy()[own] + first - begins[own]
            yield pa.RecordBatch.from_arrays(
                [table.column("row").combine_chunks().take(pa.array(own)), table.column("row2").combine_chunks().take(pa.array(own)),
                 pa.array(start.astype(np.int32)), pa.array((start + last - first + least).astype(np.int32))], ["row", "row2", "start", "stop"])

    return bodies.repartition("gram").sortWithinPartitions("gram").mapInArrow(match, "row long, row2 int, start int, stop int")


def cut_repeats(docs: DataFrame, least: int = LEAST_BYTES, gram: int = GRAM_BYTES, most_regions: int = MOST_REGIONS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``least`` bytes found at two or more places.

    Places count in all documents, the own one included, and may overlap; all are judged on the given
    texts. Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (an array of the maximal
    removed spans, ``start`` and ``stop`` in bytes) and ``kept`` (the other bytes, binary; a cut may
    fall inside a character). A null text is empty. Repeated rows repeat each other's strings.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.xxhash64(id_col, text).alias("row"), F.hash(text).alias("row2"), F.col(id_col).alias("doc_id"), text.alias("text"))
    regions = written(_regions(rows.where(F.octet_length("text") >= least).select("row", "row2", "text"), least, gram), "regions")
    whole, kinds = _settle(regions)
    crowded = kinds.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > most_regions).select("gram")
    crowded = written(crowded, "crowded-anchors")
    marks = whole
    if not crowded.isEmpty():
        single = written(_bodies(rows, kinds.join(crowded, "gram", "left_semi"), least), "single-strings")
        marks = marks.union(_settle(single)[0])
        kinds = kinds.join(crowded, "gram", "left_anti")
    marks = marks.union(_indexed(_bodies(rows, kinds), least))
    spans = marks.groupBy("row", "row2").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            removed, kept = [], []
            for t, own in zip(texts, batch.column("spans"), strict=True):
                joined, rest = (_join_spans(own.values), []) if own.is_valid else (np.zeros((0, 2), dtype=np.int64), [t])
                if own.is_valid:
                    edges = [0, *joined.ravel().tolist(), len(t)]
                    rest = [t[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
                removed.append(joined)
                kept.append(b"".join(rest))
            flat = np.concatenate(removed)
            offsets = pa.array(np.concatenate(([0], np.cumsum([len(r) for r in removed]))).astype(np.int32))
            spans = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(flat[:, 0].copy()), pa.array(flat[:, 1].copy())], ["start", "stop"]))
            sizes = pa.array(np.array([len(t) for t in texts], dtype=np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, spans, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    kind = docs.schema[id_col].dataType.simpleString()
    joined = rows.join(spans, ["row", "row2"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, f"doc_id {kind}, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")


def _join_spans(spans: pa.StructArray) -> np.ndarray:
    """Overlapping and touching spans as maximal ones, in order."""
    start, stop = (spans.field(i).to_numpy().astype(np.int64) for i in range(2))
    by = np.argsort(start)
    start, reach = start[by], np.maximum.accumulate(stop[by])
    first = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
    return np.stack([start[first], reach[np.append(first[1:], len(start)) - 1]], axis=1)


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 200-byte strings that occur twice, as counts and a hash."""
    length = lambda spans: F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cut_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", length(F.col("removed")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
