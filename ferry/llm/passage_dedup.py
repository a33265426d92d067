"""Near-duplicate passages: stretches of 50 words or more that two documents share, edits included.

Every run of five words is hashed. Under one hash function the smallest hash in a passage is its
signature, and the nodes of a Cartesian tree over the hashes give compact windows: all passages between
``low`` and ``high`` around a node have that node's signature. Only about two windows per LEAST_SHINGLES
words are wide enough to matter. Documents meet where their windows have equal signatures, under any of
HASHES functions. Equal windows are settled by counting; unlike ones are compared run by run.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.common import discard, read_documents, text_batches, whole_groups, written

SHINGLE_WORDS = 5
#: Runs of five words in a passage of 50 words.
LEAST_SHINGLES = 46
SIMILARITY = 0.8
#: Runs that two such passages share at least if none repeats.
FEWEST_SHARED = math.ceil(2 * LEAST_SHINGLES * SIMILARITY / (1 + SIMILARITY))
#: A pair of passages at SIMILARITY has equal signatures under one function or more in 99.2 % of cases.
HASHES = 3
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 26) - 1)
_KINDS = "signature long, body long, doc_id {kind}, start int, stop int"


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """One hash for each run of SHINGLE_WORDS words; empty if there are fewer words."""
    codes = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    runs = np.zeros(max(0, len(codes) - SHINGLE_WORDS + 1), dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        runs = (runs ^ (runs >> np.uint64(29))) * _PRIME + codes[i : i + len(runs)] + np.uint64(1)
    return runs ^ (runs >> np.uint64(32))


def compact_windows(hashes: np.ndarray, least: int = LEAST_SHINGLES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes of the Cartesian tree that span ``least`` places or more: place, low and high (inclusive).

    A hash of 0 ends a text and belongs to no window. ``low`` and ``high`` are cut ``least - 1`` places
    from the node, which still covers each passage of ``least`` places with this signature.
    """
    if len(hashes) < least:
        return (np.zeros(0, dtype=np.int64),) * 3
    keyed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    span, smallest = 1, keyed
    while 2 * span <= least:
        smallest, span = np.minimum(smallest[:-span], smallest[span:]), 2 * span
    smallest = np.minimum(smallest[: len(keyed) - least + 1], smallest[least - span :])
    # Whatever is smaller and next to a node is the smallest of some passage itself, or ends a text.
    nodes = np.unique(np.concatenate(((smallest & _PLACE).astype(np.int64), np.flatnonzero(hashes == 0))))
    values, places = keyed[nodes].tolist(), nodes.tolist()
    low, high = [0] * len(places), [len(hashes) - 1] * len(places)
    path: list[int] = []
    for i, value in enumerate(values):
        while path and values[path[-1]] > value:
            high[path.pop()] = places[i] - 1
        if path:
            low[i] = places[path[-1]] + 1
        path.append(i)
    low, high = np.maximum(low, nodes - least + 1), np.minimum(high, nodes + least - 1)
    wide = (high - low + 1 >= least) & (hashes[nodes] != 0)
    return nodes[wide], low[wide], high[wide]


def _windows(docs: DataFrame, kind: str) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            runs = [np.append(shingle_hashes(t.lower().split()), np.uint64(0)) for t in texts]
            ends = np.cumsum([len(r) for r in runs])
            shingles = np.concatenate(runs)
            sums = np.concatenate(([np.uint64(0)], np.cumsum((shingles ^ (shingles >> np.uint64(30))) * _PRIME)))
            for k in range(HASHES):
                mixed = shingles * (_PRIME + np.uint64(2 * k))
                mixed = (mixed ^ (mixed >> np.uint64(33))) * _PRIME
                node, low, high = compact_windows(np.where(shingles == 0, np.uint64(0), mixed | np.uint64(1 << 26)))
                text = np.searchsorted(ends, node, side="right")
                base = np.concatenate(([0], ends[:-1]))[text]
                body = (sums[high + 1] - sums[low]) * _PRIME + shingles[low] * np.uint64(3) + shingles[high]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((mixed[node] + np.uint64(k)).view(np.int64)), pa.array(body.view(np.int64)), batch.column("doc_id").take(pa.array(text)),
                     pa.array((low - base).astype(np.int32)), pa.array((high + 1 - base).astype(np.int32))], ["signature", "body", "doc_id", "start", "stop"])

    return docs.mapInArrow(find, _KINDS.format(kind=kind))


def _last_places(runs: np.ndarray) -> np.ndarray:
    """Where each run stood last before its place; -1 if nowhere."""
    before = np.full(len(runs), -1)
    order = np.argsort(runs, kind="stable")
    again = runs[order[1:]] == runs[order[:-1]]
    before[order[1:][again]] = order[:-1][again]
    return before


def _kinds_in_stretches(runs: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many different runs, and how many different shared ones, stand from each place (row) to each other (column)."""
    place, before = np.arange(len(runs)), _last_places(runs)
    new = (before < place[:, None]) & (place >= place[:, None])
    return new.cumsum(axis=1), (new & shared).cumsum(axis=1)


def alike(a: np.ndarray, b: np.ndarray, least: int = LEAST_SHINGLES, similarity: float = SIMILARITY) -> tuple[int, int, int, int] | None:
    """The stretches of ``a`` and ``b`` that share most, of all that are long and similar enough: two starts and stops.

    Similarity is the Jaccard index of the different runs. None when no two stretches reach it.

    Not all stretches need a look. An end that hits nothing is better cut off, and one inside a row of equal
    runs is better moved to the end of that row, so only those ends and the shortest stretches are left.
    """
    equal = a[:, None] == b
    hits = [equal.any(axis=1), equal.any(axis=0)]
    both = np.unique(a[hits[0]])
    if not len(both):
        return None
    ends = [(int(h.argmax()), len(h) - int(h[::-1].argmax())) for h in hits]
    (i, j), (k, m) = ends
    if min(j - i, m - k) >= least and len(both) >= similarity * len(np.union1d(a[i:j], b[k:m])):
        return i, j, k, m
    opens, closes = equal.copy(), equal.copy()
    opens[1:, 1:] &= ~equal[:-1, :-1]
    closes[:-1, :-1] &= ~equal[1:, 1:]
    sides = []
    for axis, (runs, shared) in enumerate(zip((a, b), hits, strict=True)):
        kinds, common = _kinds_in_stretches(runs, shared)
        ends = opens.any(axis=1 - axis)[:, None] & closes.any(axis=1 - axis)
        shortest = np.arange(max(0, len(runs) - least + 1))
        ends[shortest, shortest + least - 1] = True
        start, last = np.nonzero(np.triu(ends & (common >= similarity * kinds), least - 1))
        if not len(start):
            return None
        times = np.zeros((len(runs) + 1, len(both)), dtype=np.int32)
        np.cumsum(runs[:, None] == both, axis=0, out=times[1:])
        sides.append((start, last + 1, kinds[start, last], (times[last + 1] > times[start]).astype(np.float32)))
    (i, j, own, held), (k, m, other, met) = sides
    common = (held @ met.T).astype(np.int64)
    union = own[:, None] + other - common
    worth = np.where(common >= similarity * union, common * (len(a) + len(b) + 1) - union, -1)
    x, y = np.unravel_index(worth.argmax(), worth.shape)
    return (int(i[x]), int(j[x]), int(k[y]), int(m[y])) if worth[x, y] >= 0 else None


def alike_in_order(row: np.ndarray, one: np.ndarray, other: np.ndarray, lengths: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """:func:`alike` for many pairs of windows at once, if no run repeats within a window.

    A pair (``row``) has an entry for each run that its windows share: the places in ``one`` and in the ``other``, which rises.
    ``lengths`` has those of both windows for each pair. Returns two starts and stops for each pair, -1 where it isn't
    alike, and tells which pairs share runs in another order: those need :func:`alike` itself.

    With the order kept, two stretches share all runs from one shared run to another. As both are LEAST_SHINGLES
    long, they share FEWEST_SHARED runs at least, so few first and last ones are left to try.
    """
    pairs = len(lengths[0])
    shared = np.bincount(row, minlength=pairs)
    starts = np.cumsum(shared) - shared
    spans = np.full((pairs, 4), -1)
    crossed = np.zeros(pairs, dtype=bool)
    crossed[row[1:][(row[1:] == row[:-1]) & (one[1:] < one[:-1])]] = True
    fewest = FEWEST_SHARED
    crossed &= shared >= fewest
    left = np.flatnonzero((shared >= fewest) & ~crossed)
    if not len(left):
        return spans, crossed
    left = left[np.argsort(shared[left], kind="stable")]
    for at in np.split(left, range(256, len(left), 256)):
        tries = np.arange(shared[at[-1]] - fewest + 1)
        first = starts[at, None] + tries
        last = np.minimum(first + fewest - 1, len(row) - 1)
        first = np.minimum(first, len(row) - 1)
        low, high = ([places[ends].astype(np.int16) for places in (one, other)] for ends in (first, last))
        common = (tries - tries[:, None] + fewest).astype(np.int16)
        most = np.where(common >= fewest, common * (1 + SIMILARITY) / SIMILARITY + 1e-6, 0).astype(np.int16)
        both = sum(np.maximum(h[:, None, :] - l[:, :, None] + np.int16(1), np.int16(LEAST_SHINGLES)) for l, h in zip(low, high, strict=True))
        fits = (both <= most) & (tries < (shared[at] - fewest + 1)[:, None])[:, None, :]
        alike_ones = np.flatnonzero(fits.any(axis=(1, 2)))
        if not len(alike_ones):
            continue
        worth = np.where(fits[alike_ones], common.astype(np.int32) * 1025 - both[alike_ones], -1)
        among = worth == worth.max(axis=(1, 2))[:, None, None]
        pair, x, y = np.nonzero(among)
        for side in range(2):
            # Of equally good stretches the first one counts; a short one is filled up from the left.
            start, stop = low[side][alike_ones[pair], x].astype(np.int64), high[side][alike_ones[pair], y].astype(np.int64) + 1
            size = np.maximum(stop - start, LEAST_SHINGLES)
            begin = np.where(size > stop - start, np.maximum(stop - LEAST_SHINGLES, 0), start)
            key = np.full(len(alike_ones), 1 << 40)
            np.minimum.at(key, pair, begin * 1024 + begin + size)
            spans[at[alike_ones], 2 * side], spans[at[alike_ones], 2 * side + 1] = key // 1024, key % 1024
            begin, end = key[pair] // 1024, key[pair] % 1024
            kept = (start >= begin) & (stop <= end) & (size == end - begin)
            pair, x, y = pair[kept], x[kept], y[kept]
    return spans, crossed


def _match_pairs(pairs: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[int, int, int, int] | None]:
    """:func:`alike` of each pair of windows."""
    if not pairs:
        return []
    ones, others = [a for a, _ in pairs], [b for _, b in pairs]
    sides = []
    for runs in (ones, others):
        lengths = np.array([len(r) for r in runs])
        row = np.repeat(np.arange(len(runs)), lengths)
        sides.append((lengths, row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths), np.concatenate(runs) ^ (row.astype(np.uint64) * _PRIME)))
    (lengths, row, place, keys), (other_lengths, other_row, other_place, other_keys) = sides
    slow = np.zeros(len(pairs), dtype=bool)
    for rows, values in ((row, keys), (other_row, other_keys)):
        order = np.argsort(values, kind="stable")
        slow[rows[order[1:][values[order[1:]] == values[order[:-1]]]]] = True
    order = np.argsort(keys, kind="stable")
    found = order[np.minimum(np.searchsorted(keys[order], other_keys), len(keys) - 1)]
    hit = (keys[found] == other_keys) & (row[found] == other_row) & ~slow[other_row]
    spans, crossed = alike_in_order(other_row[hit], place[found[hit]], other_place[hit], (lengths, other_lengths))
    return [alike(*pairs[i]) if again else tuple(span) if span[0] >= 0 else None for i, (again, span) in enumerate(zip((slow | crossed).tolist(), spans.tolist(), strict=True))]


def _least_kinds(runs: np.ndarray) -> int:
    """How many different runs any stretch has at least that is long enough for :func:`alike`."""
    if len(np.unique(runs)) == len(runs):
        return LEAST_SHINGLES
    return int(np.diagonal(_kinds_in_stretches(runs, np.False_)[0], LEAST_SHINGLES - 1).min())


def _least_shared(runs: np.ndarray) -> int:
    """How many different runs a window shares at least with any that :func:`alike` accepts; few if it repeats itself."""
    return math.ceil(SIMILARITY * _least_kinds(runs))


def _long_enough(hits: np.ndarray, before: np.ndarray, lengths: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Tell for each row of hits whether any stretch is long and full enough for :func:`alike`.

    ``before`` has the place where each run stood last (-1: nowhere), so that repeated ones count once. The stretch of the
    ``other`` window has that many different runs at least.
    """
    enough = np.zeros(len(hits), dtype=bool)
    for start in range(int(lengths.max(initial=0)) - LEAST_SHINGLES + 1):
        rows = np.flatnonzero(~enough & (lengths >= start + LEAST_SHINGLES))
        new = before[rows, start:] < start
        kinds = new.cumsum(axis=1, dtype=np.int16)[:, LEAST_SHINGLES - 1 :]
        common = (new & hits[rows, start:]).cumsum(axis=1, dtype=np.int16)[:, LEAST_SHINGLES - 1 :]
        enough[rows] = ((common >= SIMILARITY * kinds - 1e-6) & (common * (1 + SIMILARITY) >= SIMILARITY * (kinds + other[rows, None]) - 1e-6)).any(axis=1)
    return enough


def _may_match(hits: np.ndarray, before: np.ndarray, lengths: np.ndarray, other: np.ndarray, known: dict[bytes, bool]) -> np.ndarray:
    """:func:`_long_enough`, worked out once for equal rows.

    Windows with one common passage and nothing else hit each other in the same places, so few rows differ.
    """
    sizes = np.stack((lengths, other), axis=1).astype(np.int16)
    keys = [row.tobytes() for row in np.concatenate((np.packbits(hits, axis=1), before.view(np.uint8), sizes.view(np.uint8)), axis=1)]
    if len(known) > 100_000:
        known.clear()
    new = {key: i for i, key in enumerate(keys) if key not in known}
    if new:
        at = np.fromiter(new.values(), dtype=np.int64)
        known.update(zip(new, _long_enough(hits[at], before[at], lengths[at], other[at]).tolist(), strict=True))
    return np.array([known[key] for key in keys], dtype=bool)


class _Meetings:
    """Which windows stand under which runs."""

    def __init__(self, rare: list[np.ndarray], members: np.ndarray) -> None:
        found = [rare[i] for i in members.tolist()]
        keys, windows = np.concatenate([np.zeros(0, dtype=np.int32), *found]), np.repeat(members, [len(r) for r in found])
        order = np.argsort(keys, kind="stable")
        self.keys, self.windows = keys[order], windows[order]

    def under(self, runs: np.ndarray) -> list[np.ndarray]:
        lows, highs = np.searchsorted(self.keys, runs), np.searchsorted(self.keys, runs, side="right")
        return [self.windows[a:b] for a, b in zip(lows.tolist(), highs.tolist(), strict=True) if a < b]

    def keep(self, left: np.ndarray) -> None:
        kept = left[self.windows]
        self.keys, self.windows = self.keys[kept], self.windows[kept]


def _match_group(runs: list[np.ndarray], ids: list, several: list[bool]) -> list[tuple[int, int, int, int]]:
    """Group the windows of one signature: window, first window of its group, and the matching stretch.

    Windows are in a group if they are alike, directly or through others. ``several`` tells which windows
    stand in more documents than the one in ``ids``; a group within a single document is left out.

    Most windows share a few frequent phrases and nothing else. Two windows with the ``least`` common runs
    that each needs also share one of their rarest, once each leaves out its ``least - 1`` most frequent. So a window is
    only compared with those that it meets under a rare run: with all of these at once where no run
    repeats, and one by one with the others, if they share enough. Two windows without repeated runs need more common
    ones than others do, so they meet under fewer.
    """
    if len(runs) == 2:
        span = alike(*runs) if any(several) or ids[0] != ids[1] else None
        return [(0, 0, *span[:2]), (1, 0, *span[2:])] if span else []
    kinds = [np.unique(r) for r in runs]
    fewest = np.array([_least_kinds(r) if len(k) < len(r) else LEAST_SHINGLES for r, k in zip(runs, kinds, strict=True)])
    values, which, holders = np.unique(np.concatenate(kinds), return_inverse=True, return_counts=True)
    by_rarity = np.empty(len(holders), dtype=np.int32)
    by_rarity[np.argsort(holders, kind="stable")] = np.arange(len(holders))
    edges = np.cumsum([len(k) for k in kinds])
    codes = [np.sort(c) for c in np.split(by_rarity[which], edges[:-1])]
    lonely = np.count_nonzero(holders == 1)
    rare = [c[np.searchsorted(c, lonely) : len(c) - math.ceil(SIMILARITY * n) + 1] for c, n in zip(codes, fewest.tolist(), strict=True)]
    rarest = [c[np.searchsorted(c, lonely) : len(c) - FEWEST_SHARED + 1] for c in codes]
    left = np.ones(len(runs), dtype=bool)
    where = np.full(len(holders) + 1, -1)
    lengths, different = np.array([len(r) for r in runs]), np.array([len(k) for k in kinds])
    repeats = lengths > different
    plain, repeating = np.flatnonzero(~repeats), np.flatnonzero(repeats)
    alone, mixed, again = _Meetings(rarest, plain), _Meetings(rare, plain), _Meetings(rare, repeating)
    placed = np.full((2, len(runs), lengths.max()), len(holders), dtype=np.int32)
    placed[0][np.arange(lengths.max()) < lengths[:, None]] = by_rarity[np.searchsorted(values, np.concatenate(runs))]
    placed[1][np.arange(lengths.max()) < different[:, None]] = np.concatenate(codes)
    before = np.full(placed[0].shape, -1, dtype=np.int16)
    for i in np.flatnonzero(repeats).tolist():
        before[i, : lengths[i]] = _last_places(runs[i])
    rows, listed, waiting = [], len(runs), len(runs)
    known: dict[bytes, bool] = {}
    for first in range(len(runs)):
        if not left[first]:
            continue
        left[first] = False
        waiting -= 1
        front, spans = [first], {first: (lengths[first], 0)}
        while front and waiting:
            at = front.pop()
            met = again.under(rare[at]) + (mixed.under(rare[at]) if repeats[at] else alone.under(rarest[at]))
            if not met:
                continue
            met = np.unique(np.concatenate(met))
            met = met[left[met]]
            if not len(met):
                continue
            where[placed[0][at, : lengths[at]]] = np.arange(lengths[at])
            # Of two stretches with so many different runs, this part must be shared to reach SIMILARITY.
            shared = np.count_nonzero(where[placed[1][met]] >= 0, axis=1)
            met = met[shared * (1 + SIMILARITY) >= SIMILARITY * (fewest[met] + fewest[at]) - 1e-6]
            places, own = where[placed[0][met]], where[placed[0][at, : lengths[at]]]
            where[codes[at]] = -1
            slow = repeats[met] | repeats[at]
            row, place = np.nonzero((places >= 0) & ~slow[:, None])
            found, crossed = alike_in_order(row, places[row, place], place, (np.full(len(met), lengths[at]), lengths[met]))
            slow |= crossed
            # Both windows need a stretch that may match, or each one with a repeated word is compared with all others.
            if repeats[at] or crossed.any():
                few = np.flatnonzero(slow)
                hits = np.zeros((len(few), lengths[at] + 1), dtype=bool)
                hits[np.arange(len(few))[:, None], places[few]] = True
                sizes = np.full(len(few), lengths[at])
                slow[few] = _may_match(hits[:, own], np.broadcast_to(before[at, : lengths[at]], (len(few), lengths[at])).copy(), sizes, fewest[met[few]], known)
            few = np.flatnonzero(slow & (repeats[met] | crossed))
            if len(few):
                slow[few] = _may_match(places[few] >= 0, before[met[few]], lengths[met[few]], np.full(len(few), fewest[at]), known)
            like = {}
            for i in np.flatnonzero(slow | (found[:, 0] >= 0)).tolist():
                span, i = alike(runs[at], runs[met[i]]) if slow[i] else found[i].tolist(), int(met[i])
                if span:
                    like[i] = tuple(span)
            if like:
                spans[at] = min(spans[at][0], *(s[0] for s in like.values())), max(spans[at][1], *(s[1] for s in like.values()))
                spans |= {i: span[2:] for i, span in like.items()}
                front += like
                left[list(like)] = False
                waiting -= len(like)
                # Forget what is in a group already, or a crowded one would be read again for each of its windows.
                if 2 * np.count_nonzero(left) < listed:
                    listed = np.count_nonzero(left)
                    for meetings in (alone, mixed, again):
                        meetings.keep(left)
        if len(spans) > 1 and any(several[i] or ids[i] != ids[first] for i in spans):
            rows += [(i, first, int(start), int(stop)) for i, (start, stop) in spans.items()]
    return rows


def _match_groups(groups: list[list[int]], runs: list[np.ndarray], ids: list, several: list[bool]) -> list[tuple[int, int, int, int]]:
    """:func:`_match_group` for the windows of many signatures.

    In most small groups every window is alike to the first one, so these pairs are compared together.
    """
    groups = [g for g in groups if any(several[i] or ids[i] != ids[g[0]] for i in g)]
    small = [g for g in groups if len(g) <= 8]
    spans = iter(_match_pairs([(runs[g[0]], runs[i]) for g in small for i in g[1:]]))
    rows, others = [], [g for g in groups if len(g) > 8]
    for first, *rest in small:
        found = [next(spans) for _ in rest]
        if all(found):
            rows.append((first, first, min(s[0] for s in found), max(s[1] for s in found)))
            rows += [(i, first, *s[2:]) for i, s in zip(rest, found, strict=True)]
        elif len(rest) > 1:
            others.append([first, *rest])
    for group in others:
        found = _match_group([runs[i] for i in group], [ids[i] for i in group], [several[i] for i in group])
        rows += [(group[i], group[first], *span) for i, first, *span in found]
    return rows


def _runs_of(texts: list[bytes]) -> list[np.ndarray]:
    """:func:`shingle_hashes` of many texts with single spaces, each of SHINGLE_WORDS words or more."""
    hashes = shingle_hashes(b" ".join(texts).split(b" "))
    stops = np.cumsum([t.count(b" ") + 1 for t in texts]).tolist()
    return [hashes[a : b - SHINGLE_WORDS + 1] for a, b in zip([0, *stops[:-1]], stops, strict=True)]


def _with_partners(signature: np.ndarray, runs: list[np.ndarray]) -> np.ndarray:
    """Rows with enough runs that occur again under their signature; no other row can match one."""
    lengths = np.array([len(r) for r in runs])
    keys = np.concatenate(runs) ^ np.repeat(signature.view(np.uint64) * _PRIME, lengths)
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = np.add.reduceat(times[which] > 1, np.cumsum(lengths) - lengths, dtype=np.int64)
    kept = again >= math.ceil(SIMILARITY * LEAST_SHINGLES)
    for i in np.flatnonzero(~kept & (again > 0)).tolist():
        kept[i] = again[i] >= _least_shared(runs[i])
    return np.flatnonzero(kept)


def _compare(bodies: DataFrame, kind: str) -> DataFrame:
    """Group unlike windows of one signature and name each group by its first document."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["signature"], 5_000):
            signature = table.column("signature").to_numpy()
            ids, several = table.column("doc_id").to_pylist(), table.column("several").to_pylist()
            runs = _runs_of(table.column("words").to_pylist())
            kept = _with_partners(signature, runs)
            groups = [g for g in np.split(kept, np.flatnonzero(np.diff(signature[kept])) + 1) if len(g) > 1]
            rows = _match_groups([g.tolist() for g in groups], runs, ids, several)
            at, first, start, stop = np.array(rows, dtype=np.int64).reshape(-1, 4).T
            take = lambda name, by: table.column(name).combine_chunks().take(pa.array(by))
            yield pa.RecordBatch.from_arrays(
                [take("signature", at), take("body", at), take("doc_id", first), pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))], ["signature", "body", "first_id", "skip", "end"])

    ordered = bodies.repartition("signature").sortWithinPartitions("signature", "doc_id", "body")
    return ordered.mapInArrow(match, f"signature long, body long, first_id {kind}, skip int, end int")


def _words_of(docs: DataFrame, kinds: DataFrame, kind: str) -> DataFrame:
    lists = kinds.groupBy("doc_id").agg(F.collect_list(F.struct("signature", "body", "start", "stop", (F.col("doc_id") < F.col("last_id")).alias("several"))).alias("windows"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            windows = batch.column("windows")
            own, flat = pa.compute.list_parent_indices(windows), windows.flatten()
            words = [t.lower().split() for t in texts]
            spans = zip(own.to_pylist(), flat.field(2).to_pylist(), flat.field(3).to_pylist(), strict=True)
            cut = pa.array([b" ".join(words[i][a : b + SHINGLE_WORDS - 1]) for i, a, b in spans], pa.binary())
            yield pa.RecordBatch.from_arrays([flat.field(0), flat.field(1), batch.column("doc_id").take(own), flat.field(4), cut], ["signature", "body", "doc_id", "several", "words"])

    return docs.join(lists, "doc_id").select("doc_id", "text", "windows").mapInArrow(fetch, f"signature long, body long, doc_id {kind}, several boolean, words binary")


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find near-duplicate passages across documents.

    Returns a row for each document and the first document (by id) that it shares passages with,
    directly or through documents with edited versions between the two:
    ``doc_id``, ``first_id`` and ``passages``, spans of words (``start``, ``stop``) in order. The first
    document has a row that names itself. Words are split at ASCII white space and A-Z is lower-cased.
    A document without such a passage, with a null text or with fewer than 50 words has no row; neither
    has one whose passages repeat only within itself. A phrase said over and over is a passage like any
    other. Ids should be unique and not null.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null and text is not null")
    windows = written(_windows(rows, kind), "windows")
    met = windows.groupBy("signature").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("first_id"), F.min("body").alias("b"), F.max("body").alias("c")).where("lo < first_id")
    met = written(met.select("signature", F.col("lo").alias("first_id"), (F.col("b") != F.col("c")).alias("mixed")), "signatures")
    shared = written(windows.join(met, "signature"), "shared-windows")
    discard(windows)
    discard(met)
    mixed = shared.where("mixed").drop("first_id", "mixed")
    bodies = mixed.groupBy("signature", "body").agg(F.min(F.struct("doc_id", "start", "stop")).alias("at"), F.max("doc_id").alias("last_id"))
    bodies = written(bodies.select("signature", "body", "at.*", "last_id"), "window-bodies")
    equal = bodies.where("doc_id < last_id").select("signature", "body", F.col("doc_id").alias("first_id"), F.lit(0).alias("skip"), (F.col("stop") - F.col("start")).alias("end"))
    unlike = written(_compare(_words_of(rows, bodies, kind), kind).union(equal), "alike-windows")
    found = mixed.join(unlike, ["signature", "body"]).select("doc_id", "first_id", (F.col("start") + F.col("skip")).alias("start"), (F.col("start") + F.col("end")).alias("stop"))
    spans = shared.where("not mixed").select("doc_id", "first_id", "start", "stop").union(found)
    lists = spans.groupBy("doc_id", "first_id").agg(F.array_sort(F.collect_set(F.struct("start", (F.col("stop") + SHINGLE_WORDS - 1).alias("stop")))).alias("spans"))
    start = F.slice("spans", 1, 1)
    joined = F.aggregate(F.slice("spans", 2, 2**31 - 1), start, _extend)
    return lists.select("doc_id", "first_id", joined.alias("passages"))


def _extend(done: Column, span: Column) -> Column:
    """Join a span to the last one if they overlap or touch, else add it."""
    last = F.element_at(done, -1)
    longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
    return F.when(span["start"] <= last["stop"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))


def find_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that shares a near-duplicate passage with another, and where the passage stands."""
    return shared_passages(read_documents(spark, folder))
