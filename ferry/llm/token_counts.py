"""Token counts that follow edits: only the surroundings of an edit are encoded again.

A text is cut into leaves of about LEAF_CHARS characters, at spaces between two words, where the
tokenizer's own split always ends a pre-token. So the leaves' counts add up to the text's. They are
kept in a segment tree, an array in which entry ``i`` is the sum of entries ``2i`` and ``2i + 1``.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.llm.common import text_batches

LEAF_CHARS = 512
#: How the byte-level tokenizer splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: An edit changes how the characters this near to it are split, at most.
CONTEXT = 2
_open: dict[str, tiktoken.Encoding] = {}


def counter(path: str) -> Callable[[str], int]:
    """Counts the tokens of a text with the rank file at ``path``; one encoder is kept per process."""
    if path not in _open:
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        _open[path] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode = _open[path].encode_ordinary
    return lambda text: len(encode(text))


def split_leaves(text: str) -> list[str]:
    """Cut a text before single spaces between two letters or digits."""
    leaves, start, at = [], 0, LEAF_CHARS
    while (at := text.find(" ", at)) >= 0 and at + 1 < len(text):
        if text[at - 1].isalnum() and text[at + 1].isalnum():
            leaves.append(text[start:at])
            start, at = at, at + LEAF_CHARS
        else:
            at += 1
    return [*leaves, text[start:]]


def sum_tree(leaves: list[int]) -> np.ndarray:
    """Segment tree over the leaves: the total at 1, the leaves from half its size on."""
    size = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros(2 * size, dtype=np.int64)
    tree[size : size + len(leaves)] = leaves
    while size > 1:
        tree[size // 2 : size] = tree[size : 2 * size : 2] + tree[size + 1 : 2 * size : 2]
        size //= 2
    return tree


def find_leaf(chars: np.ndarray, at: int) -> tuple[int, int]:
    """The leaf that holds character ``at``, and how many characters stand before it."""
    node, before = 1, 0
    while 2 * node < len(chars):
        node *= 2
        if at >= before + chars[node] and chars[node + 1]:
            before += int(chars[node])
            node += 1
    return node - len(chars) // 2, before


def _set_leaf(tree: np.ndarray, leaf: int, value: int) -> None:
    node = leaf + len(tree) // 2
    change = value - tree[node]
    while node:
        tree[node] += change
        node //= 2


def apply_edits(text: str, chars: np.ndarray, tokens: np.ndarray, edits: list[tuple[int, int, str]], count: Callable[[str], int]) -> tuple[str, int]:
    """Edit a text and update its two trees in place; returns the new text and the characters encoded.

    An edit replaces ``text[start:stop]``. Edits must not overlap and all refer to the text as given;
    they are applied from the last to the first. A leaf may grow by an edit; trees keep their shape.
    """
    encoded = 0
    for start, stop, new in sorted(edits, reverse=True):
        start, stop = min(start, len(text)), min(max(start, stop), len(text))
        first, low = find_leaf(chars, max(0, start - CONTEXT))
        last, begin = find_leaf(chars, min(max(0, len(text) - 1), stop + CONTEXT))
        high = begin + int(chars[last + len(chars) // 2])
        region = text[low:start] + new + text[stop:high]
        text = text[:low] + region + text[high:]
        encoded += len(region)
        for leaf in range(first + 1, last + 1):
            _set_leaf(chars, leaf, 0)
            _set_leaf(tokens, leaf, 0)
        _set_leaf(chars, first, len(region))
        _set_leaf(tokens, first, count(region))
    return text, encoded


def _row_key(id_col: str, text_col: str) -> Column:
    """Equal only for rows with the same id and the same text, a null being a value like others."""
    return F.sha2(F.to_json(F.struct(F.col(id_col).cast("string").alias("i"), F.coalesce(text_col, F.lit("")).alias("t"))), 256)


def build_trees(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count every document's tokens: ``doc_id``, ``row_key``, ``n_tokens`` and its trees ``chars`` and ``tokens``.

    A null text is empty and has no token. Repeated rows have equal trees; ``row_key`` tells apart
    different texts with the same id.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(ranks)
        for batch, texts in text_batches(batches, "text"):
            leaves = [split_leaves(t.decode()) for t in texts]
            chars = [sum_tree([len(x) for x in own]) for own in leaves]
            tokens = [sum_tree([count(x) for x in own]) for own in leaves]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array([int(t[1]) for t in tokens], pa.int64()), pa.array(chars, pa.list_(pa.int64())), pa.array(tokens, pa.list_(pa.int64()))],
                ["doc_id", "row_key", "n_tokens", "chars", "tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), _row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(build, f"doc_id {kind}, row_key string, n_tokens long, chars array<long>, tokens array<long>")


def recount(docs: DataFrame, trees: DataFrame, edits: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply edits (``doc_id``, ``start``, ``stop``, ``new``) and update the counts.

    Returns one row per document: ``doc_id``, the edited ``text``, ``n_before`` and ``n_tokens`` (tokens before
    and after), ``n_encoded`` (characters encoded again) and the new trees. Documents without edits keep their
    counts, and so do those with a null id, which no edit can name. An edit applies to every row with its id.
    """
    lists = edits.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop", F.coalesce("new", F.lit("")).alias("new"))).alias("edits"))
    rows = docs.select(F.col(id_col).alias("doc_id"), _row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text"))
    # Edits join the small trees first, so that texts are shuffled once.
    known = trees.select("doc_id", "row_key", "chars", "tokens").join(lists, "doc_id", "left").drop("doc_id").dropDuplicates(["row_key"])
    rows = rows.join(known, "row_key")

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(ranks)
        for batch, texts in text_batches(batches, "text"):
            made = []
            for i, text in enumerate(texts):
                chars, tokens = (np.array(batch.column(c)[i].values) for c in ("chars", "tokens"))
                own = [(e["start"], e["stop"], e["new"]) for e in batch.column("edits")[i].as_py() or []]
                before = int(tokens[1])
                made.append((*apply_edits(text.decode(), chars, tokens, own, count), chars, tokens, before))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([m[0] for m in made], pa.string()), pa.array([m[4] for m in made], pa.int64()), pa.array([int(m[3][1]) for m in made], pa.int64()), pa.array([m[1] for m in made], pa.int64()),
                 pa.array([m[2] for m in made], pa.list_(pa.int64())), pa.array([m[3] for m in made], pa.list_(pa.int64()))], ["doc_id", "text", "n_before", "n_tokens", "n_encoded", "chars", "tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.select("doc_id", "text", "chars", "tokens", "edits").mapInArrow(update, f"doc_id {kind}, text string, n_before long, n_tokens long, n_encoded long, chars array<long>, tokens array<long>")
