"""SentencePiece encoding and decoding of documents of any length.

Long documents are cut into chunks that go to different tasks. No piece reaches over a single space
between two words, so a chunk that ends there is encoded on its own. A text without such spaces is cut
anywhere, and the piece across the border is found by a max-plus scan:

- An encoding is the one row of pieces in which every two neighbours encode to themselves. So a step
  from piece to piece weighs 0 where that holds and minus infinity where it does not.
- The state at a border is the piece over its last character. Each chunk gives a matrix from the states
  at its start to those at its end, of which only the entries of weight 0 are kept.
- The matrices of a text are multiplied in turn. The one path of weight 0 names the piece at every
  border, and then each chunk is encoded between its two pieces, apart from the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ferry.llm.common import read_documents, text_batches
from ferry.llm.word_encoder import tokenizer_file

#: A longer document is cut into chunks of about this many characters.
CHUNK_CHARS = 1_000_000
_SPACE = "▁"
_PART = re.compile(r" *[^ ]+| +")
_open: dict[str, PieceEncoder] = {}
#: A state at a border: how far its piece reaches into the next chunk, and the piece's length.
State = tuple[int, int]
#: The state at the ends of a text and at a cut between two words.
FREE: State = (0, 0)
#: The entries of weight 0 in a chunk's matrix: the states at its end for each state at its start.
Moves = dict[State, set[State]]


class PieceEncoder:
    """Encodes space-separated parts once each and keeps at most ``most`` of them."""

    def __init__(self, path: str, most: int = 200_000):
        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        if any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError("a piece of this model reaches over a space, so its texts can't be cut there")
        if any("\n" in p for p in pieces) or len(self.model.encode("\n")) != 2:
            raise ValueError("line feeds are no pieces of their own in this model, so parts of words can't be encoded alone")
        self.bytes = [
            b"" if self.model.is_control(i) else bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace(_SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.units = {p.replace(_SPACE, " ") for i, p in enumerate(pieces) if not (self.model.is_control(i) or self.model.is_byte(i) or self.model.is_unknown(i))}
        self.longest = max(map(len, self.units))
        self.parts: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.most = most

    @classmethod
    def open(cls, path: str) -> PieceEncoder:
        """The encoder of this file that this process keeps."""
        if path not in _open:
            _open[path] = cls(path)
        return _open[path]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        parts = text.split(" ") if _SPACE not in text else None
        if parts and "" in parts:
            # A part keeps the spaces before it but one, which the model adds itself.
            found = _PART.findall(text)
            parts = [found[0], *(p[1:] for p in found[1:])] if found[-1].strip(" ") or len(found) == 1 else None
        if parts is None:
            return np.array(self.model.encode(text), dtype="<u4").tobytes()
        known = self.parts
        new = list(set(parts).difference(known))
        if len(known) + len(new) > self.most:
            known.clear()
            new = list(set(parts))
        for part, ids in zip(new, self.model.encode(new, num_threads=1), strict=True):
            known[part] = np.array(ids, dtype="<u4").tobytes()
        return b"".join(map(known.__getitem__, parts))

    def encode_within(self, text: str) -> list[int]:
        """The ids of a part of a text, without the space that the model puts before a whole one."""
        return self.model.encode("\n" + text)[2:]

    def decode(self, ids: bytes) -> bytes:
        """The text of encoded ids in UTF-8, with the space that encoding put before it."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def allowed(self, left: str, right: str) -> bool:
        """Whether two pieces may stand side by side: they do not merge or split when encoded together."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= self.most:
                self.pairs.clear()
            known = self.encode_within(left + right) == self.encode_within(left) + self.encode_within(right)
            self.pairs[left, right] = known
        return known

    def last_pieces(self, text: str, start: int, others: list[bytearray]) -> bytearray:
        """For each place after ``start``, the length of the piece that a path from there ends with, or 0.

        The piece before ``start`` is given by its length in ``others[-1][start]``. A path that came to
        the same pieces as an earlier one goes on like it.
        """
        last, units, span = others[-1], self.units, self.longest
        for at in range(start + 1, len(text) + 1):
            for size in range(1, min(span, at - start) + 1):
                before = at - size
                if (before == 0 or last[before]) and (size == 1 or text[before:at] in units) and self.allowed(text[before - last[before] : before], text[before:at]):
                    last[at] = size
                    break
            if at % span == 0 and at - span >= start:
                recent = last[at - span + 1 : at + 1]
                if not any(recent):
                    break
                same = next((o for o in others[:-1] if o[at - span + 1 : at + 1] == recent), None)
                if same:
                    last[at + 1 :] = same[at + 1 :]
                    break
        return last

    def transfer(self, text: str, before: int, after: int) -> Moves:
        """The matrix of a chunk; ``text`` has ``before`` and ``after`` characters of its neighbours around it.

        Without characters before (or after), the chunk starts (or ends) at a free border.
        """
        text = ("" if before else " ") + text.replace(_SPACE, " ")
        end = len(text) - after
        starts = [(before + over, over, size) for over in range(self.longest) for size in range(over + 1, min(self.longest, before + over) + 1)
                  if before + over <= len(text) and (size == 1 or text[before + over - size : before + over] in self.units)] if before else [(0, *FREE)]
        moves, paths = {}, []
        for start, over, size in starts:
            paths.append(bytearray(len(text) + 1))
            paths[-1][start] = size
            last = self.last_pieces(text, start, paths)
            ends = {(at - end, last[at]) for at in range(end, min(len(text), end + self.longest - 1) + 1) if last[at] > at - end}
            if ends:
                moves[over, size] = ends if after else {FREE}
        return moves


def multiply(left: Moves, right: Moves) -> Moves:
    """The max-plus product of two matrices: from the start of the left chunk to the end of the right one."""
    product = {a: set().union(*(right.get(m, ()) for m in middle)) for a, middle in left.items()}
    return {a: ends for a, ends in product.items() if ends}


def trace_borders(chunks: list[Moves]) -> list[State]:
    """The states at the start of a text and after each of its chunks, on the one path of weight 0."""
    reached = [{FREE: {FREE}}, *accumulate(chunks, multiply)]
    states = [FREE]
    for moves, before in zip(reversed(chunks), reversed(reached[:-1]), strict=True):
        states.append(next(s for s in before[FREE] if states[-1] in moves.get(s, ())))
    return states[::-1]


def cut_chunks(text: str, size: int = CHUNK_CHARS) -> Iterator[tuple[int, int, bool]]:
    """Cut a text into chunks of about ``size`` characters: start, stop, and whether the cut after it is free.

    A cut is free at a single space between two words, which then belongs to no chunk, as encoding the
    next one puts it back. Without one in the next tenth of ``size``, the text is cut where it stands.
    """
    start, reach = 0, max(1, size // 10)
    while len(text) - start > size + reach:
        at = start + size
        while (at := text.find(" ", at, start + size + reach)) >= 0 and (text[at - 1] in (" ", _SPACE) or text[at + 1] in (" ", _SPACE)):
            at += 1
        stop = at if at >= 0 else start + size
        yield start, stop, at >= 0
        start = stop + (at >= 0)
    yield start, len(text), True


def encode_documents(docs: DataFrame, model: str, size: int = CHUNK_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: ``doc_id``, ``chunk`` (from 0) and ``ids`` (binary, unsigned 32-bit each).

    The ids of a document are those of its chunks in a row. A null or empty text is one chunk without
    ids. Repeated rows give repeated chunks; rows with a null id are encoded like others.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = PieceEncoder.open(model).longest
        for batch, texts in text_batches(batches, "text"):
            for i, data in enumerate(texts):
                text, free = data.decode(), True
                for chunk, (start, stop, ends_free) in enumerate(cut_chunks(text, max(size, 2 * around))):
                    before, after = 0 if free else around, 0 if ends_free else min(around, len(text) - stop)
                    row = [pa.array([chunk], pa.int32()), pa.array([text[start - before : stop + after]]), pa.array([before], pa.int32()), pa.array([after], pa.int32())]
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, 1), batch.column("same").slice(i, 1), *row], ["doc_id", "same", "chunk", "text", "before", "after"])
                    free = ends_free

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.open(model)
        for batch, texts in text_batches(batches, "text"):
            moves = [encoder.transfer(t.decode(), b, a) for t, b, a in zip(texts, batch.column("before").to_pylist(), batch.column("after").to_pylist(), strict=True)]
            flat = [[[*a, *b] for a, ends in m.items() for b in ends] for m in moves]
            yield pa.RecordBatch.from_arrays([batch.column("same"), batch.column("chunk"), pa.array(flat, pa.list_(pa.list_(pa.int32())))], ["same", "chunk", "moves"])

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, chunks in zip(batch.column("same").to_pylist(), batch.column("chunks").to_pylist(), strict=True):
                matrices: list[Moves] = [{} for _ in chunks]
                for matrix, chunk in zip(matrices, chunks, strict=True):
                    for a, b, c, d in chunk["moves"]:
                        matrix.setdefault((a, b), set()).add((c, d))
                over = [state[0] for state in trace_borders(matrices)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([same] * len(chunks), pa.string()), pa.array([c["chunk"] for c in chunks], pa.int32()), pa.array(over[:-1], pa.int32()), pa.array(over[1:], pa.int32())],
                    ["same", "chunk", "skip", "add"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.open(model)
        for batch, texts in text_batches(batches, "text"):
            ids = []
            for data, before, after, skip, add in zip(texts, *(batch.column(c).to_pylist() for c in ("before", "after", "skip", "add")), strict=True):
                text = data.decode()
                if before or after:
                    text = ("" if before else " ") + text[before + skip : len(text) - after + add]
                    ids.append(np.array(encoder.encode_within(text), dtype="<u4").tobytes())
                else:
                    ids.append(encoder.encode(text))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("chunk"), pa.array(ids, pa.binary())], ["doc_id", "chunk", "ids"])

    long = F.coalesce(F.length("text") > size, F.lit(False))
    # Rows with the same text share their borders, so repeated and null ids need no care.
    chunks = rows.where(long).select("doc_id", F.sha2("text", 256).alias("same"), "text")
    chunks = chunks.mapInArrow(cut, f"doc_id {kind}, same string, chunk int, text string, before int, after int").repartition("same", "chunk")
    matrices = chunks.where("before > 0 or after > 0").mapInArrow(weigh, "same string, chunk int, moves array<array<int>>").dropDuplicates(["same", "chunk"])
    # At most a few thousand small matrices for the longest text that a row can hold.
    borders = matrices.groupBy("same").agg(F.sort_array(F.collect_list(F.struct("chunk", "moves"))).alias("chunks")).mapInArrow(trace, "same string, chunk int, skip int, add int")
    columns = ["doc_id", "chunk", "text", "before", "after", "skip", "add"]
    none = [F.lit(0).alias(c) for c in ("chunk", "before", "after", "skip", "add")]
    short = rows.where(~long).select("doc_id", "text", *none).select(columns)
    return short.union(chunks.join(borders, ["same", "chunk"], "left").select(columns)).mapInArrow(encode, f"doc_id {kind}, chunk int, ids binary")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """Decode chunks of ids: adds ``text``. A document's text is that of its chunks in a row."""
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.open(model)
        for batch, ids in text_batches(batches, "ids"):
            # Only the first chunk starts with a space that is not the document's own.
            texts = [encoder.decode(x)[chunk == 0 :].decode() for x, chunk in zip(ids, batch.column("chunk").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, f"{kinds}, text string")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chunks with a checksum of their ids and a hash of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = decode_documents(encode_documents(read_documents(spark, folder), model), model)
    return decoded.select("doc_id", "chunk", (F.octet_length("ids") / 4).cast("long").alias("n_ids"), F.crc32("ids").alias("ids_crc32"), F.sha2("text", 256).alias("text_sha256"))
