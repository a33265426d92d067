"""Best-fit packing: documents as token pieces, placed in as few fixed-length sequences as possible.

The plan is made over the histogram of lengths, not over documents: with sequences of ``size``
tokens there are at most ``size`` different lengths, so planning costs the same for a thousand
documents and for a trillion. It yields slots, each a run of equal places for pieces of one length,
and every piece takes the place that its rank among the pieces of its length points to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.common import read_documents, text_batches, written
from ferry.llm.word_encoder import WordEncoder, tokenizer_file

SEQUENCE_TOKENS = 4096
#: Closes every document; the id is fixed by the training format.
DOCUMENT_END = 1
#: Pieces of one length are ranked in groups of about this many, so a common length is shared out.
RANKED_TOGETHER = 200_000
SLOT_SCHEMA = "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, start_place long"


def encode_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, add the closing id and cut what is longer than ``size`` into pieces.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``ids`` (binary,
    little-endian unsigned 32-bit). A null or empty text is one piece that holds the closing id.
    Repeated rows give repeated pieces.
    """
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids binary"
    end = np.array([DOCUMENT_END], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.open(tokenizer)
        for batch, texts in text_batches(batches, "text"):
            rows: list[int] = []
            numbers: list[int] = []
            ids: list[bytes] = []
            for row, text in enumerate(texts):
                all_ids = encoder.encode(text.decode()) + end
                parts = [all_ids[i : i + 4 * size] for i in range(0, len(all_ids), 4 * size)]
                rows += [row] * len(parts)
                numbers += range(len(parts))
                ids += parts
            piece = np.array(numbers, dtype=np.int32)
            length = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(piece), pa.array(piece.astype(np.int64) * size), pa.array(length), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)


def plan_slots(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Pieces go from the longest to the shortest, each into the sequence with the least room that still
    holds it. Equal sequences are handled together: ``room[r]`` lists runs (first sequence, how many)
    with ``r`` free places. Returns rows of SLOT_SCHEMA: the pieces of this length with ranks from
    ``first_rank`` to ``last_rank`` fill sequences from ``first_sequence`` on, ``per_sequence`` in
    each, beginning at place ``start_place``.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    slots = []
    opened = 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        for free in [*sorted(r for r in room if r >= length), size]:
            each = free // length
            runs = room.pop(free, []) if free < size else []
            while left and (runs or free == size):
                if free == size:
                    runs = [(opened, -(-left // each))]
                    opened += runs[0][1]
                first, many = runs.pop()
                placed = min(left, many * each)
                slots.append((length, rank, rank + placed - 1, each, first, size - free))
                full, over = divmod(placed, each)
                for run, used in (((first, full), each), ((first + full, 1 if over else 0), over), ((first + full + bool(over), many - full - bool(over)), 0)):
                    if run[1]:
                        (runs if not used and free < size else room.setdefault(free - used * length, [])).append(run)
                left -= placed
                rank += placed
            if runs:
                room.setdefault(free, []).extend(runs)
            if not left:
                break
    return slots


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece (column ``length``, from 1 to ``size``) its ``sequence_id`` and ``offset``.

    The other columns stay as they are. Within a sequence the pieces follow each other without a gap
    from offset 0. Ranks within a length come from two levels, so no task ranks all pieces of a length.
    Pieces are read more than once and must come in a written table or be cheap to make again.
    """
    spark = pieces.sparkSession
    groups = max(1, pieces.count() // RANKED_TOGETHER)
    key = [c for c in pieces.columns if c not in ("ids", "length")]
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*key), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = spark.createDataFrame(plan_slots(counts, size), SLOT_SCHEMA)
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*key)) - 1
    ranked = dealt.withColumn("_rank", within).join(bases, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_base"))
    place = F.col("_rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(slots), "length").where("_rank between first_rank and last_rank")
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(place / F.col("per_sequence")))
        .withColumn("offset", F.col("start_place") + F.pmod(place, F.col("per_sequence")) * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece with a checksum of its ids."""
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    pieces = encode_pieces(read_documents(spark, folder), tokenizer)
    pieces = written(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack(pieces)
