"""Lines that many documents share: found once per line key, returned as sparse line bitmaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.common import ASCII_SPACE, read_documents, written

#: A shorter line (in code points, stripped) is never dropped.
LEAST_CHARS = 40
#: A line is dropped when this many documents hold it.
LEAST_DOCUMENTS = 5
#: Lines are ranged by digest; one that makes up at least a thousandth of all rows is split into this many parts.
PARTS = 1000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """The line without outer ASCII white space and with A-Z in lower case."""
    inner = F.btrim(line, F.lit(ASCII_SPACE))
    return F.when(F.length(inner) == F.octet_length(inner), F.lower(inner)).otherwise(F.translate(inner, _UPPER, _UPPER.lower()))


def frequent_digests(digests: DataFrame) -> list[int]:
    """Digests that may make up a thousandth of all rows or more: at most a few thousand, by a sketch of fixed size.

    They only decide how rows are dealt to tasks, never the result.
    """
    found = digests.agg(F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(h1, {PARTS}, {10 * PARTS})").alias("top")).first()
    return [item["item"] for item in found.top or [] if item["count"] * PARTS >= found.rows]


def ranged_lines(digests: DataFrame, frequent: list[int]) -> DataFrame:
    """Every line with the number of documents that have it (``documents``) and the largest of their ids (``last_id``).

    Both hold for its ``part``: -1 for all documents, else those dealt to this part of a frequent line.
    """
    part = F.when(F.col("h1").isin(frequent), F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).otherwise(-1).alias("part")
    line = ["h1", "h2", "part"]
    ranges = digests.select("*", part).repartitionByRange(*line).sortWithinPartitions(*line, F.desc("doc_id"))
    group = Window.partitionBy(*line)
    walk = group.orderBy(F.desc("doc_id"))
    met = ranges.select("*", F.dense_rank().over(walk).alias("nth"), F.first("doc_id").over(walk).alias("last_id"))
    return met.select("*", F.max("nth").over(group).alias("documents"))


def shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Find the lines to drop: those shared by many documents, but for the largest id that has them.

    Returns ``doc_id``, ``text_key`` (tells apart rows that repeat an id with another text),
    ``n_dropped`` and ``dropped``, a map from a word number to 64 bits: bit ``i`` of word ``w`` is set
    when line ``64 * w + i`` goes. A word that isn't there keeps all its lines, and a document without
    a row keeps everything. An id that is null counts as one document.

    Line digests are range-partitioned and sorted by digest, document and position. One pass over each range meets
    a line's documents one after the other, the largest id first, which keeps the line, and counts them. Lines
    that are everywhere are dealt to several ranges by document; only their counts are added up across ranges.
    """
    line = F.posexplode(lines_of(F.col(text_col))).alias("pos", "line")
    lines = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), line).withColumn("line", line_key(F.col("line")))
    digests = written(lines.where(F.length("line") >= least_chars).select(
        F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"), "doc_id", "text_key", "pos"), "line-digests")
    met = ranged_lines(digests, frequent_digests(digests))
    whole = met.where("part >= 0").groupBy("h1", "h2", "part").agg(F.max("documents").alias("documents"), F.max("last_id").alias("last_id"))
    # At most a thousand lines.
    whole = whole.groupBy("h1", "h2").agg(F.sum("documents").alias("all_documents"), F.max("last_id").alias("all_last_id"))
    split = F.col("part") >= 0
    documents, last_id = (F.when(split, F.col(f"all_{name}")).otherwise(F.col(name)) for name in ("documents", "last_id"))
    drops = met.join(F.broadcast(whole), ["h1", "h2"], "left").where((documents >= least_documents) & ~F.col("doc_id").eqNullSafe(last_id))
    drops = drops.select("doc_id", "text_key", "pos").distinct()
    words = drops.groupBy("doc_id", "text_key", F.floor(F.col("pos") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("pos") % 64)).alias("bits"), F.count("*").alias("n"))
    return words.groupBy("doc_id", "text_key").agg(
        F.sum("n").alias("n_dropped"), F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_lines(docs: DataFrame, shared: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply the bitmaps of :func:`shared_lines`; returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``text``."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.coalesce(text_col, F.lit("")).alias("text"))
    marks = shared.select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"), "n_dropped", "dropped")
    joined = rows.join(marks, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")), "left")
    stays = lambda line, i: F.coalesce(F.getbit(F.col("dropped")[F.floor(i / 64).cast("int")], i % 64), F.lit(0)) == 0
    return joined.select(
        "doc_id", F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.filter(lines_of(F.col("text")), stays), "\n")).alias("text"))


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that five or more documents share, as counts and a hash."""
    docs = read_documents(spark, folder)
    return drop_lines(docs, shared_lines(docs)).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
