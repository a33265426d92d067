"""Exact duplicates: texts equal but for white space, found by content hash, confirmed by bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.common import read_documents, written

#: The bitmap of shared digests has 2 ** BITMAP_BITS words of 64 bits.
BITMAP_BITS = 18


def without_space(text: Column) -> Column:
    """The text without its ASCII white space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+", "")


def md5_128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def find_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = md5_128) -> DataFrame:
    """Name for every document the one that stays for its text.

    Of equal texts the longest original stays, then the smallest id. Returns one row per input row:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text without white
    space). Null and empty texts are one group. Rows repeated with the same id have the same
    ``keep_id`` and are all marked ``kept`` if one is. Extra columns are ignored.

    Documents are grouped by a 128-bit digest. Then the texts of each group are compared byte by
    byte through their smallest and largest, which partial aggregation finds without gathering a
    group; a digest that stands for different texts is split by the texts themselves. Only texts whose
    digest may be shared are sent for this: a bitmap of fixed size tells them where they are read.
    """
    text = without_space(F.col(text_col))
    source = docs.select(F.col(id_col).alias("doc_id"), text.alias("t"), F.length(F.coalesce(text_col, F.lit(""))).alias("n"))
    keyed = written(source.select("doc_id", "n", digest(F.col("t")).alias("digest"), F.unhex(F.sha2("t", 256)).alias("sha")), "text-digests")
    shared = keyed.groupBy("digest").agg(F.count("*").alias("size")).where("size > 1")
    place = F.xxhash64("digest").alias("place")
    word, bit = F.shiftrightunsigned("place", 64 - BITMAP_BITS).alias("word"), F.expr("shiftleft(1L, cast(place & 63 as int))")
    bitmap = shared.select(place).groupBy(word).agg(F.bit_or(bit).alias("bits"))
    texts = source.select(digest(F.col("t")).alias("digest"), "t").select("digest", "t", place).select("*", word)
    # 2 ** BITMAP_BITS rows at most, however many documents there are.
    texts = texts.join(F.broadcast(bitmap), "word").where(F.col("bits").bitwiseAND(bit) != 0)
    unequal = texts.groupBy("digest").agg(F.min("t").alias("lo"), F.max("t").alias("hi")).where("lo <> hi").select("digest")
    unequal = written(unequal, "digest-clashes")
    key = ["digest"]
    if not unequal.isEmpty():
        key = ["digest", "t"]
        apart = source.join(unequal, digest(F.col("t")) == F.col("digest"), "left")
        keyed = apart.select("doc_id", "n", digest(F.col("t")).alias("digest"), F.unhex(F.sha2("t", 256)).alias("sha"), F.when(F.col("digest").isNotNull(), F.col("t")).otherwise("").alias("t"))
    best = keyed.groupBy(*key).agg(F.count("*").alias("group_size"), F.min(F.struct((-F.col("n")).alias("n"), "doc_id")).alias("best"))
    # A table of its own: only between two plain exchanges can Spark split a text that is everywhere.
    return keyed.join(written(best, "text-groups"), key).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))


def mark_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return find_duplicates(read_documents(spark, folder))
