"""From raw documents to packed training sequences, one stage after the other.

Each stage takes the session, the documents that the stage before kept, and the folder they came from.
Stages that filter return documents with the columns they got; the last returns packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import exact_dedup, language_id, packing, repeat_index, simhash
from ferry.llm.common import read_documents, written
from ferry.llm.word_encoder import tokenizer_file


def _with_ids(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose id is among ``chosen``; null is an id like any other."""
    ids = chosen.select(F.col("doc_id").alias("chosen")).distinct()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["chosen"]), "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the corpus's languages.

    Null and empty texts have no letters. Repeated rows stay together, as do all rows of one id.
    """
    return _with_ids(docs, language_id.identify(docs).where("accepted"))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of those equal but for white space.

    Null, empty and blank texts are equal. Of repeated rows one stays. Different texts with one id, or without
    any, all stay.
    """
    key = lambda sha: F.sha2(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), sha), 256).alias("key")
    kept = exact_dedup.find_duplicates(docs).where("kept").select(key(F.col("text_sha256")))
    keyed = docs.select(F.struct("*").alias("doc"), key(F.sha2(exact_dedup.without_space(F.col("text")), 256)))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Null and empty texts are near copies of each other. Repeated rows stay together, as do all rows of one id. Rows
    without an id give way to any near copy that has one.
    """
    return _with_ids(docs, simhash.near_copies(docs).where("doc_id <=> component_id"))


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut what repeats over 200 bytes or more; a character that a cut splits goes too.

    Documents of which nothing is left go, and so do null and empty ones. Repeated rows repeat each other's strings.
    """
    others = [c for c in docs.columns if c != "text"]
    cut = repeat_index.cut_repeats(docs.select(F.struct(*others).alias("doc"), "text"), id_col="doc")
    # Split characters become U+FFFD. Those that the text has itself wait as a code that no text may hold.
    held = F.replace(F.col("kept").cast("string"), F.lit("\ufffd"), F.lit("\ufdd0"))
    text = F.translate(F.make_valid_utf8(held), "\ufdd0\ufffd", "\ufffd")
    rest = cut.select("doc_id.*", text.alias("text")).where("text <> ''")
    return (rest.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in others else rest).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode what is left and pack it into sequences of 4096 tokens; each piece comes with its ids.

    Null and empty texts are a piece of one end mark. Repeated rows are packed as often as they come.
    """
    return packing.pack(written(packing.encode_pieces(docs, tokenizer_file("word_bpe_49k.json")), "pieces"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("exact copies", keep_one_of_equal),
    ("near copies", keep_one_of_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage reads it."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
