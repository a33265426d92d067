"""Quality rules whose cutoffs come with a proven limit on wrongly rejected documents.

Each rule is a ratio that grows as a text gets worse; their sum is the text's badness. Cutoffs on it are
tested in each stratum (here a language) from loose to strict, until the documents labelled good no
longer prove, by an exact binomial test, that at most the allowed share of good documents is rejected.
As the order is fixed and the first failure ends it, only the number of strata divides the error chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.common import read_documents, text_batches, written

WINDOW_WORDS = 5
#: Share of good documents that a cutoff may reject in a stratum.
REJECTED_SHARE = 0.01
#: Chance that the labelled documents mislead for any stratum.
ERROR_CHANCE = 0.05
#: Each rule with the ratio that adds 1 to the badness, which is also the most it can add.
RULES = {"symbols_per_char": 1.0, "duplicate_lines_per_word": 1.0, "repeated_words_share": 1.0, "chars_per_word": 40.0, "long_words": 1.0}
#: Cutoffs tested for each 1 of badness.
STEPS = 100
_SYMBOLS = b"#*$%&|<>"
FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """How many words lie in a run of ``window`` words that the text holds twice or more."""
    if len(words) <= window:
        return 0
    codes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    runs = np.zeros(len(words) - window + 1, dtype=np.uint64)
    for i in range(window):
        runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(runs)]
    by = np.argsort(runs)
    same = runs[by[1:]] == runs[by[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, dtype=np.int32)
    again = np.unique(np.concatenate((by[1:][same], by[:-1][same])))
    edges[again] += 1
    edges[again + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """The FEATURES of one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    chars = len(b"".join(words).decode())
    return len(words), chars, len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its FEATURES; a null text has none of anything."""
    others = [c for c in docs.columns if c != text_col]

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, text_col):
            found = np.array([measure(t) for t in texts], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *(pa.array(found[:, i].copy()) for i in range(len(FEATURES)))], [*others, *FEATURES])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others]
    return docs.mapInArrow(take, ", ".join([*kinds, *(f"{f} long" for f in FEATURES)]))


def rule_values() -> dict[str, Column]:
    """Each rule's ratio, from the FEATURES."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "symbols_per_char": F.col("n_symbols") / chars,
        "duplicate_lines_per_word": F.col("n_dup_lines") / words,
        "repeated_words_share": F.col("n_repeat_words") / words,
        "chars_per_word": F.col("word_chars") / words,
        "long_words": F.greatest(F.lit(0.0), 1 - 3 * words / chars),
    }


def badness() -> Column:
    """The steps of badness that a text reaches, from the FEATURES."""
    parts = [F.least(v / RULES[r], F.lit(1.0)) for r, v in rule_values().items()]
    return F.ceil(sum(parts[1:], parts[0]) * STEPS).cast("int")


def chance_of_at_most(hits: int, trials: int, share: float) -> float:
    """Exact binomial chance of ``hits`` or fewer among ``trials``."""
    log = lambda k: math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1) + k * math.log(share) + (trials - k) * math.log1p(-share)
    return math.fsum(math.exp(log(k)) for k in range(min(hits, trials) + 1)) if hits < trials else 1.0


def choose_cutoffs(features: DataFrame, labels: DataFrame, stratum: str = "lang", share: float = REJECTED_SHARE, error: float = ERROR_CHANCE) -> DataFrame:
    """The strictest proven cutoff of every stratum: ``stratum``, ``good`` (labelled documents) and ``cutoff``.

    ``features`` has ``doc_id``, the stratum and the FEATURES; ``labels`` has the ids of good documents.
    A stratum with too few of them to prove any cutoff has a null one, so its documents all pass. What
    reaches the driver is a count per stratum and step.
    """
    good = features.join(labels.select("doc_id").distinct(), "doc_id")
    counts = good.groupBy(F.col(stratum).alias("stratum"), badness().alias("step")).agg(F.count("*").alias("n")).collect()
    by: dict[str, np.ndarray] = {}
    for r in counts:
        by.setdefault(r["stratum"], np.zeros(len(RULES) * STEPS + 1, dtype=np.int64))[r["step"]] += r["n"]
    rows = []
    for name, n in by.items():
        total, cutoff = int(n.sum()), None
        for step, above in reversed(list(enumerate((total - np.cumsum(n)).tolist()))):
            if above > share * total or chance_of_at_most(above, total, share) > error / len(by):
                break
            cutoff = step
        rows.append((name, total, cutoff))
    return features.sparkSession.createDataFrame(rows, "stratum string, good long, cutoff int")


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """Judge every document: its FEATURES, ``base_failed``, ``broken`` and ``kept``.

    ``broken`` names the rules that add to the badness of a document over its stratum's cutoff, the
    one that adds most first; it is empty for all others.

    ``labels`` has ``doc_id`` and ``quality`` (1: good); other values and null count as not good. Fewer
    than 10 words, or more than a fifth of the words repeated, fail whatever the rules say. A null
    stratum is one of its own. Repeated rows are judged alike.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"), F.col(text_col).alias("text"))
    features = written(measured(rows), "text-features")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    cutoffs = choose_cutoffs(features.where(~failed), labels.where("quality = 1"), "stratum")
    parts = F.array(*[F.struct((-v / RULES[r]).alias("less"), F.lit(r).alias("rule")) for r, v in rule_values().items()])
    adding = F.transform(F.filter(F.array_sort(parts), lambda x: x["less"] < 0), lambda x: x["rule"])
    over = F.coalesce(badness() > F.col("cutoff"), F.lit(False))
    judged = features.join(F.broadcast(cutoffs), "stratum", "left").withColumns({"base_failed": failed, "broken": F.when(over, adding).otherwise(F.array().cast("array<string>"))})
    return judged.select("doc_id", *FEATURES, "base_failed", "broken", (~F.col("base_failed") & (F.size("broken") == 0)).alias("kept"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether it stays, with cutoffs proven on the folder's labels."""
    found = judge(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return found.select("doc_id", *FEATURES, "base_failed", "kept", "broken")
