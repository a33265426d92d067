"""Language identification with one character model per language.

Each model is an interpolated Kneser-Ney model of letter sequences. The counts come from all labelled
documents, and so do the discounts and the shares of each context. What the tasks get is a table of bounded
size: the values of about the MODEL_GRAMS most frequent sequences of each language. The probabilities lie in arrays sorted by the sequences' hashes. A text gets the language
with the lowest cross-entropy per letter, and is rejected when even that is far above what labelled
documents of the language show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.common import read_documents, text_batches, written

ORDER = 4
#: About so many sequences of ORDER letters are kept of a language; bounds what is broadcast, not what is counted.
MODEL_GRAMS = 100_000
#: Share of a language's own documents that the rejection limit may turn away.
REJECTED_SHARE = 0.0001
#: Standard errors above a language's usual cross-entropy that a limit allows at least, before its margin.
LEAST_LIMIT = 6.0
LIMIT_MARGIN = 1.5
UNDETERMINED = "und"
#: Codes that stand for no letter: the place before a text, and a run of anything but letters.
_START, _GAP = 1, 32
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_letters: list[np.ndarray] = []


def _letter_codes() -> np.ndarray:
    """For each code point its lower-case letter, or a gap when it is no letter."""
    if not _letters:
        codes = np.full(0x110000, _GAP, dtype=np.uint32)
        for c in range(0x110000):
            if (x := chr(c)).isalpha():
                codes[c] = ord(x.lower()[0])
        _letters.append(codes)
    return _letters[0]


def letter_stream(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all texts in a row, ORDER - 1 start marks before each; other runs become one gap.

    Returns the stream and where each text begins (after its marks) and ends in it.
    """
    strings = [t.decode() for t in texts]
    ends = np.cumsum([len(s) + ORDER - 1 for s in strings])
    marks = "\0" * (ORDER - 1)
    points = np.frombuffer("".join(marks + s for s in strings).encode("utf-32-le"), dtype=np.uint32)
    codes = _letter_codes()[points]
    starts = np.concatenate(([0], ends[:-1]))
    for i in range(ORDER - 1):
        codes[starts + i] = _START
    keep = codes != _GAP
    keep[1:] |= codes[:-1] != _GAP
    place = np.concatenate(([0], np.cumsum(keep)))
    return codes[keep], place[starts] + ORDER - 1, place[ends]


def gram_hashes(stream: np.ndarray, order: int) -> np.ndarray:
    """Hash of the ``order`` codes that end at each place (too few before it: of what numpy finds there)."""
    values = stream.astype(np.uint64)
    found = np.zeros(len(values), dtype=np.uint64)
    for back in range(order - 1, -1, -1):
        found *= _PRIME
        found[back:] += values[: len(values) - back] + np.uint64(order)
    found ^= found >> np.uint64(29)
    return found * _PRIME


@dataclass
class HashArray:
    """Rows found by hash: the hashes in order, and for each leading bit pattern where it begins."""

    keys: np.ndarray
    rows: np.ndarray
    begins: np.ndarray
    bits: int

    @classmethod
    def of(cls, keys: np.ndarray, rows: np.ndarray) -> HashArray:
        order = np.argsort(keys)
        bits = max(1, int(len(keys)).bit_length() + 1)
        begins = np.searchsorted(keys[order], np.arange(2**bits, dtype=np.uint64) << np.uint64(64 - bits)).astype(np.int64)
        return cls(np.append(keys[order], np.uint64(2**64 - 1)), rows[order].astype(np.float32), begins, bits)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The row of each hash, -1 where there is none."""
        at = self.begins[hashes >> np.uint64(64 - self.bits)]
        behind = np.flatnonzero(self.keys[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < hashes[behind]]
        return np.where((self.keys[at] == hashes) & (at < len(self.rows)), at, -1)


@dataclass
class Model:
    """Log probabilities by order, log weights of what follows a known context, and their languages."""

    languages: list[str]
    grams: list[HashArray]
    contexts: list[HashArray]
    floor: float

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """For each place of the stream, one column per language."""
        total = np.zeros((len(stream), len(self.languages)), dtype=np.float32)
        left = np.arange(len(stream))
        for order in range(ORDER, 0, -1):
            hashes = gram_hashes(stream, order)
            at = self.grams[order - 1].find(hashes if order == ORDER else hashes[left])
            total[left[at >= 0]] += self.grams[order - 1].rows[at[at >= 0]]
            left = left[at < 0]
            if order > 1 and len(left):
                context = self.contexts[order - 1].find(gram_hashes(stream, order - 1)[left - 1])
                total[left[context >= 0]] += self.contexts[order - 1].rows[context[context >= 0]]
        total[left] += self.floor
        return total

    def judge(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of letters and boundaries, summed log probabilities, and the sums of their squares."""
        stream, begins, ends = letter_stream(texts)
        logs = self.log_probabilities(stream)
        bounds = np.stack([begins, ends], axis=1).ravel()
        padded = np.concatenate([logs, np.zeros((1, logs.shape[1]), dtype=np.float32)])
        sums = np.add.reduceat(padded, bounds, axis=0, dtype=np.float64)[::2]
        squares = np.add.reduceat(padded**2, bounds, axis=0, dtype=np.float64)[::2]
        empty = begins == ends
        sums[empty] = squares[empty] = 0
        letters = np.add.reduceat(np.append((stream != _START) & (stream != _GAP), False), bounds, dtype=np.int64)[::2]
        return np.where(empty | (letters == 0), 0, ends - begins), sums, squares


def count_grams(docs: DataFrame, label_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Count the sequences of ORDER letters in all labelled texts: ``lang``, ``gram``, ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches, "text"):
            labels = batch.column("lang").to_pylist()
            for label in sorted(set(labels)):
                stream, begins, ends = letter_stream([t for t, own in zip(texts, labels, strict=True) if own == label])
                inside = np.zeros(len(stream) + 1, dtype=np.int32)
                np.add.at(inside, begins, 1)
                np.add.at(inside, ends, -1)
                places = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
                _, first, n = np.unique(gram_hashes(stream, ORDER)[places], return_index=True, return_counts=True)
                codes = np.stack([stream[places[first] - back] for back in range(ORDER - 1, -1, -1)], axis=1)
                text = np.ascontiguousarray(codes).tobytes().decode("utf-32-le")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label] * len(n)), pa.array([text[i : i + ORDER] for i in range(0, len(text), ORDER)], pa.string()), pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    found = labelled.select(F.col(label_col).alias("lang"), F.col(text_col).alias("text")).mapInArrow(count, "lang string, gram string, n long")
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _hash_text(grams: pd.Series, order: int) -> np.ndarray:
    codes = np.frombuffer("".join(grams).encode("utf-32-le"), dtype=np.uint32)
    return gram_hashes(codes, order)[order - 1 :: order]


def frequent_grams(counts: DataFrame, most: int) -> DataFrame:
    """About the ``most`` most frequent sequences of each language, as different ``gram`` rows.

    The cutoff comes from a histogram of the counts. Of the sequences at the cutoff a share stays, chosen by hash.
    """
    sizes = counts.groupBy("lang", "n").agg(F.count("*").alias("grams"))
    above = F.coalesce(F.sum("grams").over(Window.partitionBy("lang").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = sizes.select("lang", "n", ((most - above) / F.col("grams")).alias("share")).where("share > 0")
    chosen = F.pmod(F.xxhash64("gram"), F.lit(1_000_003)) < F.col("share") * 1_000_003
    return counts.join(share, ["lang", "n"]).where(chosen).select("gram").distinct()


@dataclass
class Level:
    """What the model needs of the sequences of one length: figures of all of them, rows of the kept ones."""

    counts: pd.DataFrame
    seen: pd.DataFrame
    kinds: pd.DataFrame
    discount: pd.Series
    grams: int


def count_levels(docs: DataFrame, label_col: str = "lang", text_col: str = "text", most: int = MODEL_GRAMS) -> list[Level]:
    """Levels for sequences of 1 to ORDER letters; empty when no text has a label.

    The longest sequences are counted by their occurrences, shorter ones by the different letters before them.
    Discounts, contexts and counts come from all sequences. Only rows of the kept ones reach the driver.
    """
    counts = written(count_grams(docs, label_col, text_col), "letter-counts")
    kept, levels = written(frequent_grams(counts, most), "kept-letters"), []
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    before, after = F.expr("left(gram, length(gram) - 1)").alias("gram"), F.expr("substring(gram, 2)").alias("gram")
    while languages:
        wide = lambda rows, value: rows.pivot(index="gram", columns="lang", values=value).reindex(columns=languages).fillna(0.0)
        own = counts.join(kept, "gram", "left_semi").toPandas()
        contexts = counts.groupBy("lang", before).agg(F.sum("n").alias("seen"), F.count("*").alias("kinds"))
        contexts = contexts.join(kept.select(before).distinct(), "gram", "left_semi").toPandas()
        rare = counts.groupBy("lang").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).toPandas().set_index("lang").reindex(languages)
        discount = ((rare["once"] + 0.5) / (rare["once"] + 2 * rare["twice"] + 1)).clip(0.1, 0.9)
        levels.insert(0, Level(wide(own, "n"), wide(contexts, "seen"), wide(contexts, "kinds"), discount, counts.select("gram").distinct().count() if len(levels) == ORDER - 1 else 0))
        if len(levels) == ORDER:
            break
        counts = written(counts.groupBy("lang", after).agg(F.count("*").alias("n")), "letter-counts")
        kept = kept.select(after).distinct()
    return levels


def fit(docs: DataFrame, label_col: str = "lang", text_col: str = "text", most: int = MODEL_GRAMS) -> Model | None:
    """Fit one model per label over all labelled texts; None when there is none."""
    levels = count_levels(docs, label_col, text_col, most)
    if not levels:
        return None
    languages, letters = list(levels[0].counts.columns), levels[0].grams + 1
    lower = pd.DataFrame(1.0 / letters, index=[""], columns=languages)
    grams, contexts = [], []
    for order, level in enumerate(levels, start=1):
        counts, seen = level.counts, level.seen.where(level.seen > 0)
        before = counts.index.str[:-1]
        weight = (level.discount * level.kinds / seen).fillna(1.0)
        own = ((counts - level.discount).clip(lower=0) / seen.reindex(before).to_numpy()).fillna(0.0)
        lower = own + weight.reindex(before).to_numpy() * lower.reindex(counts.index.str[1:]).to_numpy()
        grams.append(HashArray.of(_hash_text(counts.index, order), np.log(lower.to_numpy())))
        contexts.append(HashArray.of(_hash_text(weight.index, order - 1), np.log(weight.to_numpy())) if order > 1 else None)
    return Model(languages, grams, contexts, float(-np.log(letters)))


def _scored(docs: DataFrame, model: Model, text_col: str) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``letters``, ``entropy`` and ``spread`` to documents."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = "lang_pred string, score double, letters long, entropy double, spread double"
    others = [c for c in docs.columns if c != text_col]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch, texts in text_batches(batches, text_col, 250_000):
            letters, sums, squares = own.judge(texts)
            mean = sums / np.maximum(letters, 1)[:, None]
            best, rows = mean.argmax(axis=1), np.arange(len(texts))
            score = 1 / np.exp(mean - mean[rows, best][:, None]).sum(axis=1)
            variance = squares[rows, best] / np.maximum(letters, 1) - mean[rows, best] ** 2
            names = [own.languages[b] if n else UNDETERMINED for b, n in zip(best, letters, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in others], pa.array(names), pa.array(np.where(letters > 0, score, 0.0)), pa.array(letters), pa.array(-mean[rows, best]), pa.array(np.sqrt(np.maximum(variance, 0)))],
                [*others, "lang_pred", "score", "letters", "entropy", "spread"])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others)
    return docs.mapInArrow(score, f"{kinds}, {fields}" if kinds else fields)


def identify(docs: DataFrame, learn: Column | None = None, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """Predict every text's language from models of the rows where ``learn`` holds (default: all).

    Returns one row per input row: ``doc_id``, ``learnt``, ``lang_pred``, ``score`` (the best
    language's share of the per-letter likelihoods, 0 to 1) and ``accepted``. A null text, one without
    letters, and every text when no row has a label is ``und`` with score 0 and isn't accepted.

    A quarter of the rows to learn from sets the limits instead: a text is rejected when its
    cross-entropy lies ``LIMIT_MARGIN`` times further above the language's than that of all but
    REJECTED_SHARE of these rows, counted in standard errors, so that short texts may vary more. A
    language without such rows rejects nothing.
    """
    learn = F.coalesce(F.lit(True) if learn is None else learn, F.lit(False))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(label_col).alias("lang"), learn.alias("learnt"))
    trial = F.pmod(F.xxhash64("doc_id", F.lit("limits")), F.lit(4)) == 0
    model = fit(rows.where(F.col("learnt") & ~trial), "lang", "text")
    if model is None:
        return rows.select("doc_id", "learnt", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    scored = written(_scored(rows, model, "text"), "languages")
    known = scored.where(trial & F.col("learnt") & (F.col("lang") == F.col("lang_pred")))
    usual = known.groupBy("lang_pred").agg((F.sum(F.col("entropy") * F.col("letters")) / F.sum("letters")).alias("usual"), F.avg("spread").alias("usual_spread"))
    excess = (F.col("entropy") - F.col("usual")) * F.sqrt("letters") / F.col("usual_spread")
    limits = known.join(F.broadcast(usual), "lang_pred").groupBy("lang_pred", "usual", "usual_spread").agg(F.percentile_approx(excess, 1 - REJECTED_SHARE, 100_000).alias("limit"))
    within = excess <= LIMIT_MARGIN * F.greatest("limit", F.lit(LEAST_LIMIT))
    accepted = (F.col("letters") > 0) & F.coalesce(within, F.lit(True))
    return scored.join(F.broadcast(limits), "lang_pred", "left").select("doc_id", "learnt", "lang_pred", "score", accepted.alias("accepted"))


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the documents, chosen by the checksum of their ids, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, from models of the documents that aren't held out."""
    found = identify(read_documents(spark, folder), ~held_out())
    return found.select("doc_id", (~F.col("learnt")).alias("held_out"), "lang_pred", "score", "accepted")
