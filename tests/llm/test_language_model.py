"""The language models' statistics against plain counting, on small made-up texts."""

from __future__ import annotations

import collections
import random

from ferry.llm import language_id


def made_up_texts() -> list[tuple]:
    """Made-up texts in two invented languages, with a repeated row, odd ones and a text without a label."""
    rng = random.Random(1)
    say = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(60))
    rows = [(say("abcde" if i % 2 else "cdxyz"), "ab" if i % 2 else "xy") for i in range(12)]
    return [*rows, rows[0], (None, "ab"), ("", "xy"), ("...", "xy"), (say("qrs"), None)]


def counted(rows: list[tuple]) -> list[dict]:
    """Counts by language and sequence for 1 to ORDER letters, from the texts themselves."""
    longest: collections.Counter = collections.Counter()
    for text, lang in rows:
        if text and lang:
            letters = "\x01" * (language_id.ORDER - 1) + "".join(c if c.isalpha() else " " for c in text)
            while "  " in letters:
                letters = letters.replace("  ", " ")
            letters = letters if letters.strip("\x01 ") else ""
            longest.update((lang, letters[i : i + language_id.ORDER]) for i in range(len(letters) - language_id.ORDER + 1))
    levels = [longest]
    for _ in range(language_id.ORDER - 1):
        levels.insert(0, collections.Counter((lang, gram[1:]) for lang, gram in levels[0]))
    return levels


def test_statistics_come_from_all_counts_however_few_sequences_are_kept(spark):
    rows = [r for r in made_up_texts() if r[0] != "..."]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    whole, cut = (language_id.count_levels(docs, most=most) for most in (10**6, 40))
    for level, small, counts in zip(whole, cut, counted(rows), strict=True):
        found = {(lang, gram): n for lang in level.counts for gram, n in level.counts[lang].items() if n}
        assert found == dict(counts)
        assert level.discount.equals(small.discount) and level.grams == small.grams
        assert small.counts.equals(level.counts.loc[small.counts.index]) and small.seen.equals(level.seen.loc[small.seen.index])
        assert small.kinds.equals(level.kinds.loc[small.kinds.index])
    assert 20 < len(cut[-1].counts) < 160 < len(whole[-1].counts)


def test_a_cut_model_still_tells_languages_apart(spark):
    docs = spark.createDataFrame(made_up_texts(), "text string, lang string")
    model = language_id.fit(docs, most=40)
    _, sums, _ = model.judge([b"abba ebba bead", b"xyz zyx dyz"])
    assert [model.languages[i] for i in sums.argmax(axis=1)] == ["ab", "xy"]
    assert language_id.fit(docs.where("lang is null")) is None
