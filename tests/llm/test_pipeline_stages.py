"""Each stage of the corpus pipeline on small made-up documents: null and repeated ids, odd texts, empty tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as stages

KINDS = "doc_id long, text string, lang string, key string, n_chars long, chosen string"


def say(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


def table(spark, *rows: tuple):
    return spark.createDataFrame([(i, text, "en", "x", len(text or ""), "y") for i, text in rows], KINDS)


def kept(stage, spark, docs) -> list[tuple]:
    found = stage(spark, docs, "unused")
    assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=repr)


def test_every_stage_takes_an_empty_table(spark):
    for _, stage in stages.STAGES:
        assert stage(spark, table(spark), "unused").isEmpty()


def test_documents_without_letters_go_and_those_without_an_id_stay(spark):
    rows = [(i, say(i, 40)) for i in range(40)] + [(None, say(99, 40)), (7, say(7, 40)), (50, None), (51, ""), (52, "12 ... 34")]
    found = kept(stages.keep_known_languages, spark, table(spark, *rows))
    assert found == sorted(rows[:42], key=repr)


def test_one_of_equal_texts_stays_and_different_texts_with_one_id_stay(spark):
    rows = [(1, "a b"), (2, "a  b"), (3, "c"), (3, "c"), (3, "d"), (None, "e"), (None, "f"), (None, "ab"), (4, None), (5, " ")]
    assert kept(stages.keep_one_of_equal, spark, table(spark, *rows)) == sorted([(2, "a  b"), (3, "c"), (3, "d"), (None, "e"), (None, "f"), (5, " ")], key=repr)


def test_the_first_of_near_copies_stays(spark):
    base = say(1, 400)
    rows = [(5, base), (6, base + " more"), (None, base), (7, say(2, 50)), (None, say(3, 50)), (8, None), (9, "")]
    found = kept(stages.keep_one_of_near_copies, spark, table(spark, *rows))
    assert {(5, base), (7, say(2, 50)), (None, say(3, 50)), (8, None)} <= set(found) and not {6, 9} & {i for i, _ in found}


@pytest.mark.parametrize("edge", ["", "é"])
def test_repeated_strings_are_cut_and_other_characters_stay(spark, edge):
    # The shared passage starts within a character where the bytes before it differ: é and è share their first byte.
    shared = say(4, 80)
    rows = [(1, f"one � é {shared}{edge}"), (1, f"two � ü {shared}{'è' if edge else ''}"), (None, "short �"), (2, None), (3, ""), (4, "x" * 300)]
    found = kept(stages.cut_repeated_strings, spark, table(spark, *rows))
    assert found == sorted([(1, "one � é"), (1, "two � ü"), (None, "short �")], key=repr)


def test_packing_keeps_rows_that_repeat_and_empty_ones(spark):
    docs = table(spark, (1, "a b"), (1, "a b"), (None, None))
    assert sorted(r.length for r in stages.pack_sequences(spark, docs, "unused").collect())[0] == 1
    assert stages.pack_sequences(spark, docs, "unused").count() == 3
