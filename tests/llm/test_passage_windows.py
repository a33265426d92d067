"""The comparing step of near-duplicate passages against a plain comparison of all windows."""

import numpy as np
import pytest

from ferry.llm import passage_dedup as P


def made_up_windows(seed: int) -> tuple[list[bytes], list[int]]:
    """Edited copies of a few passages, unlike windows with a common phrase, and one word said over and over."""
    rng = np.random.default_rng(seed)
    say = lambda n: [b"w%d" % i for i in rng.integers(0, 5_000, n)]
    bases, phrase = [say(60) for _ in range(3)], say(12)
    texts = [b" ".join([b"of"] * 50)] * 2
    for i in range(60):
        words = list(bases[i % 3]) if i % 2 else say(20) + phrase + say(25)
        for at in rng.integers(0, len(words), i % 4 // 2):
            words[at] = b"edited%d" % i
        texts.append(b" ".join(words))
    return texts, rng.integers(0, 50, len(texts)).tolist()


def plainly_grouped(runs: list[np.ndarray], ids: list[int]) -> dict[int, int]:
    """The first window of each window's group, by comparing all pairs."""
    first = list(range(len(runs)))
    for i in range(len(runs)):
        for j in range(i):
            if first[i] != first[j] and P.alike(runs[j], runs[i]):
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    documents = {f: {ids[i] for i, g in enumerate(first) if g == f} for f in first}
    return {i: f for i, f in enumerate(first) if len(documents[f]) > 1}


def most_similar(a: np.ndarray, b: np.ndarray) -> float:
    """The highest Jaccard index of any two stretches that are long enough."""
    cuts = [[set(r[i:j].tolist()) for i in range(len(r)) for j in range(i + P.LEAST_SHINGLES, len(r) + 1)] for r in (a, b)]
    return max((len(x & y) / len(x | y) for x in cuts[0] for y in cuts[1]), default=0.0)


@pytest.mark.parametrize("n", [50, 60, 70, 80])
def test_a_passage_with_one_changed_word_is_found_wherever_it_stands(n):
    words = [b"w%d" % i for i in range(n)]
    whole = P.shingle_hashes(words)
    for at in range(n):
        edited = P.shingle_hashes([*words[:at], b"edited", *words[at + 1 :]])
        assert len(np.intersect1d(whole, edited)) / len(np.union1d(whole, edited)) > 0.8
        assert P.alike(whole, edited)
        assert [i for i, *_ in P._match_group([whole, edited], [1, 2], [False, False])] == [0, 1]


def test_alike_equals_a_comparison_of_all_stretches():
    rng = np.random.default_rng(4)
    answers = []
    for i in range(60):
        a = rng.integers(0, 30 if i % 3 == 0 else 10**6, 54)
        b = np.concatenate((rng.integers(0, 10**6, i % 5), a, rng.integers(0, 10**6, 3)))[:56]
        b[rng.integers(0, len(b), i % 14)] = rng.integers(0, 10**6, i % 14)
        span = P.alike(a, b)
        answers.append(span is not None)
        assert answers[-1] == (most_similar(a, b) >= P.SIMILARITY)
        if span:
            one, two = a[span[0] : span[1]], b[span[2] : span[3]]
            assert min(len(one), len(two)) >= P.LEAST_SHINGLES
            assert len(np.intersect1d(one, two)) >= P.SIMILARITY * len(np.union1d(one, two))
    assert 10 < sum(answers) < 50


@pytest.mark.parametrize("seed", range(5))
def test_crowded_windows_match_as_in_a_comparison_of_all(seed):
    texts, ids = made_up_windows(seed)
    runs = P._runs_of(texts)
    expected = plainly_grouped(runs, ids)
    assert expected
    found = P._match_group(runs, ids, [False] * len(ids))
    assert {i: first for i, first, *_ in found} == expected and len(found) == len(expected)
    assert all(stop - start >= P.LEAST_SHINGLES for *_, start, stop in found)
    kept = P._with_partners(np.zeros(len(texts), dtype=np.int64), runs)
    assert set(expected) <= set(kept.tolist())


def test_a_chain_of_edits_is_one_group():
    words = [b"w%d" % i for i in range(60)]
    steps = [P.shingle_hashes([b"edited%d" % i if i in changed else w for i, w in enumerate(words)]) for changed in ((), (20,), (20, 40))]
    assert P.alike(steps[0], steps[1]) and P.alike(steps[1], steps[2]) and not P.alike(steps[0], steps[2])
    assert {(i, first) for i, first, *_ in P._match_group(steps, [1, 2, 3], [False] * 3)} == {(0, 0), (1, 0), (2, 0)}


def test_a_notice_said_twice_is_found_among_other_text():
    """A made-up notice of 30 words, said twice in a row between unlike words."""
    notice = [b"w%d" % i for i in range(30)] * 2
    runs = [P.shingle_hashes([b"%d-%d" % (i, k) for k in range(10)] + notice + [b"%d+%d" % (i, k) for k in range(10)]) for i in range(2)]
    assert set(P._with_partners(np.zeros(2, dtype=np.int64), runs)) == {0, 1}
    assert P._match_group(runs, [1, 2], [False, False]) == [(0, 0, 10, 66), (1, 0, 10, 66)]


def test_a_group_needs_two_documents():
    words = [b"w%d" % i for i in range(60)]
    runs = [P.shingle_hashes(words), P.shingle_hashes([*words[:-1], b"edited"])]
    assert not P._match_group(runs, [1, 1], [False, False])
    assert len(P._match_group(runs, [1, 1], [True, False])) == 2


def test_runs_of_many_texts_equal_those_of_each():
    texts, _ = made_up_windows(9)
    for text, runs in zip(texts, P._runs_of(texts), strict=True):
        assert (runs == P.shingle_hashes(text.split(b" "))).all()


def test_no_window_keeps_a_partner_under_another_signature():
    texts, _ = made_up_windows(3)
    assert not len(P._with_partners(np.array([1, 2]), P._runs_of([texts[3], texts[3]])))


def test_pairs_compared_at_once_equal_those_compared_alone():
    """Also with edits, moved parts and repeated runs; all made up."""
    rng = np.random.default_rng(7)
    pairs = []
    for i in range(400):
        a = rng.integers(1, 10**6, 46 + i % 40).astype(np.uint64)
        b = np.concatenate((rng.integers(1, 10**6, i % 7), a[i % 5 :], rng.integers(1, 10**6, 9))).astype(np.uint64)
        at = rng.integers(0, len(b) - 5)
        b[at : at + i % 6] = rng.integers(1, 10**6, len(b[at : at + i % 6]))
        pairs.append((a, np.roll(b, 20) if i % 9 == 0 else np.repeat(b, 2)[:80] if i % 11 == 0 else b))
    expected = [P.alike(a, b) for a, b in pairs]
    assert P._match_pairs(pairs) == expected and 50 < sum(map(bool, expected)) < 390


def test_a_crowded_signature_needs_few_full_comparisons(monkeypatch):
    """Made-up windows with a common phrase beside one word said over and over, each another word."""
    phrase = [b"w%d" % i for i in range(13)]
    runs = [P.shingle_hashes([b"of"] * 5 + phrase + [b"said%d" % (i // 2)] * (36 + i % 2)) for i in range(80)]
    calls, plain = [], P.alike
    monkeypatch.setattr(P, "alike", lambda a, b: calls.append(1) or plain(a, b))
    found = P._match_group(runs, list(range(80)), [False] * 80)
    assert {(i, first) for i, first, *_ in found} == {(i, i - i % 2) for i in range(80)}
    assert len(calls) <= 80


def test_a_repeated_word_beside_a_short_common_passage_needs_few_full_comparisons(monkeypatch):
    """Made-up windows that share a passage too short to match; some also say one word over and over, some come twice or with parts moved."""
    passage = [b"w%d" % i for i in range(42)]
    texts = []
    for i in range(90):
        own = [b"own%d-%d" % (i - i % 15 // 14, k) for k in range(25)]
        texts.append(passage + ([b"of"] * 24 + own[:6] if i % 5 == 0 else own[12:] + own[:12] if i % 15 == 14 else own))
    runs = [P.shingle_hashes(t) for t in texts]
    expected = plainly_grouped(runs, list(range(90)))
    calls, plain = [], P.alike
    monkeypatch.setattr(P, "alike", lambda a, b: calls.append(1) or plain(a, b))
    found = P._match_group(runs, list(range(90)), [False] * 90)
    assert expected and {i: first for i, first, *_ in found} == expected
    assert len(calls) <= 200
