"""The text operators against brute-force versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import collections
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ferry.llm import exact_dedup, language_id, line_dedup, packing, passage_dedup, pieces, quality_rules, repeat_index, simhash, token_counts
from ferry.llm.word_encoder import WordEncoder, tokenizer_file

SPACE = re.compile("[\x20\x09-\x0d]+")
LINE = "This invented notice stands in many of the made-up documents."


def made_up_texts() -> list[str | None]:
    """Made-up texts: copies, near copies, shared lines, a long one, and null, empty and blank ones."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = say(120), say(60)
    texts: list[str | None] = [None, "", " \n\t", "é", "...", base, base, base.replace(" ", "\n"), base + " more"]
    texts += [f"{say(9)}\n{LINE if i % 2 else '  ' + LINE.upper()}\n{say(30)}" for i in range(8)]
    texts += [f"{say(40)} {passage} {say(40)}" for _ in range(4)]
    return [*texts, say(6000), "ab" * 300, " ".join(["again and again"] * 40)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "en" if i % 3 else None, 1, "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, digest string").repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def by_id(df) -> dict:
    rows = df.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("crowded", [20_000, 2])
def test_repeats_are_cut_as_by_brute_force(docs, texts, crowded):
    data = {i: t.encode() for i, t in texts.items()}
    counts = collections.Counter(t[s : s + 200] for t in data.values() for s in range(len(t) - 199))
    found = by_id(repeat_index.cut_repeats(docs, most_regions=crowded))
    assert found.keys() == data.keys()
    for i, t in data.items():
        gone = np.zeros(len(t), dtype=bool)
        for s in range(len(t) - 199):
            if counts[t[s : s + 200]] > 1:
                gone[s : s + 200] = True
        assert bytes(found[i]["kept"]) == bytes(b for b, g in zip(t, gone, strict=True) if not g)


def test_match_lengths_equal_brute_force():
    rng = random.Random(1)
    for _ in range(60):
        bodies = [bytes(rng.choices(b"ab\x00", k=rng.randint(1, 30))) for _ in range(rng.randint(1, 8))]
        ends = [b[i:] for b in bodies for i in range(len(b))]
        common = lambda a, b: next((n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        want = [max([common(a, b) for j, b in enumerate(ends) if j != i], default=0) for i, a in enumerate(ends)]
        assert repeat_index.match_lengths(bodies)[0].tolist() == want


def test_equal_texts_keep_the_longest_then_the_first(docs, texts):
    groups = collections.defaultdict(list)
    for i, t in texts.items():
        groups[SPACE.sub("", t)].append((-len(t), i))
    for digest in (exact_dedup.md5_128, lambda text: F.unhex(F.substring(F.md5(text), 1, 1).cast("string"))):
        found = by_id(exact_dedup.find_duplicates(docs, digest=digest))
        for text, group in groups.items():
            for _, i in group:
                row = found[i]
                assert (row["keep_id"], row["group_size"], row["kept"]) == (min(group)[1], len(group), i == min(group)[1])
                assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_shared_lines_stay_only_in_the_last_document(docs, texts):
    found = by_id(line_dedup.drop_lines(docs, line_dedup.shared_lines(docs)))
    holders = {i for i, t in texts.items() if LINE.lower() in t.lower()}
    for i, t in texts.items():
        lines = t.split("\n")
        kept = [x for x in lines if i == max(holders) or x.strip().lower() != LINE.lower()]
        assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_near_copies_equal_brute_force(docs, texts):
    prints = {}
    for i, t in texts.items():
        words = [w for w in SPACE.split(t.lower()) if w]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[s : s + 4]), 42) for s in range(max(1, len(words) - 3))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = by_id(simhash.near_copies(docs))
    assert {i: (r["print"] % 2**64, r["component_id"]) for i, r in found.items()} == {i: (prints[i], root[i]) for i in prints}


@pytest.mark.parametrize("radius", [1, 2, 4])
def test_masks_cover_every_pair_within_the_radius(radius):
    rng = random.Random(radius)
    masks = simhash.covering_masks(radius)
    for _ in range(2000):
        apart = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(m & apart == 0 for m in (m % 2**64 for m in masks))


@pytest.mark.parametrize("crowded", [3, 40])
def test_dividing_crowded_buckets_loses_no_link(spark, crowded):
    """Fingerprints that mostly share their buckets, as long chains and as groups that lie five bits apart."""
    rng = random.Random(8)
    bases = [rng.getrandbits(64) for _ in range(6)]
    prints = sorted({b ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 5))) for b in bases for _ in range(60)})
    values = np.array(prints, dtype=np.uint64)
    near = [set(np.flatnonzero(np.bitwise_count(values ^ v) <= 4).tolist()) for v in values]
    links = simhash.link_fingerprints(spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "node long, print long"), crowded=crowded)
    found = [(r["a"], r["b"]) for r in links.collect()]
    assert all(b in near[a] for a, b in found)

    def groups(neighbours):
        root = list(range(len(values)))
        while (new := [min(root[j] for j in {i, *neighbours[i]}) for i in range(len(root))]) != root:
            root = new
        return root

    mine = [set() for _ in values]
    for a, b in found:
        mine[a].add(b)
        mine[b].add(a)
    assert groups(mine) == groups(near)


def test_packing_is_gapless_and_tight(spark):
    rng = random.Random(2)
    lengths = [rng.choice([1, 7, 7, 7, 50, 99, 100, rng.randint(1, 100)]) for _ in range(900)]
    pieces_ = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long")
    rows = packing.pack(pieces_, 100).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(rows["doc_id"]) == list(range(900))
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 100
    assert rows["sequence_id"].nunique() <= -(-sum(lengths) // 100) * 1.02 + 1


def test_word_encoder_gives_the_tokenizers_ids(texts):
    encoder = WordEncoder.open(tokenizer_file("word_bpe_49k.json"))
    for t in [*texts.values(), "ΟΔΟΣ don't 12a\x00b", "<|endoftext|> é x", "日本語 😀!!", "a\u0558b x\u1c89 \ua7cbé"]:
        assert np.frombuffer(encoder.encode(t), "<u4").tolist() == encoder.full.encode(t, add_special_tokens=False).ids


def test_pieces_equal_the_models_and_decode_back(docs, texts):
    path = tokenizer_file("piece_bpe_32k.model")
    model = pieces.PieceEncoder.open(path).model
    rows = pieces.decode_documents(pieces.encode_documents(docs, path, size=500), path).orderBy("doc_id", "chunk").collect()
    for i, t in texts.items():
        own = [r for r in rows if r["doc_id"] == i]
        assert np.frombuffer(b"".join(bytes(r["ids"]) for r in own), "<u4").tolist() == model.encode(t)
        assert "".join(r["text"] for r in own) == t


def test_texts_without_spaces_are_cut_and_keep_the_models_ids(spark):
    path, rng = tokenizer_file("piece_bpe_32k.model"), random.Random(3)
    model = pieces.PieceEncoder.open(path).model
    parts = ["ation", "ing", "the", "=", "==", "é", "日本", "\n", "  ", "😀"]
    texts = ["".join(rng.choices(parts[:n], k=300)) for n in (3, 5, 8, 10)] + ["=" * 700, " " * 700, "a b " + "xyz" * 200 + " c d" * 90]
    docs = spark.createDataFrame([(i % 9 or None, t) for i, t in enumerate(texts + texts[:2])], "doc_id long, text string")
    rows = pieces.decode_documents(pieces.encode_documents(docs, path, size=100), path).collect()
    for i, t in enumerate(texts):
        own = sorted((r["chunk"], bytes(r["ids"]), r["text"]) for r in rows if r["doc_id"] == (i or None))
        if i == 0:  # Two more rows: the first text again under id 7, the second under id 8.
            assert sorted((r["chunk"], bytes(r["ids"]), r["text"]) for r in rows if r["doc_id"] == 7) == own
        assert len(own) > 4
        assert np.frombuffer(b"".join(ids for _, ids, _ in own), "<u4").tolist() == model.encode(t)
        assert "".join(text for _, _, text in own) == t


def test_repeated_rows_and_null_ids_are_counted_once_each(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = [(1, "one two"), (1, "one two"), (1, "another text"), (None, "one two"), (None, None), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    edits = spark.createDataFrame([(1, 0, 0, "so "), (2, 0, 0, "new")], "doc_id long, start int, stop int, new string")
    found = token_counts.recount(docs, token_counts.build_trees(docs, ranks), edits, ranks).collect()
    assert sorted((r["doc_id"] or 0, r["text"], r["n_before"], r["n_tokens"]) for r in found) == [
        (0, "", 0, 0), (0, "one two", 2, 2), (1, "so another text", 2, 3), (1, "so one two", 2, 3), (1, "so one two", 2, 3), (2, "new", 0, 1)]


def test_fingerprints_do_not_depend_on_slices(texts):
    for t in texts.values():
        data = t.encode()
        assert len({simhash.fingerprint(data, most=size) for size in (1, 7, 100, 10**9)}) == 1


def test_counts_after_edits_equal_a_full_count(docs, texts):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    rng = random.Random(4)
    edits = []
    for i, t in texts.items():
        a, b, c = sorted(rng.randint(0, len(t)) for _ in range(3))
        edits += [(i, a, b, " new words'"), (i, c, c, rng.choice(["", "s", " ", None]))] if b < c else [(i, a, b, "x")]
    changed = docs.sparkSession.createDataFrame(edits, "doc_id long, start int, stop int, new string")
    found = by_id(token_counts.recount(docs, token_counts.build_trees(docs, ranks), changed, ranks))
    count = token_counts.counter(ranks)
    for i, t in texts.items():
        for _, a, b, new in sorted((e for e in edits if e[0] == i), key=lambda e: -e[1]):
            t = t[:a] + (new or "") + t[b:]
        assert (found[i]["text"], found[i]["n_tokens"]) == (t, count(t))
    long = max(texts, key=lambda i: len(texts[i]))
    assert found[long]["n_encoded"] < len(texts[long]) / 4


def test_planted_passages_are_found_and_nothing_else(docs, texts):
    found = {r["doc_id"] for r in passage_dedup.shared_passages(docs).collect()}
    assert found == {5, 6, 7, 8, 17, 18, 19, 20}


def test_quality_measures_equal_brute_force_and_good_documents_stay(docs, texts):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    found = by_id(quality_rules.judge(docs, labels))
    for i, t in texts.items():
        words = [w for w in SPACE.split(t) if w]
        runs = collections.Counter(tuple(words[s : s + 5]) for s in range(len(words) - 4))
        again = {s + k for s in range(len(words) - 4) if runs[tuple(words[s : s + 5])] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(again) > 20 * len(words)
        assert (found[i]["n_words"], found[i]["n_repeat_words"], found[i]["kept"]) == (len(words), len(again), not failed)


def test_bad_documents_are_rejected_where_labels_suffice(spark):
    """Made-up texts: 500 good ones prove a cutoff for one language, 300 are too few for the other."""
    rng = random.Random(3)
    say = lambda mark: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) + mark for _ in range(40))
    rows = [(i, say(""), "one" if i < 500 else "two", 1) for i in range(800)]
    rows += [(800 + i, say("###"), "one" if i < 20 else "two", 0) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    found = by_id(quality_rules.judge(docs.drop("quality"), docs.select("doc_id", "quality")))
    assert {i for i, r in found.items() if not r["kept"]} == set(range(800, 820))
    assert "symbols_per_char" in found[800]["broken"]
    assert not found[820]["broken"]


def test_binomial_chance_is_exact():
    assert quality_rules.chance_of_at_most(1, 3, 0.5) == pytest.approx(0.5)
    assert quality_rules.chance_of_at_most(0, 100, 0.01) == pytest.approx(0.99**100)


def test_languages_are_told_apart_on_unseen_texts(spark):
    rng = random.Random(5)
    say = lambda letters: " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(40))
    rows = [(i, say("abcdeé") if i % 2 else say("cdefgh"), "one" if i % 2 else "two") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, "one"), (901, "12 !", None), (902, "жщю " * 60, None)], "doc_id long, text string, lang string")
    found = by_id(language_id.identify(docs, ~language_id.held_out()))
    unseen = [r for r in rows if not found[r[0]]["learnt"]]
    assert len(unseen) > 50
    assert all(found[i]["lang_pred"] == lang and found[i]["accepted"] for i, _, lang in unseen)
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    assert not found[902]["accepted"]


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    labels = none.select("doc_id", F.lit(1).alias("quality"))
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    for result in (
        repeat_index.cut_repeats(none), exact_dedup.find_duplicates(none), line_dedup.shared_lines(none), simhash.near_copies(none),
        passage_dedup.shared_passages(none), quality_rules.judge(none, labels), language_id.identify(none), token_counts.build_trees(none, ranks),
        packing.pack(packing.encode_pieces(none, tokenizer_file("word_bpe_49k.json"))), pieces.encode_documents(none, tokenizer_file("piece_bpe_32k.model")),
    ):
        assert result.count() == 0


def test_frequent_lines_are_split_and_still_counted_whole(spark):
    # Made-up digests: line 7 is in six documents, one of them twice and one without an id, line 8 in four.
    rows = [(7, 0, i, 0, 0) for i in (1, 2, 3, 4, None)] + [(7, 0, 9, 0, 0), (7, 0, 9, 0, 5)] + [(8, 0, i, 0, 1) for i in range(4)]
    digests = spark.createDataFrame(rows, "h1 long, h2 long, doc_id long, text_key long, pos int")
    whole = {tuple(r) for r in line_dedup.ranged_lines(digests, []).select("h1", "part", "documents", "last_id").collect()}
    assert whole == {(7, -1, 6, 9), (8, -1, 4, 3)} and line_dedup.frequent_digests(digests) == [7, 8]
    parts = {tuple(r) for r in line_dedup.ranged_lines(digests, [7]).where("part >= 0").select("part", "documents", "last_id").collect()}
    assert sum(n for _, n, _ in parts) == 6 and max(i for _, _, i in parts if i is not None) == 9
    plan = line_dedup.ranged_lines(digests, [7])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1
