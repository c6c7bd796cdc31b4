"""Corpus operators against brute force, the vocabulary's own library, and odd rows.

All texts, labels and vectors are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest

from railprice.llm import jaccard, language, leaks, lines, mixing, repeats, shards, tokens, toxicity, vectors

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, shard STRING, size INT"
WORDS = [f"w{i}" for i in range(400)]


def text(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def rows():
    base, passage = text(1, 80), text(2, 20)
    texts = [base, base, base.replace(" ", "\n", 1), base + " more", text(3) + " " + passage, passage + " " + text(4),
             text(5, 9), "", None, "  \n", "a", "A", "one two three", text(6, 6000)]
    out = [(i, t, "en", f"s{i % 3}", "x", 1) for i, t in enumerate(texts)]
    return out + [out[4], (None, base, None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(items):
    return sorted(items, key=repr)


def test_token_counts_equal_the_library(spark, docs, none):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = tokens.sentencepiece.SentencePieceProcessor(model_file=model)
    pick = random.Random(7)
    parts = ["a", " ", "  ", "\n", "é", "▁", "the", "<s>", "\x00", "漢", "ing", "\t", "🙂", "xx", "1"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(500)]
    merger = tokens.PairMerger(model)
    assert [merger.count(t) for t in texts] == [len(library.encode(t)) for t in texts]
    got = [tuple(r) for r in tokens.count_tokens(docs, model, limit=100).collect()]
    assert ordered(got) == ordered((r[0], len((r[1] or "").encode()), n := len(library.encode(r[1] or "")), n > 100) for r in rows())
    assert tokens.count_tokens(none, model).count() == 0


def test_repeats_equal_brute_force(docs, none):
    first, expected = {}, []
    split = [(r[0], (r[1] or "").encode().split()) for r in rows()]
    for doc, words in split:
        for i in range(len(words) - 12):
            if doc is not None:
                first[tuple(words[i:i + 13])] = min(doc, first.get(tuple(words[i:i + 13]), doc))
    for doc, words in split:
        gone = set()
        for i in range(len(words) - 12):
            if doc is not None and first[tuple(words[i:i + 13])] < doc:
                gone |= set(range(i, i + 13))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    got = repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert ordered(map(tuple, got)) == ordered(expected)
    assert repeats.remove_repeats(none).count() == 0


@pytest.mark.parametrize("cell, shingles", [(1000, 2_000_000), (2, 2_000_000), (1000, 100)])
def test_similar_documents_equal_brute_force(docs, none, monkeypatch, cell, shingles):
    monkeypatch.setattr(jaccard, "CELL_DOCUMENTS", cell)
    monkeypatch.setattr(jaccard, "CELL_SHINGLES", shingles)
    sets = {}
    for doc, words in ((r[0], (r[1] or "").lower().split()) for r in rows()):
        if doc is not None:
            sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = {r[0]: (r[1], r[2]) for r in jaccard.similar_documents(docs).collect() if r[0] is not None}
    assert got == {d: (len(s), group[d]) for d, s in sets.items()}
    if cell == 2:
        assert jaccard.similar_documents(none).count() == 0


def test_widespread_lines_go(spark, none):
    made = [(i, f"own {i}\n shared \n\nfew" if i < 3 else f"own {i}\nshared", None, f"site{i}", None, None) for i in range(12)]
    made += [(99, None, None, None, None, None), (98, "shared\nlast", None, None, None, None)]
    got = {r[0]: tuple(r)[1:] for r in lines.remove_widespread_lines(spark.createDataFrame(made, SCHEMA)).collect()}
    assert got[0] == (4, 1, "own 0\n\nfew") and got[5] == (2, 1, "own 5")
    assert got[99] == (0, 0, None) and got[98] == (2, 1, "last")
    assert lines.remove_widespread_lines(none).count() == 0


def test_lines_near_the_threshold_are_counted_exactly(spark):
    """Each line stands on as many sites as its name says; 300 are too many."""
    spreads = (200, 285, 299, 300, 301, 315, 400)
    made = [(i, "\n".join(f"on {n}" for n in spreads if i % 400 < n), None, f"site{i % 400}", None, None) for i in range(800)]
    got = lines.remove_widespread_lines(spark.createDataFrame(made, SCHEMA), min_sites=300).collect()
    expected = [(i, sum(i % 400 < n for n in spreads), sum(i % 400 < n for n in spreads if n >= 300),
                 "\n".join(f"on {n}" for n in spreads if i % 400 < n < 300)) for i in range(800)]
    assert sorted(map(tuple, got)) == expected


def test_similar_vectors_equal_brute_force(spark):
    made = np.random.default_rng(3)
    points = np.repeat(made.normal(size=(40, 16)), 12, axis=0) + made.normal(size=(480, 16)) * 0.25
    table = [(i, p.tolist(), i % 2) for i, p in enumerate(points)]
    table += [(480, table[0][1], 0), (481, None, 0), (482, [0.0] * 16, 0), (483, table[0][1], None), (484, [float("nan")] * 16, 0)]
    got = {r[0]: (r[1], r[2]) for r in vectors.similar_vectors(
        spark.createDataFrame(table, "vec_id LONG, embedding ARRAY<DOUBLE>, label INT")).collect()}
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id LONG, embedding ARRAY<DOUBLE>, label INT")).count() == 0
    usable = table[:481]
    unit = np.array([v for _, v, _ in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for _, _, x in usable])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    group = np.arange(481)
    for _ in range(481):
        group = np.array([group[n].min() for n in near])
    expected = {i: (int(n.sum()) - 1, int(g)) for i, (n, g) in enumerate(zip(near, group))}
    found = sum(got[i][0] for i in expected) / sum(n for n, _ in expected.values())
    assert 0.98 <= found <= 1 and all(got[i] == (0, i) for i in range(481, 485))
    assert {i: got[i][1] for i in expected} == {i: g for i, (_, g) in expected.items()}


def test_large_shards_are_searched_by_graph(spark, monkeypatch):
    """Pairs and triples of near vectors among 3,000 far ones, over two blocks of queries."""
    monkeypatch.setattr(vectors, "QUERY_VECTORS", 2000)
    made = np.random.default_rng(5)
    points = made.normal(size=(3000, 24))
    points[2700:2900] = points[:200] + made.normal(size=(200, 24)) * 0.05
    points[2900:] = points[:100] + made.normal(size=(100, 24)) * 0.05
    looked = vectors.SmallWorld((points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32))
    assert vectors.FIRST_BEAM < len(looked.vectors) // 40
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.similar_vectors(
        spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)], "vec_id LONG, embedding ARRAY<DOUBLE>, label INT")).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    true = {i: (int(n.sum()) - 1, int(np.flatnonzero(n).min())) for i, n in enumerate(near)}
    linked = [i for i, (n, _) in true.items() if n]
    assert len(linked) >= 500 and np.mean([got[i] == true[i] for i in linked]) >= 0.98
    assert all(got[i] == (0, i) for i in true if i not in linked)


def test_vectors_in_a_chain_are_one_group(spark):
    chain = [(i, [float(np.cos(np.radians(d))), float(np.sin(np.radians(d)))], 0) for i, d in ((1, 0), (5, 20), (6, 40), (2, 60))]
    got = vectors.similar_vectors(spark.createDataFrame(chain, "vec_id LONG, embedding ARRAY<DOUBLE>, label INT")).collect()
    assert {tuple(r) for r in got} == {(1, 1, 1, True), (5, 2, 1, False), (6, 2, 1, False), (2, 1, 1, False)}


def test_shards_keep_equal_texts_together(docs, none):
    got = shards.shard_plan(docs, 4).toPandas()
    assert len(got) == len(rows()) and got.groupby("text_crc32")["shard"].nunique().max() == 1
    assert all(sorted(s["slot"]) == list(range(len(s))) for _, s in got.groupby("shard"))
    assert shards.shard_plan(none, 4).count() == 0
    for seed in range(30):
        sizes = np.random.default_rng(seed).integers(1, 50, 25)
        least = min(c for c in range(1, sizes.sum() + 1) if c >= sizes.max() and _runs(sizes, c) <= 5)
        assert shards.smallest_capacity(sizes, 5) == least
        cuts = [0, *shards.contiguous_cuts(sizes, 5)]
        assert cuts[-1] == 25 and max(sizes[a:b].sum() for a, b in zip(cuts, cuts[1:])) <= least


def _runs(sizes, capacity):
    runs, filled = 1, 0
    for size in sizes:
        runs, filled = (runs, filled + size) if filled + size <= capacity else (runs + 1, size)
    return runs


def test_mixture_meets_its_targets(docs):
    got = mixing.mix_sources(docs).toPandas()
    assert len(got) == len(rows()) and (got["taken"] <= 2 * got["size"]).all()
    sums = got.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(sums["taken"] - sums["target"]) <= 1).all()
    order = mixing.permute(np.arange(1000), 1000, 5)
    assert sorted(order) == list(range(1000)) and (mixing.permute(order, 1000, 5, inverse=True) == np.arange(1000)).all()


def test_targets_equal_those_worked_out_by_hand(spark, none):
    """1,000 words give 1,500 for weights 5, 2, 1 and 5. One part of 13 is 115.4 words, too many for
    b and the unnamed source, which stop at 200 and 400. The other 900 make 150 words a part."""
    words = {"a": 400, "b": 100, "c": 300, None: 200}
    made = [(i, "w " * (n // 10), None, source, None, None) for source, n in words.items() for i in range(10)]
    docs = spark.createDataFrame(made, SCHEMA)
    got = {r["source_size"]: r["target"] for r in mixing.mix_sources(docs).collect()}
    assert got == pytest.approx({400: 750, 100: 200, 300: 150, 200: 400})
    assert mixing.mix_sources(none).count() == mixing.mix_blocks(none).count() == 0


def test_the_mix_holds_what_the_counts_say(docs):
    counts = mixing.mix_sources(docs, outputs=4, block_words=50).toPandas()
    pieces = mixing.mix_blocks(docs, outputs=4, block_words=50).toPandas()
    assert set(pieces["output"]) == {0, 1, 2, 3} and pieces.groupby(["source", "slot"], dropna=False)["n_words"].sum().max() <= 50
    taken = counts.groupby("doc_id", dropna=False)["taken"].sum()
    assert pieces.groupby("doc_id", dropna=False)["n_words"].sum().rename("taken").equals(taken[taken > 0])
    sizes = counts.groupby("doc_id")["size"].max()
    known = pieces.dropna(subset="doc_id")
    assert (known["first_word"] + known["n_words"] <= known["doc_id"].map(sizes)).all()


def test_leaks_are_found_when_edited(spark, none):
    item = text(20, 40).split()
    edited = " ".join("changed" if i % 9 == 4 else w for i, w in enumerate(item))
    made = [(1, text(21) + " " + " ".join(item).upper() + " " + text(22)), (2, text(23) + " " + edited), (3, text(24, 300)), (4, None), (None, edited)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id LONG, text STRING")
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in leaks.find_leaks(spark.createDataFrame(made, "doc_id LONG, text STRING"), benchmark).collect()}
    assert set(got) == {(1, 7), (2, 7)} and got[1, 7] == 1 and got[2, 7] < 1
    assert leaks.find_leaks(none, benchmark).count() == 0


def test_exact_copies_do_not_hide_edited_ones(spark):
    item = [f"q{i}" for i in range(28)]
    made = [(step, " ".join("changed" if i % step == step - 1 else w for i, w in enumerate(item))) for step in (99, 7, 4)]
    tables = spark.createDataFrame(made, "doc_id LONG, text STRING"), spark.createDataFrame([(1, " ".join(item))], "item_id LONG, text STRING")
    assert {r["doc_id"]: r["score"] for r in leaks.find_leaks(*tables).collect()} == {99: 1, 7: 21 / 28, 4: pytest.approx(15 / 28)}


def test_classifiers_on_held_out_rows(spark, none):
    pick = random.Random(5)
    tongues = {"aa": ["bal", "ord", "mik", "sol"], "bb": ["tre", "quo", "xin", "zap"]}
    made = [(i, " ".join("".join(pick.choices(tongues[lang], k=2)) for _ in range(12)) + (" awful" if i % 5 == 0 else ""), lang)
            for i, lang in enumerate(["aa", "bb"] * 150)] + [(900, None, "aa"), (901, "12 !", "bb")]
    table = spark.createDataFrame(made, "doc_id LONG, text STRING, lang STRING")
    got = {r["doc_id"]: r for r in language.language_of_documents(table).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in made[:300])
    assert got[900]["lang_pred"] == got[901]["lang_pred"] == "und" and language.language_of_documents(none).count() == 0
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id LONG, toxic INT")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_of_documents(table, labels).collect()}
    assert min(scores[i] for i in range(0, 300, 5)) > max(scores[i] for i in range(300) if i % 5)
    assert toxicity.toxicity_of_documents(none, labels).count() == 0


def test_copies_do_not_fill_the_toxicity_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "ToxicityModel", lambda positive, unlabelled, prior: (len(positive), len(unlabelled), prior))
    labelled = spark.createDataFrame([("awful", 1)] * 50 + [(f"fine {i}", 0) for i in range(3)], "text STRING, toxic INT").selectExpr("*", "xxhash64(text) AS text_hash")
    unlabelled = spark.createDataFrame([("copied",)] * 300 + [(f"own {i}",) for i in range(20)], "text STRING")
    assert toxicity.train_toxicity_model(labelled, unlabelled) == (1, 21, 0.25)
