"""The corpus pipeline on rows with repeated and null ids, without labels, and without rows.

All texts are made up for the tests."""

import random

import numpy as np
import pytest

import corpus_pipeline
from railprice.llm import language, leaks

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars INT"


def text(seed, n=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(n))


ITEM = text("item", 30)
KEPT = [(1, text(1)), (1, text(2)), (2, text(3)), (None, text(4)), (3, "short"), (4, text(5) + " " + ITEM[:40])]
GONE = [(5, None), (6, "12 !?"), (None, ""), (1, text(6) + " " + ITEM), (None, ITEM), (7, ITEM.upper())]
COPIES = [(2, text(3)), (8, text(3)), (None, text(4)), (9, text(4) + " end")]


def frame(spark, rows, lang=None):
    return spark.createDataFrame([(i, t, lang, f"s{n % 3}" if n % 4 else None, 1) for n, (i, t) in enumerate(rows)], SCHEMA)


@pytest.fixture
def data_dir(spark, scratch_dir):
    spark.createDataFrame([(1, ITEM)], "item_id LONG, text STRING").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


@pytest.mark.parametrize("lang", [None, "xx"])
def test_each_stage_drops_only_what_it_should(spark, data_dir, lang):
    docs = frame(spark, KEPT + GONE + COPIES, lang)
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == SCHEMA.replace(" LONG", "").replace(" STRING", "").replace(" INT", "").split(", ")
        if name == "language":
            assert docs.count() == len(KEPT + GONE + COPIES) - 3
    left = [(r["doc_id"], r["text"]) for r in docs.collect()]
    groups = [{text(3)}, {text(4), text(4) + " end"}]
    assert [sum(t in group for _, t in left) for group in groups] == [1, 1]
    assert sorted((r for r in left if not any(r[1] in g for g in groups)), key=repr) == sorted(
        (r for r in KEPT if not any(r[1] in g for g in groups)), key=repr)


def test_the_pipeline_runs_whole(spark, data_dir):
    frame(spark, KEPT + GONE + COPIES).write.parquet(f"{data_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, data_dir)
    assert set(SCHEMA.split()[::2]) < set(result.columns) | {"doc_id"} and 0 < result.count() <= 2 * len(KEPT)
    frame(spark, KEPT).limit(0).write.mode("overwrite").parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def test_unclear_texts_are_no_language(spark):
    made = [(i, " ".join(random.Random(i).choices(words, k=12)), lang, None, None)
            for lang, words in (("aa", ["balord", "mikso", "ordmik"]), ("bb", ["trequo", "xinza", "quozap"])) for i in range(60)]
    made += [(900, "balord mikso", "aa", None, None)] * 3000
    made += [(901, "wwwww", None, None, None), (902, "quozap xinza trequo", None, None, None)]
    docs = spark.createDataFrame(made, SCHEMA)
    left = {r["doc_id"] for r in language.with_known_language(docs, docs).where("doc_id >= 900").collect()}
    assert left == {900, 902}


def test_many_copies_of_a_text_do_not_crowd_out_its_language(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_TEXTS", 20)
    made = [(i, "copied words here", "aa", None, None) for i in range(5000)]
    made += [(i, " ".join(random.Random(i).choices(["mikso", "ordmik", "balord"], k=9)), "aa", None, None) for i in range(40)]
    made += [(i, " ".join(random.Random(i).choices(["trequo", "xinza", "quozap"], k=9)), "bb", None, None) for i in range(40)]
    model = language.train_language_model(spark.createDataFrame(made, SCHEMA))
    assert model.languages == ["aa", "bb"]


def test_phrases_in_every_text_seed_no_alignment(spark, monkeypatch):
    """All texts and items share one phrase, and one text holds an edited copy of an item."""
    monkeypatch.setattr(leaks, "RARE_DOCUMENTS", 5)
    items = [(i, f"{text(f'i{i}', 10)} one of the {text(f'j{i}', 10)}") for i in range(20)]
    edited = " ".join("changed" if n % 4 == 3 else w for n, w in enumerate(items[3][1].split()))
    docs = [(i, f"{text(i, 20)} one of the {text(i + 100, 20)}") for i in range(50)] + [(50, edited)]
    seen = []
    plain = leaks.seeded_pairs
    monkeypatch.setattr(leaks, "seeded_pairs", lambda *tables: seen.append(plain(*tables)) or seen[-1])
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id LONG, text STRING"),
                             spark.createDataFrame(items + [(90, "only these"), (91, "a b c")], "item_id LONG, text STRING"))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(50, 3)] and seen[0].count() == 1
    short = spark.createDataFrame([(1, "Only these"), (2, "only these words"), (3, "x a B c"), (4, "a b")], "doc_id LONG, text STRING")
    found = leaks.find_leaks(short, spark.createDataFrame([(90, "only these"), (91, "a b c")], "item_id LONG, text STRING"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 90), (3, 91)}


def test_alignment_equals_plain_smith_waterman():
    pick = random.Random(8)
    pairs = [(np.array(pick.choices(range(4), k=pick.randint(1, 12)), dtype=np.uint64),
              np.array(pick.choices(range(5), k=pick.randint(1, 25)), dtype=np.uint64)) for _ in range(200)]
    scores, ends = leaks.align([a for a, _ in pairs], [b for _, b in pairs])
    for (a, b), score, end in zip(pairs, scores, ends):
        table = np.zeros((len(a) + 1, len(b) + 1))
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = max(0, table[i, j] + (1 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert score == table.max() and (not score or table[:, end + 1].max() == score)
