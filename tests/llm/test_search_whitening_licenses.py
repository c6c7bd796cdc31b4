"""Ranked search, whitening and license scans against brute force and odd rows.

All texts and vectors are made up for the tests."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from railprice.llm import jobs, licenses, search, whitening

SCHEMA = "doc_id LONG, text STRING, rank INT, score STRING"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def ranked(documents, items, count):
    """Every document scored for every item, one by one."""
    texts = [(doc, Counter(TERM.findall(lower(text)))) for doc, text in documents if doc is not None]
    n, words = sum(1 for _, c in texts if c), sum(sum(c.values()) for _, c in texts)
    holding = Counter(term for _, c in texts for term in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, counts in texts:
            m = 10 + 90 * sum(counts.values()) * n // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 8 * m))
                        for t in set(TERM.findall(lower(text))) if counts[t])
            scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:count], 1) if score]
    return rows


@pytest.mark.parametrize("segment, block", [(4096, 1_000_000), (7, 20)])
def test_search_equals_brute_force(spark, monkeypatch, segment, block):
    monkeypatch.setattr(search, "SEGMENT_DOCUMENTS", segment)
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    monkeypatch.setattr(search, "FIRST_WINDOW", 4)
    pick = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["Éa", "漢字", "x-y", "THE"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(pick.choices(words, weights, k=pick.choice([0, 1, 5, 30, 200]))) for _ in range(300)]
    documents = list(enumerate(texts)) + [(300, None), (301, texts[7]), (302, texts[7].lower()), (303, "the " * 5000), (5, texts[5]), (None, texts[8])]
    items = [(i, " ".join(pick.choices(words, k=12))) for i in range(8)] + [(8, None), (9, "..."), (10, "unheard"), (None, "w0 w5")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in documents], SCHEMA).repartition(3)
    got = search.rank_documents(docs, spark.createDataFrame(items, "item_id LONG, text STRING"), 5).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(ranked(documents, items, 5), key=repr)


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id LONG, text STRING"), spark.createDataFrame([(1, "a")], "item_id LONG, text STRING")
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
    assert search.rank_documents(spark.createDataFrame([(1, None)], docs.schema), items).count() == 0


def test_rank_one_updates_equal_a_full_decomposition():
    made = np.random.default_rng(2)
    for size in (1, 2, 9):
        values = np.sort(np.repeat(made.random(size), 2)[:size])
        for z in (made.normal(size=size), np.zeros(size), np.eye(size)[0], made.normal(size=size) * 1e-9):
            found, vectors = whitening.add_rank_one(values, z)
            full = np.diag(values) + np.outer(z, z)
            assert np.allclose(found, np.linalg.eigvalsh(full), atol=1e-12)
            assert np.allclose(vectors @ np.diag(found) @ vectors.T, full, atol=1e-11)
            assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-12)


def test_whitening_equals_a_full_decomposition(spark):
    made = np.random.default_rng(4)
    points = (made.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0]).astype(np.float32)
    table = [(i, p.tolist(), 1) for i, p in enumerate(points)] + [(7, points[7].tolist(), 1), (None, points[8].tolist(), 1)]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0] * 5, 1), (903, [float("nan")] * 6, 1), (904, [None] * 6, 1), (905, [float("inf")] * 6, 1)]
    frame = spark.createDataFrame(table + odd, "vec_id LONG, embedding ARRAY<FLOAT>, component INT").repartition(5)
    got = whitening.whiten(frame, 4).toPandas()
    x = np.floor(64 * np.array([p for _, p, _ in table], dtype=float)).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * n and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    apart = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for component in range(1, 5):
        rows = got[got["component"] == component].dropna().drop_duplicates("vec_id").sort_values("vec_id")
        true = (centred @ vectors[:, -component] / np.sqrt(values[-component]))[:300]
        sign = np.sign(true[0] * rows["whitened"].iloc[0])
        assert np.allclose(rows["whitened"] * sign, true, atol=1e-9) and list(rows["deviation"]) == list(apart[:300])
        assert np.allclose(rows["explained"], values[-component] / values.sum())
    assert whitening.whiten(frame.where("vec_id >= 900")).count() == 0
    assert whitening.whiten(frame.where("vec_id = 7")).count() == whitening.whiten(frame.limit(0)).count() == 0


def test_phrases_and_changed_notices_are_found(spark):
    gpl = next(text for text in licenses.NOTICES if text.startswith("This program"))
    changed = gpl.replace("Foundation", "Foundation, Inc").replace("modify it", "modify every part of it").replace("published by", "published from")
    made = {
        1: ("The MIT\nLicense, or: mit license!", (6, 2, 1, 4, "mit", "mit", 1.0)),
        2: ("mit licenses. apache", (3, 0, None, None, "", "", 0.0)),
        3: ("a Apache-License b general PUBLIC license", (7, 2, 1, 4, "apache,gpl", "apache,gpl", 1.0)),
        4: ("Licensed under CC BY-NC 4.0.", (7, 0, None, None, "", "cc-by-nc", 1.0)),
        5: (None, (0, 0, None, None, "", "", 0.0)),
        6: ("", (0, 0, None, None, "", "", 0.0)),
        7: ("mit license " * 3000, (6000, 3000, 0, 5998, "mit", "mit", 1.0)),
        8: ("This work is licensed under the same terms.", (8, 0, None, None, "", "", 0.0)),
        9: ("general public éa license public license general public", (8, 0, None, None, "", "", 0.0)),
    }
    rows = [(doc, text, 1, "x") for doc, (text, _) in made.items()] + [(1, made[1][0], 1, "x"), (None, made[1][0], 1, "x"), (10, "x " + changed, 1, "x")]
    got = licenses.find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = [(doc, *row) for doc, (_, row) in made.items()] + [(1, *made[1][1]), (None, *made[1][1])]
    assert sorted((tuple(r) for r in got if r[0] != 10), key=repr) == sorted(expected, key=repr)
    edited = next(r for r in got if r[0] == 10)
    assert edited["labels"] == edited["base_labels"] == "gpl" and edited["n_base"] == 1
    no_phrases = licenses.find_licenses(spark.createDataFrame(rows[-1:], SCHEMA), phrases={}).first()
    assert no_phrases["labels"] == "gpl" and 0.8 <= no_phrases["score"] < 1
    assert licenses.find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_matches_reference_sql(spark, sf001):
    tables = duckdb.connect()
    for name in ("documents", "benchmark"):
        tables.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    expected = tables.execute(search.RANK_DOCUMENTS_SQL).fetchall()
    assert expected and sorted(expected) == sorted(map(tuple, jobs.benchmark_search(spark, sf001).collect()))
