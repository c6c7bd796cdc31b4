"""Telling a text's language with string kernels.

A text is the set of its byte n-grams of one to four bytes (blended spectrum, presence
only). The kernel of two texts is the cosine of their sets. A sample of labelled texts
serves as landmarks: the Nyström method turns kernel values against them into features,
on which one ridge regression per language is trained. Scoring is two matrix products for
a batch of texts.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railprice.llm.common import python_stage
from railprice.llm.words import mix

LONGEST_GRAM = 4
GRAM_BITS = 13
BATCH_TEXTS = 256
# The classifier is fitted on about this many labelled texts per language; a fifth of them
# are landmarks. Everything else reads all documents.
TRAINING_TEXTS = 1000
RIDGE = 1e-2
SHARPNESS = 6.0
# A text's language is unclear if the best one has less than so many times an even share.
UNCLEAR = 1.5
LETTER = re.compile(r"[^\W\d_]")
UNKNOWN = "und"


def gram_presence(text: str) -> np.ndarray:
    """Which of the 2**GRAM_BITS hashed n-grams the whole text holds."""
    raw = np.frombuffer(" ".join(["", *text.lower().split(), ""]).encode("utf-8", "replace"), dtype=np.uint8)
    present, code = np.zeros(1 << GRAM_BITS, dtype=bool), np.zeros(len(raw), dtype=np.uint32)
    for length in range(1, LONGEST_GRAM + 1):
        code = (code[:len(raw) - length + 1] << np.uint32(8)) | raw[length - 1:]
        # Multiplicative hashing: the upper bits of the product depend on the whole gram.
        present[(code + np.uint32(length)) * np.uint32(2654435769) >> np.uint32(32 - GRAM_BITS)] = True
    return present


def _unit(present: np.ndarray) -> np.ndarray:
    rows = present.astype(np.float32)
    rows /= np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    return rows


class LanguageModel:
    """Kernel ridge regression, one language against the rest."""

    def __init__(self, present: np.ndarray, labels: np.ndarray):
        self.languages = sorted(set(labels))
        chosen = [i for name in self.languages for i in np.flatnonzero(labels == name)[:TRAINING_TEXTS // 5]]
        self.landmarks = _unit(present[chosen]).T
        values, vectors = np.linalg.eigh((self.landmarks.T @ self.landmarks).astype(np.float64))
        solid = values > 1e-6 * values[-1]
        to_features = vectors[:, solid] / np.sqrt(values[solid])
        # In batches, as the sets of all texts as numbers would take the driver's memory.
        kernel = np.concatenate([_unit(present[at:at + BATCH_TEXTS]) @ self.landmarks
                                 for at in range(0, len(present), BATCH_TEXTS)])
        features = np.column_stack((kernel @ to_features, np.ones(len(present))))
        wanted = np.where(labels[:, None] == np.array(self.languages), 1.0, -1.0)
        # Languages weigh the same, however many texts each has.
        weight = np.array([1 / np.sum(labels == name) for name in labels])[:, None]
        ridge = RIDGE * np.diag([1.0] * solid.sum() + [0.0]) + 1e-9 * np.eye(features.shape[1])
        solution = np.linalg.solve(features.T @ (weight * features) + ridge, features.T @ (weight * wanted))
        self.weights, self.bias = (to_features @ solution[:-1]).astype(np.float32), solution[-1]

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the best language and its share of the scores, for each text."""
        kernel = _unit(np.stack([gram_presence(t) for t in texts])) @ self.landmarks
        scores = np.exp(SHARPNESS * np.clip(kernel @ self.weights + self.bias, -2, 2))
        best = scores.argmax(axis=1)
        return best, scores[np.arange(len(best)), best] / scores.sum(axis=1)


def train_language_model(docs: DataFrame) -> LanguageModel | None:
    """Fit on a sample of the rows that have ``text`` and ``lang``; None if there are none.

    Each language gives about TRAINING_TEXTS texts, chosen by a hash of the text. Only
    their n-gram sets, 1 KB each, reach the driver.
    """
    labelled = docs.where("lang IS NOT NULL AND length(text) > 0").select("lang", "text")
    different = labelled.select("lang", F.xxhash64("text").alias("text_hash")).distinct()
    counts = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map([F.lit(x) for lang, n in counts.items() for x in (lang, TRAINING_TEXTS / n)])
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)

    def pack(batches):
        for batch in batches:
            grams = [np.packbits(gram_presence(t)).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(grams, pa.binary())],
                                             names=["lang", "grams"])

    # One row per text: many copies of a text must not crowd out the others.
    chosen = labelled.where(place < share[F.col("lang")]).distinct()
    sample = python_stage(chosen, pack, "lang STRING, grams BINARY").toPandas().sort_values(["lang", "grams"])
    if sample.empty:
        return None
    sample = sample.iloc[np.random.default_rng(0).permutation(len(sample))]
    present = np.unpackbits(np.stack([np.frombuffer(g, np.uint8) for g in sample["grams"]]), axis=1)
    return LanguageModel(present, sample["lang"].to_numpy(dtype=object))


def _predictions(model: LanguageModel | None, texts: list) -> tuple[list[str], np.ndarray]:
    known = [i for i, t in enumerate(texts) if model and t and LETTER.search(t)]
    languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    for at in range(0, len(known), BATCH_TEXTS):
        rows = known[at:at + BATCH_TEXTS]
        best, scores[rows] = model.predict([texts[i] for i in rows])
        for i, language in zip(rows, best):
            languages[i] = model.languages[language]
    return languages, scores


def predict_language(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every document.

    The model learns from ``training`` (``text``, ``lang``) and sees only texts when it
    predicts. Null texts, texts without a letter, and all texts when there is nothing to
    learn from are ``und`` with score 0. Null and repeated ids are kept, row by row.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_language_model(training))

    def predict(batches):
        for batch in batches:
            languages, scores = _predictions(model.value, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(languages, pa.string()),
                                              pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return python_stage(docs.select(F.col("doc_id").cast("long"), "text"), predict,
                        "doc_id LONG, lang_pred STRING, score DOUBLE")


def with_known_language(docs: DataFrame, training: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text is in one of the languages of ``training``.

    Rejected are null texts, texts without a letter, and those for which no language stands
    out: the best score stays under ``UNCLEAR`` times an even share. Without anything to learn
    from, or with a single language, all texts with letters stay."""
    model = docs.sparkSession.sparkContext.broadcast(train_language_model(training))

    def keep(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            if model.value is None or len(model.value.languages) == 1:
                kept = [bool(t and LETTER.search(t)) for t in texts]
            else:
                languages, scores = _predictions(model.value, texts)
                clear = scores >= UNCLEAR / len(model.value.languages)
                kept = [language != UNKNOWN and bool(c) for language, c in zip(languages, clear)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return python_stage(docs, keep, docs.schema)


def held_out(modulus: int, remainder: int):
    """True for rows kept from training, by the checksum of their id. Null ids are not."""
    checksum = F.crc32(F.col("doc_id").cast("string"))
    return F.coalesce(checksum % modulus == remainder, F.lit(False))


def language_of_documents(docs: DataFrame) -> DataFrame:
    """Predicted languages, learned from about three quarters of the documents."""
    predicted = predict_language(docs, docs.where(~held_out(4, 2)))
    return predicted.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
