"""Scoring texts for toxicity, learned from confirmed toxic texts and unlabelled ones.

Only toxic labels are taken as proof. All other texts are unlabelled: most are harmless,
some are toxic. The training risk corrects for that with the share of toxic texts, and is
kept from going negative, which is how such a risk overfits (non-negative
positive-unlabelled learning). The classifier is linear in the words a text holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railprice.llm.common import python_stage
from railprice.llm.language import held_out
from railprice.llm.words import LOWER, SEPARATORS, signed, utf8, word_hashes

# Bounds of the training sample: confirmed toxic texts and unlabelled texts.
POSITIVE_TEXTS = 4000
UNLABELLED_TEXTS = 16000
WORD_BITS = 20
# Words in fewer toxic texts of the sample teach nothing that carries over.
MIN_TEXTS = 4
KEPT_WORDS = 5000
STEPS = 600
RATE = 0.1
DECAY = 1e-4

# Words are runs of letters, digits and non-ASCII bytes.
BREAKS = SEPARATORS.copy()
BREAKS[[b for b in range(128) if not chr(b).isalnum()]] = True


def word_places(raw: bytes | None) -> np.ndarray:
    """The distinct words of a text as places in a table of 2**WORD_BITS weights."""
    hashes = word_hashes(raw, separators=BREAKS, letters=LOWER)
    return np.unique((hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityModel:
    """A word-weight classifier fitted to the class-prior-corrected, non-negative risk."""

    def __init__(self, positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float):
        size = 1 << WORD_BITS
        n_positive, n_unlabelled = len(positive), len(unlabelled)
        seen = np.bincount(np.concatenate(positive), minlength=size)
        usual = np.bincount(np.concatenate(unlabelled), minlength=size)
        # Keep the words whose share of texts differs most, in standard errors.
        rate = (seen + usual + 1) / (n_positive + n_unlabelled + 2)
        gap = np.abs(seen / n_positive - usual / n_unlabelled) / np.sqrt(rate * (1 - rate) * (1 / n_positive + 1 / n_unlabelled))
        gap[seen < min(MIN_TEXTS, n_positive)] = 0
        kept = np.argsort(-gap, kind="stable")[:KEPT_WORDS]
        kept = kept[gap[kept] > 4]
        place = np.full(size, len(kept), dtype=np.int64)
        place[kept] = np.arange(len(kept))
        flat = [(np.repeat(np.arange(len(rows)), [len(r) for r in rows]), place[np.concatenate(rows)])
                for rows in (positive, unlabelled)]
        flat = [(row[word < len(kept)], word[word < len(kept)]) for row, word in flat]
        weights, bias = np.zeros(len(kept)), 0.0
        moments = np.zeros((2, len(kept) + 1))
        for step in range(1, STEPS + 1):
            margins = [np.bincount(row, weights[word], n) + bias
                       for (row, word), n in zip(flat, (n_positive, n_unlabelled))]
            toxic_positive, toxic_unlabelled = map(_sigmoid, margins)
            # Logistic losses: positives called toxic; harmless risk = unlabelled minus prior * positives.
            harmless = np.mean(np.logaddexp(0, margins[1])) - prior * np.mean(np.logaddexp(0, margins[0]))
            slopes = [prior * (toxic_positive - 1) / n_positive, 0 * toxic_unlabelled]
            correction = [-prior * toxic_positive / n_positive, toxic_unlabelled / n_unlabelled]
            # Below zero, the harmless risk is pushed back up and nothing else is learned.
            slopes = [a + b for a, b in zip(slopes, correction)] if harmless >= 0 else [-b for b in correction]
            gradient = sum(np.bincount(word, slope[row], len(kept)) for (row, word), slope in zip(flat, slopes))
            gradient = np.append(gradient + DECAY * prior * weights, sum(s.sum() for s in slopes))
            moments = np.array([[0.9], [0.99]]) * moments + np.array([[0.1], [0.01]]) * np.stack((gradient, gradient ** 2))
            change = RATE * moments[0] / (1 - 0.9 ** step) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-10)
            weights, bias = weights - change[:-1], bias - change[-1]
        self.weights = np.zeros(size, dtype=np.float32)
        self.weights[kept], self.bias = weights, bias

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        return _sigmoid(np.array([self.weights[t].sum() for t in texts]) + self.bias)


def train_toxicity_model(labelled: DataFrame, unlabelled: DataFrame) -> ToxicityModel | None:
    """Fit on samples of ``labelled`` (``text``, ``text_hash``, ``toxic``) and ``unlabelled``
    (``text``). Labelled texts bring their ``xxhash64``, so counting them moves no texts.

    Every text counts once, however many copies it has. The share of toxic texts among the
    labelled ones is the class prior; harmless labels are used for nothing else. The samples
    are chosen by a hash of the text and bounded by POSITIVE_TEXTS and UNLABELLED_TEXTS on
    average; only their words reach the driver. None if no toxic text is known.
    """
    labelled, unlabelled = labelled.where("text IS NOT NULL AND toxic IS NOT NULL"), unlabelled.where("text IS NOT NULL")
    known, toxic = labelled.agg(F.count_distinct("text_hash"), F.count_distinct(F.when(F.col("toxic") == 1, F.col("text_hash")))).first()
    if not toxic:
        return None
    place = F.pmod(F.xxhash64(F.lit(1), "text"), F.lit(1 << 30)) / (1 << 30)

    def words(batches):
        for batch in batches:
            rows = [signed(word_places(raw)) for raw in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int64()))], names=["words"])

    def sample(rows: DataFrame, share: float) -> list[np.ndarray]:
        chosen = rows.select("text").where(place < share).distinct()
        found = python_stage(chosen, words, "words ARRAY<LONG>").toPandas()["words"]
        return [np.asarray(w, dtype=np.int64) for w in sorted(found, key=lambda w: tuple(w[:8]))]

    positive = sample(labelled.where("toxic = 1"), POSITIVE_TEXTS / toxic)
    others = sample(unlabelled, UNLABELLED_TEXTS / max(1, unlabelled.agg(F.count_distinct(F.xxhash64("text"))).first()[0]))
    if not positive or not others:
        return None
    return ToxicityModel(positive, others, min(0.9, toxic / known))


def score_toxicity(docs: DataFrame, labelled: DataFrame, unlabelled: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Every whole text is scored. Null and empty texts get the score of a text without known
    words. Without a known toxic text, all scores are 0. Null and repeated ids are kept, row
    by row.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_toxicity_model(labelled, unlabelled))

    def score(batches):
        for batch in batches:
            texts = [word_places(raw) for raw in utf8(batch.column("text"))]
            scores = model.value.score(texts) if model.value else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    scored = python_stage(docs.select(F.col("doc_id").cast("long"), "text"), score, "doc_id LONG, score DOUBLE")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_of_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity scores, learned from about two thirds of the documents."""
    training = docs.where(~held_out(3, 1)).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    labelled = training.join(labels.select("doc_id", "toxic"), "doc_id").select("text", "text_hash", "toxic")
    scored = score_toxicity(docs, labelled, training.select("text"))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")
