"""Removing passages that an earlier document already has.

Documents are looked up in an index of the phrases of all documents. It stands in for relative
Lempel-Ziv parsing: taking the longest factor in every reference block would match each
document against all text before it. The index is cut into blocks by hash instead, and finds
the same repeated windows. A document's phrases follow from its words alone: each window
of words is anchored at the smallest hash among its short word runs, and the windows with
the same anchor form a phrase.

- A phrase that has the same words wherever its anchor stands is a factor known from the
  first document that holds it.
- Where contexts differ, a longer repeated stretch begins or ends. At these factor
  boundaries, every window is looked up by itself.

Neighbouring known windows merge into one duplicate span.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railprice.llm.common import python_stage
from railprice.llm.words import run_hashes, signed, utf8, window_hashes, word_hashes
from railprice.session import materialize

ANCHOR_WORDS = 4


def window_anchors(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` words: its anchor's hash and where the anchor stands."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    runs = window_hashes(words, ANCHOR_WORDS)
    choice = np.lib.stride_tricks.sliding_window_view(runs, length - ANCHOR_WORDS + 1)
    places = choice.argmin(axis=1) + np.arange(len(choice))
    return runs[places], places


def _phrases(docs: DataFrame, length: int) -> DataFrame:
    """``anchor``, ``phrase`` (a hash of its words) and ``doc_id`` of every phrase."""
    def parse(batches):
        for batch in batches:
            rows = []
            for raw in utf8(batch.column("text")):
                words = word_hashes(raw)
                anchors, places = window_anchors(words, length)
                starts = np.flatnonzero(np.diff(places, prepend=-1))
                ends = np.append(starts[1:], len(places)) + length - 1
                rows.append(np.stack((anchors[starts], run_hashes(words, starts, ends[:len(starts)]))))
            ids = np.repeat(batch.column("doc_id").to_numpy(), [r.shape[1] for r in rows])
            found = signed(np.concatenate(rows, axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(ids)],
                                             names=["anchor", "phrase", "doc_id"])

    return python_stage(docs, parse, "anchor LONG, phrase LONG, doc_id LONG")


def _boundary_windows(parsed: DataFrame, length: int) -> DataFrame:
    """``window`` and ``doc_id`` for the windows whose anchor has several contexts."""
    def look(batches):
        for batch in batches:
            rows = []
            for raw, unsettled in zip(utf8(batch.column("text")), batch.column("unsettled").to_pylist()):
                if not unsettled:
                    rows.append(np.zeros(0, dtype=np.int64))
                    continue
                words = word_hashes(raw)
                anchors, _ = window_anchors(words, length)
                rows.append(np.unique(signed(window_hashes(words, length))[np.isin(signed(anchors), unsettled)]))
            ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), [len(r) for r in rows])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rows)), pa.array(ids, pa.int64(), from_pandas=True)],
                                             names=["window", "doc_id"])

    return python_stage(parsed.select("doc_id", "text", "unsettled"), look, "window LONG, doc_id LONG")


def repeated_words(words: np.ndarray, length: int, known: list, windows: list) -> np.ndarray:
    """Which words lie in a window with a known anchor or in one of the known windows."""
    anchors, _ = window_anchors(words, length)
    covered = np.isin(signed(anchors), known or [])
    if windows:
        covered |= np.isin(signed(window_hashes(words, length)), windows)
    starts = np.flatnonzero(covered)
    depth = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + length, minlength=len(words) + 1)
    return np.cumsum(depth)[:len(words)] > 0


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed``, ``n_spans``,
    ``kept_sha256`` and the ``text`` that is left, words joined by one space.

    A word is removed if it lies in ``length`` consecutive words that also stand in a
    document with a smaller id. All documents are judged as they came in. Null texts have
    no words. Rows with the same id do not affect each other, and rows without an id
    neither lose words nor count as earlier. Words are compared by 64-bit hashes.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    phrases = _phrases(rows.where("doc_id IS NOT NULL"), length)
    shared = materialize(
        phrases.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                                      (F.min("phrase") == F.max("phrase")).alias("settled"))
        .where("first < last").drop("last"), "shared_anchors")
    known = (phrases.select("anchor", "doc_id").join(shared, "anchor").where("NOT settled OR doc_id > first")
             .groupBy("doc_id").agg(F.collect_set(F.when(F.col("settled"), F.col("anchor"))).alias("known"),
                                    F.collect_set(F.when(~F.col("settled"), F.col("anchor"))).alias("unsettled")))
    # Both joins below shuffle the same texts by id, and Spark does it once.
    parsed = rows.join(materialize(known, "known_phrases"), "doc_id", "left")
    windows = _boundary_windows(parsed, length)
    firsts = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = (windows.join(firsts.where("first < last"), "window").where("doc_id > first")
                .groupBy("doc_id").agg(F.collect_set("window").alias("windows")))

    def cut(batches):
        for batch in batches:
            out = {"n_words": [], "n_removed": [], "n_spans": [], "kept_sha256": [], "text": []}
            for raw, known, windows in zip(utf8(batch.column("text")), batch.column("known").to_pylist(),
                                           batch.column("windows").to_pylist()):
                words, gone = (raw or b"").split(), ()
                if known or windows:
                    gone = repeated_words(word_hashes(raw), length, known, windows)
                kept = [w for w, g in zip(words, gone) if not g] if len(gone) else words
                text = b" ".join(kept)
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
                out["n_spans"].append(int(np.count_nonzero(np.diff(np.asarray(gone, dtype=int), prepend=0) == 1)))
                out["kept_sha256"].append(hashlib.sha256(text).hexdigest())
                out["text"].append(text.decode("utf-8", "replace"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **out})

    return python_stage(parsed.select("doc_id", "text", "known").join(repeated, "doc_id", "left"), cut,
                        "doc_id LONG, n_words LONG, n_removed LONG, n_spans LONG, kept_sha256 STRING, text STRING")
