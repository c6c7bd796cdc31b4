"""Finding benchmark items, also edited ones, inside training documents.

Short word runs of the items are looked up in every document. Two things join a document to
an item: a shared run that few documents hold, or two shared runs that stand close together.
The second way finds copies made of everyday phrases, whatever other documents hold, and a
phrase such as "one of the" alone joins nothing. Smith-Waterman alignment of the surrounding
words then scores how much of the item the document holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railprice.llm.common import python_stage
from railprice.llm.words import LOWER, mix, sequence_hash, signed, unsigned, utf8, window_hashes, word_hashes
from railprice.session import broadcast_if_small, materialize

# With every fourth word replaced, a copy still scores over a half and has runs of three.
RUN_WORDS = 3
# Two runs count as one seed if they start at most this many words apart.
REACH = 8
# A run is rare if at most one in so many documents holds it, or so few documents do.
RARE_SHARE, RARE_DOCUMENTS = 10_000, 20
FILTER_BITS = 23
MISMATCH = GAP = 1.0
CELLS_AT_ONCE = 2_000_000


def _filter_places(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    shift = np.uint64(64 - FILTER_BITS)
    return runs >> shift, mix(runs ^ np.uint64(0x5BD1E995)) >> shift


def _runs(words: np.ndarray) -> np.ndarray:
    """A hash for each run of words; a text with fewer words is one run."""
    return np.array([sequence_hash(words)]) if 0 < len(words) < RUN_WORDS else window_hashes(words, RUN_WORDS)


def close_pairs(runs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A hash for every two runs that start at most REACH words apart, in text order."""
    pairs = [mix(runs[:-step] ^ mix(runs[step:] + np.uint64(1)))[places[step:] - places[:-step] <= REACH]
             for step in range(1, min(REACH + 1, len(runs)))]
    return np.unique(np.concatenate(pairs)) if pairs else runs[:0]


def _item_rows(batches):
    """``item_id``, word hashes, runs and close pairs of runs of each item."""
    for batch in batches:
        words = [word_hashes(raw, letters=LOWER) for raw in utf8(batch.column("text"))]
        runs = [_runs(w) for w in words]
        yield pa.RecordBatch.from_arrays([
            batch.column("item_id"), pa.array([signed(w).tobytes() for w in words], pa.binary()),
            pa.array([len(w) for w in words], pa.int32()),
            pa.array([np.unique(signed(r)) for r in runs], pa.list_(pa.int64())),
            pa.array([signed(close_pairs(r, np.arange(len(r)))) for r in runs], pa.list_(pa.int64()))],
            names=["item_id", "item_words", "n_words", "runs", "pairs"])


def _run_filter(items: DataFrame) -> np.ndarray:
    """A bit table of 2**FILTER_BITS entries (8 MB as bytes, at any number of items) that
    is set at both places of every run."""
    shift = 64 - FILTER_BITS

    def places(batches):
        for batch in batches:
            first, second = _filter_places(unsigned(batch.column("run").to_numpy()))
            both = np.unique(np.concatenate((first, second))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(both)], names=["place"])

    runs = items.select(F.explode("runs").alias("run"))
    found = python_stage(runs, places, "place INT").distinct().toPandas()
    table = np.zeros(1 << (64 - shift), dtype=bool)
    table[found["place"].to_numpy(dtype=np.int64)] = True
    return table


def _regions(docs: DataFrame, table: np.ndarray, margin: int) -> DataFrame:
    """The parts of documents that hold item runs, with ``margin`` words on both sides."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def cut(batches):
        for batch in batches:
            rows = {"doc_id": [], "start": [], "runs": [], "pairs": [], "words": []}
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text"))):
                words = word_hashes(raw, letters=LOWER)
                runs = _runs(words)
                first, second = _filter_places(runs)
                hits = np.flatnonzero(shared.value[first] & shared.value[second])
                for group in np.split(hits, np.flatnonzero(np.diff(hits) > margin) + 1) if len(hits) else ():
                    start = max(0, group[0] - margin)
                    rows["doc_id"].append(doc_id)
                    rows["start"].append(int(start))
                    rows["runs"].append(np.unique(signed(runs[group])))
                    rows["pairs"].append(signed(close_pairs(runs[group], group)))
                    rows["words"].append(signed(words[start:group[-1] + RUN_WORDS + margin]).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["doc_id"], pa.int64()), pa.array(rows["start"], pa.int32()),
                 pa.array(rows["runs"], pa.list_(pa.int64())), pa.array(rows["pairs"], pa.list_(pa.int64())),
                 pa.array(rows["words"], pa.binary())],
                names=list(rows))

    schema = "doc_id LONG, start INT, runs ARRAY<LONG>, pairs ARRAY<LONG>, words BINARY"
    return python_stage(docs.select(F.col("doc_id").cast("long"), "text"), cut, schema)


def align(items: list[np.ndarray], texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of word sequences, pair by pair, and the word of the text where
    the best alignment ends. A match scores 1; a mismatch or a gap costs 1."""
    height, width = max(map(len, items)), max(map(len, texts))
    item, text = (np.zeros((len(rows), size), dtype=np.uint64) for rows, size in ((items, height), (texts, width)))
    known = np.zeros(text.shape, dtype=bool)
    for i, (a, b) in enumerate(zip(items, texts)):
        item[i, :len(a)], text[i, :len(b)], known[i, :len(b)] = a, b, True
    lengths = np.array([len(a) for a in items])
    slope = np.arange(width + 1, dtype=np.float32) * GAP
    row = np.zeros((len(items), width + 1), dtype=np.float32)
    best, end = np.zeros(len(items), dtype=np.float32), np.zeros(len(items), dtype=np.int64)
    for i in range(height):
        same = (text == item[:, i, None]) & known & (i < lengths)[:, None]
        step = np.maximum(row - GAP, 0)
        step[:, 1:] = np.maximum(step[:, 1:], row[:, :-1] + np.where(same, 1, -MISMATCH))
        row = np.maximum.accumulate(step + slope, axis=1) - slope  # gaps along the text
        top = row.argmax(axis=1)
        value = row[np.arange(len(row)), top]
        end = np.where(value > best, top - 1, end)
        best = np.maximum(best, value)
    return best, end


def _score(batches):
    for batch in batches:
        items = [unsigned(np.frombuffer(b, np.int64)) for b in batch.column("item_words").to_pylist()]
        texts = [unsigned(np.frombuffer(b, np.int64)) for b in batch.column("words").to_pylist()]
        order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
        scores, ends = np.zeros(len(order)), np.zeros(len(order), dtype=np.int64)
        while order:  # the longest texts first, as many as fit at once
            count = max(1, min(len(order), CELLS_AT_ONCE // max(1, len(texts[order[-1]]))))
            chunk, order = order[-count:], order[:-count]
            score, end = align([items[i] for i in chunk], [texts[i] for i in chunk])
            scores[chunk], ends[chunk] = score / [len(items[i]) for i in chunk], end
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(scores),
             pa.array(ends + batch.column("start").to_numpy(), pa.int64())],
            names=["doc_id", "item_id", "score", "end_word"])


def seeded_pairs(regions: DataFrame, items: DataFrame, documents: int) -> DataFrame:
    """``doc_id``, ``start`` and ``item_id`` for every region and item that share a seed: a rare
    run or a close pair of runs. A run is half of a very short item, so there any will do."""
    found = regions.select("doc_id", "start", F.explode("runs").alias("seed"))
    limit = max(RARE_DOCUMENTS, documents // RARE_SHARE)
    holding = found.groupBy("seed").agg(F.count("*").alias("regions"))
    rare = (items.select("item_id", "n_words", F.explode("runs").alias("seed")).join(holding, "seed")
            .where((F.col("regions") <= limit) | (F.col("n_words") <= 2 * RUN_WORDS)).select("item_id", "seed"))
    close = regions.select("doc_id", "start", F.explode("pairs").alias("seed"))
    pairs = items.select("item_id", F.explode("pairs").alias("seed"))
    # Seeds that very many documents hold stay where they are while the items' seeds are few.
    both = found.join(broadcast_if_small(rare), "seed").unionByName(close.join(broadcast_if_small(pairs), "seed"))
    return both.select("doc_id", "start", "item_id").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``end_word`` of each item found in a document.

    The score is the alignment score over the item's words: 1 for a full copy. Words are
    compared without regard to the case of A-Z. Not found are copies without three neighbouring
    words of the item, and those with only one such run, if many documents hold it. Items of
    one or two words are found where they are the whole text. Null and empty texts match
    nothing. Of repeated rows, or several places in a document, the best score counts once.
    Documents without an id cannot be reported and are left out.
    """
    items = python_stage(benchmark.select(F.col("item_id").cast("long"), "text"), _item_rows,
                         "item_id LONG, item_words BINARY, n_words INT, runs ARRAY<LONG>, pairs ARRAY<LONG>")
    items = materialize(items.where("n_words > 0"), "benchmark_items")
    margin = items.agg(F.max("n_words")).first()[0] or 0
    docs = docs.where("doc_id IS NOT NULL")
    regions = materialize(_regions(docs, _run_filter(items), margin), "leak_regions")
    pairs = (seeded_pairs(regions, items, docs.count())
             .join(regions.select("doc_id", "start", "words").distinct(), ["doc_id", "start"])
             .join(items.select("item_id", "item_words"), "item_id")
             .select("doc_id", "item_id", "start", "item_words", "words"))
    scored = python_stage(pairs, _score, "doc_id LONG, item_id LONG, score DOUBLE, end_word LONG")
    best = F.max(F.struct("score", "end_word")).alias("best")
    return (scored.where(F.col("score") >= min_score).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.score", "best.end_word"))
