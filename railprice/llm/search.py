"""Ranking documents for many queries at once, by the words they share.

Documents are indexed in segments: one row holds the posting lists of a few thousand
documents, for the terms that the queries ask for. Each query is then answered in two steps
per segment.

- Term at a time: the scores of short lists are summed up in accumulators.
- Document at a time: the accumulators count as one more list. Lists that cannot lift a
  document into the best ones, even all together, are skipped. They are only looked up for
  documents that other lists bring in.

The bar that a document has to clear rises from segment to segment within a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railprice.llm.common import python_stage
from railprice.llm.words import LOWER, NOT_ALPHANUMERIC, signed, unsigned, utf8, word_hashes
from railprice.session import materialize

SEGMENT_DOCUMENTS = 4096
# Queries are answered in blocks of about this many terms; each block reads the documents once.
BLOCK_TERMS = 1_000_000
# Lists with fewer than one document in so many are summed up before the search.
SHORT_LIST = 16
FIRST_WINDOW = 64


def _terms(raw: bytes | None) -> np.ndarray:
    return word_hashes(raw, NOT_ALPHANUMERIC, LOWER)


def _query_terms(batches):
    for batch in batches:
        terms = [np.unique(signed(_terms(raw))) for raw in utf8(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(terms, pa.list_(pa.int64()))],
                                         names=["item_id", "terms"])


def _index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """One row per segment: its documents and, for each term of the sorted ``vocabulary``
    that occurs, how many documents hold it, which ones, and how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def build(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, SEGMENT_DOCUMENTS):
                part = batch.slice(at, SEGMENT_DOCUMENTS)
                sizes, held = [], []
                for i, raw in enumerate(utf8(part.column("text"))):
                    words = _terms(raw)
                    place = np.minimum(np.searchsorted(shared.value, words), len(shared.value) - 1)
                    terms, counts = np.unique(place[shared.value[place] == words], return_counts=True)
                    sizes.append(len(words))
                    held.append(np.stack((terms, np.full(len(terms), i), counts)))
                terms, places, counts = np.concatenate(held, axis=1)
                order = np.argsort(terms, kind="stable")
                terms, found = np.unique(terms, return_counts=True)
                columns = {"terms": terms, "found": found, "places": places[order], "counts": counts[order],
                           "sizes": np.array(sizes)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64()))]
                    + [pa.array([values], pa.list_(pa.int64())) for values in columns.values()],
                    names=["doc_ids", *columns])

    arrays = ("doc_ids", "terms", "found", "places", "counts", "sizes")
    return python_stage(docs, build, ", ".join(f"{name} ARRAY<LONG>" for name in arrays))


class BestDocuments:
    """The ``count`` best documents of one query so far: highest score, then smallest id."""

    def __init__(self, count: int):
        self.count = count
        self.scores, self.ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    @property
    def bar(self) -> int:
        """The least score with which a further document can still get in."""
        return max(1, self.scores[-1]) if len(self.scores) == self.count else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        best = np.lexsort((ids, -scores))[:self.count]
        self.scores, self.ids = scores[best], ids[best]


def search_segment(lists: list[tuple[np.ndarray, np.ndarray]], doc_ids: np.ndarray, best: BestDocuments) -> None:
    """Add a segment's documents to the ``best``. ``lists`` has, for each term of the query,
    the places of its documents in ascending order and what the term adds to their scores."""
    size = len(doc_ids)
    sums = np.zeros(size, dtype=np.int64)
    long = []
    for places, scores in lists:
        if len(places) * SHORT_LIST < size:
            sums[places] += scores
        else:
            long.append((places, scores))
    held = np.flatnonzero(sums)
    lists = [(p, s, s.max()) for p, s in [*long, (held, sums[held])] if len(p)]
    lists.sort(key=lambda entry: entry[2])
    reach = np.cumsum([top for _, _, top in lists])  # the best score from a list and all before it
    start, width = 0, FIRST_WINDOW
    while start < size:
        end = min(size, start + width)
        skipped = int(np.searchsorted(reach, best.bar))
        if skipped == len(lists):
            return
        scores = np.zeros(end - start, dtype=np.int64)
        for places, adds, _ in lists[skipped:]:
            low, high = np.searchsorted(places, (start, end))
            scores[places[low:high] - start] += adds[low:high]
        found = np.flatnonzero(scores)
        for i in range(skipped - 1, -1, -1):
            found = found[scores[found] + reach[i] >= best.bar]
            if not len(found):
                break
            places, adds, _ = lists[i]
            at = np.minimum(np.searchsorted(places, found + start), len(places) - 1)
            same = places[at] == found + start
            scores[found[same]] += adds[at[same]]
        found = found[scores[found] >= best.bar]
        if len(found):
            best.add(scores[found], doc_ids[found + start])
        start, width = end, width * 8


def _rank(index: DataFrame, items: list[np.ndarray], weights: np.ndarray, texts: int, words: int,
          count: int) -> DataFrame:
    """``item`` (its number), ``doc_id`` and ``score`` of the best documents of each task."""
    shared = index.sparkSession.sparkContext.broadcast((items, weights))

    def search(batches):
        items, weights = shared.value
        best = [BestDocuments(count) for _ in items]
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, terms, found, places, counts, sizes = (
                    batch.column(name)[row].values.to_numpy()
                    for name in ("doc_ids", "terms", "found", "places", "counts", "sizes"))
                if not len(terms):
                    continue
                # Whole numbers of any size: the product outgrows 64 bits on very large tables.
                length = np.array([10 + 90 * n * texts // words for n in sizes.tolist()], dtype=np.int64)
                scores = np.repeat(weights[terms], found) * (
                    1_000_000_000 * counts // (1000 * counts + 8 * length[places]))
                ends = np.cumsum(found)
                for query, top in zip(items, best):
                    at = np.minimum(np.searchsorted(terms, query), len(terms) - 1)
                    at = at[terms[at] == query]
                    search_segment([(places[e - n:e], scores[e - n:e]) for e, n in zip(ends[at], found[at])],
                                   doc_ids, top)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best])),
             pa.array(np.concatenate([b.ids for b in best])), pa.array(np.concatenate([b.scores for b in best]))],
            names=["item", "doc_id", "score"])

    return python_stage(index, search, "item LONG, doc_id LONG, score LONG")


def _rank_block(docs: DataFrame, items: DataFrame, count: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of each task's best documents."""
    spark = docs.sparkSession
    items = items.toPandas()
    vocabulary = np.unique(unsigned(np.concatenate(items["terms"].to_list())))
    index = materialize(_index(docs, vocabulary), "search_index")
    counted = index.agg(F.sum(F.expr("size(filter(sizes, n -> n > 0))")).alias("texts"),
                        F.sum(F.expr("aggregate(sizes, 0L, (sum, n) -> sum + n)")).alias("words")).first()
    texts, words = counted["texts"] or 0, counted["words"] or 0
    ratio = F.lit(2.0 * texts + 2) / (2 * F.sum("found") + 1)
    weighed = (index.select(F.inline(F.arrays_zip("terms", "found"))).groupBy("terms")
               .agg(F.floor(1000 * F.log(ratio)).alias("weight")).toPandas())
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    weights[weighed["terms"].to_numpy(dtype=np.int64)] = weighed["weight"]
    queries = [np.searchsorted(vocabulary, np.sort(unsigned(terms))) for terms in items["terms"]]
    numbers = spark.createDataFrame(
        [(i, None if id_ != id_ or id_ is None else int(id_)) for i, id_ in enumerate(items["item_id"])], "item LONG, item_id LONG")
    return _rank(index, queries, weights, texts, max(words, 1), count).join(numbers, "item").drop("item")


def rank_documents(docs: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` best documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as lower
    case. A document's score is the sum over the item's terms, once each, of a weight that
    falls with the number of documents holding the term, times a share that rises with its
    occurrences and falls with the document's length. Only scores above 0 count, and equal
    scores rank by id. Terms are compared by 64-bit hashes.

    Null texts have no terms. Items with the same id are one item with all their terms, and
    those without terms have no rows. Repeated documents rank one by one; documents without
    an id are left out, also from all counts.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    terms = python_stage(items.select(F.col("item_id").cast("long"), "text"), _query_terms,
                         "item_id LONG, terms ARRAY<LONG>")
    terms = (terms.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
             .where("size(terms) > 0"))
    terms = materialize(terms, "query_terms")
    total = terms.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = -(-total // BLOCK_TERMS)
    found = docs.sparkSession.createDataFrame([], "doc_id LONG, score LONG, item_id LONG")
    for block in range(blocks):
        chosen = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        if not chosen.isEmpty():
            found = found.unionByName(_rank_block(docs, chosen, count))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("item_id", "rank", "doc_id", "score"))


# DuckDB statement of the ten best documents for each item, over views named documents and
# benchmark.
RANK_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), counts AS (
    SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY doc_id
), totals AS (
    SELECT count(*) AS texts, sum(n)::BIGINT AS words FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(texts) + 2) / (2 * count(*) + 1)))::BIGINT AS weight FROM counts, totals GROUP BY term
), asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                       '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scores AS (
    SELECT item_id, doc_id, sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * texts) // words))))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
