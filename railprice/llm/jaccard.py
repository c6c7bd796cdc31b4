"""Grouping documents whose word shingles have a Jaccard similarity of 0.8 or more, exactly.

Jaccard distance is a metric, so distances to a few pivots bound all others.

1. Single shingles are the first pivots. A document is nearer than 1 to those it holds, and
   two similar documents share many of them. Each document therefore joins the regions of
   a fifth of its shingles, rarest first, plus a margin. Similar pairs have several of these
   in common, so it leaves its last regions again, or all if it shares too few.
   Regions are cut by set size, the distance to the empty set.
2. Inside a region, documents are pivots. Distances to earlier pivots give windows, by the
   triangle inequality, outside of which no similar document can lie. Only documents in the
   windows of all pivots and not yet in the same group are compared, on their full sets.
3. A region too large for one task is cut into cells. Its first documents are replicated to
   every cell as common pivots. Whatever stays apart from the region's main group then
   meets all cells in a second pass.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railprice.llm.common import connected_components, python_stage
from railprice.llm.words import LOWER, mix, sequence_hash, signed, unsigned, utf8, window_hashes, word_hashes
from railprice.session import materialize

SHINGLE_WORDS = 5
# Similarity as a fraction, so that comparisons are exact in whole numbers.
ALIKE, OUT_OF = 80, 100
MARGIN = 0.02
# Shingle frequencies are counted in this many hashed places: a bounded table that orders
# shingles, and any order gives exact results.
FREQUENCY_BITS = 16
# A little above 1 / similarity, so that rounding never separates similar sizes by two bands.
BAND_RATIO = 1.26
# One task compares a cell: so many documents with so many shingles in all, about 12 MB of text.
CELL_DOCUMENTS = 1000
CELL_SHINGLES = 2_000_000
COMMON_PIVOTS = 16


def shingles(raw: bytes | None) -> np.ndarray:
    """The distinct shingle hashes of a text, sorted. Fewer words than a shingle make one."""
    words = word_hashes(raw, letters=LOWER)
    if 0 < len(words) < SHINGLE_WORDS:
        return np.array([sequence_hash(words)], dtype=np.uint64)
    return np.unique(window_hashes(words, SHINGLE_WORDS))


def _places(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes) >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def region_shingles(hashes: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The shingles whose regions a document joins: the rarest, and enough of them that two
    similar documents share at least ``shared_at_least`` of theirs."""
    least = -(-ALIKE * len(hashes) // OUT_OF)
    count = min(len(hashes), len(hashes) - least + 1 + int(MARGIN * len(hashes)))
    return hashes[np.lexsort((hashes, frequency[_places(hashes)]))[:count]]


def shared_at_least(size):
    """Region shingles that a document of ``size`` shares with any similar one. The other one
    may be smaller by the similarity, and so may its margin."""
    return F.floor(F.lit(MARGIN * ALIKE / OUT_OF) * size - 1e-6) + 1


def _document_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``set_key`` (hash of the set) and ``n_shingles`` for each document, and
    ``place`` and ``seen`` for the shingle frequencies of each task, in one pass."""
    def read(batches):
        seen = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        names = ["doc_id", "set_key", "n_shingles", "place", "seen"]
        for batch in batches:
            sets = [shingles(raw) for raw in utf8(batch.column("text"))]
            for s in sets:
                seen += np.bincount(_places(s), minlength=len(seen)) if len(s) > 5000 else 0
            small = [_places(s) for s in sets if len(s) <= 5000]
            seen += np.bincount(np.concatenate(small), minlength=len(seen)) if small else 0
            none = pa.nulls(len(sets), pa.int32())
            keys = [None if not len(s) else int(signed(sequence_hash(s)[None])[0]) for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, pa.int64()),
                                              pa.array([len(s) for s in sets], pa.int64()), none,
                                              none.cast(pa.int64())], names=names)
        places = np.flatnonzero(seen)
        none = pa.nulls(len(places), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, none, pa.array(places, pa.int32()), pa.array(seen[places])],
                                         names=names)

    return python_stage(docs, read, "doc_id LONG, set_key LONG, n_shingles LONG, place INT, seen LONG")


def _joined_regions(docs: DataFrame, frequency: np.ndarray) -> DataFrame:
    """``shingle`` and ``set_key`` for every region a document joins."""
    shared = docs.sparkSession.sparkContext.broadcast(frequency)

    def emit(batches):
        for batch in batches:
            keys, found = [], []
            for raw in utf8(batch.column("text")):
                hashes = shingles(raw)
                if len(hashes):
                    found.append(region_shingles(hashes, shared.value))
                    keys.append(np.full(len(found[-1]), sequence_hash(hashes)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(signed(np.concatenate(found))),
                                                  pa.array(signed(np.concatenate(keys)))], names=["shingle", "set_key"])

    return python_stage(docs.select("text"), emit, "shingle LONG, set_key LONG")


def group_region(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the first of those it is connected with by similar pairs."""
    size = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    ids = np.split(ids, np.cumsum(size)[:-1])
    held = np.zeros(max(map(np.max, ids)) + 1, dtype=bool)
    group = np.arange(len(sets))
    reach = 1 - ALIKE / OUT_OF + 1e-9
    pivots: list[np.ndarray] = []
    for i in range(len(sets)):
        near = np.flatnonzero((group != group[i]) & (np.minimum(size, size[i]) * OUT_OF >= ALIKE * np.maximum(size, size[i])))
        for distance in pivots:  # unknown distances are NaN and exclude nothing
            near = near[~(np.abs(distance[near] - distance[i]) > reach)]
        if not len(near):
            continue
        held[ids[i]] = True
        shared = np.array([np.count_nonzero(held[ids[j]]) for j in near])
        held[ids[i]] = False
        union = size[near] + size[i] - shared
        if len(pivots) < COMMON_PIVOTS:
            distance = np.full(len(sets), np.nan)
            distance[near], distance[i] = 1 - shared / union, 0
            pivots.append(distance)
        for root in np.unique(group[near[OUT_OF * shared >= ALIKE * union]]):
            low, high = sorted((root, group[i]))
            group[group == high] = low
    return group


def _cells(documents, shingles):
    """Into how many cells to cut ``documents`` with so many ``shingles``."""
    cells = F.greatest(F.ceil(documents / CELL_DOCUMENTS), F.ceil(shingles / CELL_SHINGLES))
    return F.least(documents, cells).cast("int")


def _links(cells: DataFrame) -> DataFrame:
    """Links between documents of the same cell, as ``a`` and ``b``: each to its group's first."""
    def join(table: pa.Table) -> pa.Table:
        ids = table.column("node").to_numpy()
        group = group_region([shingles(raw) for raw in utf8(table.column("text").combine_chunks())])
        linked = group != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[group[linked]]})

    return cells.groupBy("region", "cell").applyInArrow(join, "a LONG, b LONG")


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    reachable over similar documents, itself included.

    A-Z count as lower case. Texts without words have no shingles and stay alone, as do
    rows without an id, whose component is null. Equal sets are joined once, through the
    smallest id.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    read = materialize(_document_sets(rows), "shingle_sets")
    counted = read.where("place IS NOT NULL").groupBy("place").agg(F.sum("seen").alias("seen")).toPandas()
    frequency = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
    frequency[counted["place"].to_numpy(dtype=np.int64)] = counted["seen"]
    sets = read.where("place IS NULL").select("doc_id", "set_key", "n_shingles")
    distinct = materialize(sets.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("n_shingles").alias("size")), "distinct_sets")

    joined = _joined_regions(rows.where("doc_id IS NOT NULL"), frequency)
    regions = materialize(joined.groupBy("shingle").agg(F.min("set_key").alias("region"), F.max("set_key").alias("last"))
                          .where("region < last").drop("last"), "shared_shingles")
    shared = (joined.join(regions, "shingle").groupBy("set_key", "region").agg(F.count("*").alias("rows"))
              .join(distinct, "set_key")
              .select("set_key", "node", "size", "region", (F.col("rows") / F.col("copies")).alias("shared")))
    members = _first_regions(_by_size(materialize(shared, "shared_regions")))
    members = materialize(_useful_regions(materialize(members, "first_regions")), "region_members")

    # The text with the smallest id stands for its set; of rows with that id, the right one.
    # The ids are written first, so that Spark knows their size and picks the join by it.
    nodes = materialize(members.select("node").distinct(), "region_documents")
    texts = python_stage(rows.join(nodes, F.col("doc_id") == F.col("node"), "left_semi"),
                         _keyed_texts, "set_key LONG, text STRING").dropDuplicates(["set_key"])
    placed = members.withColumn("cells", _cells(F.col("documents"), F.col("shingles"))).withColumn("cell", F.pmod(F.xxhash64("set_key"), F.col("cells")).cast("int"))
    placed = materialize(placed.join(texts, "set_key").drop("set_key"), "region_cells")
    large = placed.where("cells > 1")
    links = _links(placed.select("region", "cell", "node", "text").union(_common_pivots(large)))
    links = materialize(links, "similar_documents")
    if not large.isEmpty():
        links = materialize(links.union(_links(_left_apart(large, connected_components(links)))), "similar_documents")
    groups = connected_components(links).toDF("node", "component")
    component = (distinct.join(groups, "node", "left")
                 .select("set_key", F.coalesce("component", "node").alias("component_id")))
    return (sets.join(component, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def _by_size(members: DataFrame) -> DataFrame:
    """Cut regions into bands of set size, which is a distance too: similar sets differ in size
    by a quarter at most. Each document joins its own band and, as a guest, the next one."""
    band = F.floor(F.log("size") / math.log(BAND_RATIO)).cast("int")
    return (members.withColumn("guest", F.explode(F.array(F.lit(0), F.lit(1))))
            .select("set_key", "node", "size", "shared", "guest",
                    F.xxhash64("region", band + F.col("guest")).alias("region")))


def _first_regions(members: DataFrame) -> DataFrame:
    """Leave out the last regions of each document, in the order of their hashes, as long as
    these hold fewer shingles than it shares with any similar document. Two similar documents
    then still meet in the first region they have in common. Regions where it is alone, or
    where all are guests, do not count."""
    crowded = (members.groupBy("region").agg(F.count("*").alias("documents"), F.min("guest").alias("guest"))
               .where("documents > 1 AND guest = 0").select("region"))
    onwards = Window.partitionBy("set_key", "guest").orderBy(F.desc("region"))
    return (members.join(crowded, "region").withColumn("rest", F.sum("shared").over(onwards))
            .where(F.col("rest") >= shared_at_least(F.col("size"))).select("set_key", "node", "size", "guest", "region"))


def _useful_regions(members: DataFrame) -> DataFrame:
    """Members of the regions where documents can meet that have not met elsewhere, with the
    number of ``documents`` and ``shingles`` there. Guests alone have met in their own band, and of regions with
    the same members one is enough."""
    regions = (members.groupBy("region").agg(
                   F.count("*").alias("documents"), F.sum("size").alias("shingles"), F.min("guest").alias("guest"),
                   F.bit_xor(F.xxhash64("node")).alias("one"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("two"))
               .where("documents > 1 AND guest = 0")
               .groupBy("documents", "shingles", "one", "two").agg(F.min("region").alias("region"))
               .select("region", "documents", "shingles"))
    return members.join(regions, "region").drop("guest")


def _keyed_texts(batches):
    for batch in batches:
        keys = [int(signed(sequence_hash(shingles(raw))[None])[0]) for raw in utf8(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), batch.column("text")], names=["set_key", "text"])


def _common_pivots(large: DataFrame) -> DataFrame:
    """The first documents of each region in cells, once for every other cell. Of long ones,
    fewer are taken."""
    first = Window.partitionBy("region").orderBy("node")
    ranked = large.select("region", "node", "size", "cell", "cells").withColumn("rank", F.row_number().over(first))
    ranked = (ranked.where(F.col("rank") <= COMMON_PIVOTS)
              .withColumn("shingles", F.sum("size").over(first.rowsBetween(Window.unboundedPreceding, 0)))
              .where((F.col("rank") == 1) | (F.col("shingles") <= CELL_SHINGLES // 2)))
    chosen = large.join(ranked.select("region", "node"), ["region", "node"])
    return (chosen.withColumn("to", F.explode(F.sequence(F.lit(0), F.col("cells") - 1))).where("to != cell")
            .select("region", F.col("to").alias("cell"), "node", "text"))


def _left_apart(large: DataFrame, groups: DataFrame) -> DataFrame:
    """Cells in which everything outside a region's main group meets the whole region."""
    grouped = (large.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    main = (grouped.groupBy("region", "component").count().groupBy("region")
            .agg(F.max(F.struct("count", "component")).alias("main")).select("region", "main.component"))
    apart = grouped.join(main, ["region", "component"], "left_anti")
    counts = apart.groupBy("region").agg(_cells(F.count("*"), F.sum("size")).alias("rows_"))
    # A grid: documents apart fill rows, the whole region fills columns.
    row = F.pmod(F.xxhash64("node"), F.col("rows_")).cast("int")
    asking = (apart.join(counts, "region").withColumn("column", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
              .select("region", (row * F.col("cells") + F.col("column")).alias("cell"), "node", "text"))
    asked = (grouped.join(counts, "region").withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rows_") - 1)))
             .select("region", (F.col("row") * F.col("cells") + F.col("cell")).alias("cell"), "node", "text"))
    return asking.union(asked)
