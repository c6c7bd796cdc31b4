"""Groups of nearly equal embeddings, found with navigable small-world graphs.

The vectors of a label are dealt to shards of bounded size, and each shard gets a
hierarchical graph: layers of ever fewer vectors, each linked to diverse near neighbours.
The graph is built once and written, then searched by blocks of vectors. Shards so small that
a beam would hold a good part of them are compared whole instead. Every vector is searched in every shard of its label. A search keeps a beam of best
vectors. The beam is widened while a link may lie beyond it, and for all vectors until an
audit against brute force finds the recall it asks for. Cosines of found links are verified
in double precision.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railprice.llm.common import connected_components
from railprice.operators.pages import ship_package
from railprice.session import materialize

SHARD_VECTORS = 8192
QUERY_VECTORS = 32768
NEIGHBOURS = 12
BUILD_BEAM = 32
CANDIDATES = 32
FIRST_BEAM = 32
AUDITED = 64
RECALL = 0.99


def search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray,
                 beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best vectors found for each query and their cosines, best first.

    ``links`` has the neighbours of each vector, padded with the number of vectors;
    ``start`` has entry vectors for each query. Unused places hold that number and -inf.
    """
    none, n = len(vectors), len(queries)
    seen = np.zeros((n, none + 1), dtype=bool)
    seen[:, none] = True
    found = np.full((n, beam), none)
    cosine, waiting = np.full((n, beam), -np.inf, dtype=np.float32), np.zeros((n, beam), dtype=bool)
    rows, new = np.arange(n), start
    while len(rows):
        fresh = ~seen[rows[:, None], new]
        seen[rows[:, None], new] = True
        near = np.einsum("qkd,qd->qk", vectors[np.minimum(new, none - 1)], queries[rows])
        near = np.where(fresh, near, -np.inf)
        every = np.concatenate((cosine[rows], near), axis=1)
        best = np.argsort(-every, axis=1, kind="stable")[:, :beam]
        cosine[rows] = np.take_along_axis(every, best, axis=1)
        found[rows] = np.take_along_axis(np.concatenate((found[rows], np.where(fresh, new, none)), axis=1), best, axis=1)
        waiting[rows] = np.take_along_axis(np.concatenate((waiting[rows], fresh), axis=1), best, axis=1)
        rows = rows[waiting[rows].any(axis=1)]
        turn = waiting[rows].argmax(axis=1)  # the best one not yet looked around from
        waiting[rows, turn] = False
        new = links[found[rows, turn]] if len(rows) else new
    return found, cosine


def _diverse(vectors: np.ndarray, centre: np.ndarray, near: np.ndarray, cosine: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` neighbours, best first, each nearer to the centre than to those chosen."""
    order = np.argsort(-cosine, kind="stable")[:CANDIDATES]
    near, cosine = near[order], cosine[order]
    between = vectors[near] @ vectors[near].T
    chosen: list[int] = []
    for i in range(len(near)):
        if len(chosen) == count:
            break
        if not chosen or between[i, chosen].max() < cosine[i]:
            chosen.append(i)
    rest = [i for i in range(len(near)) if i not in chosen][:count - len(chosen)] if len(chosen) < count // 2 else []
    return near[chosen + rest]


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, n = vectors, len(vectors)
        level = np.floor(-np.log(np.random.default_rng(0).random(n)) / np.log(NEIGHBOURS)).astype(int)
        # Vectors of high levels come first, so every layer is a prefix.
        self.order = np.argsort(-level, kind="stable")
        self.vectors = vectors[self.order]
        sizes = [int(np.sum(level >= at)) for at in range(level.max() + 1)]
        self.layers = [self._layer(self.vectors[:size]) for size in sizes if size > 1 or size == n][::-1]

    def _layer(self, vectors: np.ndarray) -> np.ndarray:
        """Neighbours of each vector, inserted in batches that double the graph."""
        n, width = len(vectors), 2 * NEIGHBOURS
        links = np.full((n, width), n)
        degree = np.zeros(n, dtype=int)
        done = 0
        while done < n:
            batch = np.arange(done, min(n, max(done + 256, min(2 * done, done + 1024))))
            # Near ones of the batch itself, and what a search in the graph so far finds.
            inside = vectors[batch] @ vectors[batch].T
            np.fill_diagonal(inside, -np.inf)
            top = np.argsort(-inside, axis=1)[:, :width]
            near, cosine = batch[top], np.take_along_axis(inside, top, axis=1)
            if done:
                entries = np.tile(np.linspace(0, done - 1, 8).astype(int), (len(batch), 1))
                usable = np.where(links[:done] < done, links[:done], done)
                found, score = search_layer(vectors[:done], usable, vectors[batch], entries, BUILD_BEAM)
                near = np.concatenate((near, found), axis=1)
                cosine = np.concatenate((cosine, np.where(found < done, score, -np.inf)), axis=1)
            for i, candidates, scores in zip(batch, near, cosine):
                real = np.isfinite(scores)
                mine = _diverse(vectors, vectors[i], candidates[real], scores[real], NEIGHBOURS)
                for a, b in [(i, j) for j in mine] + [(j, i) for j in mine]:
                    if b in links[a, :degree[a]]:
                        continue
                    if degree[a] == width:  # full: keep a diverse half
                        known = np.append(links[a], b)
                        kept = _diverse(vectors, vectors[a], known, vectors[known] @ vectors[a], NEIGHBOURS)
                        links[a], degree[a] = n, len(kept)
                        links[a, :len(kept)] = kept
                    else:
                        links[a, degree[a]] = b
                        degree[a] += 1
            done = batch[-1] + 1
        return links

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        entry = np.zeros((len(queries), 1), dtype=int)
        for links in self.layers[:-1]:
            size = len(links)
            entry = search_layer(self.vectors[:size], links, queries, entry, 4)[0]
            entry = np.where(entry < size, entry, entry[:, :1])
        return search_layer(self.vectors, self.layers[-1], queries, entry, min(beam, len(self.vectors)))

    def above(self, queries: np.ndarray, least: float) -> list[np.ndarray]:
        """For each query, the vectors (as given) with a cosine of about ``least`` or more."""
        n, beam = len(self.vectors), FIRST_BEAM
        audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
        truth = queries[audited] @ self.vectors.T >= least
        results: list = [None] * len(queries)
        # A search is settled when even the worst of its beam is no link any more.
        todo, settled = np.arange(len(queries)), np.zeros(len(queries), dtype=bool)
        while len(todo):
            if beam >= n // 40:  # as wide as that, looking at every vector is cheaper
                for i in todo:
                    results[i] = np.flatnonzero(self.vectors @ queries[i] >= least)
                break
            found, cosine = self.search(queries[todo], beam)
            for i, near, score in zip(todo, found, cosine):
                results[i] = near[score >= least]
            settled[todo] = cosine[:, -1] < least
            checked = [(i, t) for i, t in zip(audited, truth) if settled[i]]
            hits = sum(np.count_nonzero(t[results[i]]) for i, t in checked)
            if hits < RECALL * sum(np.count_nonzero(t) for _, t in checked):
                settled[:] = False
            todo = np.flatnonzero(~settled)
            beam *= 2
        return [self.order[r] for r in results]


def _join(above: np.ndarray, members: np.ndarray) -> None:
    """Put ``members`` and all that are joined with them under their smallest one."""
    tops = members
    while (above[tops] != tops).any():
        tops = above[tops]
    above[tops] = above[members] = tops.min()


def _unit(column) -> np.ndarray:
    """The vectors of an Arrow list column, scaled to length 1."""
    vectors = column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


GRAPHS = "label_key LONG, shard LONG, ids ARRAY<LONG>, copies ARRAY<LONG>, vectors BINARY, graph BINARY"


def _graph(table: pa.Table) -> pa.Table:
    """One shard with its graph, as one row."""
    vectors = _unit(table.column("embedding"))
    return pa.table({
        "label_key": table.column("label_key")[:1], "shard": table.column("shard")[:1],
        "ids": [table.column("node").to_numpy()], "copies": [table.column("copies").to_numpy()],
        "vectors": [vectors.tobytes()], "graph": [pickle.dumps(SmallWorld(vectors.astype(np.float32)))]})


def _block(table: pa.Table) -> pa.Table:
    """One block of queries, as one row."""
    return pa.table({"label_key": table.column("label_key")[:1], "block": table.column("block")[:1],
                     "query_ids": [table.column("node").to_numpy()], "queries": [_unit(table.column("embedding")).tobytes()]})


def _links(least: float):
    """Search one block of queries in one shard; both come as one row.

    Each vector with a link gives one row: the smallest vector that the links found here
    join it to, and how many links its own search found.
    """
    def find(table: pa.Table) -> pa.Table:
        row = {name: table.column(name)[0] for name in table.column_names}
        ids, query_ids, copies = (row[name].values.to_numpy() for name in ("ids", "query_ids", "copies"))
        shard, queries = (np.frombuffer(row[name].as_py()).reshape(len(rows), -1)
                          for name, rows in (("vectors", ids), ("queries", query_ids)))
        graph = pickle.loads(row["graph"].as_py())
        nodes, place = np.unique(np.concatenate((ids, query_ids)), return_inverse=True)
        above, links = np.arange(len(nodes)), np.zeros(len(nodes), dtype=np.int64)
        for i, near in enumerate(graph.above(queries.astype(np.float32), least - 1e-4)):
            near = near[(shard[near] @ queries[i] >= least) & (ids[near] != query_ids[i])]
            if len(near):
                query = place[len(ids) + i]
                links[query] += copies[near].sum()
                _join(above, np.append(place[near], query))
        while (above[above] != above).any():
            above = above[above]
        linked = np.bincount(above)[above] > 1
        return pa.table({"a": nodes[linked], "b": nodes[above[linked]], "links": links[linked]})
    return find


def similar_vectors(embeddings: DataFrame, least: float = 0.93) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors link when their labels are equal and their cosine is ``least`` or more.
    ``n_links`` counts a vector's links, ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks the vector that has it. Vectors with a null label, and those
    that are null, zero, or hold null or non-finite components, link with nothing. Equal
    vectors are searched once.
    """
    ship_package(embeddings.sparkSession)
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    key = F.struct("label", "embedding")
    distinct = materialize(rows.where(usable).groupBy(key.alias("key")).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct_vectors")
    dims = F.size("key.embedding")
    counts = distinct.groupBy("key.label", dims.alias("dims")).agg(F.count("*").alias("n"))
    placed = (distinct.select("key.label", dims.alias("dims"), "key.embedding", "node", "copies")
              .join(counts, ["label", "dims"]).withColumn("label_key", F.xxhash64("label", "dims"))
              .withColumn("shard", F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / SHARD_VECTORS)))
              .withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.ceil(F.col("n") / QUERY_VECTORS)))
              .select("label_key", "shard", "block", "node", "copies", "embedding"))
    graphs = materialize(placed.groupBy("label_key", "shard").applyInArrow(_graph, GRAPHS), "vector_graphs")
    blocks = placed.groupBy("label_key", "block").applyInArrow(
        _block, "label_key LONG, block LONG, query_ids ARRAY<LONG>, queries BINARY")
    found = materialize(graphs.join(blocks, "label_key").groupBy("label_key", "shard", "block").applyInArrow(
        _links(least), "a LONG, b LONG, links LONG"), "vector_links")
    groups = connected_components(found.select("a", "b")).toDF("node", "component")
    linked = (distinct.join(found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
              .join(groups, "node", "left")
              .select("key", F.coalesce("links", F.lit(0)).alias("others"), "copies",
                      F.coalesce("component", "node").alias("component")))
    return (rows.withColumn("key", F.when(usable, key)).join(linked, "key", "left")
            .select("vec_id", F.coalesce(F.col("others") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
