"""Approximate nearest neighbours: one small-world graph for each shard, results merged.

Equal vectors are indexed once and bring along their smallest ids, as many as
any answer can hold, so a vector that a third of the rows share costs one
node. The distinct vectors are dealt over shards of about ``SHARD_VECTORS``.
Each shard becomes a hierarchical navigable small-world graph, stored as flat
neighbour arrays in one row. Queries visit every shard in blocks, and the
nearest of all shards are kept.

Nearness is Euclidean distance in double precision, ties go to the smaller
id. Vectors that are NULL or zero, or hold NULL or non-finite components,
take no part. A distance whose square exceeds double precision counts as
infinite and gives no neighbour. Vectors of different lengths are never compared. Rows that
repeat an id are one candidate for each distinct vector. Rows without an id take no part.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 5000
QUERY_BLOCK = 4096
LINKS = 12          # of a node on each upper layer; twice as many on the lowest
BUILD_BEAM = 48
SEARCH_BEAM = 128
_BATCH = 256


def _precision(*vectors: np.ndarray) -> type:
    """Single precision for a graph's distances, or double where their squares could leave its range."""
    return np.float32 if all(np.abs(v).max(initial=0) < 1e15 for v in vectors) else np.float64


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a (n, d)`` and ``b (n, m, d)``."""
    gap = b - a[:, None]
    return np.einsum("nmd,nmd->nm", gap, gap)


class Graph:
    """A hierarchical navigable small-world graph; node 0 is on every layer."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> tuple[Graph, np.ndarray]:
        """The graph, and for each node the row of ``vectors`` it holds."""
        n = len(vectors)
        height = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / math.log(LINKS)).astype(np.int64)
        order = np.argsort(-height, kind="stable")
        height = height[order]
        layers = [np.full((int((height >= level).sum()), LINKS * (1 if level else 2)), -1, np.int32)
                  for level in range(int(height.max()) + 1)]
        graph, done = cls(np.ascontiguousarray(vectors[order], _precision(vectors)), layers), 1
        while done < n:
            new = np.arange(done, min(n, done + min(done, _BATCH)))
            graph._insert(new, done)
            done += len(new)
        return graph, order

    def _insert(self, new: np.ndarray, done: int) -> None:
        entry = np.zeros((len(new), 1), np.int64)
        for level in range(len(self.layers) - 1, -1, -1):
            here = new[new < len(self.layers[level])]  # nodes are sorted by height
            beam = BUILD_BEAM if len(here) else 1
            found, away = self._beam(self.vectors[new], entry, level, beam, done)
            entry = found[:, :1]
            if len(here):
                k = len(here)
                mates = np.broadcast_to(here, (k, k))
                between = _distances(self.vectors[here], self.vectors[mates])
                np.fill_diagonal(between, np.inf)
                ids = np.concatenate((found[:k], mates), axis=1)
                away = np.concatenate((away[:k], between), axis=1)
                self._link(here, ids, away, level)

    def _link(self, nodes: np.ndarray, ids: np.ndarray, away: np.ndarray, level: int) -> None:
        """Choose neighbours of ``nodes`` from sorted-out candidates, and link back."""
        links = self.layers[level]
        links[nodes] = self._spread(nodes, ids, away, links.shape[1])
        source, target = np.repeat(nodes, links.shape[1]), links[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        hit = np.unique(target)
        old = links[hit]
        node = np.concatenate((target, np.repeat(hit, links.shape[1])))
        other = np.concatenate((source, old.ravel()))
        node, other = node[other >= 0], other[other >= 0]
        pair = np.unique(node.astype(np.int64) << 32 | other)
        node, other = pair >> 32, pair & 0xFFFFFFFF
        gap = self.vectors[node] - self.vectors[other]
        gap = np.einsum("nd,nd->n", gap, gap)
        order = np.lexsort((gap, node))
        node, other, gap = node[order], other[order], gap[order]
        first = np.searchsorted(node, hit)
        place = np.arange(len(node)) - np.repeat(first, np.diff(np.append(first, len(node))))
        width = 2 * links.shape[1]
        near = place < width
        ids, away = np.zeros((len(hit), width), np.int64), np.full((len(hit), width), np.inf, self.vectors.dtype)
        row = np.searchsorted(hit, node[near])
        ids[row, place[near]], away[row, place[near]] = other[near], gap[near]
        links[hit] = self._spread(hit, ids, away, links.shape[1])

    def _spread(self, nodes: np.ndarray, ids: np.ndarray, away: np.ndarray, count: int) -> np.ndarray:
        """Up to ``count`` neighbours: those nearer to the node than to a chosen one first, then the nearest others."""
        order = np.argsort(away, axis=1)[:, :max(BUILD_BEAM, 2 * count)]
        ids, away = np.take_along_axis(ids, order, 1), np.take_along_axis(away, order, 1)
        around = self.vectors[ids]
        norm = np.einsum("nmd,nmd->nm", around, around)
        between = norm[:, :, None] + norm[:, None] - 2 * around @ around.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            chosen[:, j] = np.isfinite(away[:, j]) & ~(chosen & (between[:, j] < away[:, j, None])).any(axis=1)
        rank = np.argsort(np.where(np.isfinite(away), ~chosen, 2), axis=1, kind="stable")[:, :count]
        best = np.where(np.isfinite(np.take_along_axis(away, rank, 1)), np.take_along_axis(ids, rank, 1), -1)
        return np.pad(best, ((0, 0), (0, count - best.shape[1])), constant_values=-1).astype(np.int32)

    def _beam(self, queries: np.ndarray, entry: np.ndarray, level: int, beam: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Best-first search of one layer for all queries in step: ids and squared distances, nearest first."""
        links, count = self.layers[level], len(queries)
        seen = np.zeros((count, min(size, len(links)) + _BATCH + 1), bool)
        ids, away = np.zeros((count, beam), np.int64), np.full((count, beam), np.inf, self.vectors.dtype)
        ids[:, :1], away[:, :1] = entry, _distances(queries, self.vectors[entry])
        seen[np.arange(count), entry[:, 0]] = True
        waiting = np.isfinite(away)
        active = np.arange(count)
        while len(active):
            nearest = np.where(waiting[active], away[active], np.inf).argmin(axis=1)
            waiting[active, nearest] = False
            around = links[ids[active, nearest]].astype(np.int64)
            fresh = (around >= 0) & ~seen[active[:, None], around]
            around[~fresh] = 0
            seen[active[:, None], around] |= fresh
            gap = np.where(fresh, _distances(queries[active], self.vectors[around]), np.inf)
            gap = np.concatenate((away[active], gap), axis=1)
            order = np.argsort(gap, axis=1)[:, :beam]
            away[active] = np.take_along_axis(gap, order, 1)
            ids[active] = np.take_along_axis(np.concatenate((ids[active], around), axis=1), order, 1)
            waiting[active] = np.take_along_axis(np.concatenate((waiting[active], fresh), axis=1), order, 1)
            active = active[waiting[active].any(axis=1)]
        return ids, away

    def search(self, queries: np.ndarray, beam: int = SEARCH_BEAM) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``beam`` nodes near each query, nearest first; distance infinite past the last."""
        entry = np.zeros((len(queries), 1), np.int64)
        for level in range(len(self.layers) - 1, 0, -1):
            entry = self._beam(queries, entry, level, 1, len(self.vectors))[0]
        return self._beam(queries, entry, 0, beam, len(self.vectors))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


_SHARD = "shard int, size int, members binary, counts binary, vectors binary, shapes array<int>, links binary"


def _build_shard(table: pa.Table) -> pa.Table:
    exact = _matrix(table.column("embedding")).astype(np.float64)
    graph, order = Graph.build(exact)
    members = table.column("members").combine_chunks().take(pa.array(order))
    return pa.table({
        "shard": table.column("shard")[:1], "size": table.column("size")[:1],
        "members": pa.array([members.flatten().to_numpy().tobytes()], pa.binary()),
        "counts": pa.array([members.value_lengths().to_numpy().astype(np.int64).tobytes()], pa.binary()),
        "vectors": pa.array([exact[order].tobytes()], pa.binary()),
        "shapes": pa.array([[x for layer in graph.layers for x in layer.shape]], pa.list_(pa.int32())),
        "links": pa.array([b"".join(layer.tobytes() for layer in graph.layers)], pa.binary())})


def _searcher(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    def run(queries: pa.Table, shards: pa.Table) -> pa.Table:
        if not queries.num_rows or not shards.num_rows:
            return empty
        row = shards.to_pylist()[0]
        members, counts = (np.frombuffer(row[c], np.int64) for c in ("members", "counts"))
        exact = np.frombuffer(row["vectors"], np.float64).reshape(len(counts), -1)
        layers, at = [], 0
        for height, width in zip(row["shapes"][::2], row["shapes"][1::2]):
            layers.append(np.frombuffer(row["links"], np.int32, height * width, at).reshape(height, width))
            at += 4 * height * width
        asked, ids = _matrix(queries.column("embedding")).astype(np.float64), queries.column("vec_id").to_numpy()
        precision = _precision(exact, asked)
        graph, first = Graph(exact.astype(precision), layers), np.cumsum(counts) - counts
        out = []
        for start in range(0, len(ids), _BATCH):
            part = slice(start, start + _BATCH)
            nodes, away = graph.search(asked[part].astype(precision), max(SEARCH_BEAM, 2 * k))
            for query, own, near, gap in zip(asked[part], ids[part], nodes, away):
                near = near[np.isfinite(gap)][:2 * k + 2]
                if not len(near):
                    continue
                score = np.sqrt(((exact[near] - query) ** 2).sum(axis=1))
                vec = np.concatenate([members[first[i]:first[i] + counts[i]] for i in near])
                score = np.repeat(score, counts[near])
                other = vec != own
                vec, score = vec[other], score[other]
                best = np.lexsort((vec, score))[:k]
                out.append((np.full(len(best), own), vec[best], score[best]))
        if not out:
            return empty
        return pa.table({name: pa.array(np.concatenate(x)) for name, x in zip(empty.column_names, zip(*out))})
    return run


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding, size)`` of the rows that take part."""
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
            .where(f"vec_id IS NOT NULL AND embedding IS NOT NULL AND {finite} AND exists(embedding, x -> x <> 0)")
            .withColumn("size", F.size("embedding")))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest of ``vectors`` to each row of ``queries``, itself excluded.

    Both have ``(vec_id, embedding)``. The graphs find nearly all of them.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = (usable(vectors).distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
             .groupBy("embedding", "size").agg(F.sort_array(F.collect_list("vec_id")).alias("members")).checkpoint())
    shards = max(1, math.ceil(nodes.count() / shard_vectors))
    asked = usable(queries).distinct()
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    built = (nodes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
             .groupBy("shard", "size").applyInArrow(_build_shard, _SHARD).checkpoint())
    copies = built.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    visits = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    keys = ("shard", "size", "block")
    found = visits.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(_searcher(k), "query_id long, vec_id long, score double")
    ranked = found.distinct().withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest ``embeddings`` to every hundredth of them."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)
