"""Approximate nearest neighbours with robust-pruned directed graphs.

Vectors are dealt into shards of bounded size, each with a graph of its own. A graph grows
in batches: a greedy beam search from the entry point proposes neighbours for every new
vector, and relaxed distance pruning keeps a few of them that lie in different directions. The
reverse edges are added and pruned alike. A query runs a beam search in every shard, and the
exact cosines of what it finds decide. Equal vectors share one node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.session import checkpoint_dir
from ordermart.sources.tables import read_table

#: Distinct vectors in a shard, about, and queries searched together in it.
SHARD_VECTORS = 8192
BLOCK_QUERIES = 1024

DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 128
#: How much longer than an edge's detour the edge may be before it is pruned; applied to squared distances.
RELAXATION = 1.2**2
#: Beam entries expanded in one step.
STEP = 4


def beam_search(points: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query up to `beam` near nodes and their squared distances, nearest first.

    `points` and `queries` are unit vectors. Missing entries are node -1 at an infinite distance.
    """
    nodes = np.full((len(queries), beam), -1, np.int32)
    far = np.full((len(queries), beam), np.inf, np.float32)
    done = np.zeros((len(queries), beam), bool)
    nodes[:, 0], far[:, 0] = entry, 2 - 2 * queries @ points[entry]
    active = np.arange(len(queries))
    while len(active):
        own, reach, seen = nodes[active], far[active], done[active]
        open_ = ~seen & (own >= 0)
        chosen = np.argsort(~open_, axis=1, kind="stable")[:, :STEP]  # the nearest entries not yet expanded
        fresh = np.take_along_axis(open_, chosen, 1)
        np.put_along_axis(seen, chosen, True, 1)
        found = np.where(fresh[:, :, None], graph[np.take_along_axis(own, chosen, 1)], -1).reshape(len(active), -1)
        near = 2 - 2 * np.matmul(points[found], queries[active][:, :, None])[:, :, 0]
        near[found < 0] = np.inf
        both, reach = np.concatenate([own, found], 1), np.concatenate([reach, near], 1)
        seen = np.concatenate([seen, np.zeros(found.shape, bool)], 1)
        order = np.lexsort((~seen, both, reach), axis=1)
        both, reach, seen = (np.take_along_axis(x, order, 1) for x in (both, reach, seen))
        again = np.zeros(both.shape, bool)
        again[:, 1:] = both[:, 1:] == both[:, :-1]
        keep = np.argsort(again, axis=1, kind="stable")[:, :beam]
        both[again], reach[again] = -1, np.inf
        nodes[active], far[active], done[active] = (np.take_along_axis(x, keep, 1) for x in (both, reach, seen))
        active = active[(~done[active] & (nodes[active] >= 0)).any(axis=1)]
    return nodes, far


def robust_prune(points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
    """For each of `nodes` up to `degree` of its candidates (-1: none) that no nearer chosen one makes needless."""
    near = 2 - 2 * np.matmul(points[candidates], points[nodes][:, :, None])[:, :, 0]
    near[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    order = np.argsort(near, axis=1, kind="stable")
    candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
    vectors = points[candidates]
    between = 2 - 2 * np.matmul(vectors, vectors.transpose(0, 2, 1))
    alive, rows = np.isfinite(near), np.arange(len(nodes))
    chosen = np.full((len(nodes), degree), -1, np.int32)
    for slot in range(degree):
        first = alive.argmax(axis=1)
        some = alive[rows, first]
        if not some.any():
            break
        chosen[some, slot] = candidates[rows, first][some]
        alive &= RELAXATION * between[rows, first] > near
        alive[rows, first] = False
    return chosen


def link_back(points: np.ndarray, graph: np.ndarray, nodes: np.ndarray) -> None:
    """Add the reverse of all edges of `nodes`, pruning where a node then has too many."""
    source, target = np.repeat(nodes, graph.shape[1]), graph[nodes].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    ends, first, counts = np.unique(target, return_index=True, return_counts=True)
    for width in (8, 64, 512, len(points)):  # nodes with about as many new edges together
        some = np.flatnonzero((counts <= width) & (counts > 0))
        for at in range(0, len(some), part := max(1, 65_536 // (width + graph.shape[1]))):
            own = some[at : at + part]
            most = counts[own].max()
            place = first[own][:, None] + np.arange(most)
            incoming = np.where(np.arange(most) < counts[own][:, None], source[np.minimum(place, len(source) - 1)], -1)
            graph[ends[own]] = merged(points, graph, ends[own], incoming)
        counts[some] = 0


def merged(points: np.ndarray, graph: np.ndarray, nodes: np.ndarray, incoming: np.ndarray) -> np.ndarray:
    """The pruned neighbours of `nodes` out of present and incoming ones."""
    both = np.sort(np.concatenate([graph[nodes], incoming.astype(np.int32)], axis=1), axis=1)
    both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
    return robust_prune(points, nodes, both, graph.shape[1])


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM, seed: int = 3) -> tuple[np.ndarray, int]:
    """Neighbours of every unit vector (-1: none), and the entry point, the vector nearest to the mean."""
    graph = np.full((len(points), degree), -1, np.int32)
    entry = int(np.argmax(points @ points.mean(axis=0)))
    order = np.random.default_rng(seed).permutation(len(points))
    order = np.concatenate([[entry], order[order != entry]])
    begin, size = 1, 1
    while begin < len(order):
        nodes = order[begin : begin + size]
        begin, size = begin + size, min(1024, 2 * size)
        found, _ = beam_search(points, graph, entry, points[nodes], beam)
        for at in range(0, len(nodes), 256):
            part = nodes[at : at + 256]
            graph[part] = merged(points, graph, part, found[at : at + 256])
        link_back(points, graph, nodes)
    return graph, entry


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, computed in double precision."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return (wide / np.linalg.norm(wide, axis=1, keepdims=True)).astype(np.float32)


def cosines(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Cosines of the rows of two matrices, in double precision."""
    a, b = first.astype(np.float64), second.astype(np.float64)
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return np.stack([part.values.to_numpy(zero_copy_only=False) for part in column])


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def build_index(vectors: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """A row per shard: its distinct vectors, the ids that hold each, the graph and its entry point.

    `vectors` has columns id and vector. Of equal vectors the k + 1 smallest ids are kept, as no
    query can return more.
    """
    same = Window.partitionBy("vector").orderBy("id")
    few = vectors.withColumn("_place", F.row_number().over(same)).where(F.col("_place") <= k + 1)
    nodes = few.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    shards = max(1, math.ceil(nodes.count() / shard_vectors))

    def build(table: pa.Table) -> pa.Table:
        found = matrix(table.column("vector"))
        graph, entry = build_graph(unit(found))
        made = {"shard": table.column("shard")[:1], "vectors": [found.astype("<f8").tobytes()], "ids": [table.column("ids").to_pylist()]}
        return pa.table(made | {"graph": [graph.tobytes()], "entry": [entry]})

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    return dealt.groupBy("shard").applyInArrow(build, "shard long, vectors binary, ids array<array<long>>, graph binary, entry long")


def nearest(vectors: DataFrame, queries: DataFrame, k: int, *, id_column: str = "vec_id", vector_column: str = "embedding", beam: int = SEARCH_BEAM) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank (from 1), the id, and score.

    Both tables have an integer id and a vector column; all vectors have the same length.
    score is the cosine in double precision; equal scores are ranked by id. A query never
    finds its own id. Vectors that are null, zero or hold null or non-finite components take
    no part, nor do null ids. Empty tables give no rows.
    """
    checkpoint_dir(vectors.sparkSession)

    def tidy(table: DataFrame) -> DataFrame:
        named = table.select(table[id_column].cast("long").alias("id"), table[vector_column].alias("vector"))
        return named.where(F.col("id").isNotNull() & usable(F.col("vector"))).distinct()

    index = build_index(tidy(vectors), k).checkpoint()
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    asked = tidy(queries).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search one shard: its index is the first row, and queries follow."""
        held = None
        for batch in batches:
            if held is None:
                if batch.column("id")[0].is_valid:
                    return  # no vector fell into this shard
                row = {name: batch.column(name)[0].as_py() for name in ("vectors", "ids", "graph", "entry")}
                ids, entry = row["ids"], row["entry"]
                held = np.frombuffer(row["vectors"], "<f8").reshape(len(ids), -1)
                points, graph = unit(held), np.frombuffer(row["graph"], np.int32).reshape(len(ids), -1)
                batch = batch.slice(1)
            for at in range(0, batch.num_rows, BLOCK_QUERIES):
                part = batch.slice(at, BLOCK_QUERIES)
                names, sought = part.column("id").to_pylist(), np.stack(part.column("vector").to_numpy(zero_copy_only=False))
                nodes, _ = beam_search(points, graph, entry, unit(sought), beam)
                found = []
                for name, vector, near in zip(names, sought, nodes[:, : 2 * k + 2], strict=True):
                    near = near[near >= 0]
                    scores = cosines(held[near], vector[None]).tolist()
                    own = [(-score, other) for score, node in zip(scores, near, strict=True) for other in ids[node] if other != name]
                    found += [(name, other, -score) for score, other in sorted(own)[:k]]
                columns = zip(*found, strict=True) if found else ([], [], [])
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "id", "score"])

    # A shard's index is sent once and meets the queries one batch after another.
    met = index.unionByName(asked, allowMissingColumns=True).repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("id")
    found = met.mapInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest(embeddings, embeddings.where(F.col("vec_id") % 50 == 0), 5)
