"""Approximate nearest neighbours through learned partitions.

The neighbour graph of a sample is cut into parts of equal size that few
neighbours span. A small classifier learns in which parts the neighbours of a
vector lie. It files every vector of the table under its most probable part,
and sends each query to its most probable parts, whose vectors are compared
exactly. How many parts are enough is measured on rows that it did not learn
from, so clustered vectors need few and evenly spread ones many.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

#: Rows that the partitions are learnt from; every row is filed and can be found.
SAMPLE_ROWS = 8_192
#: Sampled rows per part.
PART_ROWS = 256
NEIGHBOURS = 10
HIDDEN = 128
#: Share of true neighbours that the parts searched must hold, on rows kept from learning.
RECALL = 0.97
#: Vectors in one block. A part of any size is cut into blocks.
BLOCK_ROWS = 4_096


def neighbour_graph(points: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other points of each point, as row numbers."""
    norms = (points ** 2).sum(axis=1)
    found = []
    for start in range(0, len(points), 1_024):
        own = slice(start, start + 1_024)
        away = norms[None] - 2 * points[own] @ points.T
        away[np.arange(len(away)), np.arange(start, start + len(away))] = np.inf
        found.append(np.argpartition(away, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def _halves(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cut a graph with edges a-b (both ways) into two halves that few edges span."""
    degree = np.maximum(np.bincount(a, minlength=size), 1)
    value = np.random.default_rng(size).standard_normal(size)
    for _ in range(60):  # towards the slowest wave over the graph
        value += np.bincount(a, value[b], size) / degree
        value -= value.mean()
        value /= np.abs(value).max() or 1.0
    right = np.zeros(size, bool)
    right[np.argsort(value, kind="stable")[size // 2:]] = True
    best, fewest = right, (right[a] != right[b]).sum()
    for _ in range(30):  # swap the nodes that would rather be in the other half
        across = np.bincount(a, right[a] != right[b], size)
        gain = 2 * across - np.bincount(a, minlength=size)
        left_first, right_first = (np.flatnonzero(side)[np.argsort(-gain[side], kind="stable")]
                                   for side in (~right, right))
        pairs = min(len(left_first), len(right_first))
        count = -(-int((gain[left_first[:pairs]] + gain[right_first[:pairs]] > 0).sum()) // 2)
        right = right.copy()
        right[left_first[:count]], right[right_first[:count]] = True, False
        cut = (right[a] != right[b]).sum()
        if cut >= fewest:
            break
        best, fewest = right, cut
    return best


def balanced_parts(graph: np.ndarray, parts: int) -> np.ndarray:
    """Part of each node; ``parts`` is a power of two and sizes differ by one at most a halving."""
    a = np.repeat(np.arange(len(graph)), graph.shape[1])
    b = graph.ravel()
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    part = np.zeros(len(graph), np.int64)
    count = 1
    while count < parts:
        inner = part[a] == part[b]
        a, b = a[inner], b[inner]
        new = part * 2
        for one in range(count):
            nodes = np.flatnonzero(part == one)
            spot = np.zeros(len(graph), np.int64)
            spot[nodes] = np.arange(len(nodes))
            own = part[a] == one
            new[nodes] += _halves(len(nodes), spot[a[own]], spot[b[own]])
        part, count = new, count * 2
    return part


@dataclass
class Router:
    """A classifier with one hidden layer, and the probability that a search must cover."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: np.ndarray
    cover: float = 1.0

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Share of a point's neighbours expected in each part."""
        hidden = np.maximum((points - self.centre) / self.scale @ self.first + self.first_bias, 0)
        raw = hidden @ self.second + self.second_bias
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)

    def routes(self, points: np.ndarray) -> np.ndarray:
        """Which parts to search for each point: the most probable ones up to the cover."""
        chances = self.probabilities(points)
        order = np.argsort(-chances, axis=1, kind="stable")
        ranked = np.take_along_axis(chances, order, axis=1)
        chosen = np.zeros(chances.shape, bool)
        np.put_along_axis(chosen, order, ranked.cumsum(axis=1) - ranked < self.cover, axis=1)
        return chosen


def _learn(points: np.ndarray, wanted: np.ndarray) -> Router:
    """Fit a router to the shares of neighbours per part, by stochastic gradient descent."""
    draw = np.random.default_rng(0)
    dim, parts = points.shape[1], wanted.shape[1]
    spread = points.std(axis=0)
    router = Router(points.mean(axis=0), np.where(spread > 0, spread, 1.0),
                    draw.standard_normal((dim, HIDDEN)) * np.sqrt(2 / dim), np.zeros(HIDDEN),
                    draw.standard_normal((HIDDEN, parts)) * np.sqrt(1 / HIDDEN), np.zeros(parts))
    weights = [router.first, router.first_bias, router.second, router.second_bias]
    mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
    step = 0
    for _ in range(40):
        for rows in np.array_split(draw.permutation(len(points)), -(-len(points) // 256)):
            step += 1
            scaled = (points[rows] - router.centre) / router.scale
            hidden = np.maximum(scaled @ router.first + router.first_bias, 0)
            error = (router.probabilities(points[rows]) - wanted[rows]) / len(rows)
            back = error @ router.second.T * (hidden > 0)
            slopes = [scaled.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            for w, m, s, slope in zip(weights, mean, square, slopes):
                slope = slope + 1e-4 * w / len(rows)
                m += 0.1 * (slope - m)
                s += 0.001 * (slope ** 2 - s)
                w -= 0.002 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return router


def fit_router(points: np.ndarray) -> Router:
    """Learn partitions from a sample of distinct vectors."""
    k = min(NEIGHBOURS, len(points) - 1)
    parts = 1 << max(0, (len(points) // PART_ROWS).bit_length() - 1)
    if parts == 1:
        return _learn(points[:1], np.ones((1, 1)))
    graph = neighbour_graph(points, k)
    own = balanced_parts(graph, parts)
    wanted = np.zeros((len(points), parts))
    np.add.at(wanted, (np.arange(len(points))[:, None], own[graph]), 1 / k)
    kept = np.arange(len(points)) % 5 == 0
    router = _learn(points[~kept], wanted[~kept])
    # Where the neighbours of the rows kept from learning are filed, and at which cover they are met.
    chances = router.probabilities(points)
    filed = chances.argmax(axis=1)
    order = np.argsort(-chances[kept], axis=1, kind="stable")
    ranked = np.take_along_axis(chances[kept], order, axis=1)
    before = np.empty_like(ranked)
    np.put_along_axis(before, order, ranked.cumsum(axis=1) - ranked, axis=1)
    needed = np.take_along_axis(before, filed[graph[kept]], axis=1)
    router.cover = float(np.quantile(needed, RECALL)) + 1e-9
    return router


def _fit(table: pa.Table) -> pa.Table:
    """The router for the sampled vectors of one length."""
    dim = table["dim"][0].as_py()
    router = fit_router(np.unique(_matrix(table["vector"], dim), axis=0))
    file = BytesIO()
    np.savez(file, **vars(router))
    return pa.table({"dim": pa.array([dim], pa.int32()), "router": [file.getvalue()]})


def _routers(usable: DataFrame) -> dict[int, Router]:
    """Routers by length of vector, each learnt in a task from a bounded sample chosen by hash."""
    chance = F.pmod(F.xxhash64("id", "vector"), F.lit(max(usable.count(), 1))) < SAMPLE_ROWS
    fitted = (usable.where(chance).select("dim", "vector").limit(2 * SAMPLE_ROWS)
              .groupBy("dim").applyInArrow(_fit, "dim int, router binary").collect())
    return {row["dim"]: Router(**np.load(BytesIO(row["router"]))) for row in fitted}


def _filed(usable: DataFrame, routers: dict[int, Router]) -> DataFrame:
    """Every vector with its most probable part, and for queries the parts to search."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["dim"].to_numpy()
            part = np.zeros(len(dims), np.int32)
            routes: list[list[int] | None] = [None] * len(dims)
            is_query = batch["is_query"].to_numpy(zero_copy_only=False)
            for dim in np.unique(dims):
                own = np.flatnonzero(dims == dim)
                router = routers.get(int(dim))
                if router is None:  # a length that no sampled row has makes one part
                    for row in own[is_query[own]]:
                        routes[row] = [0]
                    continue
                points = _matrix(batch["vector"].take(pa.array(own)), dim)
                part[own] = router.probabilities(points).argmax(axis=1)
                asked = is_query[own]
                if asked.any():
                    for row, chosen in zip(own[asked], router.routes(points[asked])):
                        routes[row] = np.flatnonzero(chosen).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["dim"], batch["vector"], pa.array(part),
                 pa.array(routes, pa.list_(pa.int32()))], ["id", "dim", "vector", "part", "routes"])

    return usable.mapInArrow(
        file, "id long, dim int, vector array<double>, part int, routes array<int>")


def _matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _pack(table: pa.Table) -> pa.Table:
    """One block of vectors as a single row."""
    ids = table["id"].to_numpy()
    points = _matrix(table["vector"], table["dim"][0].as_py())
    return pa.table([[table[c][0].as_py()] for c in ("dim", "part", "block")]
                    + [[ids.tobytes()], [np.ascontiguousarray(points).tobytes()]],
                    schema=pa.schema([("dim", pa.int32()), ("part", pa.int32()),
                                      ("block", pa.int64()), ("ids", pa.binary()),
                                      ("points", pa.binary())]))


def _blocks(vectors: DataFrame, sizes: DataFrame) -> DataFrame:
    block = F.pmod(F.xxhash64("id", "vector"), F.col("blocks"))
    return (vectors.join(sizes, ["dim", "part"]).withColumn("block", block)
            .select("id", "dim", "vector", "part", "block").groupBy("dim", "part", "block")
            .applyInArrow(_pack, "dim int, part int, block long, ids binary, points binary"))


def _sizes(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("dim", "part").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("long").alias("blocks"))


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray,
                     ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The k nearest points of each query: query id, id, distance. Ties go to the smaller id.

    A product of matrices picks the points that can be among the k nearest;
    their distances are then computed from the vectors themselves.
    """
    norms, own = (points ** 2).sum(axis=1), (queries ** 2).sum(axis=1)
    rough = own[:, None] + norms[None] - 2 * queries @ points.T
    rough[query_ids[:, None] == ids[None]] = np.inf
    slack = 1e-9 * (own + norms.max())
    last = min(k, len(ids)) - 1
    limit = np.partition(rough, last, axis=1)[:, last] + slack
    found = []
    for row, near in enumerate(rough <= limit[:, None]):
        near = np.flatnonzero(near & np.isfinite(rough[row]))
        away = np.sqrt(((points[near] - queries[row]) ** 2).sum(axis=1))
        for i in np.lexsort((ids[near], away))[:k]:
            found.append((int(query_ids[row]), int(ids[near[i]]), float(away[i])))
    return found


def nearest_neighbours(vectors: DataFrame, k: int = 10, query_every: int = 100,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest vectors found for every query, by Euclidean distance.

    Queries are the rows whose id is divisible by ``query_every``; all rows but
    those with the query's own id are candidates. The partitions are learnt
    from a sample of about ``SAMPLE_ROWS`` rows, every row is filed, and
    distances are exact in double precision. About ``RECALL`` of the true
    neighbours are found.

    Vectors that are null, zero, or hold a null or non-finite component take no
    part, nor do rows without an id; vectors of different length are never
    compared. An id that repeats is found once, at its smallest distance. A
    query without candidates has no rows.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id.
    """
    raw = F.col(vector_col)
    finite = F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col(id_col).isNotNull() & raw.isNotNull() & finite
                           & F.exists(raw, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("id"), F.size(raw).alias("dim"),
        raw.cast("array<double>").alias("vector"),
        (F.col(id_col) % query_every == 0).alias("is_query"))
    filed = stored(_filed(usable, _routers(usable)), "filed_vectors")
    asked = filed.where("routes is not null").select(
        "id", "dim", "vector", F.explode("routes").alias("part"))
    sizes = stored(_sizes(filed), "part_sizes")
    queries = _blocks(asked, _sizes(asked)).select(
        "dim", "part", F.col("ids").alias("query_ids"), F.col("points").alias("queries"))
    # A block of queries goes to every block of its part.
    spread = queries.join(sizes, ["dim", "part"]).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                query_ids, ids = (np.frombuffer(x, np.int64) for x in (row.query_ids, row.ids))
                queries, points = (np.frombuffer(x).reshape(-1, row.dim)
                                   for x in (row.queries, row.points))
                yield pd.DataFrame(nearest_in_block(queries, query_ids, points, ids, k),
                                   columns=["query_id", "vec_id", "score"])

    partial = spread.join(_blocks(filed, sizes), ["dim", "part", "block"]).select(
        "dim", "query_ids", "queries", "ids", "points").mapInPandas(
        search, "query_id long, vec_id long, score double")
    best = partial.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
