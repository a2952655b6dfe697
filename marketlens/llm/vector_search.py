"""Exact top-k search by inner product with two cover trees.

Vectors are dealt into blocks, and each block is indexed by a tree of balls:
every node has a centre and a radius that covers its points. A query block is
indexed the same way. The search descends both trees together; a pair of nodes
is skipped when no query in the one can find, in the other, a better score
than its present k-th best.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF = 256
BLOCK_ROWS = 8_192


@dataclass
class Ball:
    """Rows of a block, with a centre within ``radius`` of all of them."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Ball] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """Tree of balls with children of at most half the parent's reach where points allow."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    centre = own.mean(axis=0)
    distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
    node = Ball(rows, centre, float(distance.max(initial=0.0)))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    # Spread centres: each next one is the point farthest from those before it.
    nearest, owner = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
    for number in range(8):
        pivot = own[nearest.argmax() if number else distance.argmax()]
        away = np.sqrt(((own - pivot) ** 2).sum(axis=1))
        closer = away < nearest
        nearest[closer], owner[closer] = away[closer], number
        if nearest.max() <= node.radius / 2:
            break
    node.children = [cover_tree(points, rows[owner == c]) for c in np.unique(owner)]
    return node


def dual_search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray,
                ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best scores per query and their ids (score -inf where there are fewer).

    Ties go to the smaller id. A point with the query's own id is left out.
    """
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def bound(q: Ball, d: Ball) -> float:
        reach = (np.linalg.norm(q.centre) * d.radius + np.linalg.norm(d.centre) * q.radius
                 + q.radius * d.radius)
        value = float(q.centre @ d.centre) + reach
        return value + 1e-9 * (1 + abs(value) + reach)

    def visit(q: Ball, d: Ball) -> None:
        if bound(q, d) < scores[q.rows, -1].min():
            return
        if not q.children and not d.children:
            new = queries[q.rows] @ points[d.rows].T
            new[query_ids[q.rows][:, None] == ids[d.rows][None, :]] = -np.inf
            all_scores = np.hstack([scores[q.rows], new])
            all_ids = np.hstack([found[q.rows], np.broadcast_to(ids[d.rows], new.shape)])
            # Everything at least as good as the k-th score, so that ties stay complete.
            kth = np.partition(all_scores, -k, axis=1)[:, -k]
            for i in np.flatnonzero(new.max(axis=1) >= scores[q.rows, -1]):
                row = q.rows[i]
                good = np.flatnonzero(all_scores[i] >= kth[i])
                best = good[np.lexsort((all_ids[i, good], -all_scores[i, good]))[:k]]
                scores[row], found[row] = all_scores[i, best], all_ids[i, best]
            return
        if q.children and (not d.children or q.radius > d.radius):
            for child in q.children:
                visit(child, d)
        else:
            for child in sorted(d.children, key=lambda c: -bound(q, c)):
                visit(q, child)

    if len(queries) and len(points):
        visit(cover_tree(queries), cover_tree(points))
    return scores, found


def _pack(table: pa.Table) -> pa.Table:
    """One block as a single row; repeated ids of equal vectors count once."""
    ids = table["id"].to_numpy()
    values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    rows = np.column_stack([ids.view(np.float64), values.reshape(len(ids), -1)])
    whole = rows.view(np.dtype((np.void, rows.shape[1] * 8))).ravel()
    rows = rows[np.unique(whole, return_index=True)[1]]
    return pa.table({"dim": [table["dim"][0].as_py()], "block": [table["block"][0].as_py()],
                     "ids": [np.ascontiguousarray(rows[:, 0]).tobytes()],
                     "vectors": [np.ascontiguousarray(rows[:, 1:]).tobytes()]},
                    schema=pa.schema([("dim", pa.int32()), ("block", pa.int64()),
                                      ("ids", pa.binary()), ("vectors", pa.binary())]))


def _blocks(vectors: DataFrame, count: int) -> DataFrame:
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, -(-count // BLOCK_ROWS))))
    return (vectors.withColumn("block", block).groupBy("dim", "block")
            .applyInArrow(_pack, "dim int, block long, ids binary, vectors binary"))


def top_inner_products(vectors: DataFrame, k: int = 5, scale: float = 256.0,
                       query_every: int = 50, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The k best partners of every query vector, by integer inner product.

    Components x count as floor(scale * x). Queries are the rows whose id is
    divisible by ``query_every``; all rows but those with the query's own id
    are candidates. Scores are exact below 2^53. Vectors that are null or hold
    a null or non-finite component take no part; vectors of different length
    are never compared. Rows repeated whole count once. A query without
    candidates has no rows.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id.
    """
    raw = F.col(vector_col)
    finite = F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col(id_col).isNotNull() & raw.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.size(raw).alias("dim"),
        F.transform(raw, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    chosen = usable.where(F.col("id") % query_every == 0)
    sizes = usable.agg(F.count(F.lit(1)), F.count_if(F.col("id") % query_every == 0)).first()
    data = _blocks(usable, sizes[0])
    shards = max(1, -(-sizes[0] // BLOCK_ROWS))
    queries = (_blocks(chosen, sizes[1])
               .select("dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
                       .alias("block")))

    def search(batches):
        for batch in batches:
            for row in batch.itertuples(index=False):
                query_ids, ids = (np.frombuffer(x, np.int64) for x in (row.query_ids, row.ids))
                left, right = (np.frombuffer(x, np.float64).reshape(len(n), row.dim)
                               for x, n in ((row.queries, query_ids), (row.vectors, ids)))
                scores, found = dual_search(left, query_ids, right, ids, k)
                real = np.isfinite(scores)
                yield pd.DataFrame({"query_id": np.repeat(query_ids, real.sum(axis=1)),
                                    "vec_id": found[real], "score": scores[real].astype(np.int64)})

    # Every block meets every query, so the queries outgrow what one machine could broadcast.
    partial = queries.join(data.hint("merge"), ["dim", "block"]).mapInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
