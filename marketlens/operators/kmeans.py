"""Weighted k-means on pattern tables, labelling, and agreement measures.

Spark reduces the rows to distinct points with their weights: survey answers
form few patterns however many respondents there are, measurements may hardly
repeat. Either way a fit passes over the points with one sum per segment and
partition, for all numbers of segments and restarts together, so no task holds
all points. `kmeans_best` fits the few patterns of one bootstrap replicate in
memory.

Labelling uses the fitted centroids as literals: one map pass over the rows,
no join. Segments are numbered 1..k by size descending, ties by centroid
coordinates, so numbering repeats between runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import col
from marketlens.operators.sums import settled, summed

RENUMBERINGS = 5


# ---------------------------------------------------------------- numpy kernel

def _sq_dist(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)


def _init_plus_plus(x: np.ndarray, w: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Weighted k-means++ seeding."""
    n = len(x)
    p = w / w.sum()
    centers = [x[rng.choice(n, p=p)]]
    d2 = ((x - centers[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        prob = w * d2
        total = prob.sum()
        idx = rng.choice(n, p=prob / total) if total > 0 else rng.choice(n, p=p)
        centers.append(x[idx])
        d2 = np.minimum(d2, ((x - x[idx]) ** 2).sum(axis=1))
    return np.array(centers, dtype=float)


def lloyd(x: np.ndarray, w: np.ndarray, centers: np.ndarray, max_iter: int = 300
          ) -> tuple[np.ndarray, np.ndarray, int, bool]:
    """Weighted Lloyd iterations until the assignment stops changing.

    At the fixed point every centroid is the weighted mean of its members and
    every point is nearest its own centroid (ties to the lower index). An
    empty cluster keeps its previous centre.
    """
    labels = np.argmin(_sq_dist(x, centers), axis=1)
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        new = centers.copy()
        for j in range(len(centers)):
            mask = labels == j
            wj = w[mask].sum()
            if wj > 0:
                new[j] = (w[mask, None] * x[mask]).sum(axis=0) / wj
        centers = new
        new_labels = np.argmin(_sq_dist(x, centers), axis=1)
        if np.array_equal(new_labels, labels):
            converged = True
            break
        labels = new_labels
    return centers, labels, it, converged


def renumber(x: np.ndarray, w: np.ndarray, centers: np.ndarray, labels: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """Order clusters by weighted size descending, ties by centroid coordinates."""
    sizes = np.array([w[labels == j].sum() for j in range(len(centers))])
    order = sorted(range(len(centers)), key=lambda j: (-sizes[j], *centers[j].tolist()))
    centers = centers[order]
    return centers, np.argmin(_sq_dist(x, centers), axis=1)


def kmeans_best(x: np.ndarray, w: np.ndarray, k: int, seed: int, restarts: int = 10,
                max_iter: int = 300) -> dict:
    """Best of ``restarts`` weighted k-means runs (lowest within-cluster SS)."""
    best = None
    distinct = int((w > 0).sum())
    for r in range(restarts):
        rng = np.random.default_rng([seed, k, r])
        live = w > 0
        init = _init_plus_plus(x[live], w[live], min(k, distinct), rng)
        if len(init) < k:  # fewer distinct points than clusters: repeat a point
            init = np.vstack([init, np.repeat(init[:1], k - len(init), axis=0)])
        centers, labels, it, conv = lloyd(x, w, init, max_iter)
        wss = float((w * _sq_dist(x, centers)[np.arange(len(x)), labels]).sum())
        if best is None or wss < best["wss"] - 1e-12:
            best = dict(centers=centers, labels=labels, wss=wss, iterations=it, converged=conv)
    centers, labels = renumber(x, w, best["centers"], best["labels"])
    best.update(centers=centers, labels=labels)
    return best


def ari_from_labels(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> float:
    """Adjusted Rand index of two labelings with integer row weights."""
    table = pd.DataFrame({"a": a, "b": b, "n": weight}).groupby(["a", "b"])["n"].sum()
    return _ari(table.to_numpy(dtype=float),
                table.groupby(level=0).sum().to_numpy(dtype=float),
                table.groupby(level=1).sum().to_numpy(dtype=float))


def _ari(cells: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> float:
    def c2(v):
        return (v * (v - 1) / 2.0).sum()
    n = cells.sum()
    if n < 2:
        return 1.0
    s, a, b = c2(cells), c2(rows), c2(cols)
    expected = a * b / (n * (n - 1) / 2.0)
    denom = (a + b) / 2.0 - expected
    return 1.0 if denom == 0 else float((s - expected) / denom)


# ---------------------------------------------------------------- Spark side

def pattern_table(df: DataFrame, cols: Sequence[str], weight: Column | None = None
                  ) -> DataFrame:
    """Distinct points of ``cols`` with their total weight (row count by default)."""
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*[col(c) for c in cols]).agg(w.cast("double").alias("weight"))


def centroid_schema(cols: Sequence[str], keys: str) -> str:
    return (f"{keys}, segment int, size double, wss double, iterations int, converged boolean, "
            + ", ".join(f"`{c}` double" for c in cols))


def seeds(points: DataFrame, most: int, draws: Sequence[Sequence[int]]) -> list[np.ndarray]:
    """Up to ``most`` k-means++ seeds per draw; the first k of them seed k segments.

    ``points`` comes from `sums.settled`. Each point draws a waiting time that
    is shorter the more it weighs and the farther it lies from the seeds so
    far; the shortest of all becomes the next seed.
    """
    chosen = [np.empty((0, len(points.columns) - 1)) for _ in draws]

    def shortest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        streams = [np.random.default_rng([*draw, len(c), part]) for draw, c in zip(draws, chosen)]
        for batch in batches:
            data = batch.to_numpy(float)
            x, w = data[:, :-1], data[:, -1]
            for i, (stream, c) in enumerate(zip(streams, chosen)):
                odds = w * _sq_dist(x, c).min(axis=1) if len(c) else w
                wait = np.divide(stream.exponential(size=len(x)), odds, where=odds > 0,
                                 out=np.full(len(x), np.inf))
                at = int(wait.argmin())
                yield pd.DataFrame({"draw": [i], "wait": [wait[at]], "point": [x[at]]})

    for _ in range(most):
        picks = (points.mapInPandas(shortest, "draw int, wait double, point array<double>")
                 .groupBy("draw").agg(F.min(F.struct("wait", "point"))["point"].alias("point")).collect())
        for pick in picks:
            chosen[pick["draw"]] = np.vstack([chosen[pick["draw"]], pick["point"]])
    return chosen


@dataclass
class Solution:
    """Centres, the weight nearest to each, and the squared distances within segments."""

    centers: np.ndarray
    sizes: np.ndarray | None = None
    wss: float = float("inf")
    iterations: int = 0
    converged: bool = False


def climb(points: DataFrame, starts: Sequence[np.ndarray], max_iter: int = 300) -> list[Solution]:
    """Lloyd iterations from each start until its centres are the means of their members.

    All starts share each pass over ``points`` (from `sums.settled`). A segment
    without members keeps its centre.
    """
    runs = [Solution(np.array(start)) for start in starts]
    for _ in range(max_iter):
        going = {i: run.centers for i, run in enumerate(runs) if not run.converged}
        if not going:
            break

        def members(x: np.ndarray, w: np.ndarray) -> dict[int, np.ndarray]:
            found = {}
            for i, centers in going.items():
                d2 = _sq_dist(x, centers)
                labels = d2.argmin(axis=1)
                held = np.eye(len(centers))[labels] * w[:, None]
                found[i] = np.concatenate([[w @ d2[np.arange(len(x)), labels]], held.sum(axis=0),
                                           (held.T @ x).ravel()])
            return found

        for i, total in summed(points, members).items():
            run, k = runs[i], len(runs[i].centers)
            run.wss, run.sizes, run.iterations = float(total[0]), total[1:k + 1], run.iterations + 1
            means = np.divide(total[k + 1:].reshape(k, -1), run.sizes[:, None],
                              where=run.sizes[:, None] > 0, out=run.centers.copy())
            run.converged = np.array_equal(means, run.centers)
            if not run.converged:
                run.centers = means
    return runs


def _by_size(run: Solution) -> np.ndarray:
    order = sorted(range(len(run.centers)), key=lambda j: (-run.sizes[j], *run.centers[j].tolist()))
    return run.centers[order]


def fit_kmeans(patterns: DataFrame, cols: Sequence[str], ks: Sequence[int], seed: int = 1234,
               restarts: int = 10) -> DataFrame:
    """Best-of-restarts k-means for each k on a table of distinct points.

    ``patterns`` holds the point columns and a ``weight`` column. Returns one
    row per (k, segment) with the centroid, the segment's weight and the fit's
    wss, iterations and convergence flag. With fewer points than segments,
    some segments share a centre. Without points there are no rows.
    """
    spark, ks = patterns.sparkSession, list(ks)
    points = settled(patterns.where(F.col("weight") > 0), cols)
    found = []
    chains = seeds(points, max(ks), [(seed, r) for r in range(restarts)])
    if len(chains[0]):
        runs = climb(points, [chain[:k] for k in ks for chain in chains])
        best = [min(runs[i * restarts:(i + 1) * restarts], key=lambda r: r.wss) for i in range(len(ks))]
        final = best
        # Points halfway between two centres go to the lower number, so numbering can move them.
        for _ in range(RENUMBERINGS):
            ordered = [_by_size(run) for run in final]
            if final is not best and all(np.array_equal(o, run.centers) for o, run in zip(ordered, final)):
                break
            final = climb(points, ordered)
        for k, kept, run in zip(ks, best, final):
            found += [(k, j + 1, float(run.sizes[j]), run.wss, kept.iterations, kept.converged,
                       *run.centers[j].tolist()) for j in range(k)]
    points.unpersist()
    return spark.createDataFrame(found, centroid_schema(cols, "k int"))


def collect_centroids(fits: DataFrame, cols: Sequence[str], key: str = "k"
                      ) -> dict[int, np.ndarray]:
    """Centroid matrices per k (bounded: k x p numbers per solution)."""
    rows = fits.select(key, "segment", *[col(c) for c in cols]).collect()
    out: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1])):
        out.setdefault(r[0], []).append([float(r[c]) for c in cols])
    return {k: np.array(v) for k, v in out.items()}


def nearest(cols: Sequence[str], centers: np.ndarray) -> tuple[Column, Column]:
    """Segment number (1-based, ties to the lower) and Euclidean distance.

    Distances to the literal centroids are computed per row; the minimum is
    taken over (distance, segment) structs, so ties go to the lower number.
    """
    dists = []
    for j, c in enumerate(centers):
        d2 = None
        for i, name in enumerate(cols):
            term = F.pow(col(name).cast("double") - F.lit(float(c[i])), 2)
            d2 = term if d2 is None else d2 + term
        dists.append(F.struct(d2.alias("d2"), F.lit(j + 1).alias("segment")))
    best = F.array_min(F.array(*dists))
    return best["segment"].cast("int"), F.sqrt(best["d2"])


def adjusted_rand_index(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Adjusted Rand index of two label columns, per ``by`` group.

    Pair counts come from a contingency aggregate; sums are taken as doubles
    so they do not overflow. 1 when the denominator is 0 or n < 2.
    """
    by = list(by)
    if not by:
        df = df.withColumn("_g", F.lit(0))
        by = ["_g"]

    def c2(x: Column) -> Column:
        return x.cast("double") * (x.cast("double") - 1) / 2.0

    cells = df.groupBy(*by, a, b).agg(F.count(F.lit(1)).alias("nij"))
    rows = cells.groupBy(*by, a).agg(F.sum("nij").alias("ai"))
    cols_ = cells.groupBy(*by, b).agg(F.sum("nij").alias("bj"))
    s = cells.groupBy(*by).agg(F.sum(c2(F.col("nij"))).alias("S"), F.sum("nij").alias("n"))
    sa = rows.groupBy(*by).agg(F.sum(c2(F.col("ai"))).alias("A"))
    sb = cols_.groupBy(*by).agg(F.sum(c2(F.col("bj"))).alias("B"))
    joined = s.join(sa, by, "inner").join(sb, by, "inner")
    e = F.col("A") * F.col("B") / c2(F.col("n"))
    denom = (F.col("A") + F.col("B")) / 2.0 - e
    ari = F.when((F.col("n") < 2) | (denom == 0), F.lit(1.0)).otherwise((F.col("S") - e) / denom)
    keep = [k for k in by if k != "_g"]
    return joined.select(*keep, F.col("n").cast("bigint").alias("n"), ari.alias("ari"))


def information_criteria(fits: DataFrame) -> DataFrame:
    """Heuristic criteria per k from a centroid table (k, segment, size, wss, ...).

    With n the total size and p_j the share of segment j: logLik = -wss,
    aic = 2 wss + 2k, bic = 2 wss + k ln n, entropy = -sum p_j ln p_j and
    icl = bic - entropy. These treat the within-cluster sum of squares as a
    likelihood and k as the parameter count, so they rank solutions only.
    """
    from pyspark.sql import Window

    # One row per (k, segment): a few dozen rows.
    n = F.sum("size").over(Window.partitionBy("k"))
    shares = fits.withColumn("_p", F.col("size") / n)
    per_k = shares.groupBy("k").agg(
        F.first("wss").alias("wss"), F.first("iterations").alias("iterations"),
        F.first("converged").alias("converged"), F.sum("size").alias("n"),
        (-F.sum(F.when(F.col("_p") > 0, F.col("_p") * F.log(F.col("_p"))).otherwise(0.0)))
        .alias("entropy"))
    wss, k = F.col("wss"), F.col("k")
    bic = 2 * wss + k * F.log(F.col("n"))
    return per_k.select(
        k.cast("int").alias("k"), "iterations", "converged", (-wss).alias("logLik"),
        (2 * wss + 2 * k).alias("aic"), bic.alias("bic"), (bic - F.col("entropy")).alias("icl"),
        "entropy")
