"""Logistic regressions without penalty, compared by their likelihood.

Columns may depend on each other or split the outcome perfectly: fits run in
an orthogonal basis of the columns, and a likelihood that no finite fit reaches
is approached until it hardly rises. Only sums leave the partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import col

LEAST_PART = 1e-9    # share of a column that must not follow from the others
LEAST_RISE = 1e-6    # of the log-likelihood, for another step
MOST_STEPS = 200
MERGED = 64          # triangles merged by one task


def _triangle(x: np.ndarray) -> np.ndarray:
    """Square upper triangle R with R'R = x'x, precise where columns nearly depend on each other."""
    return np.linalg.qr(np.vstack([x, np.zeros((x.shape[1], x.shape[1]))]), mode="r")


def _merged_triangle(rows: DataFrame, features: Sequence[str]) -> np.ndarray:
    """The triangle of the whole table, from those of its partitions."""
    width = len(features) + 1

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((width, width))
        for batch in batches:
            found = _triangle(np.vstack([found, np.column_stack([np.ones(len(batch)), batch])]))
        yield pd.DataFrame({"r": [found.ravel()]})

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"r": [_triangle(np.vstack([r.reshape(width, width) for r in part["r"]])).ravel()]})

    triangles = rows.select(*[col(c) for c in features]).mapInPandas(partial, "r array<double>")
    found = (triangles.withColumn("g", F.floor(F.spark_partition_id() / MERGED)).groupBy("g")
             .applyInPandas(merge, "r array<double>").collect())
    return _triangle(np.vstack([np.reshape(r.r, (width, width)) for r in found]
                               or [np.zeros((width, width))]))


def _basis(triangle: np.ndarray, columns: list[int], rows: int) -> np.ndarray:
    """Weights of all columns that give uncorrelated ones spanning ``columns``; its width is the rank."""
    part = triangle[:, columns]
    size = np.sqrt((part ** 2).sum(axis=0))
    scale = np.divide(1.0, size, out=np.zeros_like(size), where=size > 0)
    _, strength, turned = np.linalg.svd(part * scale, full_matrices=False)
    kept = strength > LEAST_PART * strength[0]
    basis = np.zeros((triangle.shape[1], kept.sum()))
    basis[columns] = scale[:, None] * turned[kept].T / strength[kept] * np.sqrt(rows)
    return basis


def _sums_at(bases: list[np.ndarray], weights: list[np.ndarray]) -> Callable:
    """Per partition and model: log-likelihood, its gradient and curvature, in one array."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = [0.0] * len(bases)
        for batch in batches:
            y = batch.iloc[:, 0].to_numpy(float)
            x = np.column_stack([np.ones(len(batch)), batch.iloc[:, 1:]])
            for i, (basis, weight) in enumerate(zip(bases, weights)):
                z = x @ basis
                at = z @ weight
                chance = np.exp(-np.logaddexp(0, -at))
                bend = np.exp(-np.logaddexp(0, -at) - np.logaddexp(0, at))
                totals[i] = totals[i] + np.concatenate([
                    [-np.logaddexp(0, np.where(y > 0, -at, at)).sum()],
                    z.T @ np.where(y > 0, 1 - chance, -chance), (z.T @ (z * bend[:, None])).ravel()])
        for i, total in enumerate(totals):
            if np.ndim(total):
                yield pd.DataFrame({"model": i, "at": np.arange(len(total)), "v": total})
    return sums


def compare_models(rows: DataFrame, outcome: str, models: Sequence[Sequence[str]]
                   ) -> list[tuple[float, int]]:
    """Highest log-likelihood and rank (intercept included) of a regression on each set of columns.

    ``outcome`` is 0 or 1 and no value may be null. ``rows`` is read once per
    step for all models together, so pass a stored table.
    """
    features = list(dict.fromkeys(c for model in models for c in model))
    count = rows.count()
    if not count:
        return [(0.0, 0)] * len(models)
    triangle = _merged_triangle(rows, features)
    bases = [_basis(triangle, [0, *(features.index(c) + 1 for c in model)], count) for model in models]
    data = rows.select(col(outcome), *[col(c) for c in features])
    best, weights = [-np.inf] * len(models), [np.zeros(b.shape[1]) for b in bases]
    steps, before = [np.zeros(b.shape[1]) for b in bases], list(weights)
    going = set(range(len(models)))
    for _ in range(MOST_STEPS):
        sums = (data.mapInPandas(_sums_at(bases, weights), "model int, at int, v double")
                .groupBy("model", "at").agg(F.sum("v").alias("v")).toPandas().sort_values("at"))
        for i in sorted(going):
            found, rank = sums.loc[sums["model"] == i, "v"].to_numpy(), bases[i].shape[1]
            if found[0] < best[i] - LEAST_RISE:  # too far: go back half the way
                steps[i] = steps[i] / 2
                weights[i] = before[i] + steps[i]
                continue
            rise, best[i] = found[0] - best[i], max(best[i], found[0])
            if rise < LEAST_RISE:
                going.discard(i)
                continue
            before[i] = weights[i]
            steps[i] = np.linalg.lstsq(found[1 + rank:].reshape(rank, rank), found[1:1 + rank],
                                       rcond=1e-13)[0]
            weights[i] = before[i] + steps[i]
        if not going:
            break
    return [(float(b), basis.shape[1]) for b, basis in zip(best, bases)]


def chi_square_tail(value: float, degrees: int) -> float:
    """Probability that a chi-square variable exceeds ``value``."""
    half, odd = max(value, 0.0) / 2, degrees % 2
    if not half:
        return 1.0
    tail = math.erfc(math.sqrt(half)) if odd else math.exp(-half)
    for n in range(2 - odd, degrees, 2):
        tail += math.exp(n / 2 * math.log(half) - half - math.lgamma(n / 2 + 1))
    return min(tail, 1.0)
