"""Gaussian mixtures on weighted distinct points.

Fits run on the distinct rows with their counts as weights. Each pass of EM
adds up moments per partition, for all seeds together, so no task holds all
points. A small constant on the diagonal of every covariance keeps components
from collapsing onto answers that never vary within them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import col
from marketlens.operators import kmeans
from marketlens.operators.sums import settled, summed

RIDGE = 1e-3
KMEANS_PASSES = 20

@dataclass
class MixtureFit:
    columns: list[str]
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_likelihood: float
    total_weight: float
    iterations: int
    seed: int

    @property
    def mean_log_likelihood(self) -> float:
        return self.log_likelihood / self.total_weight if self.total_weight else float("nan")


def log_densities(x: np.ndarray, weights: np.ndarray, means: np.ndarray,
                  covariances: np.ndarray) -> np.ndarray:
    """Log of weight times density, for each row and component."""
    out = np.empty((len(x), len(weights)))
    for j, (weight, mean, covariance) in enumerate(zip(weights, means, covariances)):
        lower = np.linalg.cholesky(covariance)
        scaled = np.linalg.solve(lower, (x - mean).T)
        out[:, j] = (np.log(weight) - np.log(np.diag(lower)).sum()
                     - 0.5 * (x.shape[1] * np.log(2 * np.pi) + (scaled ** 2).sum(axis=0)))
    return out


def _moments(x: np.ndarray, held: np.ndarray, about: np.ndarray, total: float) -> np.ndarray:
    """Log-likelihood, then each component's weight and its first and second moments about a point."""
    away = x[None] - about[:, None]
    return np.concatenate([[total], held.sum(axis=0), np.einsum("nk,kni->ki", held, away).ravel(),
                           np.einsum("nk,kni,knj->kij", held, away, away).ravel()])


def _fitted(total: np.ndarray, about: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights, means and covariances that follow from the moments."""
    k, width = about.shape
    size = total[1:k + 1] + 1e-9
    shift = total[k + 1:k + 1 + k * width].reshape(k, width) / size[:, None]
    spread = total[k + 1 + k * width:].reshape(k, width, width) / size[:, None, None]
    return (size / size.sum(), about + shift,
            spread - shift[:, :, None] * shift[:, None] + RIDGE * np.eye(width))


def fit_many(patterns: DataFrame, cols: Sequence[str], k: int, seeds: Sequence[int],
             max_iter: int = 100, tol_per_row: float = 1e-3) -> list[MixtureFit]:
    """Full-covariance mixtures on a table of points with their ``weight``, one per seed.

    EM starts from k-means segments and stops when the mean log-likelihood per
    row changes by less than ``tol_per_row``. A fit does not depend on how the
    points were partitioned.
    """
    cols, points = list(cols), settled(patterns.where(F.col("weight") > 0), cols)
    chains = kmeans.seeds(points, k, [(int(s),) for s in seeds])
    if not all(map(len, chains)):
        points.unpersist()
        raise ValueError("a mixture needs at least one row")
    centers = [run.centers for run in kmeans.climb(points, chains, KMEANS_PASSES)]

    def nearest(x: np.ndarray, w: np.ndarray) -> dict[int, np.ndarray]:
        return {i: _moments(x, np.eye(k)[((x[:, None] - c) ** 2).sum(axis=2).argmin(axis=1)] * w[:, None],
                            c, 0.0) for i, c in enumerate(centers)}

    first = summed(points, nearest)
    count = float(first[0][1:k + 1].sum())
    found = {i: _fitted(total, centers[i]) for i, total in first.items()}
    fits: dict[int, MixtureFit] = {}
    before = dict.fromkeys(found, -np.inf)
    for iteration in range(1, max_iter + 1):
        def shares(x: np.ndarray, w: np.ndarray) -> dict[int, np.ndarray]:
            sums = {}
            for i, (weights, means, covariances) in found.items():
                logs = log_densities(x, weights, means, covariances)
                top = logs.max(axis=1, keepdims=True)
                row = top[:, 0] + np.log(np.exp(logs - top).sum(axis=1))
                sums[i] = _moments(x, np.exp(logs - row[:, None]) * w[:, None], means, float(w @ row))
            return sums

        for i, total in summed(points, shares).items():
            weights, means, covariances = found[i]
            fits[i] = MixtureFit(cols, weights, means, covariances, float(total[0]), count, iteration,
                                 int(seeds[i]))
            if abs(total[0] / count - before[i]) < tol_per_row:
                del found[i]
            else:
                before[i], found[i] = total[0] / count, _fitted(total, means)
        if not found:
            break
    points.unpersist()
    return [fits[i] for i in range(len(seeds))]


def fit_mixture(patterns: DataFrame, cols: Sequence[str], k: int, seed: int,
                max_iter: int = 100, tol_per_row: float = 1e-3) -> MixtureFit:
    """The mixture of a single seed; see `fit_many`."""
    return fit_many(patterns, cols, k, [seed], max_iter, tol_per_row)[0]


def best_mixture(patterns: DataFrame, cols: Sequence[str], k: int, seeds: Sequence[int],
                 max_iter: int = 100) -> MixtureFit:
    """The fit with the highest log-likelihood among several seeds."""
    fits = fit_many(patterns, cols, k, seeds, max_iter)
    return max(fits, key=lambda f: (f.log_likelihood, -f.seed))


def components(fit: MixtureFit, df: DataFrame, name: str = "component") -> DataFrame:
    """``df`` with the hard mixture component (1-based) of each row appended."""
    weights, means, covariances = fit.weights, fit.means, fit.covariances

    @F.pandas_udf("int")
    def likeliest(answers: pd.DataFrame) -> pd.Series:
        x = answers.to_numpy(float)
        return pd.Series(log_densities(x, weights, means, covariances).argmax(axis=1) + 1)

    return df.withColumn(name, likeliest(F.struct(*[col(c) for c in fit.columns])))
