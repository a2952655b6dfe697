"""Principal components from a distributed covariance matrix.

The p x p sample covariance is one aggregate over the rows (partial sums
combine map-side); only that small matrix reaches the driver, where NumPy
decomposes it. Scores are then a projection with literal loadings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import col


@dataclass
class PcaFit:
    columns: list[str]
    means: np.ndarray
    eigenvalues: np.ndarray   # descending
    loadings: np.ndarray      # p x p, column i is component i
    n: int


def covariance(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """Sample covariance matrix (divisor n - 1), column means and n of complete rows."""
    cols = list(cols)
    present = col(cols[0]).isNotNull()
    for c in cols[1:]:
        present = present & col(c).isNotNull()
    complete = df.where(present)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(col(c)).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_samp(col(cols[i]), col(cols[j])).alias(f"c{i}_{j}"))
    row = complete.agg(*aggs).first()
    p = len(cols)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else v
    means = np.array([row[f"m{i}"] or 0.0 for i in range(p)])
    return cov, means, int(row["n"])


def fit_pca(df: DataFrame, cols: Sequence[str]) -> PcaFit:
    """Centred, unscaled PCA of ``cols``.

    Each component's sign makes its largest-magnitude loading positive, so
    the loadings and the scores built from them repeat between runs.
    """
    cov, means, n = covariance(df, cols)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = np.clip(values[order], 0.0, None)
    vectors = vectors[:, order]
    for i in range(vectors.shape[1]):
        j = int(np.argmax(np.abs(vectors[:, i])))
        if vectors[j, i] < 0:
            vectors[:, i] = -vectors[:, i]
    return PcaFit(list(cols), means, values, vectors, n)


def component_names(p: int) -> list[str]:
    return [f"PC{i + 1}" for i in range(p)]


def pca_summary(spark, fit: PcaFit) -> DataFrame:
    """Standard deviation, variance share and cumulative share per component."""
    total = fit.eigenvalues.sum()
    shares = fit.eigenvalues / total if total > 0 else np.zeros_like(fit.eigenvalues)
    cum = np.cumsum(shares)
    if total > 0:
        cum[-1] = 1.0
    rows = [(name, float(np.sqrt(v)), float(s), float(c)) for name, v, s, c in
            zip(component_names(len(fit.columns)), fit.eigenvalues, shares, cum)]
    return spark.createDataFrame(
        rows, "component string, std double, variance_share double, cumulative_share double")


def pca_loadings(spark, fit: PcaFit) -> DataFrame:
    """Long table of attribute x component loadings."""
    names = component_names(len(fit.columns))
    rows = [(a, names[i], float(fit.loadings[r, i]))
            for r, a in enumerate(fit.columns) for i in range(len(names))]
    return spark.createDataFrame(rows, "attribute string, component string, loading double")


def scores(fit: PcaFit, k: int = 2) -> list[Column]:
    """Expressions for the first k component scores of centred rows."""
    out = []
    for i in range(k):
        expr = None
        for r, c in enumerate(fit.columns):
            term = (col(c) - F.lit(float(fit.means[r]))) * F.lit(float(fit.loadings[r, i]))
            expr = term if expr is None else expr + term
        out.append(expr.alias(f"pc{i + 1}"))
    return out
