"""Mixtures of regressions and of Yes/No answers, fitted by expectation-maximisation.

Fits run on the table of distinct rows with their counts (`kmeans.pattern_table`),
which coded survey answers keep small however many respondents there are.
Each start is one Spark group, so the starts of a fit run in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import col

MOST_ROUNDS = 20_000
LEAST_SIGMA = 1e-3  # keeps the likelihood finite where a component fits all its rows exactly

LEAST_CHANCE = 1e-12  # keeps logarithms finite where all respondents of a class agree


def _weighed(logs: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, float]:
    """Each row's share of every component, and the log-likelihood of all rows."""
    top = logs.max(axis=1, keepdims=True)
    row = top[:, 0] + np.log(np.exp(logs - top).sum(axis=1))
    return np.exp(logs - row[:, None]), float(count @ row)


def _climbed(share: np.ndarray, count: np.ndarray, rise: float,
             fitted: Callable[[np.ndarray], dict], logs: Callable[..., np.ndarray]) -> tuple[dict, float]:
    """Rounds of EM from first shares until one raises the log-likelihood by less than ``rise``
    of its size."""
    before = -np.inf
    for _ in range(MOST_ROUNDS):
        found = fitted(share * count[:, None])
        share, total = _weighed(logs(**found), count)
        if total - before <= rise * abs(total):
            break
        before = total
    return found, total


# ---------------------------------------------------------------- regressions

@dataclass
class RegressionMixture:
    """Components by falling share: shares, coefficients (intercept first) and one deviation."""

    shares: np.ndarray
    coefficients: np.ndarray
    sigma: float
    log_likelihood: float


def regression_log_densities(x: np.ndarray, y: np.ndarray, shares: np.ndarray,
                             coefficients: np.ndarray, sigma: float) -> np.ndarray:
    """Log of share times density of ``y``, for each row and component."""
    with np.errstate(divide="ignore"):
        return (np.log(shares) - np.log(sigma) - 0.5 * np.log(2 * np.pi)
                - 0.5 * ((y[:, None] - x @ coefficients.T) / sigma) ** 2)


def climb_regressions(x: np.ndarray, y: np.ndarray, count: np.ndarray, k: int, start: int,
                      seed: int, rise: float = 1e-9) -> tuple[dict, float]:
    """One EM fit. Start 0 begins beside the single regression, so no fit kept is worse than it."""
    def fitted(held: np.ndarray) -> dict:
        gram = np.einsum("nk,ni,nj->kij", held, x, x)
        moment = np.einsum("nk,ni,n->ki", held, x, y)
        coefficients = np.stack([np.linalg.lstsq(g, m, rcond=None)[0] for g, m in zip(gram, moment)])
        rest = (held * (y[:, None] - x @ coefficients.T) ** 2).sum() / count.sum()
        return {"shares": held.sum(axis=0) / count.sum(), "coefficients": coefficients,
                "sigma": max(float(np.sqrt(rest)), LEAST_SIGMA)}

    draw = np.random.default_rng([seed, start])
    share = draw.dirichlet(np.full(k, 1000.0 if start == 0 else 0.5), len(x))
    return _climbed(share, count, rise, fitted,
                    lambda **found: regression_log_densities(x, y, **found))


def fit_regressions(patterns: DataFrame, features: Sequence[str], target: str, k: int = 2,
                    seed: int = 0, starts: int = 10) -> RegressionMixture | None:
    """A mixture of ``k`` linear regressions of ``target`` with a shared deviation.

    ``patterns`` holds each distinct row once with its ``weight``. The best of
    several starts is kept. Without rows there is none (None).
    """
    features = list(features)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows, start = rows.sort_values([*features, target]), int(rows["start"].iloc[0])
        x = np.column_stack([np.ones(len(rows)), rows[features].to_numpy(float)])
        found, total = climb_regressions(x, rows[target].to_numpy(float),
                                         rows["weight"].to_numpy(float), k, start, seed)
        return pd.DataFrame({"start": [start], "shares": [found["shares"]], "sigma": found["sigma"],
                             "coefficients": [found["coefficients"].ravel()], "total": total})

    fits = (patterns.select(*[col(c) for c in [*features, target]], "weight",
                            F.explode(F.sequence(F.lit(0), F.lit(starts - 1))).alias("start"))
            .groupBy("start").applyInPandas(
                fit, "start int, shares array<double>, sigma double, coefficients array<double>, "
                     "total double").collect())
    if not fits:
        return None
    best = max(fits, key=lambda f: (f.total, -f.start))
    order = np.argsort(-np.array(best.shares), kind="stable")
    return RegressionMixture(np.array(best.shares)[order],
                             np.array(best.coefficients).reshape(k, -1)[order], best.sigma, best.total)


# ---------------------------------------------------------------- Yes/No answers

@dataclass
class LatentClasses:
    """Classes by falling share: shares and each answer's probability of 1."""

    shares: np.ndarray
    chances: np.ndarray
    log_likelihood: float


def answer_log_chances(x: np.ndarray, shares: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log of share times probability of the answers, for each row and class."""
    yes, no = np.log(chances), np.log1p(-chances)
    return x @ (yes - no).T + no.sum(axis=1) + np.log(shares)


def climb_classes(x: np.ndarray, count: np.ndarray, share: np.ndarray,
                  rise: float = 5e-9) -> tuple[dict, float]:
    """One EM fit from each row's first share of every class."""
    def fitted(held: np.ndarray) -> dict:
        size = np.maximum(held.sum(axis=0), LEAST_CHANCE)
        chances = np.clip(held.T @ x / size[:, None], LEAST_CHANCE, 1 - LEAST_CHANCE)
        return {"shares": size / count.sum(), "chances": chances}

    return _climbed(share, count, rise, fitted, lambda **found: answer_log_chances(x, **found))


def fit_classes(patterns: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int = 0,
                starts: int = 10) -> dict[int, LatentClasses]:
    """Latent classes of 0/1 answers for each number of classes, the best of several starts each.

    Every fit but the first also starts from the one before it with its largest
    class split, so more classes are never less likely. Without rows there is
    no fit.
    """
    features, found = list(features), {}
    cached = patterns.select(*[col(c) for c in features], "weight",
                             F.explode(F.sequence(F.lit(0), F.lit(starts - 1))).alias("start")).cache()
    last: LatentClasses | None = None
    for k in sorted(ks):
        fits = cached.groupBy("start").applyInPandas(
            _class_fitter(features, k, seed, last),
            "start int, shares array<double>, chances array<double>, total double").collect()
        if not fits:
            break
        best = max(fits, key=lambda f: (f.total, -f.start))
        order = np.argsort(-np.array(best.shares), kind="stable")
        last = found[k] = LatentClasses(np.array(best.shares)[order],
                                        np.array(best.chances).reshape(k, -1)[order], best.total)
    cached.unpersist()
    return found


def _class_fitter(features: list[str], k: int, seed: int, last: LatentClasses | None):
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows, start = rows.sort_values(features), int(rows["start"].iloc[0])
        x, count = rows[features].to_numpy(float), rows["weight"].to_numpy(float)
        draw = np.random.default_rng([seed, k, start])
        if start == 0 and last is not None:
            held, _ = _weighed(answer_log_chances(x, last.shares, last.chances), count)
            part = held[:, :1] * draw.uniform(0.4, 0.6, (len(x), 1))
            extra = k - held.shape[1]
            first = np.column_stack([held[:, :1] - part, held[:, 1:], *[part / extra] * extra])
        else:
            first = draw.dirichlet(np.full(k, 0.5), len(x))
        found, total = climb_classes(x, count, first)
        return pd.DataFrame({"start": [start], "shares": [found["shares"]],
                             "chances": [found["chances"].ravel()], "total": [total]})

    return fit


def likeliest_class(fit: LatentClasses, features: Sequence[str]):
    """Column with the most likely class (from 1) of a row's answers."""
    shares, chances = fit.shares, fit.chances

    @F.pandas_udf("int")
    def label(answers: pd.DataFrame) -> pd.Series:
        return pd.Series(answer_log_chances(answers.to_numpy(float), shares, chances).argmax(axis=1) + 1)

    return label(F.struct(*[col(c) for c in features]))
