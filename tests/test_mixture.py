"""Gaussian mixtures on planted groups of Yes/No answers."""

from __future__ import annotations

import numpy as np

from marketlens.operators.mixture import RIDGE, best_mixture, components, fit_many

COLS = ["a", "b", "c", "d"]


def planted(spark):
    """Two groups with opposite answers; one pattern in ten differs in the last answer."""
    rows = [(1, 1, 0, 0, 90), (1, 1, 0, 1, 10), (0, 0, 1, 1, 45), (0, 0, 1, 0, 5)]
    return spark.createDataFrame(rows, "a int, b int, c int, d int, weight long")


def test_planted_groups_are_found_without_collapse(spark):
    patterns = planted(spark)
    fit = best_mixture(patterns, COLS, 2, range(5))
    labels = {tuple(r)[:4]: r.component for r in components(fit, patterns).collect()}
    assert labels[1, 1, 0, 0] == labels[1, 1, 0, 1] != labels[0, 0, 1, 1] == labels[0, 0, 1, 0]
    assert np.allclose(sorted(fit.weights), [1 / 3, 2 / 3], atol=0.01)
    assert np.linalg.eigvalsh(fit.covariances).min() >= RIDGE * 0.999


def test_fits_do_not_depend_on_partitions(spark):
    one, many = (fit_many(planted(spark).repartition(n), COLS, 2, (0, 1)) for n in (1, 7))
    assert [f.log_likelihood for f in one] == [f.log_likelihood for f in many]


def test_many_partitions_give_the_fit_of_one(spark, monkeypatch):
    """Measurements that never repeat: sums of many partitions against those of a single one."""
    draw = np.random.default_rng(3)
    points = np.vstack([draw.normal(0, 1, (300, 2)), draw.normal(8, 1, (200, 2))])
    rows = spark.createDataFrame([(*map(float, p), 1) for p in points], "a double, b double, weight long")
    whole = fit_many(rows, ["a", "b"], 2, (5,))[0]
    monkeypatch.setattr("marketlens.operators.sums.POINTS_PER_TASK", 60)
    parted = fit_many(rows, ["a", "b"], 2, (5,))[0]
    for fit in (whole, parted):
        order = np.argsort(fit.means[:, 0])
        assert np.allclose(fit.weights[order], [0.6, 0.4], atol=0.01)
        for j, part in zip(order, (points[:300], points[300:])):
            assert np.allclose(fit.means[j], part.mean(axis=0), atol=0.05)
            assert np.allclose(fit.covariances[j], np.cov(part.T, bias=True), atol=0.05)
    assert np.isclose(whole.log_likelihood, parted.log_likelihood, rtol=1e-3)
