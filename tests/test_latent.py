"""Mixtures of regressions and latent classes on planted groups, and their laws on the survey."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.operators import kmeans, latent
from marketlens.plans.survey import respondents
from marketlens.plans.survey_models import liking_regression_mixture, survey_latent_classes
from marketlens.sources import SURVEY_ATTRIBUTES as ATTRS


def test_two_planted_regressions_are_found(spark):
    # Made-up answers: 70% like for the first reason, 30% dislike for the second.
    draw = np.random.default_rng(1)
    x = draw.integers(0, 2, (6000, 3))
    second = draw.random(6000) < 0.3
    y = np.where(second, 3 - 4 * x[:, 1], -2 + 5 * x[:, 0]) + draw.normal(0, 0.4, 6000)
    rows = spark.createDataFrame(np.column_stack([x, y.round(1)]).tolist(), ["a", "b", "c", "y"])
    fit = latent.fit_regressions(kmeans.pattern_table(rows, ["a", "b", "c", "y"]), ["a", "b", "c"], "y")
    assert fit.shares == pytest.approx([0.7, 0.3], abs=0.02) and fit.sigma == pytest.approx(0.4, abs=0.02)
    assert fit.coefficients == pytest.approx(np.array([[-2, 5, 0, 0], [3, 0, -4, 0]]), abs=0.08)


def test_liking_mixture_keeps_its_laws(spark, sf001):
    rows = liking_regression_mixture(spark, sf001).orderBy("component").collect()
    data = respondents(spark, sf001).where("like_n is not null").select(*ATTRS, "like_n").toPandas()
    x = np.column_stack([np.ones(len(data)), data[ATTRS].to_numpy(float)])
    y, count = data["like_n"].to_numpy(float), np.ones(len(data))
    shares = np.array([r.share for r in rows])
    coefficients = np.array([[r.intercept, *(r[a] for a in ATTRS)] for r in rows])
    held, total = latent._weighed(latent.regression_log_densities(
        x, y, shares, coefficients, rows[0].sigma), count)
    assert [r.component for r in rows] == [1, 2] and shares[0] >= shares[1]
    assert shares.sum() == pytest.approx(1) and rows[0].sigma == rows[1].sigma
    assert [r.log_likelihood for r in rows] == pytest.approx([total] * 2, rel=1e-9)
    rest = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    single = -len(y) / 2 * (np.log(2 * np.pi * (rest @ rest) / len(y)) + 1)
    assert total >= single
    # One more round hardly raises it.
    beta = [np.linalg.lstsq(x * np.sqrt(h)[:, None], y * np.sqrt(h), rcond=None)[0] for h in held.T]
    sigma = np.sqrt(sum((h * (y - x @ b) ** 2).sum() for h, b in zip(held.T, beta)) / len(y))
    after = latent._weighed(latent.regression_log_densities(x, y, held.mean(axis=0), np.array(beta), sigma),
                            count)[1]
    assert -1e-9 * abs(total) <= after - total < 1e-6 * abs(total)


def test_planted_classes_are_found(spark):
    # Made-up answers of two kinds of respondents.
    draw = np.random.default_rng(2)
    kind = (draw.random(5000) < 0.4).astype(int)
    chances = np.array([[0.9, 0.9, 0.1, 0.2, 0.5], [0.1, 0.2, 0.9, 0.9, 0.5]])
    rows = spark.createDataFrame((draw.random((5000, 5)) < chances[kind]).astype(int).tolist(), list("abcde"))
    fit = latent.fit_classes(kmeans.pattern_table(rows, list("abcde")), list("abcde"), [2])[2]
    assert fit.shares == pytest.approx([0.6, 0.4], abs=0.03) and fit.chances == pytest.approx(chances, abs=0.04)
    labelled = rows.withColumn("label", latent.likeliest_class(fit, list("abcde"))).toPandas()["label"]
    assert (labelled == kind + 1).mean() > 0.95


def test_latent_classes_keep_their_laws(spark, sf001):
    found = survey_latent_classes(spark, sf001).toPandas()
    data = respondents(spark, sf001).select(*ATTRS).toPandas().to_numpy(float)
    before = -np.inf
    for k, part in found.sort_values(["k", "segment"]).groupby("k"):
        shares, chances = part["share"].to_numpy(), part[ATTRS].to_numpy()
        held, total = latent._weighed(latent.answer_log_chances(data, shares, chances), np.ones(len(data)))
        assert len(part) == k and shares.sum() == pytest.approx(1) and (np.diff(shares) <= 0).all()
        assert part["log_likelihood"].to_numpy() == pytest.approx([total] * k, rel=1e-9)
        assert part["bic"].iloc[0] == pytest.approx(-2 * total + (12 * k - 1) * np.log(len(data)))
        more = latent._weighed(latent.answer_log_chances(
            data, held.mean(axis=0), held.T @ data / held.sum(axis=0)[:, None]), np.ones(len(data)))[1]
        assert more - total < 1e-8 * abs(total) and total >= before
        before = total
    lowest = found.loc[found["bic"].idxmin(), "k"]
    assert (found["chosen"] == (found["k"] == lowest)).all()


def test_models_of_an_empty_survey(spark):
    none = spark.createDataFrame([], "a int, y int")
    assert latent.fit_regressions(kmeans.pattern_table(none, ["a", "y"]), ["a"], "y") is None
    assert latent.fit_classes(kmeans.pattern_table(none, ["a"]), ["a"], [2, 3]) == {}
