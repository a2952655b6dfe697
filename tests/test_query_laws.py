"""Laws that hold for the queries whose exact output depends on a fit or a sketch.

Each is checked against a brute-force computation over the same table.
"""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from marketlens.plans import churn_profile as cp
from marketlens.plans import market as mk
from marketlens.plans import survey as sv
from marketlens.sources import SURVEY_ATTRIBUTES as ATTRS


@pytest.fixture(scope="module")
def answers(spark, sf001):
    return sv.respondents(spark, sf001).toPandas()


def test_pca_matches_numpy(spark, sf001, answers):
    x = answers[ATTRS].to_numpy(float)
    values = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    summary = sv.survey_pca_summary(spark, sf001).toPandas()
    assert np.allclose(summary["std"] ** 2, values, atol=1e-9)
    assert summary.cumulative_share.iloc[-1] == pytest.approx(1.0)
    load = sv.survey_pca_loadings(spark, sf001).toPandas().pivot(
        index="attribute", columns="component", values="loading").loc[ATTRS]
    m = load[[f"PC{i}" for i in range(1, 12)]].to_numpy()
    assert np.allclose(m.T @ m, np.eye(11), atol=1e-8)
    scores = sv.survey_pca_scores(spark, sf001).toPandas()
    assert scores.pc1.mean() == pytest.approx(0.0, abs=1e-9)
    assert scores.pc1.var(ddof=1) == pytest.approx(values[0], rel=1e-6)


def test_kmeans_sweep_and_assignment(spark, sf001, answers):
    sweep = sv.survey_kmeans_sweep(spark, sf001).toPandas().sort_values("k")
    x = answers[ATTRS].to_numpy(float)
    assert sweep.wss.iloc[0] == pytest.approx(len(x) * x.var(axis=0).sum(), rel=1e-9)
    assert (np.diff(sweep.wss) <= 1e-6).all()
    seg = sv.survey_segment_assignment(spark, sf001).toPandas().merge(answers, on="respondent_id")
    centers = seg.groupby("segment")[ATTRS].mean().sort_index().to_numpy()
    d = np.sqrt(((seg[ATTRS].to_numpy(float)[:, None, :] - centers[None]) ** 2).sum(axis=2))
    assert np.allclose(d[np.arange(len(seg)), seg.segment - 1], seg.distance, atol=1e-9)
    assert (d.argmin(axis=1) + 1 == seg.segment).all()
    sizes = seg.segment.value_counts().sort_index().to_numpy()
    assert (np.diff(sizes) <= 0).all()


def test_stability_and_agreement_ranges(spark, sf001):
    stab = sv.bootstrap_segment_stability(spark, sf001).toPandas()
    assert len(stab) == 700 and (stab.ari <= 1 + 1e-12).all()
    agree = sv.segment_solution_agreement(spark, sf001).toPandas()
    assert len(agree) == 21 and agree.agreement.between(0, 1).all()
    rel = sv.segment_distance_stability(spark, sf001).toPandas()
    assert (rel.upper_whisker <= 1 + 1e-12).all() and (rel.q1 >= 0).all()


def test_bootstrap_weights_total_near_n(spark, sf001, answers):
    w = sv.survey_bootstrap_samples(spark, sf001).groupBy("replicate").agg(
        F.sum("weight").alias("w")).toPandas()
    assert len(w) == 100
    assert abs(w.w.mean() / len(answers) - 1) < 0.01


def test_mixture_queries(spark, sf001, answers):
    comp = sv.survey_mixture_segments(spark, sf001).toPandas()
    assert len(comp) == len(answers) and comp.component.between(1, 4).all()
    table = sv.kmeans_mixture_crosstab(spark, sf001).toPandas()
    assert len(table) == 16 and table.respondents.sum() == len(answers)
    compare = sv.mixture_log_likelihood_compare(spark, sf001).toPandas()
    assert sorted(compare.seed) == [0, 1] and compare.best.sum() == 1


def test_approximate_market_queries(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/registrations.parquet")
    n = len(raw)
    exact = raw.make.value_counts()
    approx = mk.top_makes_approx(spark, sf001).toPandas()
    for make, est in zip(approx.make, approx.estimate):
        assert abs(exact[make] - est) <= 0.001 * n
    tenth = exact.sort_values(ascending=False).iloc[min(9, len(exact) - 1)]
    must = set(exact[exact > tenth + 0.002 * n].index)
    assert must <= set(approx.make)
    distinct = raw.groupby(raw.county.fillna("<null>")).dol_vehicle_id.nunique()
    got = mk.distinct_vehicles_by_county_approx(spark, sf001).toPandas()
    for county, est in zip(got.county.fillna("<null>"), got.distinct_vehicles):
        true = distinct[county]
        assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_approximate_quantile_bounds(spark, sf001):
    acc = pd.read_parquet(f"{sf001}/accounts.parquet")
    got = cp.consumption_quantiles_approx(spark, sf001).toPandas()
    for r in got.itertuples():
        vals = acc[r.column].dropna().to_numpy()
        n = len(vals)
        assert r.n == n
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert (vals < v).sum() <= p * n + 0.01 * n
            assert (vals <= v).sum() >= p * n - 0.01 * n


def test_growth_fit_is_least_squares(spark, sf001):
    fit = mk.registration_growth_fit(spark, sf001).first()
    years = mk.registrations_by_model_year(spark, sf001).where("model_year <= 2023").toPandas()
    years = years.sort_values("model_year")
    x = (years.model_year - fit.first_year).to_numpy(float)
    y = years.vehicles.to_numpy(float)

    def sse(a, b):
        return float(((y - a * np.exp(b * x)) ** 2).sum())

    assert sse(fit.a, fit.b) == pytest.approx(fit.sse, rel=1e-9)
    for da, db in ((1e-3, 0), (-1e-3, 0), (0, 1e-5), (0, -1e-5)):
        assert sse(fit.a * (1 + da), fit.b + db) >= fit.sse
    forecast = mk.registration_growth_forecast(spark, sf001).where("kind = 'forecast'").toPandas()
    assert sorted(forecast.model_year) == list(range(2024, 2030))


def test_growth_fit_per_type(spark, sf001):
    fits = mk.registration_type_growth_fit(spark, sf001).toPandas()
    vehicles = mk.load_registrations(spark, sf001).toPandas()
    assert set(fits.ev_type) <= set(vehicles.electric_vehicle_type)
    for row in fits.itertuples():
        years = vehicles[(vehicles.electric_vehicle_type == row.ev_type)
                         & (vehicles.model_year <= 2023)].model_year.value_counts().sort_index()
        assert row.first_year == years.index.min() and row.periods == len(years)
        x = (years.index - row.first_year).to_numpy(float)
        sse = float(((years.to_numpy(float) - row.a * np.exp(row.b * x)) ** 2).sum())
        assert sse == pytest.approx(row.sse, rel=1e-9)
