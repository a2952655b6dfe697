"""Campaign gains, forecast backtests and perception drivers against plain statements."""

from __future__ import annotations

import numpy as np
import pytest
from marketlens.operators.growth import fit_exponential
from marketlens.plans import market, survey


def test_backtest_uses_only_years_up_to_the_cutoff(spark, sf001):
    counts = {r.model_year: r.vehicles
              for r in market.registrations_by_model_year(spark, sf001).collect()}
    rows = market.growth_forecast_backtest(spark, sf001).collect()
    assert len(rows) == 21
    for row in rows:
        years = sorted(y for y in counts if y <= row.cutoff)
        a, b, *_ = fit_exponential(np.array(years) - years[0], np.array([counts[y] for y in years]))
        assert row.forecast == pytest.approx(a * np.exp(b * (row.model_year - years[0])), rel=1e-4)
        assert row.actual == counts.get(row.model_year, 0)


def test_perception_drivers_match_least_squares(spark, sf001):
    people = survey.respondents(spark, sf001).toPandas()
    people["visits"] = people["VisitFrequency"].map(survey.VISIT_CODES)
    found = survey.perception_drivers(spark, sf001).toPandas().set_index(["outcome", "term"])
    assert len(found) == 24
    for outcome, column in (("liking", "like_n"), ("visits", "visits")):
        known = people[people[column].notna()]
        x = np.column_stack([np.ones(len(known)), known[survey.ATTRS].to_numpy(float)])
        y = known[column].to_numpy(float)
        beta, rest, *_ = np.linalg.lstsq(x, y)
        errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * rest[0] / (len(y) - 12))
        rows = found.loc[outcome].loc[["intercept", *survey.ATTRS]]
        assert np.allclose(rows["coefficient"], beta) and np.allclose(rows["std_error"], errors)
        assert (rows["respondents"] == len(y)).all()
