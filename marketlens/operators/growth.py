"""Exponential growth fits per series, and forecasts from them.

Counts per (series, period) are an ordinary Spark aggregate. Each series is
then a few dozen points, fitted in its own group by ``applyInPandas``: many
series fit in parallel across executors and no series is collected to the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIT_FIELDS = ("first_year bigint, periods int, a double, b double, sse double, "
              "cov_aa double, cov_ab double, cov_bb double")


def fit_exponential(x: np.ndarray, y: np.ndarray, max_iter: int = 500,
                    tol: float = 1e-12) -> tuple[float, float, float, np.ndarray | None]:
    """Least-squares fit of y = a * exp(b x) on raw y (Levenberg-Marquardt).

    Starts from the log-linear regression and damps Gauss-Newton steps until
    the relative change of the residual sum of squares is below ``tol``.
    Returns a, b, the residual sum of squares and the parameter covariance
    inverse(J'J) * sse / (m - 2), which is None for m <= 2.
    """
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    pos = y > 0
    if pos.sum() >= 2 and np.ptp(x[pos]) > 0:
        b, log_a = np.polyfit(x[pos], np.log(y[pos]), 1)
        a = float(np.exp(log_a))
    else:
        a, b = float(max(y.mean(), 1e-9)), 0.0
    b = float(b)

    def sse_of(a_, b_):
        r = y - a_ * np.exp(b_ * x)
        return float(r @ r)

    lam = 1e-3
    sse = sse_of(a, b)
    converged = False
    for _ in range(max_iter):
        e = np.exp(b * x)
        r = y - a * e
        jac = np.column_stack([e, a * x * e])
        jtj = jac.T @ jac
        g = jac.T @ r
        improved = False
        for _ in range(60):
            step_matrix = jtj + lam * np.diag(np.diag(jtj))
            try:
                step = np.linalg.solve(step_matrix, g)
            except np.linalg.LinAlgError:
                lam *= 10.0
                continue
            a_new, b_new = a + step[0], b + step[1]
            sse_new = sse_of(a_new, b_new)
            if np.isfinite(sse_new) and sse_new <= sse:
                converged = (sse - sse_new) <= tol * max(sse, 1e-300) and \
                    abs(step[1]) <= 1e-12 * max(1.0, abs(b))
                a, b, sse = float(a_new), float(b_new), sse_new
                lam = max(lam / 10.0, 1e-15)
                improved = True
                break
            lam *= 10.0
        if not improved or converged:
            break
    m = len(x)
    cov = None
    if m > 2:
        e = np.exp(b * x)
        jac = np.column_stack([e, a * x * e])
        try:
            cov = np.linalg.inv(jac.T @ jac) * sse / (m - 2)
        except np.linalg.LinAlgError:
            cov = None
    return a, b, sse, cov


def _fit_group(keys: Sequence[str]):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        m = len(pdf)
        first = int(pdf["period"].iloc[0])
        out = {k: [pdf[k].iloc[0]] for k in keys}
        if m < 2:
            # A series needs two periods; return no row, with typed columns.
            out.update({"first_year": [first], "periods": [m], "a": [0.0], "b": [0.0],
                        "sse": [0.0], "cov_aa": [0.0], "cov_ab": [0.0], "cov_bb": [0.0]})
            return pd.DataFrame(out).iloc[:0]
        x = (pdf["period"].to_numpy() - first).astype(float)
        a, b, sse, cov = fit_exponential(x, pdf["count"].to_numpy(dtype=float))
        out.update({
            "first_year": [first], "periods": [m], "a": [a], "b": [b], "sse": [sse],
            "cov_aa": [None if cov is None else float(cov[0, 0])],
            "cov_ab": [None if cov is None else float(cov[0, 1])],
            "cov_bb": [None if cov is None else float(cov[1, 1])],
        })
        return pd.DataFrame(out)
    return fit


def fit_growth(counts: DataFrame, period: str, count: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit ``count = a * exp(b * (period - first period))`` per series.

    ``counts`` holds one row per (by..., period) with a positive count;
    absent periods are missing points, not zeros. Returns one row per series
    with at least two periods: by..., first_year, periods, a, b, sse and the
    covariance entries (null for two periods).
    """
    by = list(by)
    data = counts.select(*by, F.col(period).cast("bigint").alias("period"),
                         F.col(count).cast("double").alias("count"))
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}"
                        for f in data.schema.fields if f.name in by] + [FIT_FIELDS])
    if by:
        return data.groupBy(*by).applyInPandas(_fit_group(by), schema)
    # One series: still fitted on an executor, never on the driver.
    return data.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(
        lambda pdf: _fit_group([])(pdf.drop(columns=["_all"])), schema)


def forecast_growth(fits: DataFrame, start: int, end: int, by: Sequence[str] = (),
                    period: str = "model_year") -> DataFrame:
    """Evaluate each fitted curve on periods ``start..end``: kind 'forecast'."""
    by = list(by)
    return fits.select(*by, "a", "b", "first_year",
                       F.explode(F.sequence(F.lit(start), F.lit(end))).alias("_p")).select(
        *by, F.col("_p").cast("bigint").alias(period), F.lit("forecast").alias("kind"),
        (F.col("a") * F.exp(F.col("b") * (F.col("_p") - F.col("first_year")))).alias("value"))
