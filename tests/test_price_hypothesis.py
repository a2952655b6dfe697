"""Nested logistic regressions on made-up outcomes whose likelihoods are known."""

from __future__ import annotations

import math

import pytest

from marketlens.operators.logistic import chi_square_tail, compare_models


def log_likelihood(*groups: tuple[int, int]) -> float:
    """Of groups given as (members, members with outcome 1), each with its own rate."""
    return sum(k * math.log(k / n) + (n - k) * math.log(1 - k / n) for n, k in groups if 0 < k < n)


def test_likelihoods_of_groups(spark):
    # Three groups; in the last nobody leaves, which no finite fit reaches.
    rows = [(int(i < leaves), float(group == 1), float(group == 2))
            for group, (n, leaves) in enumerate([(300, 90), (200, 120), (50, 0)]) for i in range(n)]
    df = spark.createDataFrame(rows, "y int, b double, c double").selectExpr(
        "*", "b + c + 1e6 both", "3 * b - c mix", "0.0D none").repartition(3)
    found = compare_models(df, "y", [[], ["b"], ["b", "c"], ["both", "mix", "b", "none", "c"]])
    assert [rank for _, rank in found] == [1, 2, 3, 3]
    expected = [log_likelihood((550, 210)), log_likelihood((350, 90), (200, 120)),
                *[log_likelihood((300, 90), (200, 120))] * 2]
    assert [value for value, _ in found] == pytest.approx(expected, abs=1e-4)


def test_a_perfect_split_has_no_loss(spark):
    df = spark.range(100).selectExpr("int(id > 40) y", "1000.0D * id x")
    assert compare_models(df, "y", [["x"]])[0] == (pytest.approx(0, abs=1e-4), 2)
    assert compare_models(df.limit(0), "y", [["x"]]) == [(0.0, 0)]


def test_chi_square_tail():
    for value, degrees in ((3.841459, 1), (5.991465, 2), (7.814728, 3), (11.0705, 5), (18.30704, 10)):
        assert chi_square_tail(value, degrees) == pytest.approx(0.05, rel=1e-5)
    assert chi_square_tail(0, 3) == 1
