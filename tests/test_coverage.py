"""Chosen sites against a plain search over great-circle distances."""

from __future__ import annotations

import numpy as np

from marketlens.operators.coverage import best_sites
from marketlens.plans import market


def kilometres(a, b):
    """Haversine distance on a sphere of radius 6371 km."""
    (x, y), (u, v) = np.radians(a), np.radians(b)
    half = np.sin((y - v) / 2) ** 2 + np.cos(y) * np.cos(v) * np.sin((x - u) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(min(half, 1.0)))


def searched(places, sites, reach):
    left, total, served, plan = list(places), len(places), 0, []
    while left and len(plan) < sites:
        near = {p: [q for q in left if kilometres(p, q) <= reach] for p in set(places)}
        site = min(near, key=lambda p: (-len(near[p]), p))
        served += len(near[site])
        plan.append((len(plan) + 1, *site, len(near[site]), 100.0 * served / total))
        left = [q for q in left if q not in near[site]]
    return plan


def found(spark, places, sites, reach):
    table = spark.createDataFrame(places, "longitude double, latitude double")
    return [tuple(r) for r in best_sites(table, sites, reach).orderBy("site").collect()]


def test_sites_match_a_plain_search(spark):
    draw = np.random.default_rng(4)
    places = [(round(float(x), 2), round(float(y), 2))
              for x, y in zip(draw.normal(-122, 0.5, 150), draw.normal(47, 0.4, 150))]
    places += places[:40]
    got, want = found(spark, places, 6, 25.0), searched(places, 6, 25.0)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert np.allclose([r[4] for r in got], [r[4] for r in want])


def test_reach_crosses_the_date_line_and_the_pole(spark):
    places = [(179.95, 0.0), (-179.95, 0.0), (0.0, 89.95), (180.0, 89.95), (40.0, 40.0)]
    assert found(spark, places, 10, 25.0) == [
        (1, -179.95, 0.0, 2, 40.0), (2, 0.0, 89.95, 2, 80.0), (3, 40.0, 40.0, 1, 100.0)]


def test_no_places_give_no_sites(spark):
    assert found(spark, [], 3, 25.0) == [] == found(spark, [(None, 1.0)], 3, 25.0)


def test_only_valid_points_are_places(spark):
    texts = ["POINT (-122.5 47.25)", "POINT (200 10)", "POINT (10 -91)", "POINT ()", "", None, "POINT (1 2 3)"]
    table = spark.createDataFrame([(t,) for t in texts], "vehicle_location string")
    assert [tuple(r) for r in market.vehicle_places(table).collect()] == [(-122.5, 47.25)]


def test_plan_over_registrations_matches_a_plain_search(spark, odd_dir):
    places = [tuple(r) for r in market.vehicle_places(market.clean_registrations(spark, odd_dir)).collect()]
    counts = {p: places.count(p) for p in set(places)}
    got = sorted(tuple(r) for r in market.charging_site_plan(spark, odd_dir).collect())
    left = dict(counts)
    for _, x, y, vehicles, _ in got:
        gain = {p: sum(n for q, n in left.items() if kilometres(p, q) <= 25) for p in counts}
        assert (x, y) == min(gain, key=lambda p: (-gain[p], p)) and vehicles == gain[x, y]
        left = {q: n for q, n in left.items() if kilometres((x, y), q) > 25}
    assert len(got) == 10 or not left
