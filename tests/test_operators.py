"""Operators on small made-up inputs with answers worked out by hand."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.functions import log10p1, md5_uniform, months_from, poisson1_quantile, tenure_years
from marketlens.operators import (
    distributions,
    growth,
    kmeans,
    prices,
    profile,
    sketches,
)


def close(a, b, tol=1e-6):
    return a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def values_df(spark, values, name="x"):
    return spark.createDataFrame([(float(v) if v is not None else None,) for v in values],
                                 f"{name} double")


def test_describe_interpolates_quartiles(spark):
    row = profile.describe(values_df(spark, [1, 2, 3, 10]), ["x"]).first()
    assert row["count"] == 4 and close(row["mean"], 4.0) and close(row["std"], 4.082483)
    assert [row["q25"], row["q50"], row["q75"]] == [1.75, 2.5, 4.75]


def test_describe_empty_and_single_value(spark):
    empty = profile.describe(values_df(spark, [None, None]), ["x"]).first()
    assert empty["count"] == 0 and empty["mean"] is None and empty["q50"] is None
    single = profile.describe(values_df(spark, [7.0]), ["x"]).first()
    assert single["std"] is None and single["q25"] == 7.0


def test_histogram_last_bin_closed(spark):
    rows = distributions.histogram(values_df(spark, [0, 1, 2, 3, 10]), "x", bins=5) \
        .orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 2, 0, 0, 1]


def test_histogram_constant_column_is_widened(spark):
    rows = distributions.histogram(values_df(spark, [5, 5, 5]), "x", bins=2).orderBy("bin") \
        .collect()
    assert rows[0]["bin_lo"] == 4.5 and rows[-1]["bin_hi"] == 5.5
    assert sum(r["count"] for r in rows) == 3


def test_box_stats_and_outliers(spark):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([1, 2, 3, 4, 100])],
                               "id string, x double")
    row = distributions.box_stats(df, ["x"]).first()
    assert (row["q1"], row["median"], row["q3"]) == (2.0, 3.0, 4.0)
    assert (row["lower_whisker"], row["upper_whisker"], row["outliers"]) == (1.0, 4.0, 1)
    out = distributions.box_outliers(df, "id", ["x"]).collect()
    assert [(r["value"], r["side"]) for r in out] == [(100.0, "high")]


def test_dotted_and_spaced_column_names(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, None)], "`PM2.5` double, `road tax` double")
    info = {r["column"]: r["non_null"] for r in profile.table_info(df).collect()}
    assert info == {"PM2.5": 2, "road tax": 1}
    stats = {r["column"]: r["max"] for r in profile.describe(df, ["PM2.5", "road tax"]).collect()}
    assert stats == {"PM2.5": 3.0, "road tax": 2.0}


def test_nan_counts_as_missing(spark):
    df = values_df(spark, [1.0, float("nan"), None])
    assert profile.null_counts(df).first()["nulls"] == 2


def test_tenure_and_months(spark):
    df = spark.createDataFrame([(d,) for d in [365, 366, 1461]], "d int").select(
        tenure_years(F.to_date(F.lit("2000-01-01")),
                     F.date_add(F.to_date(F.lit("2000-01-01")), F.col("d"))).alias("t"))
    assert [r["t"] for r in df.collect()] == [0, 1, 4]
    ref = F.to_date(F.lit("2016-01-01"))
    months = spark.createDataFrame([(d,) for d in [30, 31, 365, -30, -31]], "d int").select(
        months_from(ref, F.date_sub(ref, F.col("d"))).alias("m"))
    assert [r["m"] for r in months.collect()] == [0, 1, 11, 0, -1]


def test_log10p1(spark):
    rows = values_df(spark, [0, 9, 99, -1]).select(log10p1(F.col("x")).alias("y")).collect()
    assert [r["y"] for r in rows[:3]] == [0.0, 1.0, 2.0] and rows[3]["y"] is None


def test_summaries_of_weighted_points_equal_those_of_rows(spark):
    rows = spark.range(997).selectExpr("id % 3 g", "cast(id * id % 17 as double) v")
    points = rows.groupBy("g", "v").agg(F.count("*").cast("double").alias("w"))
    plain, weighted = (sorted(map(tuple, distributions.box_stats_long(*args).collect())) for args in
                       ((rows, "g", "v"), (points, "g", "v", 1.5, "w")))
    assert plain == weighted
    shape = ({g: 4 for g in range(3)}, {g: (0.0, 16.0) for g in range(3)})
    plain, weighted = (sorted(map(tuple, distributions.grouped_histogram(*args).collect())) for args in
                       ((rows, "g", "v", *shape), (points, "g", "v", *shape, None, "w")))
    assert plain == weighted


def test_density_reaches_the_whole_grid(spark):
    values = np.concatenate([np.zeros(400), np.arange(50) / 50, [1000.0]])
    df = spark.createDataFrame([("a", float(v)) for v in values], "g string, v double")
    found = {r.point: (r.x, r.density) for r in distributions.kernel_density(df, "g", "v", points=30).collect()}
    h = values.std(ddof=1) * len(values) ** -0.2 / 1
    grid = np.linspace(0, 1000, 30)
    want = np.exp(-0.5 * ((grid[:, None] - values) / h) ** 2).sum(axis=1) / len(values) / h / np.sqrt(2 * np.pi)
    assert [found[i + 1][0] for i in range(30)] == pytest.approx(grid)
    assert [found[i + 1][1] for i in range(30)] == pytest.approx(want, rel=1e-9, abs=1e-300)


def test_correlations_of_large_values_over_partitions(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(600, 1)) + draw.normal(size=(600, 3)) + [1e6, -1e6, 0]
    x = x[x[:, 0].argsort()]
    df = spark.createDataFrame([[*map(float, r), 0.1 + 0.2] for r in x], ["a", "b", "c", "same"])
    found = {(r.a, r.b): r.r for r in profile.correlation_matrix(df.repartition(7)).collect()}
    want = np.corrcoef(x.T)
    for i, a in enumerate("abc"):
        assert [found[a, b] for b in "abc"] == pytest.approx(list(want[i]), rel=1e-7)
        assert found[a, "same"] is None and found["same", "same"] is None


def test_first_last_delta_and_signed_monthly_max(spark):
    # Made-up price rows: one customer, four months, the first and last empty.
    rows = [("c", "2015-01-01", None, None), ("c", "2015-02-01", 5.0, 10.0),
            ("c", "2015-03-01", 8.0, 9.0), ("c", "2015-04-01", None, None)]
    df = spark.createDataFrame(rows, "id string, d string, op double, pk double").select(
        "id", F.to_date("d").alias("price_date"), F.col("op").alias("price_off_peak_var"),
        F.col("pk").alias("price_peak_var"), *[F.lit(None).cast("double").alias(p) for p in
                                               ["price_mid_peak_var", "price_off_peak_fix",
                                                "price_peak_fix", "price_mid_peak_fix"]])
    row = prices.customer_price_features(df).first()
    assert row["offpeak_diff_dec_january_energy"] == 3.0
    assert row["offpeak_diff_dec_january_power"] is None
    # Monthly spreads -5 and -1: the signed maximum is -1.
    assert row["off_peak_peak_var_max_monthly_diff"] == -1.0
    assert row["off_peak_peak_var_mean_diff"] == pytest.approx(6.5 - 9.5)


def test_growth_fit_recovers_curves():
    a, b, sse, cov = growth.fit_exponential(np.arange(5), np.array([3, 6, 12, 24, 48.0]))
    assert a == pytest.approx(3.0, rel=1e-6) and b == pytest.approx(math.log(2), rel=1e-6)
    a, b, _, _ = growth.fit_exponential(np.arange(5), np.array([1, 5, 6, 20, 60.0]))
    assert a == pytest.approx(0.79617, abs=1e-4) and b == pytest.approx(1.08011, abs=1e-4)
    _, _, _, cov2 = growth.fit_exponential(np.arange(2), np.array([1.0, 2.0]))
    assert cov2 is None


def test_growth_fit_per_series_on_spark(spark):
    rows = [("a", 2000 + i, float(3 * 2 ** i)) for i in range(5)] + [("b", 2001, 4.0)]
    df = spark.createDataFrame(rows, "s string, year bigint, n double")
    fits = {r["s"]: r for r in growth.fit_growth(df, "year", "n", by=["s"]).collect()}
    assert set(fits) == {"a"} and fits["a"]["first_year"] == 2000
    assert fits["a"]["b"] == pytest.approx(math.log(2), rel=1e-6)


def test_poisson_quantile(spark):
    us = [0.0, math.exp(-1) - 1e-9, math.exp(-1) + 1e-9, 0.9999999]
    got = spark.createDataFrame([(u,) for u in us], "u double").select(
        poisson1_quantile(F.col("u")).alias("w")).collect()
    assert [r["w"] for r in got][:3] == [0, 0, 1] and got[3]["w"] >= 6


def test_md5_uniform_independent_of_partitioning(spark):
    df = spark.range(200).select(F.col("id").cast("string").alias("k"))
    a = {r["k"]: r["u"] for r in df.select("k", md5_uniform("s:", F.col("k")).alias("u"))
         .collect()}
    b = {r["k"]: r["u"] for r in df.repartition(7).select("k", md5_uniform("s:", F.col("k"))
                                                          .alias("u")).collect()}
    assert a == b


def test_weighted_kmeans_cost():
    x = np.array([[0.0], [2.0], [100.0]])
    res = kmeans.kmeans_best(x, np.array([3.0, 1.0, 1.0]), 2, seed=1, restarts=5)
    assert res["wss"] == pytest.approx(3.0)


def test_kmeans_recovers_planted_segments(spark):
    rng = np.random.default_rng(0)
    centers = np.array([[0, 0, 0, 0], [1, 1, 0, 0], [0, 0, 1, 1]])
    labels = rng.integers(0, 3, 600)
    pts = centers[labels]
    df = spark.createDataFrame([tuple(map(int, p)) for p in pts], "a int, b int, c int, d int")
    cols = ["a", "b", "c", "d"]
    fits = kmeans.fit_kmeans(kmeans.pattern_table(df, cols), cols, [3], seed=3, restarts=4)
    found = kmeans.collect_centroids(fits, cols)[3]
    got = np.argmin(((pts[:, None, :] - found[None]) ** 2).sum(axis=2), axis=1)
    assert kmeans.ari_from_labels(got, labels, np.ones(len(labels))) == pytest.approx(1.0)
    sizes = [r["size"] for r in fits.orderBy("segment").collect()]
    assert sizes == sorted(sizes, reverse=True)


def test_kmeans_over_partitions_matches_lloyd_in_memory(spark, monkeypatch):
    monkeypatch.setattr("marketlens.operators.sums.POINTS_PER_TASK", 50)
    draw = np.random.default_rng(2)
    points = np.vstack([draw.normal(c, 0.5, (80, 2)) for c in (0, 5, 10)])
    table = spark.createDataFrame([(*map(float, p), float(1 + i % 3)) for i, p in enumerate(points)],
                                  "a double, b double, weight double")
    fits = kmeans.fit_kmeans(table, ["a", "b"], [1, 3], seed=1, restarts=4)
    weight = np.array([1.0 + i % 3 for i in range(len(points))])
    for k, found in kmeans.collect_centroids(fits, ["a", "b"]).items():
        best = kmeans.kmeans_best(points, weight, k, seed=9)
        assert np.allclose(found, best["centers"])
        assert fits.where(f"k = {k}").first()["wss"] == pytest.approx(best["wss"])


def test_kmeans_with_few_or_no_points(spark):
    table = spark.createDataFrame([(0.0, 2), (4.0, 1), (9.0, 0)], "x double, weight long")
    fits = kmeans.fit_kmeans(table, ["x"], [3], restarts=2).toPandas()
    assert set(fits.x) == {0.0, 4.0} and fits["size"].sum() == 3 and (fits.wss == 0).all()
    assert kmeans.fit_kmeans(table.limit(0), ["x"], [1, 2]).count() == 0


def test_adjusted_rand_index(spark):
    df = spark.createDataFrame([(0, 1, 0), (0, 1, 1), (1, 0, 0), (1, 0, 1)], "a int, b int, c int")
    assert kmeans.adjusted_rand_index(df, "a", "b").first()["ari"] == pytest.approx(1.0)
    assert kmeans.adjusted_rand_index(df, "a", "c").first()["ari"] == pytest.approx(-0.5)
    ones = np.ones(4)
    assert kmeans.ari_from_labels(np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1]), ones) \
        == pytest.approx(-0.5)


def test_information_criteria(spark):
    # Points 0, 2, 10, 12 with centroids 1 and 11: wss 4, two segments of two.
    fits = spark.createDataFrame([(2, 1, 2.0, 4.0, 3, True), (2, 2, 2.0, 4.0, 3, True)],
                                 "k int, segment int, size double, wss double, iterations int, "
                                 "converged boolean")
    row = kmeans.information_criteria(fits).first()
    assert row["aic"] == pytest.approx(12.0) and row["bic"] == pytest.approx(10.772589)
    assert row["icl"] == pytest.approx(10.079442)


def test_nearest_centroid_ties_go_low(spark):
    df = spark.createDataFrame([(0.5,), (0.0,)], "x double")
    seg, dist = kmeans.nearest(["x"], np.array([[0.0], [1.0]]))
    rows = df.select(seg.alias("s"), dist.alias("d")).collect()
    assert [(r["s"], r["d"]) for r in rows] == [(1, 0.5), (1, 0.0)]


def test_correlation_matrix_pairwise_complete(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=50)
    y = 2 * x + rng.normal(size=50)
    rows = [(float(a), float(b) if i % 7 else None, 1.0) for i, (a, b) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x double, y double, const double")
    got = {(r["a"], r["b"]): (r["r"], r["n"]) for r in profile.correlation_matrix(df).collect()}
    mask = np.array([i % 7 != 0 for i in range(50)])
    want = np.corrcoef(x[mask], y[mask])[0, 1]
    assert got[("x", "y")][0] == pytest.approx(want, rel=1e-9)
    assert got[("y", "x")] == got[("x", "y")] and got[("x", "y")][1] == mask.sum()
    assert got[("x", "x")][0] == 1.0 and got[("const", "x")][0] is None


def test_heavy_hitters_error_bound(spark):
    rng = np.random.default_rng(2)
    values = rng.zipf(1.6, 5000) % 300
    df = spark.createDataFrame([(f"m{v}",) for v in values], "make string").repartition(6)
    counters = 20
    truth = {}
    for v in values:
        truth[f"m{v}"] = truth.get(f"m{v}", 0) + 1
    got = {r["make"]: r["estimate"] for r in
           sketches.heavy_hitters(df, "make", k=5, counters=counters).collect()}
    n = len(values)
    for make, est in got.items():
        assert truth[make] - n / (counters + 1) <= est <= truth[make]
    true_top = sorted(truth.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert true_top[0][0] in got


def test_approx_quantile_rank_bounds(spark):
    rng = np.random.default_rng(3)
    vals = rng.exponential(size=4000)
    df = values_df(spark, vals)
    row = distributions.approx_quantiles(df, ["x"]).first()
    n = len(vals)
    for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        v = row[key]
        assert (vals < v).sum() <= p * n + 0.01 * n and (vals <= v).sum() >= p * n - 0.01 * n
        assert v in set(vals)


def test_frequency_ranks_tie_break(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "ch string")
    got = [(r["value"], r["rank"]) for r in
           profile.frequency_ranks(df, ["ch"]).orderBy("rank").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3)]


def test_exact_quantiles_by_selection(spark, monkeypatch):
    from marketlens.operators import quantiles

    rng = np.random.default_rng(4)
    a = np.concatenate([np.zeros(300), rng.lognormal(size=700)])
    b = rng.integers(0, 5, 500).astype(float)
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b] + [("c", 2.5)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    # Tiny limits force several bucket passes before the window selection.
    monkeypatch.setattr(quantiles, "SELECT_LIMIT", 7)
    assert len(a) > 7 and len(b) > 7
    monkeypatch.setattr(quantiles, "APPROX_ACCURACY", 10)
    got = quantiles.exact_quantiles(df, "g", "v", (0.25, 0.5, 0.75, 0.9))
    for g, vals in (("a", a), ("b", b), ("c", np.array([2.5]))):
        assert got[g]["n"] == len(vals)
        for p in (0.25, 0.5, 0.75, 0.9):
            assert got[g][p] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)
