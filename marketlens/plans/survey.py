"""Segmentation of a brand-perception survey.

Respondents answer eleven Yes/No perception questions. The jobs here profile
the answers, reduce them with PCA, segment respondents with k-means and
Gaussian mixtures, and check how stable the segments are.

Fits run on the table of distinct answer patterns with their counts (at
most 2^11 rows, whatever the number of respondents); labels and distances
for every respondent are then one map pass with the centroids as literals.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from marketlens.functions import map_values
from marketlens.operators import distributions as dist
from marketlens.operators import bootstrap, encoding, kmeans, mixture, pca, profile
from marketlens.operators.parallel import spread
from marketlens.sources import SURVEY_ATTRIBUTES as ATTRS
from marketlens.sources import load_survey as _load_survey
from marketlens.session import absolute, checkpoint_root, input_fingerprint, scratch_path
from marketlens.sources import read_table, table_path, write_table
from marketlens.sources.loaders import like_number, survey_checked

SEED = 1234
RESTARTS = 10
SEGMENTS = 4
SWEEP_KS = range(1, 9)
REPLICATES = 100
# Visit answers in rising order of frequency.
VISIT_CODES = {"Never": 0, "Once or twice a year": 1, "Every few months": 2, "About monthly": 3,
               "About weekly": 4, "Several times a week": 5}
TEXT_COLUMNS = [*ATTRS, "Like", "VisitFrequency", "Gender"]


def respondents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete respondents, one row each, answers coded 1/0."""
    return _load_survey(spark, base_dir).valid


def load_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the respondents and the quarantine of incomplete ones; returns the respondents."""
    return _load_survey(spark, base_dir).written("respondents")


def survey_label_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text answer coded 0..n-1 in byte order of its distinct values."""
    raw = read_table(spark, base_dir, "survey_answers").distinct()
    coded = encoding.label_encode(raw, TEXT_COLUMNS)
    return coded.select("respondent_id", *TEXT_COLUMNS)


def like_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Respondents per liking level, plus a null row for unreadable answers."""
    return respondents(spark, base_dir).groupBy(F.col("like_n").alias("like")).agg(
        F.count(F.lit(1)).alias("respondents"))


def survey_attribute_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of Yes per perception attribute, also rounded to two decimals."""
    return profile.column_means(respondents(spark, base_dir), ATTRS)


# ---------------------------------------------------------------- PCA

def _pca(spark: SparkSession, base_dir: str) -> pca.PcaFit:
    return pca.fit_pca(respondents(spark, base_dir), ATTRS)


def survey_pca_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard deviation, variance share and cumulative share per component."""
    return pca.pca_summary(spark, _pca(spark, base_dir))


def survey_pca_loadings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loading of each attribute on each component."""
    return pca.pca_loadings(spark, _pca(spark, base_dir))


def survey_pca_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each respondent's coordinates on the first two components."""
    fit = _pca(spark, base_dir)
    return respondents(spark, base_dir).select("respondent_id", *pca.scores(fit, 2))


# ---------------------------------------------------------------- k-means

def kmeans_solutions(resp: DataFrame, ks, seed: int = SEED) -> DataFrame:
    """Best-of-ten k-means centroids for each k, fitted on answer patterns."""
    return kmeans.fit_kmeans(kmeans.pattern_table(resp, ATTRS), ATTRS, ks, seed, RESTARTS)


def saved_solutions(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """The k = 1..8 solutions for the survey in ``base_dir``, fitted once and saved.

    Every segment query uses these centroids, so the fit (a full scan and
    aggregation of the answers) runs once per input and seed; the table is
    written under the session's checkpoint folder, keyed by the input files.
    """
    source = table_path(base_dir, "survey_answers")
    key = "|".join([absolute(source), input_fingerprint(spark, source), str(seed),
                    str(RESTARTS), ",".join(map(str, SWEEP_KS))])
    path = os.path.join(checkpoint_root(spark), "models",
                        "kmeans_" + hashlib.sha1(key.encode()).hexdigest()[:16])
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        kmeans_solutions(respondents(spark, base_dir), SWEEP_KS, seed) \
            .write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)


def survey_kmeans_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-segment sum of squares of the best k-means solution for k = 1..8."""
    fits = saved_solutions(spark, base_dir)
    return fits.where(F.col("segment") == 1).select("k", "wss", "iterations", "converged")


def _centroids(spark: SparkSession, base_dir: str, ks, seed: int = SEED) -> dict[int, np.ndarray]:
    fits = saved_solutions(spark, base_dir, seed).where(F.col("k").isin(list(ks)))
    return kmeans.collect_centroids(fits, ATTRS)


def segment_centroids(spark: SparkSession, base_dir: str) -> np.ndarray:
    """Centroids of the four-segment solution, in segment order (4 x 11)."""
    return _centroids(spark, base_dir, [SEGMENTS])[SEGMENTS]


def _assign(resp: DataFrame, centers: np.ndarray) -> DataFrame:
    segment, distance = kmeans.nearest(ATTRS, centers)
    return resp.withColumns({"segment": segment, "distance": distance})


def segmented(spark: SparkSession, base_dir: str) -> DataFrame:
    """Respondents with their segment of the four-segment solution and its distance."""
    resp = respondents(spark, base_dir)
    return _assign(resp, _centroids(spark, base_dir, [SEGMENTS])[SEGMENTS])


def survey_segment_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment (1..4 by size) and distance to its centre for every respondent.

    The table is written under the session's checkpoint folder and read from there.
    """
    path = scratch_path(spark, "tables", "segments", unique=True)
    write_table(segmented(spark, base_dir).select("respondent_id", "segment", "distance"), path)
    return spark.read.parquet(path)


def _distances_long(resp: DataFrame, centers: dict[int, np.ndarray]) -> DataFrame:
    """Distance of each answer pattern in each solution, weighed by its respondents."""
    structs = []
    for k, c in sorted(centers.items()):
        _, d = kmeans.nearest(ATTRS, c)
        structs.append(F.struct(F.lit(k).alias("k"), d.alias("distance")))
    return kmeans.pattern_table(resp, ATTRS).select("weight", F.inline(F.array(*structs)))


def segment_distance_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of distance to the nearest centre for the 1- to 4-segment solutions."""
    resp = respondents(spark, base_dir)
    centers = _centroids(spark, base_dir, range(1, 5))
    long = _distances_long(resp, centers).where(F.col("distance") <= 1.0)
    ks = sorted(centers)
    return dist.grouped_histogram(long, "k", "distance", {k: 10 for k in ks},
                                  {k: (0.0, 1.0) for k in ks}, weight="weight").select(
        F.col("k").cast("int"), "bin", "bin_lo", "bin_hi", "count")


def segment_distance_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers of relative distance to the centre for 2 to 5 segments."""
    resp = respondents(spark, base_dir)
    centers = _centroids(spark, base_dir, range(2, 6))
    long = _distances_long(resp, centers)
    largest = {r["k"]: r["m"] for r in long.groupBy("k").agg(F.max("distance").alias("m"))
               .collect()}
    scale = dist.lookup(F.col("k"), {k: float(v) for k, v in largest.items()})
    rel = long.select("k", "weight", F.when(scale > 0, F.col("distance") / scale).otherwise(F.lit(0.0))
                      .alias("value"))
    return dist.box_stats_long(rel, "k", "value", weight="weight").withColumn("k", F.col("k").cast("int"))


def segment_solution_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of respondents with the same segment number in two solutions (2..8)."""
    resp = respondents(spark, base_dir)
    centers = _centroids(spark, base_dir, range(2, 9))
    labels = kmeans.pattern_table(resp, ATTRS).select("weight", *[
        kmeans.nearest(ATTRS, c)[0].alias(f"s{k}") for k, c in sorted(centers.items())])
    ks = sorted(centers)
    pairs = [(a, b) for i, a in enumerate(ks) for b in ks[i + 1:]]
    same = [F.sum(F.when(F.col(f"s{a}") == F.col(f"s{b}"), F.col("weight")).otherwise(0.0))
            for a, b in pairs]
    agg = labels.agg(*[(s / F.sum("weight")).alias(f"p{a}_{b}") for s, (a, b) in zip(same, pairs)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("k_a"), F.lit(b).alias("k_b"), F.col(f"p{a}_{b}").alias("agreement"))
        for a, b in pairs])))


def segment_information_criteria(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heuristic AIC, BIC and ICL of the k-means solutions with 2 to 8 segments."""
    fits = saved_solutions(spark, base_dir).where(F.col("k").between(2, 8))
    return kmeans.information_criteria(fits)


def kmeans_seed_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjusted Rand index between four-segment solutions from seeds 1234 and 0."""
    resp = respondents(spark, base_dir)
    first = _centroids(spark, base_dir, [SEGMENTS], SEED)[SEGMENTS]
    second = kmeans.collect_centroids(kmeans_solutions(resp, [SEGMENTS], 0), ATTRS)[SEGMENTS]
    labels = resp.select(kmeans.nearest(ATTRS, first)[0].alias("a"),
                         kmeans.nearest(ATTRS, second)[0].alias("b"))
    return kmeans.adjusted_rand_index(labels, "a", "b")


# ---------------------------------------------------------------- bootstrap

def survey_bootstrap_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    """One hundred bootstrap replicates as Poisson(1) weights, zero weights left out.

    A respondent's weight in a replicate depends only on the seed, the
    replicate number and the respondent id, so replicates repeat exactly on
    any partitioning.
    """
    resp = spread(respondents(spark, base_dir).select("respondent_id"))
    return bootstrap.samples(resp, "respondent_id", REPLICATES, SEED)


def _stability_groups(full_centers: dict[int, np.ndarray]):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        k, pdf = int(pdf["k"].iloc[0]), pdf.sort_values("group")
        x = pdf[ATTRS].to_numpy(dtype=float)
        w = pdf["weight"].to_numpy(dtype=float)
        count = pdf["count"].to_numpy(dtype=float)
        res = kmeans.kmeans_best(x, w, k, SEED, RESTARTS)
        replicate_labels = np.argmin(kmeans._sq_dist(x, res["centers"]), axis=1)
        full_labels = np.argmin(kmeans._sq_dist(x, full_centers[k]), axis=1)
        ari = kmeans.ari_from_labels(replicate_labels, full_labels, count)
        return pd.DataFrame({"k": [k], "replicate": [int(pdf["replicate"].iloc[0])],
                             "ari": [ari]})
    return fit


def bootstrap_segment_stability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjusted Rand index of each replicate's refit against the full-data solution.

    For every k in 2..8 and replicate: k-means is refitted on the replicate
    (respondents weighted by their bootstrap weight) and every original
    respondent is labelled by both the refit and the full-data solution.
    Tasks add up the weights per replicate and answer pattern, so the fits see
    at most 2^11 rows each; the 700 fits run as parallel groups.
    """
    full_centers = _centroids(spark, base_dir, range(2, 9))
    # A pattern's number has one bit per answer.
    number = sum((F.shiftleft(F.col(a), i) for i, a in enumerate(ATTRS)), F.lit(0))
    resp = spread(respondents(spark, base_dir).select("respondent_id", number.alias("pattern")))
    path = scratch_path(spark, "tables", "replicates", unique=True)
    bootstrap.group_weights(resp, "respondent_id", "pattern", 1 << len(ATTRS), REPLICATES, SEED).write.parquet(path)
    weights = spark.read.parquet(path)
    answers = [F.shiftright("group", i).bitwiseAND(1).alias(a) for i, a in enumerate(ATTRS)]
    grid = weights.where("replicate = 0").select(
        "group", *answers, F.col("weight").alias("count"),
        F.explode(F.sequence(F.lit(1), F.lit(REPLICATES))).alias("replicate"))
    data = (grid.join(weights, ["replicate", "group"], "left")
            .withColumn("weight", F.coalesce(F.col("weight"), F.lit(0.0)))
            .withColumn("k", F.explode(F.sequence(F.lit(2), F.lit(8)))))
    return data.groupBy("replicate", "k").applyInPandas(
        _stability_groups(full_centers), "k int, replicate int, ari double")


# ---------------------------------------------------------------- mixtures

def _mixture(resp: DataFrame, seed: int = SEED) -> mixture.MixtureFit:
    return mixture.fit_mixture(kmeans.pattern_table(resp, ATTRS), ATTRS, SEGMENTS, seed)


def survey_mixture_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-component Gaussian mixture; the hard component of every respondent."""
    resp = respondents(spark, base_dir)
    fit = _mixture(resp)
    return mixture.components(fit, resp).select("respondent_id", "component")


def mixture_log_likelihood_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean log-likelihood per respondent of two mixtures started from seeds 0 and 1."""
    resp = respondents(spark, base_dir)
    fits = mixture.fit_many(kmeans.pattern_table(resp, ATTRS), ATTRS, SEGMENTS, (0, 1))
    best = max(fits, key=lambda f: f.mean_log_likelihood).seed
    rows = [(f.seed, f.log_likelihood, f.mean_log_likelihood, f.iterations, f.seed == best)
            for f in fits]
    return spark.createDataFrame(rows, "seed int, log_likelihood double, "
                                       "mean_log_likelihood double, iterations int, best boolean")


def kmeans_mixture_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Respondents per (k-means segment, mixture component), zeros included."""
    seg = segmented(spark, base_dir)
    both = mixture.components(_mixture(seg), seg)
    levels = list(range(1, SEGMENTS + 1))
    return profile.crosstab(both, "segment", "component", levels, levels)


def mixture_subsegment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four k-means sub-segments of the largest mixture component, against the segments."""
    seg = segmented(spark, base_dir)
    both = mixture.components(_mixture(seg), seg).persist()
    largest = (both.groupBy("component").count()
               .orderBy(F.col("count").desc(), F.col("component").asc()).first()["component"])
    part = both.where(F.col("component") == largest)
    sub_centers = kmeans.collect_centroids(kmeans_solutions(part, [SEGMENTS]), ATTRS)[SEGMENTS]
    labelled = part.withColumn("subsegment", kmeans.nearest(ATTRS, sub_centers)[0])
    levels = list(range(1, SEGMENTS + 1))
    table = profile.crosstab(labelled, "subsegment", "segment", levels, levels)
    return table.select(F.lit(largest).cast("int").alias("component"), "subsegment", "segment",
                        "respondents")


def design_columns() -> list[str]:
    return [f"{a}_yes" for a in ATTRS]


def survey_design_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Intercept plus a Yes indicator per attribute (No is the baseline level)."""
    resp = respondents(spark, base_dir)
    return resp.select("respondent_id", F.lit(1.0).alias("intercept"),
                       *[F.col(a).cast("double").alias(f"{a}_yes") for a in ATTRS])


def survey_design_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-of-ten two-component mixture on the design matrix, with component sizes.

    The constant intercept is left out of the fit (it would make every
    covariance singular); it carries no information for the mixture.
    """
    design = survey_design_matrix(spark, base_dir)
    cols = design_columns()
    fit = mixture.best_mixture(kmeans.pattern_table(design, cols), cols, 2,
                               seeds=range(SEED, SEED + 10))
    labelled = mixture.components(fit, design)
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("respondents"))
    total = F.sum("respondents").over(Window.partitionBy())
    return sizes.select("component", "respondents",
                        (F.col("respondents") / total).alias("share"),
                        F.lit(fit.log_likelihood).alias("log_likelihood"),
                        F.lit(fit.seed).alias("seed"))


# ---------------------------------------------------------------- segment descriptions

def segment_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of Yes answers per attribute within each of the four segments."""
    seg = segmented(spark, base_dir)
    agg = seg.groupBy("segment").agg(F.count(F.lit(1)).alias("respondents"),
                                     *[F.avg(a).alias(a) for a in ATTRS])
    return agg.select("segment", "respondents", F.inline(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("share")) for a in ATTRS]))
    ).select("segment", "attribute", "respondents", "share")


def segment_descriptors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean visit-frequency, liking and gender codes and mean liking per segment."""
    raw = read_table(spark, base_dir, "survey_answers")
    deduped = raw.distinct()
    codes = encoding.level_codes(deduped, ["VisitFrequency", "Like", "Gender"])
    checked = survey_checked(raw)
    centers = _centroids(spark, base_dir, [SEGMENTS])[SEGMENTS]
    complete = checked.where(F.col("_bad_column").isNull()).select(
        *[F.when(F.col(a) == "Yes", 1).otherwise(0).alias(a) for a in ATTRS],
        "VisitFrequency", "Like", "Gender", like_number(F.col("Like")).alias("like_n"))
    coded = encoding.label_encode(complete, ["VisitFrequency", "Like", "Gender"], codes)
    seg = _assign(coded, centers)
    return seg.groupBy("segment").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.avg("VisitFrequency").alias("visit_code_mean"),
        F.avg("Like").alias("like_code_mean"),
        F.avg("like_n").alias("like_mean"),
        F.avg("Gender").alias("gender_code_mean"))


def segment_like_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Respondents per segment and liking level -5..5, zeros included."""
    seg = segmented(spark, base_dir).where(F.col("like_n").isNotNull())
    return profile.crosstab(seg.withColumnRenamed("like_n", "like"), "segment", "like",
                            list(range(1, SEGMENTS + 1)), list(range(-5, 6)))


def segment_gender_mosaic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segment share, gender share within segment and joint share."""
    seg = segmented(spark, base_dir).where(F.col("Gender").isNotNull())
    shares = profile.mosaic_shares(seg.withColumnRenamed("Gender", "gender"), "segment", "gender")
    return shares.select("segment", "gender", "respondents", "segment_share", "gender_share",
                         "joint_share")


# ---------------------------------------------------------------- what drives liking

def perception_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares effect of each perception on liking and on visits, others held equal.

    One row per outcome and term, the intercept included. Only sums per answer
    pattern (at most 2^11) leave the cluster. Without a unique solution the
    coefficients are null; the errors also with no more respondents than terms.
    """
    resp = respondents(spark, base_dir)
    long = resp.select(*ATTRS, F.inline(F.array(
        F.struct(F.lit("liking").alias("outcome"), F.col("like_n").alias("y")),
        F.struct(F.lit("visits").alias("outcome"), map_values(F.col("VisitFrequency"), VISIT_CODES).alias("y")))))
    sums = (long.where("y is not null").groupBy("outcome", *ATTRS)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("total"),
                 F.sum(F.col("y") * F.col("y")).alias("squares")).toPandas())
    rows = []
    for outcome in ("liking", "visits"):
        part = sums[sums["outcome"] == outcome]
        x = np.column_stack([np.ones(len(part)), part[ATTRS].to_numpy(float)])
        n, total, squares = (part[c].to_numpy(float) for c in ("n", "total", "squares"))
        terms, count = ["intercept", *ATTRS], int(n.sum())
        values = [(None, None, None)] * len(terms)
        if len(part) and np.linalg.matrix_rank(x) == len(terms):
            inverse = np.linalg.inv(x.T @ (x * n[:, None]))
            beta = inverse @ (x.T @ total)
            values = [(float(b), None, None) for b in beta]
            if count > len(terms):
                fitted = x @ beta
                rest = max(0.0, float((squares - 2 * fitted * total + n * fitted**2).sum()))
                errors = np.sqrt(np.diag(inverse) * rest / (count - len(terms)))
                values = [(float(b), float(e), float(b / e) if e else None)
                          for b, e in zip(beta, errors)]
        rows += [(outcome, t, *v, count) for t, v in zip(terms, values)]
    return spark.createDataFrame(rows, "outcome string, term string, coefficient double, "
                                       "std_error double, t_value double, respondents bigint")


def visit_answers_without_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit answers that no number of visits is known for, with their respondents."""
    resp = respondents(spark, base_dir).where(map_values(F.col("VisitFrequency"), VISIT_CODES).isNull())
    return resp.groupBy(F.col("VisitFrequency").alias("answer")).agg(
        F.count(F.lit(1)).alias("respondents"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables that state what the queries return.

def _like_sql(c: str = '"Like"') -> str:
    text = f"regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^\\+', '')"
    return f"CASE WHEN regexp_full_match({text}, '-?0*[0-5]') THEN TRY_CAST({text} AS INT) END"


LOAD_SURVEY_SQL = f"""
SELECT respondent_id,
       {", ".join(f"CAST({a} = 'Yes' AS INT) AS {a}" for a in ATTRS)},
       {_like_sql()} AS like_n, Age, VisitFrequency, Gender, submitted_at
FROM (SELECT DISTINCT * FROM survey_answers)
WHERE {" AND ".join(f"coalesce({a} IN ('Yes', 'No'), false)" for a in ATTRS)}
"""

SURVEY_LABEL_ENCODING_SQL = "WITH d AS (SELECT DISTINCT * FROM survey_answers)\nSELECT " + \
    ", ".join(["respondent_id"] + [
        f'CAST((SELECT count(DISTINCT x."{c}") FROM d x WHERE x."{c}" < d."{c}") AS INT) '
        f'+ CASE WHEN d."{c}" IS NULL THEN NULL ELSE 0 END AS "{c}"'
        for c in TEXT_COLUMNS]) + " FROM d"

LIKE_VALUE_COUNTS_SQL = f"""
SELECT like_n AS "like", count(*) AS respondents FROM ({LOAD_SURVEY_SQL}) GROUP BY like_n
"""

VISIT_ANSWERS_WITHOUT_CODE_SQL = f"""
SELECT VisitFrequency AS answer, count(*) AS respondents FROM ({LOAD_SURVEY_SQL})
WHERE VisitFrequency IS NULL OR VisitFrequency NOT IN ({", ".join(f"'{v}'" for v in VISIT_CODES)})
GROUP BY 1
"""

SURVEY_ATTRIBUTE_MEANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS attribute, count({a}) AS n, avg({a}) AS share, "
    f"round_even(avg({a}), 2) AS share_2dp FROM ({LOAD_SURVEY_SQL})" for a in ATTRS)


def _poisson_sql(u: str, max_k: int = 20) -> str:
    import math
    cdf, cases = 0.0, []
    for k in range(max_k + 1):
        cdf += math.exp(-1.0) / math.factorial(k)
        cases.append(f"WHEN {u} < {cdf!r} THEN {k}")
    return f"CASE {' '.join(cases)} ELSE {max_k + 1} END"


SURVEY_BOOTSTRAP_SAMPLES_SQL = f"""
WITH r AS (SELECT respondent_id FROM ({LOAD_SURVEY_SQL})),
d AS (SELECT CAST(rep AS INT) AS replicate, respondent_id,
             CAST(('0x' || substr(md5('{SEED}:' || rep || ':' || respondent_id), 1, 8)) AS UBIGINT)
             / 4294967296.0 AS u
      FROM r, range(1, {REPLICATES + 1}) t(rep))
SELECT replicate, respondent_id, CAST({_poisson_sql('u')} AS INT) AS weight FROM d
WHERE {_poisson_sql('u')} > 0
"""

SURVEY_DESIGN_MATRIX_SQL = f"""
SELECT respondent_id, 1.0 AS intercept,
       {", ".join(f"CAST({a} AS DOUBLE) AS {a}_yes" for a in ATTRS)}
FROM ({LOAD_SURVEY_SQL})
"""

SURVEY_DAILY_SUBMISSIONS_SQL = f"""
SELECT CAST(submitted_at AS DATE) AS day, count(*) AS respondents, avg(like_n) AS like_mean
FROM ({LOAD_SURVEY_SQL}) GROUP BY 1
"""
