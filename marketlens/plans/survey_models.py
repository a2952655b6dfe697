"""Probability models of the survey: groups that like for different reasons, and answer segments."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import kmeans, latent
from marketlens.plans.survey import RESTARTS, SEED, respondents
from marketlens.session import scratch_path
from marketlens.sources import SURVEY_ATTRIBUTES as ATTRS
from marketlens.sources import write_table

CLASS_COUNTS = range(2, 9)


def liking_regression_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two hidden groups of respondents whose liking depends on different perceptions.

    One row per group, the larger first: its share, the deviation that both
    share, an intercept and the effect of each perception on liking, and the
    log-likelihood of all respondents. Unreadable liking is left out.
    """
    rows = respondents(spark, base_dir).where("like_n is not null")
    fit = latent.fit_regressions(kmeans.pattern_table(rows, [*ATTRS, "like_n"]), ATTRS, "like_n",
                                 k=2, seed=SEED, starts=RESTARTS)
    found = [] if fit is None else [
        (i, float(share), fit.sigma, *map(float, coefficients), fit.log_likelihood)
        for i, (share, coefficients) in enumerate(zip(fit.shares, fit.coefficients), 1)]
    return spark.createDataFrame(found, ", ".join(
        ["component int", *(f"{c} double" for c in
                            ["share", "sigma", "intercept", *ATTRS, "log_likelihood"])]))


def survey_latent_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments of the Yes/No answers for 2 to 8 classes, and how many the answers support.

    One row per number of classes and segment, the largest first: its share
    and each answer's probability; per number of classes the log-likelihood,
    its Bayesian information criterion and whether that is the lowest. Writes
    each respondent's most likely segment under the chosen number.
    """
    rows = respondents(spark, base_dir)
    patterns = kmeans.pattern_table(rows, ATTRS).cache()
    count = patterns.agg(F.sum("weight")).first()[0]
    fits = latent.fit_classes(patterns, ATTRS, CLASS_COUNTS, seed=SEED, starts=RESTARTS)
    patterns.unpersist()
    bic = {k: -2 * f.log_likelihood + ((len(ATTRS) + 1) * k - 1) * float(np.log(count))
           for k, f in fits.items()}
    chosen = min(bic, key=bic.get, default=None)
    if chosen:
        write_table(rows.select("respondent_id", latent.likeliest_class(fits[chosen], ATTRS).alias("segment")),
                    scratch_path(spark, "tables", "latent_segments", unique=True))
    found = [(k, i, float(share), *map(float, chances), fit.log_likelihood, bic[k], k == chosen)
             for k, fit in fits.items()
             for i, (share, chances) in enumerate(zip(fit.shares, fit.chances), 1)]
    return spark.createDataFrame(found, ", ".join(
        ["k int", "segment int", *(f"{c} double" for c in ["share", *ATTRS, "log_likelihood", "bic"]),
         "chosen boolean"]))
