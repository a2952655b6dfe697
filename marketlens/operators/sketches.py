"""Bounded-memory summaries: heavy hitters and distinct counts.

Both are mergeable: each partition builds a small summary and Spark merges
the summaries with an ordinary aggregation, so memory per task stays bounded
whatever the table size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import col


def _misra_gries(column: str, counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict = {}
        for pdf in batches:
            for value, n in pdf[column].value_counts(dropna=False).items():
                key = None if pd.isna(value) else value
                summary[key] = summary.get(key, 0) + int(n)
            if len(summary) > counters:
                # Subtract the (counters+1)-th largest count from every counter
                # and keep the positive ones (mergeable summary pruning).
                cut = sorted(summary.values(), reverse=True)[counters]
                summary = {k: v - cut for k, v in summary.items() if v > cut}
        yield pd.DataFrame({column: list(summary.keys()),
                            "estimate": pd.Series(list(summary.values()), dtype="int64")})
    return summarise


def heavy_hitters(df: DataFrame, column: str, k: int = 10, counters: int = 2000) -> DataFrame:
    """The k most frequent values with count estimates (Misra-Gries summaries).

    Each partition keeps at most ``counters`` counters; every estimate is a
    lower bound within n / (counters + 1) of the true count. The per-partition
    summaries are merged by summing, then ranked by estimate (ties by value).
    """
    field = df.schema[column]
    summaries = df.select(col(column)).mapInPandas(
        _misra_gries(column, counters),
        f"`{column}` {field.dataType.simpleString()}, estimate bigint")
    merged = summaries.groupBy(col(column)).agg(F.sum("estimate").alias("estimate"))
    top = merged.orderBy(F.col("estimate").desc(), col(column).asc()).limit(k)
    w = Window.orderBy(F.col("estimate").desc(), col(column).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def approx_distinct_by(df: DataFrame, group: str, value: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct count of ``value`` per group with HLL sketches.

    Sketches with 2^lg_k buckets have about 1.04 / 2^(lg_k / 2) relative
    error (0.8% at 14) and count small sets exactly; they merge across
    partitions, so only one sketch per group is shuffled.
    """
    return df.groupBy(col(group)).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(col(value), lg_k)).alias("distinct"))
