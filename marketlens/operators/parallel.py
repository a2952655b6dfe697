"""Spreading compact inputs before steps that multiply rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores before a row-multiplying step.

    Adaptive execution packs small shuffle outputs into few partitions, so a
    following expansion (a grid per value, a hundred replicates per row)
    would run in a handful of tasks. An explicit partition count is kept as
    given, and only the few columns projected before the call move.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
