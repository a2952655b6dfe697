"""Sums over weighted points, for fits that pass over the points again and again.

No task holds more than its own partition, and only sums leave it. Partitions
and their order follow from the points alone, so a fit repeats exactly however
its input was laid out, also after a lost partition is computed anew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import col
from marketlens.session import scratch_path

POINTS_PER_TASK = 100_000


def settled(points: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct points with their ``weight``, cached in a fixed layout; unpersist it after the fits.

    They are written once under the checkpoint folder, so a lost partition is
    read again, not computed from the source.
    """
    spark, path = points.sparkSession, scratch_path(points.sparkSession, "tables", "points", unique=True)
    order = [col(c) for c in cols]
    points.select(*[c.cast("double") for c in order], F.col("weight").cast("double")).write.parquet(path)
    data = spark.read.parquet(path)
    parts = 1 + data.count() // POINTS_PER_TASK
    # Spark knows a single partition as such, and then adds up its sums without a shuffle.
    laid_out = data.repartition(parts, *order) if parts > 1 else data.repartition(1)
    return laid_out.sortWithinPartitions(*order).cache()


def summed(points: DataFrame, sums: Callable[[np.ndarray, np.ndarray], dict[int, np.ndarray]]
           ) -> dict[int, np.ndarray]:
    """Adds up the flat array that ``sums(x, weight)`` gives for each fit, over all points."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            data = batch.to_numpy(float)
            for fit, found in sums(data[:, :-1], data[:, -1]).items():
                totals[fit] = totals.get(fit, 0.0) + found
        for fit, total in totals.items():
            yield pd.DataFrame({"fit": fit, "at": np.arange(len(total)), "v": total})

    # One value per partition, added in order of size: the same sum in any order of arrival.
    in_order = F.aggregate(F.array_sort(F.collect_list("v")), F.lit(0.0), lambda a, b: a + b)
    rows = (points.mapInPandas(partial, "fit int, at int, v double")
            .groupBy("fit", "at").agg(in_order.alias("v")).toPandas().sort_values(["fit", "at"]))
    return {int(fit): part["v"].to_numpy() for fit, part in rows.groupby("fit")}
