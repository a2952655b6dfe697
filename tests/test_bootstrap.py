"""Bootstrap weights: the digests behind them, and their sums per group."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from marketlens.functions import md5_uniform, poisson1_quantile
from marketlens.operators import bootstrap

# Made-up keys of every length, below zero, repeated and missing.
KEYS = [0, 7, 7, -3, None, *(10 ** n + n for n in range(1, 19)), 2 ** 63 - 1, -2 ** 63]


def test_digests_equal_those_of_hashlib():
    for size in (1, 9, 20):
        ends = np.random.default_rng(size).integers(48, 58, (50, size), np.uint8)
        for prefix in (b"", b"1234:100:", b"x" * (55 - size)):
            found = bootstrap.md5_starts(prefix, ends)
            assert found.tolist() == [int(hashlib.md5(prefix + e.tobytes()).hexdigest()[:8], 16) for e in ends]


def test_samples_hold_each_drawn_row_with_its_weight(spark):
    rows = spark.createDataFrame([(k,) for k in KEYS], "id long")
    weight = poisson1_quantile(md5_uniform("5:", F.col("replicate"), ":", F.col("id")))
    expected = (rows.crossJoin(spark.range(1, 31).select(F.col("id").cast("int").alias("replicate")))
                .select("replicate", "id", weight.alias("weight")).where("weight > 0"))
    found = bootstrap.samples(rows.repartition(3), "id", 30, 5)
    assert found.count() == expected.count() > 300
    assert found.exceptAll(expected).isEmpty()
    # The plan computes no digest row by row: a filter on it would do so several times over.
    assert "md5" not in found._jdf.queryExecution().executedPlan().toString()


def test_group_weights_add_up_the_samples(spark):
    rows = spark.range(500).select("id", (F.col("id") % 3).cast("int").alias("part"))
    found = {(r[0], r[1]): r[2] for r in bootstrap.group_weights(rows, "id", "part", 4, 6, 5).collect()}
    expected = {(0, p): n for p, n in enumerate((167, 167, 166))}
    for r in bootstrap.samples(rows, "id", 6, 5).collect():
        at = r.replicate, r.id % 3
        expected[at] = expected.get(at, 0) + r.weight
    assert found == expected
