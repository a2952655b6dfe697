"""Exact quantiles by distributed selection, in bounded memory.

Linear-interpolated quantiles need the values at ranks floor((n-1)p) and the
one after, per group. Instead of holding each group's values in one task,
the order statistics are found by narrowing a value bracket around each
target rank:

1. ``percentile_approx`` (bounded summaries) gives a first bracket per target
   that holds only a small share of the rows;
2. each refinement pass counts the rows of every bracket in ``BUCKETS``
   equal-width buckets with one map-side-combined aggregate, and keeps the
   bucket holding the target rank;
3. once a bracket holds at most ``SELECT_LIMIT`` rows (or a single value),
   a window ordered within that bracket alone picks the row at the rank.

The targets (group, rank, bracket) form a small table, broadcast to every
task: its size is bounded by groups x quantiles x 2. Each row meets only
the targets of its own group. Every pass is one scan whose shuffle carries
at most targets x buckets partial counts per task, so memory never depends
on the group size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024
SELECT_LIMIT = 200_000
APPROX_ACCURACY = 10_000


def _targets_table(long: DataFrame, group: str, targets: list[dict], ids: list[int]):
    key_type = long.schema[group].dataType.simpleString()
    rows = [(i, targets[i]["group"], float(targets[i]["lo"]), float(targets[i]["hi"]),
             int(targets[i]["rank"] - targets[i].get("below", 0) + 1)) for i in ids]
    table = long.sparkSession.createDataFrame(
        rows, f"_t int, _g {key_type}, _lo double, _hi double, _offset int")
    return F.broadcast(table)


def _in_group(long: DataFrame, group: str, value: str, table) -> DataFrame:
    """Each row paired with the targets of its group (a broadcast hash join)."""
    return long.join(table, F.col(group) == F.col("_g")).select(
        F.col(value).alias("v"), "_t", "_lo", "_hi", "_offset")


def _in_bracket(long: DataFrame, group: str, value: str, table) -> DataFrame:
    paired = _in_group(long, group, value, table)
    return paired.where((F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi")))


def _rank_counts(long: DataFrame, group: str, value: str, targets: list[dict],
                 ids: list[int]) -> dict[int, tuple[int, int]]:
    """Per target: rows strictly below its bracket, and rows inside it."""
    paired = _in_group(long, group, value, _targets_table(long, group, targets, ids))
    rows = paired.groupBy("_t").agg(
        F.count_if(F.col("v") < F.col("_lo")).alias("below"),
        F.count_if((F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi"))).alias("inside"),
    ).collect()
    out = {i: (0, 0) for i in ids}
    out.update({r["_t"]: (r["below"], r["inside"]) for r in rows})
    return out


def _select(long: DataFrame, group: str, value: str, targets: list[dict],
            ids: list[int]) -> dict[int, float]:
    """The value at each target's rank, from brackets of at most SELECT_LIMIT rows."""
    inside = _in_bracket(long, group, value, _targets_table(long, group, targets, ids))
    # Each window partition is one bracket of bounded size.
    ranked = inside.withColumn("_r", F.row_number().over(
        Window.partitionBy("_t").orderBy("v")))
    picked = ranked.where(F.col("_r") == F.col("_offset")).select("_t", "v").collect()
    return {r["_t"]: r["v"] for r in picked}


def _refine(long: DataFrame, group: str, value: str, targets: list[dict],
            ids: list[int]) -> None:
    """Shrink each bracket to the equal-width bucket that holds its rank.

    The largest value has a bucket of its own, so every pass shrinks the
    bracket, even one too narrow to be divided.
    """
    inside = _in_bracket(long, group, value, _targets_table(long, group, targets, ids))
    width = (F.col("_hi") - F.col("_lo")) / BUCKETS
    place = F.coalesce(F.floor(F.try_divide(F.col("v") - F.col("_lo"), width)), F.lit(0))
    bucket = F.when(F.col("v") >= F.col("_hi"), BUCKETS).otherwise(
        F.least(place, F.lit(BUCKETS - 1))).cast("int")
    counts = inside.groupBy("_t", bucket.alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx")).collect()
    per_target: dict[int, list] = {}
    for r in counts:
        per_target.setdefault(r["_t"], []).append((r["b"], r["n"], r["mn"], r["mx"]))
    for i in ids:
        t = targets[i]
        need = t["rank"] - t["below"]
        seen = 0
        for _, n, mn, mx in sorted(per_target.get(i, [])):
            if seen + n > need:
                # The rows of the earlier buckets are now below the bracket.
                t["lo"], t["hi"] = mn, mx
                t["below"], t["inside"] = t["below"] + seen, n
                break
            seen += n


def exact_order_statistics(long: DataFrame, group: str, value: str,
                           targets: list[dict]) -> dict[int, float]:
    """Values at given 0-based ranks per group; each target is {group, rank, lo, hi}.

    The value at the target rank must lie in [lo, hi]; :func:`exact_quantiles`
    checks its starting brackets and widens any that miss.
    """
    answers: dict[int, float] = {}
    todo = list(range(len(targets)))
    while todo:
        missing = [i for i in todo if "below" not in targets[i]]
        if missing:
            counts = _rank_counts(long, group, value, targets, missing)
            for i in missing:
                targets[i]["below"], targets[i]["inside"] = counts[i]
        small, big = [], []
        for i in todo:
            t = targets[i]
            if t["lo"] == t["hi"]:
                answers[i] = t["lo"]
            elif t["inside"] <= SELECT_LIMIT:
                small.append(i)
            else:
                big.append(i)
        if small:
            answers.update(_select(long, group, value, targets, small))
        if big:
            _refine(long, group, value, targets, big)
        todo = big
    return answers


def weighted_quantiles(points: DataFrame, group: str, value: str, weight: str,
                       quantiles: Sequence[float]) -> dict:
    """`exact_quantiles` of values that each stand for ``weight`` equal rows.

    Made for tables of distinct points, such as answer patterns: the points of
    a group are sorted in one task.
    """
    run = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    reached = (points.groupBy(group, value).agg(F.sum(weight).alias("_w"))
               .select(group, value, F.sum("_w").over(run).alias("_reached"),
                       F.sum("_w").over(Window.partitionBy(group)).alias("_n")))
    at = [(F.col("_n") - 1) * F.lit(float(q)) for q in quantiles]
    rows = reached.groupBy(group).agg(F.first("_n").alias("n"), *[
        F.struct(*[F.min(F.when(F.col("_reached") > side(h), F.col(value))).alias(name)
                   for name, side in (("lo", F.floor), ("hi", F.ceil))],
                 F.first(h - F.floor(h)).alias("part")).alias(f"q{i}")
        for i, h in enumerate(at)]).collect()
    return {r[0]: {"n": int(r["n"]), **{
        q: r[f"q{i}"].lo + (r[f"q{i}"].hi - r[f"q{i}"].lo) * r[f"q{i}"].part
        for i, q in enumerate(quantiles)}} for r in rows}


def exact_quantiles(long: DataFrame, group: str, value: str,
                    probs: Sequence[float]) -> dict:
    """Linear-interpolated quantiles at position (n - 1)p per group.

    Returns {group: {"n": n, p: quantile, ...}} for groups with n > 0. The
    selection reads its input several times, so the two-column projection is
    persisted (memory, spilling to disk) for the duration of the call.
    """
    data = long.select(group, value).where(F.col(value).isNotNull()) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _exact_quantiles(data, group, value, probs)
    finally:
        data.unpersist()


def _exact_quantiles(long: DataFrame, group: str, value: str,
                     probs: Sequence[float]) -> dict:
    approx_lo = [max(0.0, p - 2.0 / APPROX_ACCURACY) for p in probs]
    approx_hi = [min(1.0, p + 2.0 / APPROX_ACCURACY) for p in probs]
    shape = long.groupBy(group).agg(
        F.count(value).alias("n"), F.min(value).alias("mn"), F.max(value).alias("mx"),
        F.percentile_approx(value, approx_lo, APPROX_ACCURACY).alias("alo"),
        F.percentile_approx(value, approx_hi, APPROX_ACCURACY).alias("ahi")).collect()
    targets, wanted = [], {}
    for r in shape:
        if not r["n"] or r[group] is None:
            continue
        wanted[r[group]] = {"n": r["n"]}
        for j, p in enumerate(probs):
            pos = (r["n"] - 1) * p
            for rank in {math.floor(pos), min(math.floor(pos) + 1, r["n"] - 1)}:
                targets.append({"group": r[group], "rank": rank, "p": p,
                                "lo": r["alo"][j], "hi": r["ahi"][j],
                                "mn": r["mn"], "mx": r["mx"]})
    # Check that each approximate bracket holds its rank; widen the ones that miss.
    if targets:
        ids = list(range(len(targets)))
        counts = _rank_counts(long, group, value, targets, ids)
        for i, t in enumerate(targets):
            below, inside = counts[i]
            if below <= t["rank"] < below + inside:
                t["below"], t["inside"] = below, inside
            else:
                t["lo"], t["hi"] = t["mn"], t["mx"]
                t["below"], t["inside"] = 0, wanted[t["group"]]["n"]
    values = exact_order_statistics(long, group, value, targets)
    stats: dict = {}
    for i, t in enumerate(targets):
        stats.setdefault((t["group"], t["p"]), {})[t["rank"]] = values[i]
    for (g, p), by_rank in stats.items():
        n = wanted[g]["n"]
        pos = (n - 1) * p
        k = math.floor(pos)
        lo_v = by_rank[k]
        hi_v = by_rank.get(min(k + 1, n - 1), lo_v)
        wanted[g][p] = lo_v + (pos - k) * (hi_v - lo_v)
    return wanted
