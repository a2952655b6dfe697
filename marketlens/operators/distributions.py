"""Histograms, kernel densities, box-plot numbers and quantiles as tables.

Pattern used throughout: a first aggregate finds the few numbers that shape
the result (min, max, quartiles, bandwidth) for each column or group. Those
are bounded by the number of groups, so they are collected to the driver and
written back into the second pass as literals; the second pass is then a
single map-side-combined aggregate over the data with no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import col, nan_to_null
from marketlens.operators.parallel import spread
from marketlens.operators.quantiles import exact_quantiles, weighted_quantiles

KERNEL_REACH = 39  # bandwidths beyond which a normal density is 0 in double precision
MAX_GROUPS = 10000  # groups whose shape numbers may be collected to the driver


def _collect_bounded(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_GROUPS + 1).collect()
    if len(rows) > MAX_GROUPS:
        raise ValueError(f"{what}: more than {MAX_GROUPS} groups")
    return rows


def lookup(key: Column, table: dict, default=None) -> Column:
    """Literal map lookup ``table[key]`` as a column expression."""
    if not table:
        return F.lit(default)
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), key)


def stack(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (),
          name: str = "column", value: str = "value") -> DataFrame:
    """Wide to long: one (kept columns..., name, value) row per input cell.

    NaN becomes null and null values are dropped.
    """
    structs = [F.struct(F.lit(c).alias(name),
                        nan_to_null(col(c).cast("double")).alias(value)) for c in cols]
    return (df.select(*[col(k) for k in keep], F.inline(F.array(*structs)))
            .where(F.col(value).isNotNull()))


# ---------------------------------------------------------------- bins

def bin_index(v: Column, lo: Column, width: Column, bins: int | Column) -> Column:
    """1-based equal-width bin of v; lo + (b-1)w <= v < lo + bw, last bin closed."""
    raw = F.floor((v - lo) / width).cast("int") + 1
    # Correct the floating division so edges match lo + (b - 1) * w exactly.
    raw = F.when(v < lo + (raw - 1) * width, raw - 1).when(v >= lo + raw * width, raw + 1) \
        .otherwise(raw)
    return F.least(F.greatest(raw, F.lit(1)), bins if isinstance(bins, Column) else F.lit(bins))


def _edges(lo: float | None, hi: float | None) -> tuple[float, float]:
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def _grid_counts(spark, grid_rows: list[tuple], grid_cols: list[str], counts: DataFrame,
                 keys: list[str]) -> DataFrame:
    """Left-join counts onto a small literal grid, missing cells become 0.

    Counts are aggregated over the same keys as the grid, so their size is
    bounded by the grid and broadcasting them is safe.
    """
    grid = spark.createDataFrame(grid_rows, grid_cols)
    out = grid.join(F.broadcast(counts), keys, "left")
    return out.withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint"))


def grouped_histogram(long: DataFrame, group: str, value: str, bins_by_group: dict,
                      edges_by_group: dict, extra_keys: dict[str, Sequence] | None = None,
                      weight: str | None = None) -> DataFrame:
    """Equal-width histogram per group, with given edges and bin counts.

    ``edges_by_group`` maps group -> (lo, hi); ``bins_by_group`` group -> bins.
    ``extra_keys`` adds fixed-level key columns (e.g. a class label) to the
    grid. Each row counts as ``weight`` rows, if given. Output: group, bin,
    bin_lo, bin_hi, extra keys..., count.
    """
    spark = long.sparkSession
    extra_keys = extra_keys or {}
    lo = lookup(F.col(group), {g: e[0] for g, e in edges_by_group.items()})
    width = lookup(F.col(group), {g: (e[1] - e[0]) / bins_by_group[g]
                                   for g, e in edges_by_group.items()})
    nbins = lookup(F.col(group), dict(bins_by_group))
    keys = [group, "bin", *extra_keys]
    counts = (long.where(F.col(group).isin(list(edges_by_group)))
              .withColumn("bin", bin_index(F.col(value), lo, width, nbins))
              .groupBy(*keys).agg(F.sum(weight or F.lit(1)).alias("count")))
    grid_rows = []
    for g, (glo, ghi) in edges_by_group.items():
        nb = bins_by_group[g]
        w = (ghi - glo) / nb
        combos = [()]
        for levels in extra_keys.values():
            combos = [c + (lv,) for c in combos for lv in levels]
        for b in range(1, nb + 1):
            for combo in combos:
                grid_rows.append((g, b, float(glo + (b - 1) * w), float(glo + b * w), *combo))
    grid_cols = [group, "bin", "bin_lo", "bin_hi", *extra_keys]
    if not grid_rows:
        return spark.createDataFrame([], f"{group} string, bin int, bin_lo double, "
                                         f"bin_hi double, count bigint")
    return _grid_counts(spark, grid_rows, grid_cols, counts, keys).withColumn(
        "bin", F.col("bin").cast("int"))


def min_max(long: DataFrame, group: str, value: str) -> dict:
    rows = _collect_bounded(long.groupBy(group).agg(F.min(value), F.max(value)), "min_max")
    return {r[0]: (float(r[1]), float(r[2])) for r in rows}


def class_histogram(df: DataFrame, cols: Sequence[str], label: str, label_values: Sequence,
                    bins: int = 50) -> DataFrame:
    """Counts per class on bins shared by the classes, for each column.

    Edges run from the column's min to max over all classes (a constant
    column is widened by 0.5 each side); empty bins appear with count 0.
    """
    long = stack(df, cols, keep=[label])
    spans = min_max(long, "column", "value")
    edges = {c: _edges(*spans[c]) for c in cols if c in spans}
    hist = grouped_histogram(long, "column", "value", {c: bins for c in edges}, edges,
                             extra_keys={label: list(label_values)})
    return hist.select("column", "bin", "bin_lo", "bin_hi", F.col(label).cast("bigint"),
                       "count")


def histogram(values: DataFrame, value: str, bins: int = 30,
              value_range: tuple[float, float] | None = None) -> DataFrame:
    """Equal-width histogram of one column; values outside ``value_range`` ignored."""
    long = values.select(F.lit("all").alias("_g"),
                         nan_to_null(col(value).cast("double")).alias("_v")).where(
        F.col("_v").isNotNull())
    if value_range is None:
        spans = min_max(long, "_g", "_v")
        if not spans:
            return values.sparkSession.createDataFrame(
                [], "bin int, bin_lo double, bin_hi double, count bigint")
        edges = {"all": _edges(*spans["all"])}
    else:
        lo, hi = value_range
        long = long.where(F.col("_v").between(lo, hi))
        edges = {"all": (float(lo), float(hi))}
    hist = grouped_histogram(long, "_g", "_v", {"all": bins}, edges)
    return hist.select("bin", "bin_lo", "bin_hi", "count")


def density_histogram(long: DataFrame, group: str, value: str, max_bins: int = 50) -> DataFrame:
    """Unit-area histogram per group with a Freedman-Diaconis bin count.

    bins = ceil((max - min) / (2 IQR / n^(1/3))), or floor(sqrt(n)) when the
    IQR is 0, capped at ``max_bins`` and at least 1.
    """
    spans = _collect_bounded(long.groupBy(group).agg(
        F.min(value).alias("lo"), F.max(value).alias("hi")), "density")
    quartiles = exact_quantiles(long, group, value, (0.25, 0.75))
    shape = [{group: r[group], "n": quartiles[r[group]]["n"], "lo": r["lo"], "hi": r["hi"],
              "q": (quartiles[r[group]][0.25], quartiles[r[group]][0.75])}
             for r in spans if r[group] in quartiles]
    edges, nbins, sizes = {}, {}, {}
    for r in shape:
        n, lo, hi, q = r["n"], r["lo"], r["hi"], r["q"]
        if not n:
            continue
        iqr = q[1] - q[0]
        if iqr > 0:
            b = math.ceil((hi - lo) / (2 * iqr / n ** (1.0 / 3.0)))
        else:
            b = math.floor(math.sqrt(n))
        nbins[r[group]] = max(1, min(b, max_bins))
        edges[r[group]] = _edges(float(lo), float(hi))
        sizes[r[group]] = n
    hist = grouped_histogram(long, group, value, nbins, edges)
    n_col = lookup(F.col(group), sizes)
    return hist.select(
        group, "bin", "bin_lo", "bin_hi", "count",
        (F.col("count") / (n_col * (F.col("bin_hi") - F.col("bin_lo")))).alias("density"))


def kernel_density(long: DataFrame, group: str, value: str, points: int = 200,
                   cut: float = 0.0) -> DataFrame:
    """Gaussian KDE per group with Scott's bandwidth h = s * n^(-1/5).

    The grid has ``points`` equally spaced points from min - cut*h to
    max + cut*h. Groups with n < 2 or s = 0 give no rows.
    """
    shape = _collect_bounded(long.groupBy(group).agg(
        F.count(value).alias("n"), F.stddev_samp(value).alias("s"),
        F.min(value).alias("lo"), F.max(value).alias("hi")), "kde")
    params = {}
    for r in shape:
        n, s = r["n"], r["s"]
        if n is None or n < 2 or s is None or not s > 0:
            continue
        h = s * n ** (-0.2)
        start, stop = r["lo"] - cut * h, r["hi"] + cut * h
        params[r[group]] = (n, h, start, (stop - start) / (points - 1))
    spark = long.sparkSession
    if not params:
        return spark.createDataFrame([], f"{group} string, point int, x double, density double")
    start = lookup(F.col(group), {g: p[2] for g, p in params.items()})
    step = lookup(F.col(group), {g: p[3] for g, p in params.items()})
    h = lookup(F.col(group), {g: p[1] for g, p in params.items()})
    n_col = lookup(F.col(group), {g: p[0] for g, p in params.items()})
    # Equal values are counted once. Each adds its kernel to the grid points in
    # reach; the sums combine map-side (points x groups keys), so only one
    # small partial row per key and task is shuffled.
    counted = (long.where(F.col(group).isin(list(params)))
               .groupBy(group, F.col(value).alias("_x")).agg(F.count(F.lit(1)).alias("_w")))
    values = spread(counted).select("*", start.alias("_a"), step.alias("_d"), h.alias("_h"))
    nearest = F.least(F.greatest(F.round((F.col("_x") - F.col("_a")) / F.col("_d")), F.lit(0)),
                      F.lit(points - 1)).cast("int")
    reach = F.least(F.ceil(F.col("_h") * KERNEL_REACH / F.col("_d")), F.lit(points)).cast("int")
    data = values.select(
        group, "_x", "_w", "_a", "_d", "_h",
        F.explode(F.sequence(F.greatest(nearest - reach, F.lit(0)),
                             F.least(nearest + reach, F.lit(points - 1)))).alias("_j"))
    grid_x = F.col("_a") + F.col("_j") * F.col("_d")
    kernel = F.exp(-0.5 * F.pow((grid_x - F.col("_x")) / F.col("_h"), 2))
    empty = spark.createDataFrame([(g,) for g in params], long.select(group).schema).select(
        group, F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_j"), F.lit(0.0).alias("_k"))
    sums = (data.select(group, "_j", (F.col("_w") * kernel).alias("_k")).unionByName(empty)
            .groupBy(group, "_j").agg(F.sum("_k").alias("_k")))
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    return sums.select(group, (F.col("_j") + 1).cast("int").alias("point"),
                       (start + F.col("_j") * step).alias("x"),
                       (F.col("_k") * norm / (n_col * h)).alias("density"))


# ---------------------------------------------------------------- quantiles and boxes

def approx_quantiles(df: DataFrame, cols: Sequence[str],
                     quantiles: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """Exact non-null count and approximate quantiles of each column.

    Spark's percentile_approx keeps a bounded summary per partition; its
    rank error is at most n / accuracy (0.01% by default) and each answer is
    a value present in the column.
    """
    long = stack(df, cols)
    return grouped_approx_quantiles(long, "column", "value", quantiles, accuracy)


def grouped_approx_quantiles(long: DataFrame, group: str | Sequence[str], value: str,
                             quantiles: Sequence[float] = (0.25, 0.5, 0.75),
                             accuracy: int = 10000) -> DataFrame:
    groups = [group] if isinstance(group, str) else list(group)
    agg = long.groupBy(*groups).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("_q"))
    return agg.select(*groups, "n", *[F.col("_q")[i].cast("double").alias(f"q{round(q * 100)}")
                                      for i, q in enumerate(quantiles)])


def box_fences(long: DataFrame, group: str, value: str, whis: float = 1.5,
               weight: str | None = None) -> dict:
    """Per group: n, q1, median, q3 and the fences q1 - whis*IQR, q3 + whis*IQR."""
    at = (0.25, 0.5, 0.75)
    quartiles = (weighted_quantiles(long, group, value, weight, at) if weight
                 else exact_quantiles(long, group, value, at))
    if len(quartiles) > MAX_GROUPS:
        raise ValueError(f"box_fences: more than {MAX_GROUPS} groups")
    out = {}
    for g, q in quartiles.items():
        q1, med, q3 = q[0.25], q[0.5], q[0.75]
        iqr = q3 - q1
        out[g] = dict(n=q["n"], q1=q1, median=med, q3=q3, lo=q1 - whis * iqr, hi=q3 + whis * iqr)
    return out


def box_stats_long(long: DataFrame, group: str, value: str, whis: float = 1.5,
                   weight: str | None = None) -> DataFrame:
    """Box-plot numbers per group of a long (group, value) table.

    Whiskers sit at the furthest values within ``whis`` IQR of the box;
    outliers count every value beyond them. ``weight`` names a column with the
    number of equal rows that a row of distinct points stands for.
    """
    long = long.select(group, value, *[weight] * bool(weight)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _box_stats_long(long, group, value, whis, weight)
    finally:
        long.unpersist()


def _box_stats_long(long: DataFrame, group: str, value: str, whis: float,
                    weight: str | None) -> DataFrame:
    fences = box_fences(long, group, value, whis, weight)
    spark = long.sparkSession
    if not fences:
        return spark.createDataFrame([], f"{group} string, n bigint, q1 double, median double, "
                                         "q3 double, lower_whisker double, upper_whisker double, "
                                         "outliers bigint")
    lo = lookup(F.col(group), {g: f["lo"] for g, f in fences.items()})
    hi = lookup(F.col(group), {g: f["hi"] for g, f in fences.items()})
    v = F.col(value)
    agg = long.where(F.col(group).isin(list(fences))).groupBy(group).agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.sum(F.when((v < lo) | (v > hi), F.col(weight) if weight else F.lit(1)).otherwise(0))
        .cast("bigint").alias("outliers"))
    q = {k: lookup(F.col(group), {g: f[k] for g, f in fences.items()})
         for k in ("n", "q1", "median", "q3")}
    out = agg.select(group, q["n"].cast("bigint").alias("n"),
                     *[q[k].cast("double").alias(k) for k in ("q1", "median", "q3")],
                     F.col("lower_whisker").cast("double").alias("lower_whisker"),
                     F.col("upper_whisker").cast("double").alias("upper_whisker"),
                     "outliers")
    # The result is a handful of rows; materialise it before the input is released.
    return spark.createDataFrame(out.collect(), out.schema)


def box_stats(df: DataFrame, cols: Sequence[str], whis: float = 1.5,
              name: str = "column") -> DataFrame:
    """Box-plot numbers of each column (one row per column)."""
    long = stack(df, cols, name=name)
    return box_stats_long(long, name, "value", whis)


def box_outliers(df: DataFrame, key: str, cols: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Rows whose value lies beyond the column's whiskers: key, column, value, side."""
    long = stack(df, cols, keep=[key])
    fences = box_fences(long, "column", "value", whis)
    lo = lookup(F.col("column"), {g: f["lo"] for g, f in fences.items()})
    hi = lookup(F.col("column"), {g: f["hi"] for g, f in fences.items()})
    side = F.when(F.col("value") < lo, "low").when(F.col("value") > hi, "high")
    return long.where(F.col("column").isin(list(fences))).select(
        key, "column", "value", side.alias("side")).where(F.col("side").isNotNull())
