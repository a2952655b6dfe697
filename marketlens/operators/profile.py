"""Table profiles and grouped summaries.

Every operator here is one or two aggregate jobs with map-side partial
aggregation; wide results are built from a single aggregated row with
``inline`` instead of one job per column.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marketlens.functions import col, nan_to_null

QUARTILES = (0.25, 0.5, 0.75)


def present(df: DataFrame, name: str) -> Column:
    """Value of column ``name`` with NaN turned into null."""
    return nan_to_null(col(name), df.schema[name].dataType)


def _rows(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def table_info(df: DataFrame) -> DataFrame:
    """Per column: name, 1-based position, type, non-null count and row count.

    NaN counts as null; empty text counts as a value.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(present(df, f.name)).alias(f"_nn{i}") for i, f in enumerate(df.schema.fields)],
    )
    structs = [
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
            F.col("_rows").alias("row_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return agg.select(_rows(structs))


def null_counts(df: DataFrame, with_rows: bool = False) -> DataFrame:
    """Per column: the number of null (or NaN) cells, and optionally all rows."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(present(df, f.name).isNull()).alias(f"_n{i}")
          for i, f in enumerate(df.schema.fields)],
    )
    structs = []
    for i, f in enumerate(df.schema.fields):
        fields = [F.lit(f.name).alias("column"), F.col(f"_n{i}").alias("nulls")]
        if with_rows:
            fields.append(F.col("_rows").alias("rows"))
        structs.append(F.struct(*fields))
    return agg.select(_rows(structs))


def describe(df: DataFrame, cols: Sequence[str], quantiles: Sequence[float] = QUARTILES,
             exact: bool = True, extra: dict[str, Column] | None = None,
             accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quantiles and max of each column.

    Quantiles interpolate linearly at position (n - 1)p. With ``exact`` they
    come from a distributed selection (:mod:`marketlens.operators.quantiles`)
    whose memory does not grow with the table; otherwise from Spark's
    bounded-memory approximate percentile. ``extra`` adds named per-column
    aggregates, given as functions of the value column. Output: one row per
    column, quantile columns named ``q25``, ``q50``...
    """
    from marketlens.operators.distributions import stack
    from marketlens.operators.quantiles import exact_quantiles

    aggs = []
    for i, name in enumerate(cols):
        v = present(df, name)
        aggs += [
            F.count(v).alias(f"_c{i}"),
            F.avg(v).alias(f"_m{i}"),
            F.stddev_samp(v).alias(f"_s{i}"),
            F.min(v).alias(f"_lo{i}"),
            F.max(v).alias(f"_hi{i}"),
        ]
        if not exact:
            aggs.append(F.percentile_approx(v, list(quantiles), accuracy).alias(f"_q{i}"))
        for key, fn in (extra or {}).items():
            aggs.append(fn(v).alias(f"_x{key}{i}"))
    agg = df.agg(*aggs)
    exact_values = exact_quantiles(stack(df, cols), "column", "value", quantiles) \
        if exact else {}
    structs = []
    for i, name in enumerate(cols):
        fields = [
            F.lit(name).alias("column"),
            F.col(f"_c{i}").alias("count"),
            F.col(f"_m{i}").alias("mean"),
            F.col(f"_s{i}").alias("std"),
            F.col(f"_lo{i}").cast("double").alias("min"),
        ]
        for j, q in enumerate(quantiles):
            if exact:
                qv = exact_values.get(name, {}).get(q)
                qcol = F.lit(None if qv is None else float(qv)).cast("double")
            else:
                qcol = F.col(f"_q{i}")[j].cast("double")
            fields.append(qcol.alias(f"q{round(q * 100)}"))
        fields.append(F.col(f"_hi{i}").cast("double").alias("max"))
        fields += [F.col(f"_x{key}{i}").alias(key) for key in (extra or {})]
        structs.append(F.struct(*fields))
    return agg.select(_rows(structs))


def column_means(df: DataFrame, cols: Sequence[str], digits: int = 2) -> DataFrame:
    """Mean of each column, also rounded half-to-even; on 0/1 columns the Yes share."""
    agg = df.agg(*[F.count(col(c)).alias(f"_n{i}") for i, c in enumerate(cols)],
                 *[F.avg(col(c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    structs = [
        F.struct(F.lit(c).alias("attribute"), F.col(f"_n{i}").alias("n"),
                 F.col(f"_m{i}").alias("share"),
                 F.bround(F.col(f"_m{i}"), digits).alias(f"share_{digits}dp"))
        for i, c in enumerate(cols)
    ]
    return agg.select(_rows(structs))


def value_counts(df: DataFrame, column: str, name: str = "count",
                 keep_null: bool = False) -> DataFrame:
    """Frequency of each value of ``column`` (null left out unless ``keep_null``)."""
    src = df if keep_null else df.where(col(column).isNotNull())
    return src.groupBy(col(column)).agg(F.count(F.lit(1)).alias(name))


def frequency_ranks(df: DataFrame, columns: Sequence[str], name: str = "customers") -> DataFrame:
    """Per column and non-null value: its count and rank (1 = most frequent).

    Ties rank by value ascending. The columns are stacked into one long
    table first so a single aggregation serves them all.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), col(c).cast("string").alias("value"))
        for c in columns]))).where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias(name))
    w = Window.partitionBy("column").orderBy(F.col(name).desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def class_share(df: DataFrame, label: str, name: str = "customers") -> DataFrame:
    """Each label value's row count and percentage of all rows (null is a value)."""
    counts = df.groupBy(col(label)).agg(F.count(F.lit(1)).alias(name))
    total = F.sum(name).over(Window.partitionBy())
    return counts.withColumn("pct", F.lit(100.0) * F.col(name) / total)


def _share_aggs(label: str) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("customers"),
        F.count_if(col(label) == 1).alias("churned"),
        F.count_if(col(label) == 0).alias("retained"),
    ]


def _share_pcts(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "churn_pct": F.coalesce(F.try_divide(F.lit(100.0) * F.col("churned"), F.col("customers")),
                                F.lit(0.0)),
        "retained_pct": F.coalesce(F.try_divide(F.lit(100.0) * F.col("retained"),
                                                F.col("customers")), F.lit(0.0)),
    })


def class_share_by(df: DataFrame, dim: str, label: str = "churn") -> DataFrame:
    """Retained and churned counts and percentages per value of ``dim``.

    Null values of ``dim`` are left out; empty cells are 0, never null.
    """
    grouped = df.where(col(dim).isNotNull()).groupBy(col(dim)).agg(*_share_aggs(label))
    return _share_pcts(grouped)


def class_share_by_many(df: DataFrame, dims: Sequence[str], label: str = "churn") -> DataFrame:
    """:func:`class_share_by` for several dimensions, stacked as (dimension, value).

    One scan and one aggregation serve all dimensions.
    """
    long = df.select(col(label).alias("_label"), F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), col(d).cast("string").alias("value"))
        for d in dims])))
    grouped = (long.where(F.col("value").isNotNull())
               .groupBy("dimension", "value").agg(*_share_aggs("_label")))
    return _share_pcts(grouped)


def target_rate(df: DataFrame, dim: Column | str, label: str = "churn",
                dim_name: str | None = None) -> DataFrame:
    """Rows and mean of a 0/1 label per group (null keys form their own group)."""
    key = col(dim) if isinstance(dim, str) else dim
    name = dim_name or (dim if isinstance(dim, str) else "key")
    return df.groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias("customers"), F.avg(col(label)).alias("churn_rate"))


def crosstab(df: DataFrame, row: str, column: str, row_values: Sequence, col_values: Sequence,
             name: str = "respondents") -> DataFrame:
    """Contingency counts over fixed row and column levels, 0 for unseen pairs.

    The level grid is small and fixed by the caller, so it is built as a
    literal table and left-joined to the counts.
    """
    # Counts are restricted to the caller's levels, so their size is bounded by
    # the grid and broadcasting them is safe.
    counts = (df.where(col(row).isin(list(row_values)) & col(column).isin(list(col_values)))
              .groupBy(col(row).alias("_r"), col(column).alias("_c"))
              .agg(F.count(F.lit(1)).alias(name)))
    spark = df.sparkSession
    grid = spark.createDataFrame([(r, c) for r in row_values for c in col_values], ["_r", "_c"])
    joined = grid.join(F.broadcast(counts), ["_r", "_c"], "left")
    return joined.select(F.col("_r").cast(df.schema[row].dataType).alias(row),
                         F.col("_c").cast(df.schema[column].dataType).alias(column),
                         F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name))


def mosaic_shares(df: DataFrame, row: str, column: str, name: str = "respondents") -> DataFrame:
    """Numbers behind a mosaic plot: P(row), P(column | row) and the joint share.

    Every (row, column) pair of values seen anywhere appears, with 0 counts.
    """
    # Pivot fills every (row, column) pair seen anywhere; the column levels
    # are collected by the pivot itself and capped by Spark's pivot limit.
    wide = df.groupBy(col(row).alias(row)).pivot(column).agg(F.count(F.lit(1)))
    levels = [c for c in wide.columns if c != row]
    cells = wide.select(row, F.inline(F.array(*[
        F.struct(F.lit(v).alias(column), F.coalesce(col(v), F.lit(0)).cast("bigint").alias(name))
        for v in levels])))
    seg_total = F.sum(name).over(Window.partitionBy(row))
    total = F.sum(name).over(Window.partitionBy())
    return cells.select(
        row, column, name,
        (seg_total / total).alias(f"{row}_share"),
        F.try_divide(F.col(name), seg_total).alias(f"{column}_share"),
        (F.col(name) / total).alias("joint_share"),
    )


def _pair_moments(p: int):
    """Per partition and pair of columns: rows with both, their means and centred sums."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shift, n, sa, saa, sab = None, *np.zeros((4, p, p))
        for batch in batches:
            x = batch.to_numpy(dtype=float, na_value=np.nan)
            there = ~np.isnan(x)
            if shift is None:  # near the means, so that little is lost when they are taken off
                shift = np.where(there, x, 0).sum(axis=0) / np.maximum(there.sum(axis=0), 1)
            x, there = np.where(there, x - shift, 0.0), there.astype(float)
            n += there.T @ there
            sa += x.T @ there
            saa += (x * x).T @ there
            sab += x.T @ x
        if shift is None:
            return
        rows = np.maximum(n, 1)
        caa = saa - sa * sa / rows
        caa[caa <= 1e-9 * saa] = 0
        a, b = np.indices((p, p), dtype="int32")
        yield pd.DataFrame({k: v.ravel() for k, v in {
            "a": a, "b": b, "n": n, "ma": sa / rows + shift[:, None], "mb": (sa / rows + shift[:, None]).T,
            "caa": caa, "cbb": caa.T, "cab": sab - sa * sa.T / rows}.items()})
    return partial


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None,
                       exclude: Sequence[str] = ()) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns, pairwise complete.

    One pass over the rows: each partition gives the means of its values and
    the sums of their products around these means, one row per pair of columns,
    and Spark merges them. r is null for fewer than two rows or a constant column.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields
                if isinstance(f.dataType, NumericType) and f.name not in exclude]
    cols = list(cols)
    data = df.select(*[present(df, c).cast("double").alias(f"_c{i}") for i, c in enumerate(cols)])
    moments = data.mapInPandas(_pair_moments(len(cols)), "a int, b int, n double, ma double, "
                                                         "mb double, caa double, cbb double, cab double")
    pair = Window.partitionBy("a", "b")
    away = {m: F.col(m) - F.sum(F.col("n") * F.col(m)).over(pair) / F.sum("n").over(pair)
            for m in ("ma", "mb")}
    merged = moments.where("n > 0").select("*", away["ma"].alias("da"), away["mb"].alias("db"))
    total = merged.groupBy("a", "b").agg(
        F.sum("n").alias("n"), F.max(F.abs("ma")).alias("ma"), F.max(F.abs("mb")).alias("mb"),
        *[F.sum(F.col(f"c{x}{y}") + F.col("n") * F.col(f"d{x}") * F.col(f"d{y}")).alias(f"c{x}{y}")
          for x, y in ("aa", "bb", "ab")])
    n = F.col("n")
    ok = (n >= 2) & (F.col("caa") > 1e-24 * n * F.col("ma") ** 2) & (F.col("caa") > 0) \
        & (F.col("cbb") > 1e-24 * n * F.col("mb") ** 2) & (F.col("cbb") > 0)
    r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("cab") / F.sqrt(
        F.col("caa") * F.col("cbb")))))
    r = F.when(F.col("a") == F.col("b"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    names = F.array(*[F.lit(c) for c in cols])
    return total.select(F.element_at(names, F.col("a") + 1).alias("a"),
                        F.element_at(names, F.col("b") + 1).alias("b"),
                        r.alias("r"), n.cast("bigint").alias("n"))
