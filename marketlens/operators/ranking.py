"""Rankings, top-k, drill-downs and head/tail views.

Ties always break on the key ascending so results repeat. A top-k keeps at
most k rows, so the parent list used to drill down has a proven size bound
and is broadcast for the semi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import col


def _order(by: Sequence[tuple[str, bool]]) -> list[Column]:
    """Sort expressions from (name, descending) pairs, nulls last."""
    return [col(n).desc_nulls_last() if desc else col(n).asc_nulls_last() for n, desc in by]


def top_k(df: DataFrame, by: Sequence[tuple[str, bool]], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows of an ordering, with a 1-based rank column.

    ``orderBy().limit()`` plans as a distributed take-ordered: each
    partition keeps its k best rows, so only k rows per partition move.
    """
    order = _order(by)
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def counts_by(df: DataFrame, keys: Sequence[str], name: str = "vehicles") -> DataFrame:
    return df.groupBy(*[col(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def top_values(df: DataFrame, column: str, k: int = 10, name: str = "vehicles") -> DataFrame:
    """The k most frequent values of a column: rank, value, count."""
    counts = counts_by(df, [column], name)
    return top_k(counts, [(name, True), (column, False)], k).select("rank", column, name)


def keep_top_groups(df: DataFrame, column: str, n: int = 3) -> DataFrame:
    """Rows whose ``column`` value is among the n most frequent (ties by value)."""
    top = top_values(df, column, n).select(column)
    # At most n rows: a proven bound, so the broadcast is safe at any scale.
    return df.join(F.broadcast(top), column, "left_semi").select(*[col(c) for c in df.columns])


def _top_parents(pairs: DataFrame, parent: str, n: int, count: str) -> DataFrame:
    """The n parents with the largest summed ``count`` in a (parent, child) table."""
    totals = pairs.groupBy(col(parent)).agg(F.sum(count).alias("_total"))
    return totals.orderBy(F.col("_total").desc(), col(parent).asc()).limit(n).select(parent)


def drilldown_count(df: DataFrame, parent: str, child: str, n: int = 3, k: int = 10,
                    name: str = "vehicles") -> DataFrame:
    """Within the n largest parents, the k largest (parent, child) pairs overall.

    One aggregate over the rows gives the pair counts; the parent totals are
    summed from those pairs, so the rows are scanned and shuffled once and
    both branches reuse the same exchange.
    """
    pairs = counts_by(df, [parent, child], name)
    # At most n parents: a proven bound, so the broadcast is safe at any scale.
    kept = pairs.join(F.broadcast(_top_parents(pairs, parent, n, name)), parent, "left_semi")
    return top_k(kept, [(name, True), (parent, False), (child, False)], k).select(
        "rank", parent, child, name)


def drilldown_mean(df: DataFrame, parent: str, child: str, measure: str, n: int = 3,
                   k: int = 10, name: str = "mean_range", count_name: str = "vehicles"
                   ) -> DataFrame:
    """Parents chosen by count; (parent, child) pairs ranked by the mean of a measure."""
    pairs = df.groupBy(col(parent), col(child)).agg(
        F.avg(col(measure)).alias(name), F.count(F.lit(1)).alias(count_name))
    kept = pairs.join(F.broadcast(_top_parents(pairs, parent, n, count_name)), parent,
                      "left_semi")
    return top_k(kept, [(name, True), (parent, False), (child, False)], k).select(
        "rank", parent, child, name, count_name)


def rank_within(df: DataFrame, group: str, by: Sequence[tuple[str, bool]],
                rank: str = "rank") -> DataFrame:
    """1-based row number within each group by the given ordering."""
    w = Window.partitionBy(col(group)).orderBy(*_order(by))
    return df.withColumn(rank, F.row_number().over(w).cast("int"))


def head_tail(df: DataFrame, by: Sequence[tuple[str, bool]], n: int = 5) -> DataFrame:
    """First n rows ('head') and last n rows ('tail') of an ordering.

    The tail is the head of the reversed ordering, numbered from the very
    last row. Both are distributed take-ordered plans.
    """
    head = top_k(df, by, n, "position").withColumn("end", F.lit("head"))
    reverse = [(name, not desc) for name, desc in by]
    order = [col(nm).desc_nulls_first() if d else col(nm).asc_nulls_first()
             for nm, d in reverse]
    tail = df.orderBy(*order).limit(n)
    tail = tail.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .withColumn("end", F.lit("tail"))
    return head.unionByName(tail)
