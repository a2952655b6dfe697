"""Row numbers for whole tables, without bringing a group or the table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import scratch_path

_PART, _BEFORE = "__part", "__before"


def numbered(df: DataFrame, order: list[str], by: list[str] | None = None,
             place: str = "place", total: str = "total") -> DataFrame:
    """Add ``place`` (from 0, in ``order``) and ``total`` (rows) within each group of ``by``.

    Rows are sorted into ranges, so a group with many rows lies in many
    partitions. Each partition numbers its own rows; the rows of the partitions
    before it are added from a table of counts, which has one row per partition
    and group. Nulls sort first in ``order``; ``by`` columns must not be null.
    Rows equal in ``order`` get different numbers in no set order.
    """
    by = by or []
    spark = df.sparkSession
    path = scratch_path(spark, "tables", "ranges", unique=True)
    # Written once, so that every later step sees the same ranges.
    df.repartitionByRange(*by, *order).withColumn(_PART, F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.parquet(path)
    group = Window.partitionBy(*by)
    earlier = group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    counts = (ranges.groupBy(_PART, *by).agg(F.count(F.lit(1)).alias(total))
              .withColumn(_BEFORE, F.coalesce(F.sum(total).over(earlier), F.lit(0)))
              .withColumn(total, F.sum(total).over(group)))
    within = Window.partitionBy(_PART, *by).orderBy(*order)
    return (ranges.withColumn(place, F.row_number().over(within).cast("long"))
            .join(counts, [_PART, *by])
            .withColumn(place, F.col(place) - 1 + F.col(_BEFORE)).drop(_PART, _BEFORE))
