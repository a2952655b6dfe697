"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Later steps then reuse the rows instead of computing them again, and the
    loss of an executor costs nothing that was already written. The folder is
    new for each call; it stays, like any checkpoint, for the lazily read
    result.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "llm", name, unique=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
