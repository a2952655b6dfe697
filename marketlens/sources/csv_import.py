"""Typed tables from delivered CSV files, with bad records set aside."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import col
from marketlens.session import scratch_path
from marketlens.sources.loaders import Loaded

_RECORD, _FITS, _FILE = "__record", "__fits", "__file"


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of each order of columns, by their first lines.

    One short row per file comes to the driver, like the list of files that
    Spark keeps there for any scan.
    """
    lines = spark.read.text(path).select(
        "value", F.monotonically_increasing_id().alias("at"), "_metadata.file_path",
        "_metadata.file_block_start").where("file_block_start = 0")
    first = lines.groupBy("file_path").agg(F.min_by("value", "at").alias("header"))
    names = F.split(F.regexp_replace("header", r"^\uFEFF|\r$", ""), ",")
    found: dict[tuple[str, ...], list[str]] = {}
    for file, header in first.select("file_path", names).toLocalIterator():
        found.setdefault(tuple(n.strip().strip('"') for n in header), []).append(file)
    return found


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All records of headed CSV files, with their text in ``__record`` where they don't fit.

    See `import_csv` for how texts are read.
    """
    types = {f.name: f.dataType for f in schema.fields}
    # No text can equal it, so only an empty field without quotes is null.
    null = f"\0{uuid.uuid4().hex}"
    parts = []
    for names, files in sorted(_headers(spark, path).items()):
        if len(set(names)) < len(names) or not types.keys() <= set(names):
            raise ValueError(f"{files[0]} needs each of the columns {', '.join(types)} once")
        given = T.StructType([T.StructField(n, types.get(n, T.StringType())) for n in names])
        read = (spark.read.schema(given.add(_RECORD, T.StringType()))
                .option("header", True).option("multiLine", True).option("escape", '"')
                .option("nullValue", null).option("columnPruning", False)
                .option("columnNameOfCorruptRecord", _RECORD).csv(files))
        parts.append(read.select(*[col(n) for n in types], _RECORD,
                                 F.col("_metadata.file_path").alias(_FILE)))
    if not parts:
        return spark.createDataFrame([], T.StructType([*schema.fields]).add(
            _RECORD, T.StringType()).add(_FILE, T.StringType()))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out


def import_csv(spark: SparkSession, path: str, schema: T.StructType) -> Loaded:
    """Import headed CSV files as a typed table with the columns of ``schema``.

    Columns are matched by header name, file by file; others are ignored. A
    file that lacks a column stops the import. Texts keep blanks, quotes
    (doubled inside quotes), backslashes and line breaks; an empty field is
    null, and an empty text if quoted. Records with a field too few or too
    many, or with a value that is not of its type, go to the quarantine as
    ``record`` (the text as delivered) with their ``file``.

    Files are parsed once into a written table that both results read. As
    records may hold line breaks, a file is read by one task: deliver large
    tables in many files.
    """
    folder = scratch_path(spark, "tables", "csv", unique=True)
    (read_csv_records(spark, path, schema).withColumn(_FITS, col(_RECORD).isNull())
     .write.partitionBy(_FITS).parquet(folder))
    kept = T.StructType([*schema.fields, T.StructField(_RECORD, T.StringType()),
                         T.StructField(_FILE, T.StringType()), T.StructField(_FITS, T.BooleanType())])
    records = spark.read.schema(kept).parquet(folder)
    return Loaded(records.where(_FITS).select(*[col(f.name) for f in schema.fields]),
                  records.where(f"not {_FITS}").select(col(_RECORD).alias("record"),
                                                       col(_FILE).alias("file")))
