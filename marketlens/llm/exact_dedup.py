"""Exact duplicates: rows grouped by a 128-bit content hash, then by their bytes.

Both operators group by the pair (hash, text). The hash keeps comparisons
cheap, and because the text is part of the key, two texts that merely share a
hash stay apart. Spark combines equal texts inside each map task, so a group
with a third of all rows reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

_HASH, _TEXT, _BEST = "__content_hash", "__content", "__best"


def _content_hash(text):
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One verdict per row: which row of its group of equal texts stays.

    Of equal texts the row with the largest id stays. A null text counts as
    empty. Rows that repeat an id with the same text are counted in
    ``group_size`` and share one verdict; `distinct_documents` keeps just one
    of them. A null id never outranks a set one. Other columns are ignored,
    whatever their names. An empty table gives an empty result.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (lower-case hex
    of the text in UTF-8).
    """
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias(_TEXT))
    # Stored, because the groups are small next to the texts and the join below
    # can then split a hot group's rows over many tasks.
    groups = stored(rows.groupBy(_content_hash(F.col(_TEXT)).alias(_HASH), _TEXT)
                    .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                    .select(_HASH, F.sha2(_TEXT, 256).alias("text_sha256"), "keep_id",
                            "group_size"), "text_groups")
    members = rows.select("doc_id", _content_hash(F.col(_TEXT)).alias(_HASH),
                          F.sha2(_TEXT, 256).alias("text_sha256"))
    return members.join(groups, [_HASH, "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def distinct_documents(docs: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Keep one whole row of every group of equal texts, all columns unchanged.

    The row with the largest id stays; among rows that share this id the other
    columns decide, so the choice does not depend on the order of rows. A null
    text equals an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = F.struct(F.col(id_col), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns
                                                 if c != text_col]))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col],
                    F.col(text_col).isNull().alias(_HASH))
    best = (docs.groupBy(_content_hash(text).alias(_HASH), text.alias(_TEXT))
            .agg(F.max_by(rest, order).alias(_BEST)))
    return best.select(*[
        F.when(~F.col(_BEST)[_HASH], F.col(_TEXT)).alias(c) if c == text_col
        else F.col(_BEST)[c].alias(c) for c in docs.columns])
