"""Prepare a document corpus for training, from raw rows to packed sequences.

Stages, in order: keep documents whose language is recognised, drop exact
copies, keep one document of each group of near copies, and pack the rest into
training sequences. Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.exact_dedup import distinct_documents
from marketlens.llm.language_id import fit_languages, identify_languages
from marketlens.llm.packing import pack_documents
from marketlens.llm.queries import vocabulary
from marketlens.llm.similarity_join import judged_documents, text_key
from marketlens.llm.storage import stored
from marketlens.sources.tables import read_table


def recognised_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's labelled languages.

    Documents without letters go, and those stranger than any labelled text.
    """
    rows = docs.select("text", F.struct("*").alias("document"))
    return identify_languages(rows, fit_languages(docs)).where("accepted").select("document.*")


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts: the one with the largest id."""
    return distinct_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group linked by similar texts: the one with the smallest id.

    Documents without an id cannot be named as copies and stay. Different texts
    under one id are documents of their own.
    """
    copies = judged_documents(docs).where("not kept").select(
        F.col("doc_id").alias("copy_id"), F.col("text_key").alias("copy_text"))
    same = (docs["doc_id"] == copies["copy_id"]) & (text_key(docs["text"]) == copies["copy_text"])
    return docs.join(copies, same, "left_anti")


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("recognised_language", recognised_language),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
