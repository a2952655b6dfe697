"""Corpus queries over the tables documents, pages and embeddings.

Each function takes the session and the folder of the tables, reads one table
whole and returns the full result of its operator. Tokenizer vocabularies come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.exact_dedup import exact_duplicates
from marketlens.llm.html_text import extract_text
from marketlens.llm.language_id import fit_languages, identify_languages
from marketlens.llm.license_scan import scan_licenses
from marketlens.llm.packing import pack_documents
from marketlens.llm.partition_search import nearest_neighbours
from marketlens.llm.sentence_pieces import encode_pieces
from marketlens.llm.similarity_join import similar_documents
from marketlens.llm.token_files import read_token_files, write_token_files
from marketlens.llm.url_filter import judge_urls
from marketlens.llm.vector_search import top_inner_products
from marketlens.session import scratch_path
from marketlens.sources.tables import read_table

# Rows, hashes and verdicts of exact duplicates, stated as DuckDB SQL.
DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def vocabulary(name: str) -> str:
    """Path of a tokenizer's vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_table(spark, base_dir, "pages"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return judge_urls(read_table(spark, base_dir, "pages"))


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's token ids to packed files and describe them from there."""
    folder = scratch_path(spark, "llm", "tokens", unique=True)
    manifest = write_token_files(read_table(spark, base_dir, "documents"), folder,
                                 vocabulary("byte_bpe_50k.json"), vocabulary_size=50_257)
    return read_token_files(manifest)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place every document in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"),
                          vocabulary("word_bpe_49k.json"), capacity=2048)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, kept from training by their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    models = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), models).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they give back its text."""
    return encode_pieces(read_table(spark, base_dir, "documents"),
                         vocabulary("piece_bpe_32k.model"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group near-duplicate documents by the overlap of their five-word shingles."""
    return similar_documents(read_table(spark, base_dir, "documents"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding."""
    return top_inner_products(read_table(spark, base_dir, "embeddings"), k=5)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, base_dir, "documents"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth embedding."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), k=10)
