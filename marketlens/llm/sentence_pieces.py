"""SentencePiece ids of whole texts, and texts from ids.

Giant texts are cut into chunks that different tasks encode. A chunk starts
where a word starts; no piece of the vocabulary reaches across that boundary,
so chunks are independent and their ids only need to be put in order again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.token_encoding import (document_texts, read_vocabulary, small_batches,
                                           word_encoder)

CHUNK = 1_000_000


def _decoder(definition: bytes) -> Callable[[np.ndarray], str]:
    """Function from ids to their text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=definition)
    pieces = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
              else b"" if model.is_control(i)
              else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(model.get_piece_size())]
    # The first space is the one that the model put before the text.
    return lambda ids: b"".join(map(pieces.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def _encoded(texts: DataFrame, model_path: str, definition: bytes) -> DataFrame:
    """Replace column text by ids and restored."""
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, decode = word_encoder(model_path, definition), _decoder(definition)
        for batch in batches:
            content, rest = batch["text"].tolist(), batch.drop(columns="text")
            for part in small_batches([len(t) for t in content], 1_000_000):
                ids = [np.frombuffer(e, "<i4") for e in encode(content[part])]
                yield rest.iloc[part].assign(
                    ids=ids, restored=[decode(x) == t for x, t in zip(ids, content[part])])

    kept = ", ".join(f"{name} {kind}" for name, kind in texts.dtypes if name != "text")
    return texts.mapInPandas(encoded, f"{kept}, ids array<int>, restored boolean")


def _chunks(text: str, size: int) -> list[str]:
    """Parts of about ``size`` characters; each but the first had a space before it."""
    out, start = [], 0
    word_start = re.compile(r"(?<=[^ ]) (?=[^ ])")
    while found := word_start.search(text, start + size):
        out.append(text[start:found.start()])
        start = found.end()
    return [*out, text[start:]]


def encode_pieces(docs: DataFrame, model_path: str, chunk: int = CHUNK, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Ids of every whole text: doc_id, ids, restored and n_ids.

    ``restored`` tells whether the ids, decoded again, give back the text.

    Texts of more than ``chunk`` characters are encoded in parallel. A null or
    empty text has no ids. Every row gives one row, repeated ones too; other
    columns are ignored.
    """
    definition = read_vocabulary(model_path)
    texts = document_texts(docs, id_col, text_col)
    usual = _encoded(texts.where(F.char_length("text") <= chunk), model_path, definition)

    cut = F.udf(lambda text: _chunks(text, chunk), "array<string>")
    giant = (texts.where(F.char_length("text") > chunk)
             .withColumn("row", F.monotonically_increasing_id())
             .select("doc_id", "row", F.posexplode(cut("text")).alias("part", "text"))
             .repartition("row", "part"))
    ordered = F.sort_array(F.collect_list(F.struct("part", "ids")))
    joined = (_encoded(giant, model_path, definition).groupBy("doc_id", "row")
              .agg(ordered.alias("parts"), F.every("restored").alias("restored"))
              .select("doc_id", F.flatten("parts.ids").alias("ids"), "restored"))
    return usual.unionByName(joined).withColumn("n_ids", F.size("ids").cast("long"))


def decode_pieces(ids: Column, model_path: str) -> Column:
    """The text that a column of ids stands for."""
    definition = read_vocabulary(model_path)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decode = _decoder(definition)
        for batch in batches:
            yield pd.Series([decode(x) for x in batch], dtype=object)

    return text(ids)
