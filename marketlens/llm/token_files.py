"""Token ids in bit-packed binary files.

A token file holds the ids of consecutive documents, each id in the fewest
bits that fit the vocabulary. Layout, all numbers little-endian:

* payload: blocks of ``BLOCK`` ids; a block always starts on a byte, so the
  place of any id follows from its number;
* directory: document ids (int64), then the place of each document's first id
  and the total count (uint64), then the offset of each block (uint64);
* trailer: magic ``MLTK``, bits per id, documents, ids (see ``_TRAILER``).

Files are written by the tasks that encode the texts. Each attempt of a task
writes a file of its own name, and only files named in the returned manifest
count, so a repeated attempt does no harm.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.token_encoding import (document_texts, read_vocabulary, small_batches,
                                           word_encoder)

BLOCK = 4096
_MAGIC = b"MLTK"
_TRAILER = "<4sIQQ"
END_ID = 0


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a stream of ``bits``-bit numbers, lowest bit first."""
    if bits in (8, 16, 32):  # the same layout without touching single bits
        return ids.astype(f"<u{bits // 8}").tobytes()
    single = (ids[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(single.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed stream, as uint32."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype(np.uint32)
    single = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little")
    weights = np.left_shift(np.uint32(1), np.arange(bits, dtype=np.uint32))
    return (single.reshape(count, bits) * weights).sum(axis=1, dtype=np.uint32)


def file_system(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if "://" in path or path.startswith("file:"):
        return arrow_fs.FileSystem.from_uri(path)
    return arrow_fs.LocalFileSystem(), path


class TokenFileWriter:
    """Appends documents to one token file; memory holds one block and the directory."""

    def __init__(self, path: str, bits: int) -> None:
        fs, inner = file_system(path)
        self._out = fs.open_output_stream(inner)
        self._bits, self._rest = bits, np.empty(0, np.uint32)
        self._docs: list[int] = []
        self._starts = [0]

    def append(self, doc_ids: list[int], encoded: list[bytes]) -> None:
        """Add documents, each given as little-endian uint32 ids."""
        sizes = np.fromiter((len(e) // 4 for e in encoded), np.int64, len(encoded))
        self._docs.extend(doc_ids)
        self._starts.extend((self._starts[-1] + np.cumsum(sizes)).tolist())
        ids = np.concatenate([self._rest, np.frombuffer(b"".join(encoded), "<u4")])
        whole = len(ids) // BLOCK * BLOCK
        self._out.write(pack_ids(ids[:whole], self._bits))
        self._rest = ids[whole:]

    def close(self) -> None:
        blocks = -(-self._starts[-1] // BLOCK)
        self._out.write(pack_ids(self._rest, self._bits))
        self._out.write(np.array(self._docs, "<i8").tobytes())
        self._out.write(np.array(self._starts, "<u8").tobytes())
        self._out.write((np.arange(blocks) * (BLOCK * self._bits // 8)).astype("<u8").tobytes())
        self._out.write(struct.pack(_TRAILER, _MAGIC, self._bits, len(self._docs), self._starts[-1]))
        self._out.close()


class TokenFile:
    """Random access to the ids of a token file."""

    def __init__(self, path: str) -> None:
        fs, inner = file_system(path)
        self._file = fs.open_input_file(inner)
        size, trailer = self._file.size(), struct.calcsize(_TRAILER)
        magic, self.bits, n_docs, self.n_tokens = struct.unpack(
            _TRAILER, self._file.read_at(trailer, size - trailer))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        blocks = -(-self.n_tokens // BLOCK)
        length = 8 * (2 * n_docs + 1 + blocks)
        numbers = self._file.read_at(length, size - trailer - length)
        self.doc_ids = np.frombuffer(numbers, "<i8", n_docs)
        self.starts = np.frombuffer(numbers, "<u8", n_docs + 1, 8 * n_docs).astype(np.int64)
        self._offsets = np.frombuffer(numbers, "<u8", blocks, 8 * (2 * n_docs + 1))
        self._end = size - trailer - length

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file, reading only their blocks."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK, (stop - 1) // BLOCK
        at = int(self._offsets[first])
        end = int(self._offsets[last + 1]) if last + 1 < len(self._offsets) else self._end
        count = min(self.n_tokens, (last + 1) * BLOCK) - first * BLOCK
        ids = unpack_ids(self._file.read_at(end - at, at), self.bits, count)
        return ids[start - first * BLOCK:stop - first * BLOCK]

    def close(self) -> None:
        self._file.close()


def write_token_files(docs: DataFrame, folder: str, vocabulary_path: str, vocabulary_size: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and write the ids in ascending document order.

    Each document ends with id 0. A null text counts as empty, so it holds the
    end id alone. Repeated document ids stay apart, ordered by text; null ids
    come first and are stored as the smallest long. An empty table writes no
    file. ``folder`` must be reachable by all executors.

    Returns the manifest: shard, path, n_docs and n_tokens of every file.
    """
    bits = max(1, int(vocabulary_size - 1).bit_length())
    definition = read_vocabulary(vocabulary_path)
    fs, inner = file_system(folder)
    fs.create_dir(inner, recursive=True)
    texts = document_texts(docs, id_col, text_col)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(vocabulary_path, definition)
        end = END_ID.to_bytes(4, "little")
        shard = TaskContext.get().partitionId()
        path = f"{folder}/shard-{shard:06d}-{uuid.uuid4().hex}.tokens"
        writer, n_docs, n_tokens = None, 0, 0
        for batch in batches:
            ids = batch["doc_id"].fillna(np.iinfo(np.int64).min).astype("int64").tolist()
            content = batch["text"].tolist()
            for part in small_batches([len(t) for t in content], 2_000_000):
                encoded = [e + end for e in encode(content[part])]
                writer = writer or TokenFileWriter(path, bits)
                writer.append(ids[part], encoded)
                n_docs += len(encoded)
                n_tokens += sum(map(len, encoded)) // 4
        if writer:
            writer.close()
            yield pd.DataFrame({"shard": [shard], "path": [path], "n_docs": [n_docs],
                                "n_tokens": [n_tokens]})

    files = (texts.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
             .mapInPandas(write, "shard long, path string, n_docs long, n_tokens long"))
    return stored(files, "token_manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it, over all files.
    ``ids_crc32`` is the checksum of its ids as little-endian unsigned 32-bit
    numbers.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    parts = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch["path"], batch["base"]):
                file = TokenFile(path)
                for part in small_batches(np.diff(file.starts).tolist(), 2_000_000):
                    starts = file.starts[part.start:part.stop + 1]
                    ids = memoryview(file.ids(int(starts[0]), int(starts[-1])).tobytes())
                    cuts = ((starts - starts[0]) * 4).tolist()
                    yield pd.DataFrame({
                        "doc_id": file.doc_ids[part], "start": starts[:-1] + base,
                        "n_tokens": np.diff(starts),
                        "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])]})
                file.close()

    return placed.repartition(parts, "shard").mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
