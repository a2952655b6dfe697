"""Best-fit packing of documents into sequences of fixed length.

How well documents fit together depends on their lengths alone, and there are
at most ``capacity`` different ones. So Spark counts the pieces of each
length, the counts are packed as a whole, and every piece then finds its place
from its length and its number among the pieces of that length.

Packing starts with pieces above a third of the capacity. At most two of them
fit one sequence, so they are matched greedily: the longest with the longest
partner that still fits. Shorter pieces then fill the tightest gap that holds
them.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.token_encoding import (document_texts, read_vocabulary, small_batches,
                                           word_encoder)

END_ID = 0

# Pieces number ``rank`` and on of one length: where they go.
RUN = np.dtype([("length", "i8"), ("rank", "i8"), ("sequence", "i8"), ("per_sequence", "i8"),
                ("offset", "i8")])


def plan_packing(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, as runs of equal placement.

    A run puts ``per_sequence`` pieces side by side into each of consecutive
    sequences, from ``offset`` on. Runs are sorted by length and rank.
    """
    left = {n: c for n, c in counts.items() if c}
    runs: list[tuple[int, int, int, int, int]] = []
    used: defaultdict[int, int] = defaultdict(int)
    gaps: list[int] = []  # sorted sizes of open gaps
    groups: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: first, sequences
    total = 0

    def place(length: int, number: int, sequence: int, per_sequence: int, offset: int) -> None:
        runs.append((length, used[length], sequence, per_sequence, offset))
        used[length] += number
        left[length] -= number

    def leave(gap: int, first: int, sequences: int) -> None:
        if gap and sequences:
            if not groups[gap]:
                insort(gaps, gap)
            groups[gap].append((first, sequences))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        partner = next((n for n in reversed(large[:bisect_left(large, capacity - longest + 1)])
                        if left[n] > (n == longest)), None)
        if partner is None:
            pairs = left[longest]
            place(longest, pairs, total, 1, 0)
            leave(capacity - longest, total, pairs)
        else:
            pairs = left[longest] // 2 if partner == longest else min(left[longest], left[partner])
            if partner == longest:
                place(longest, 2 * pairs, total, 2, 0)
            else:
                place(longest, pairs, total, 1, 0)
                place(partner, pairs, total, 1, longest)
            leave(capacity - longest - partner, total, pairs)
        total += pairs
        large = [n for n in large if left[n]]

    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                sequences = -(-left[length] // (capacity // length))
                leave(capacity, total, sequences)
                total += sequences
                at = bisect_left(gaps, length)
            gap = gaps[at]
            first, sequences = groups[gap].pop()
            if not groups[gap]:
                gaps.pop(at)
            each = min(gap // length, left[length])
            filled = min(sequences, left[length] // each)
            place(length, filled * each, first, each, capacity - gap)
            leave(gap - each * length, first, filled)
            leave(gap, first + filled, sequences - filled)
    return np.sort(np.array(runs, RUN), order=["length", "rank"])


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, id_col: str,
                 text_col: str) -> DataFrame:
    """Every text's ids (with end id 0) cut into pieces of at most ``capacity``.

    ``task`` and ``rank`` number the pieces of each length within the task
    that encoded them.
    """
    definition = read_vocabulary(vocabulary_path)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_encoder(vocabulary_path, definition)
        end, most = END_ID.to_bytes(4, "little"), 4 * capacity
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            content, ids = batch["text"].tolist(), batch["doc_id"]
            for part in small_batches([len(t) for t in content], 2_000_000):
                rows = []
                for doc, encoded in enumerate(encode(content[part]), part.start):
                    encoded += end
                    for piece, at in enumerate(range(0, len(encoded), most)):
                        data = encoded[at:at + most]
                        length = len(data) // 4
                        rows.append((doc, piece, at // 4, length, zlib.crc32(data),
                                     seen[length]))
                        seen[length] += 1
                out = pd.DataFrame(rows, columns=["doc", "piece", "start", "length", "ids_crc32",
                                                  "rank"])
                out.insert(0, "doc_id", ids.iloc[out.pop("doc")].array)
                out["task"] = task
                yield out

    return document_texts(docs, id_col, text_col).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, rank long, "
             "task long")


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``capacity`` ids.

    Only documents longer than a sequence are cut. A null text counts as
    empty and takes one id, the end. Repeated rows are packed each for
    itself; other columns are ignored; an empty table gives no sequence.

    Returns per piece: doc_id, piece, start (the document's ids before it),
    length, ids_crc32, sequence_id and offset (its place there, without gaps).
    """
    pieces = stored(token_pieces(docs, vocabulary_path, capacity, id_col, text_col), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    before = (Window.partitionBy("length").orderBy("task")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = by_task.select("length", "task",
                             F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("earlier"))
    # At most one row per length, so at most ``capacity`` rows.
    counts = {r.length: r.n for r in by_task.groupBy("length").agg(F.sum("pieces").alias("n"))
              .collect()}
    runs = plan_packing(counts, capacity)
    keys = runs["length"] << 44 | runs["rank"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        run = runs[np.searchsorted(keys, length << 44 | rank, side="right") - 1]
        sequence, column = np.divmod(rank - run["rank"], run["per_sequence"])
        return pd.DataFrame({"sequence_id": run["sequence"] + sequence,
                             "offset": run["offset"] + column * length})

    return (pieces.join(offsets, ["length", "task"])
            .withColumn("at", place("length", F.col("rank") + F.col("earlier")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id",
                    "at.offset"))
