"""Bootstrap replicates as Poisson(1) weights that follow from a row's key alone.

A draw is the start of the MD5 digest of ``<seed>:<replicate>:<key>``, so
replicates repeat on any partitioning. Each row takes part in every replicate,
so numpy computes the digests of a whole batch at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import col

# P(Poisson(1) <= w) for w = 0, 1, ...
_POISSON = np.cumsum([math.exp(-1.0) / math.factorial(w) for w in range(21)])

_SINES = [int(abs(math.sin(i + 1)) * 2 ** 32) for i in range(64)]
_TURNS = [turn for four in ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21)) for turn in four * 4]
_WORDS = [*range(16), *((5 * i + 1) % 16 for i in range(16)), *((3 * i + 5) % 16 for i in range(16)),
          *(7 * i % 16 for i in range(16))]
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)


def md5_starts(prefix: bytes, ends: np.ndarray) -> np.ndarray:
    """First 32 bits of the MD5 digests of ``prefix`` followed by each row of ``ends``.

    A text may have up to 55 bytes, which MD5 takes in one block.
    """
    rows, size = len(ends), len(prefix) + ends.shape[1]
    block = np.zeros((rows, 64), np.uint8)
    block[:, :len(prefix)] = np.frombuffer(prefix, np.uint8)
    block[:, len(prefix):size] = ends
    block[:, size] = 0x80
    block[:, 56:58] = divmod(8 * size, 256)[::-1]
    words = np.ascontiguousarray(block.view("<u4").T)
    a, b, c, d = (np.full(rows, x, np.uint32) for x in _START)
    for i, (sine, turn, word) in enumerate(zip(_SINES, _TURNS, _WORDS)):
        if i < 16:
            mixed = d ^ (b & (c ^ d))
        elif i < 32:
            mixed = c ^ (d & (b ^ c))
        elif i < 48:
            mixed = b ^ c ^ d
        else:
            mixed = c ^ (b | ~d)
        mixed += a
        mixed += np.uint32(sine)
        if word <= size // 4 or word == 14:  # the others are 0
            mixed += words[word]
        high = mixed >> np.uint32(32 - turn)
        mixed <<= np.uint32(turn)
        mixed |= high
        mixed += b
        a, b, c, d = d, mixed, b, c
    return (a + np.uint32(_START[0])).byteswap()


def _weights(keys: pa.Array, replicates: int, seed: int) -> Iterator[tuple[int, np.ndarray]]:
    """Replicate by replicate the weight of every key. A missing key has no draw and gets the largest."""
    _, places, letters = keys.fill_null(0).cast(pa.string()).buffers()
    places = np.frombuffer(places, np.int32)[:len(keys) + 1]
    letters, sizes = np.frombuffer(letters, np.uint8), np.diff(places)
    missing = np.flatnonzero(keys.is_null().to_numpy(zero_copy_only=False))
    same_size = [(rows := np.flatnonzero(sizes == size), letters[places[rows][:, None] + np.arange(size)])
                 for size in np.unique(sizes)]
    starts = np.empty(len(keys), np.uint32)
    for replicate in range(1, replicates + 1):
        for rows, ends in same_size:
            starts[rows] = md5_starts(f"{seed}:{replicate}:".encode(), ends)
        weights = np.searchsorted(_POISSON, starts / 2 ** 32, side="right")
        weights[missing] = len(_POISSON)
        yield replicate, weights


def samples(rows: DataFrame, key: str, replicates: int, seed: int) -> DataFrame:
    """One row per replicate and row drawn for it: replicate, the integer ``key`` and weight (above 0)."""
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            for replicate, weights in _weights(keys, replicates, seed) if len(keys) else ():
                drawn = np.flatnonzero(weights)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(drawn), replicate, np.int32)), keys.take(pa.array(drawn)),
                     pa.array(weights[drawn].astype(np.int32))], ["replicate", key, "weight"])

    return rows.select(col(key).cast("long")).mapInArrow(draw, f"replicate int, `{key}` long, weight int")


def group_weights(rows: DataFrame, key: str, group: str, groups: int, replicates: int, seed: int) -> DataFrame:
    """Total weight of each group in each replicate, without the groups that a replicate lacks.

    ``group`` numbers the groups from 0 to ``groups`` - 1. Replicate 0 counts
    every row once. A task keeps one sum per replicate and group.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((replicates + 1, groups))
        for batch in batches:
            if len(batch):
                own = batch.column(1).to_numpy()
                sums[0] += np.bincount(own, minlength=groups)
                for replicate, weights in _weights(batch.column(0), replicates, seed):
                    sums[replicate] += np.bincount(own, weights, groups)
        replicate, number = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(replicate.astype(np.int32)), pa.array(number.astype(np.int32)),
             pa.array(sums[replicate, number])], ["replicate", "group", "weight"])

    return (rows.select(col(key).cast("long"), col(group).cast("int"))
            .mapInArrow(add, "replicate int, group int, weight double")
            .groupBy("replicate", "group").agg(F.sum("weight").alias("weight")))
