"""Texts whose word shingles overlap by 80 percent or more, exactly.

The join never forms pairs across the whole corpus. What is already known
about sets decides what can be skipped:

1. Index lists end early. In any fixed order of shingles, two similar sets
   share at least one shingle, and more in a longer stretch, near the front.
   Only the front of each set is indexed, and a set whose front is hardly
   shared with others can have no partner.
2. The sets that remain are indexed again with the rarest shingles in front,
   so passages that many documents share do not tie them together. Sets that
   meet in a list form a family; partners always lie in one family.
3. Within a family all sets are compared at once by matrix products, block by
   block. Only a forest of links leaves a block, never all pairs, because
   a set similar to one member inherits that member's answers.

Equal sets are one set throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components, local_forest
from marketlens.llm.storage import stored
from marketlens.llm.token_encoding import small_batches

SHINGLE = 5
PERCENT = 80
BATCH = 500_000        # characters hashed at once
CHUNK_DOCS = 2_500     # documents held as sets at once; their numbers fit 16 bits
FAMILY_BLOCK = 1_024   # sets compared at once with another such block
SEVERAL = 65_535       # stands for "more than one document of this chunk"

_BASE, _MIX = 0x100000001B3, np.uint64(0xBF58476D1CE4E5B9)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, np.uint64(base))
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text.

    Letters A-Z are lower-cased; ASCII white space separates words. A text with
    fewer words than a shingle has one shingle, all its words; a text without
    words has none.
    """
    out: list[np.ndarray] = []
    for part in small_batches([len(t) for t in texts], BATCH):
        encoded = [t.encode("utf-8", "replace") for t in texts[part]]
        data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
        letters = np.where((data >= 65) & (data <= 90), data + 32, data)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(np.diff(space, prepend=True))
        first, last = edges[::2], edges[1::2]
        # Hash of a word: its bytes as digits, read off a running sum.
        sums = np.concatenate([[np.uint64(0)], np.cumsum(
            (letters.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)),
            dtype=np.uint64)])
        shift = _powers(pow(_BASE, -1, 1 << 64), len(data))
        words = _mixed((sums[last] - sums[first]) * shift[first] + (last - first).astype(np.uint64))
        runs = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
        for at in range(SHINGLE):
            runs = _mixed(runs + words[at:at + len(runs)])
        ends = np.cumsum([len(e) + 1 for e in encoded])
        bounds = np.concatenate([[0], np.searchsorted(first, ends)])
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= SHINGLE:
                out.append(np.unique(runs[a:b - SHINGLE + 1]))
            else:
                whole = np.zeros(min(1, b - a), np.uint64)
                for word in words[a:b]:
                    whole = _mixed(whole + word)
                out.append(_mixed(whole + np.uint64(b - a)))
    return out


def _needed(size):
    """Fewest common shingles with any partner of a set of this size."""
    return -(-size * PERCENT // 100)


def _set_key(hashes: np.ndarray) -> bytes | None:
    return hashlib.md5(hashes.tobytes()).digest() if len(hashes) else None


def _index_fronts(buckets: int):
    """Index rows for the fronts of all sets, and a directory of each chunk's documents."""
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), CHUNK_DOCS):
                chunk = batch.iloc[at:at + CHUNK_DOCS]
                sets = shingle_sets(chunk["text"].tolist())
                keys = [_set_key(s) for s in sets]
                leaders: dict[bytes | None, int] = {}
                same = np.array([leaders.setdefault(k, i) for i, k in enumerate(keys)])
                sizes = np.fromiter(map(len, sets), np.int64, len(sets))
                fronts = np.where(sizes > 3, sizes - _needed(sizes) + 1 + sizes // 5, 0)
                own = np.unique(same)
                hashes = np.concatenate([sets[i][:fronts[i]] for i in own])
                owner = np.repeat(own, fronts[own]).astype(np.uint16)
                order = np.argsort(hashes)
                hashes, owner = hashes[order], owner[order]
                new = np.diff(hashes, prepend=~hashes[:1]) != 0
                owners = np.diff(np.append(np.flatnonzero(new), len(hashes)))
                several = np.repeat(owners > 1, owners)
                shared = np.bincount(owner[several], minlength=len(sets))
                owner = np.where(several, SEVERAL, owner)[new].astype(np.uint16)
                hashes = hashes[new]
                bucket = (hashes % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
                rows = [(int(bucket[order[a]]), number,
                         (hashes[order[a:b]] >> np.uint64(32)).astype(np.uint32).tobytes(),
                         owner[order[a:b]].tobytes(), None)
                        for a, b in zip(cuts, np.append(cuts[1:], len(order)))]
                listing = b"".join([
                    np.array(len(sets), np.int64).tobytes(),
                    chunk["doc_id"].to_numpy(np.int64).tobytes(),
                    chunk["text_key"].to_numpy(np.int64).tobytes(), sizes.tobytes(),
                    same.astype(np.int64).tobytes(), shared.astype(np.int64).tobytes(),
                    b"".join(k or bytes(16) for k in keys)])
                rows.append((number % buckets, number, None, None, listing))
                yield pd.DataFrame(rows, columns=["bucket", "chunk", "codes", "owners", "listing"])
                number += 1
    return index


def _shared_codes(group: pd.DataFrame) -> pd.DataFrame:
    """Which documents own a code that another chunk or document has too."""
    lists = group[group["codes"].notna()]
    out = group.loc[group["listing"].notna(), ["chunk", "owners", "listing"]]
    if lists.empty:
        return out
    codes = np.frombuffer(b"".join(lists["codes"]), np.uint32)
    owners = np.frombuffer(b"".join(lists["owners"]), np.uint16)
    chunks = np.repeat(np.arange(len(lists)), lists["codes"].str.len() // 4)
    order = np.argsort(codes, kind="stable")
    same = np.diff(codes[order]) == 0
    met = np.zeros(len(codes), bool)
    met[order[1:][same]] = met[order[:-1][same]] = True
    met &= owners != SEVERAL
    cuts = np.searchsorted(chunks[met], np.arange(len(lists) + 1))
    found = owners[met]
    told = [(c, found[a:b].tobytes(), None)
            for c, a, b in zip(lists["chunk"], cuts, cuts[1:]) if b > a]
    return pd.concat([out, pd.DataFrame(told, columns=["chunk", "owners", "listing"])])


def _judge_chunk(group: pd.DataFrame) -> pd.DataFrame:
    """Size, key and outlook of every document of a chunk."""
    listing = next(x for x in group["listing"] if x is not None)
    count = int(np.frombuffer(listing, np.int64, 1)[0])
    ids, texts, sizes, same, shared = np.frombuffer(listing, np.int64, 5 * count, 8).reshape(5, count)
    keys = listing[8 + 40 * count:]
    owners = np.frombuffer(b"".join(x for x in group["owners"] if x is not None), np.uint16)
    shared = shared + np.bincount(owners, minlength=count)
    # A partner may be smaller by a fifth, and its front then shorter.
    hopeful = (sizes > 3) & (shared > _needed(sizes) // 5)
    return pd.DataFrame({
        "doc_id": ids, "text_key": texts, "n_shingles": sizes, "hopeful": hopeful[same],
        "set_key": [keys[16 * i:16 * i + 16] if n else None for i, n in enumerate(sizes)]})


def _hopeful_sets(texts: DataFrame, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sets that may have a partner: (set_key, doc_id, node) and (node, size, shingles)."""
    nodes = stored(listed.where("hopeful").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
                   .withColumn("node", F.monotonically_increasing_id()), "nodes")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # rows of a repeated id come to the same task
        for batch in (whole.iloc[at:at + CHUNK_DOCS] for whole in batches
                      for at in range(0, len(whole), CHUNK_DOCS)):
            sets = shingle_sets(batch["text"].tolist())
            fresh = [i for i, (s, key, node) in enumerate(zip(sets, batch["set_key"], batch["node"]))
                     if _set_key(s) == key and not (node in seen or seen.add(node))]
            yield pd.DataFrame({"node": batch["node"].iloc[fresh].to_numpy(),
                                "size": [len(sets[i]) for i in fresh],
                                "shingles": [sets[i].view(np.int64) for i in fresh]})

    # The table of sets grows with the corpus, so it is never broadcast.
    return nodes, stored(texts.select("doc_id", "text").join(nodes.hint("merge"), "doc_id").mapInPandas(
        hashed, "node long, size long, shingles array<long>"), "sets")


def _families(sets: DataFrame) -> DataFrame:
    """Sets that share a shingle among their rarest: node, component."""
    entries = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    common = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    rarest = Window.partitionBy("node").orderBy("sets", "shingle")
    whole = Window.partitionBy("node")
    # Shingles that no other set has come first and fill places of the front.
    front = (entries.join(common, "shingle")
             .withColumn("place", F.row_number().over(rarest))
             .withColumn("known", F.count(F.lit(1)).over(whole))
             .where(100 * F.col("known") >= PERCENT * F.col("size"))
             .where(F.col("place") <= F.col("known") + 1 - F.ceil(F.col("size") * PERCENT / 100))
             .select("node", "shingle"))
    front = stored(front, "fronts")
    first = front.groupBy("shingle").agg(F.min("node").alias("b"))
    return connected_components(front.join(first, "shingle").where("node != b")
                                .select(F.col("node").alias("a"), "b").distinct())


def similar_sets(nodes: np.ndarray, sizes: np.ndarray, shingles: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Each linked set and the smallest one it reaches by links among the given sets."""
    owner = np.repeat(np.arange(len(nodes)), sizes)
    _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    useful = count[column] > 1
    owner, column = owner[useful], np.unique(column[useful], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(nodes), len(nodes)), np.float32)
    width = 4_096
    for low in range(0, int(column.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(column, [low, low + width])
        holds = np.zeros((len(nodes), min(width, int(column[b - 1]) + 1 - low)), np.float32)
        holds[owner[a:b], column[a:b] - low] = 1
        common += holds @ holds.T
    similar = np.zeros(common.shape, bool)
    for row, shared in enumerate(common):  # one row at a time, for the sake of memory
        shared = shared[row + 1:].astype(np.int64)
        similar[row, row + 1:] = 100 * shared >= PERCENT * (sizes[row] + sizes[row + 1:] - shared)
    left, right = np.nonzero(similar)
    linked, root = local_forest(nodes[left], nodes[right])
    return linked, root


def _links(sets: DataFrame, families: DataFrame, buckets: int) -> DataFrame:
    """A forest of the links between similar sets: a, b."""
    sizes = families.groupBy("component").agg(
        F.ceil(F.count(F.lit(1)) / FAMILY_BLOCK).alias("blocks"))
    placed = (families.join(sizes, "component")
              .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks"))))
    # A large family is compared two blocks at a time, each block with every other.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                 lambda x: x != F.col("own")))
    tasks = placed.select("node", "component", "own", F.explode(others).alias("other")).select(
        "node", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
        .alias("meeting"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, sets_ in group.groupby("meeting"):
            if len(sets_) > 1:
                found.append(similar_sets(sets_["node"].to_numpy(), sets_["size"].to_numpy(),
                                          np.concatenate(sets_["shingles"].tolist())))
        if not found:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a, b = (np.concatenate(x) for x in zip(*found))
        return pd.DataFrame({"a": a, "b": b})[a != b]

    return (tasks.join(sets, "node").withColumn("bucket", F.pmod("meeting", F.lit(buckets)))
            .groupBy("bucket").applyInPandas(compare, "a long, b long"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.8 or more.

    Returns one row per row of ``docs``: doc_id, n_shingles (size of its set)
    and component_id, the smallest doc_id it reaches over links, itself
    included. Texts that are null, empty or without words have no shingles and
    are linked with nothing. Rows with a null id come back with a null
    component and link nothing. Rows that share an id but not the text are
    judged apart. Other columns are ignored.

    Shingles are compared by 64-bit hashes.
    """
    return judged_documents(docs, id_col, text_col).select("doc_id", "n_shingles", "component_id")


def text_key(text: Column) -> Column:
    """Tells rows apart that share an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def judged_documents(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The rows of ``similar_documents`` with text_key and kept.

    ``kept`` is true for one text of each group, of those with the smallest
    id, and for rows without an id or words.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        text_key(F.col(text_col)).alias("text_key"))
    named = texts.where("doc_id is not null")
    listed = stored(
        named.mapInPandas(_index_fronts(buckets), "bucket long, chunk long, codes binary, "
                                                  "owners binary, listing binary")
        .groupBy("bucket").applyInPandas(_shared_codes,
                                         "chunk long, owners binary, listing binary")
        .groupBy("chunk").applyInPandas(_judge_chunk, "doc_id long, text_key long, n_shingles long, "
                                                      "hopeful boolean, set_key binary"), "listed")
    nodes, sets = _hopeful_sets(named, listed)
    groups = connected_components(_links(sets, _families(sets), buckets)).join(nodes, "node")
    smallest = groups.groupBy("component").agg(
        F.min(F.struct("doc_id", "set_key")).alias("first"))
    linked = groups.join(smallest, "component").select(
        "set_key", F.col("first.doc_id").alias("linked_id"),
        (F.col("first.set_key") == F.col("set_key")).alias("leads"))
    keys = stored(listed.where("set_key is not null").groupBy("set_key")
                  .agg(F.min(F.struct("doc_id", "text_key")).alias("own"))
                  .join(linked, "set_key", "left")
                  .select("set_key", F.coalesce("linked_id", "own.doc_id").alias("component_id"),
                          F.when(F.coalesce("leads", F.lit(True)), F.col("own")).alias("keeper")),
                  "components")
    kept = F.col("set_key").isNull() | F.struct("doc_id", "text_key").eqNullSafe(F.col("keeper"))
    joined = listed.join(keys, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"), kept.alias("kept"))
    nameless = texts.where("doc_id is null").mapInPandas(
        _count_only, "doc_id long, n_shingles long, component_id long")
    return joined.unionByName(nameless.withColumns({"text_key": F.lit(None).cast("long"),
                                                    "kept": F.lit(True)}))


def _count_only(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes = [len(s) for s in shingle_sets(batch["text"].tolist())]
        yield pd.DataFrame({"doc_id": pd.array([None] * len(sizes), "Int64"), "n_shingles": sizes,
                            "component_id": pd.array([None] * len(sizes), "Int64")})
