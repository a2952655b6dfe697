"""A manifest that proves which rows a document table holds.

Every row is a leaf of a hash tree: leaves of a source, in order of their id,
hash up to the source's root, and those roots to the root of the table. A row
can then be checked with the hashes beside its path alone, without the table.

Trees are cut into blocks: aligned subtrees of a fixed height. One task hashes
one block, and the roots of the blocks are the leaves of the next layer of
blocks, until one is left. Inside a block the hashes lie in van Emde Boas
order: the tree is split at half its height, its top is stored first and the
subtrees below follow one by one, each split likewise. A path to the root then
touches few neighbourhoods of memory, whatever the size of a cache line.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.operators.ranks import numbered

FANOUT = 3
#: Levels of a block below its root: 2,187 leaves.
BLOCK_HEIGHT = 7
DIGEST = 32
_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_BLOCK = "tree string, block long, total long, nodes binary, leaves int, doc_ids binary, received binary"
_STEPS = "tree string, block long, steps binary"


def nodes_in(levels: int) -> int:
    """Nodes of a complete tree with so many levels."""
    return (FANOUT ** levels - 1) // (FANOUT - 1)


def addresses(depth: int, places: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes at ``depth`` (root: 0) and ``places`` lie in a tree of ``levels`` levels."""
    start = np.zeros(len(places), np.int64)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        depth, levels = depth - top, levels - top
        subtree, places = np.divmod(places, FANOUT ** depth)
        start += nodes_in(top) + subtree * nodes_in(levels)
    return start


@cache
def _layout(levels: int) -> list[np.ndarray]:
    """Addresses of all nodes, by depth."""
    return [addresses(d, np.arange(FANOUT ** d), levels) for d in range(levels)]


def _joined_hash(digests: list[bytes]) -> bytes:
    """Hash of digests, which count as their hexadecimal text."""
    return sha256(b"".join(digests).hex().encode()).digest()


def _levels(leaves: int, total: int) -> int:
    """Levels of a block: up to the root of a whole tree, else the full height."""
    if total > FANOUT ** BLOCK_HEIGHT:
        return BLOCK_HEIGHT + 1
    levels = 1
    while FANOUT ** (levels - 1) < leaves:
        levels += 1
    return levels


def build_block(leaves: list[bytes], total: int) -> bytes:
    """All hashes of a block in van Emde Boas order; the root is the first.

    ``total`` counts the leaves of the whole tree. Runs of three hash to their
    parent; the last run may be shorter.
    """
    levels = _levels(len(leaves), total)
    layout = _layout(levels)
    nodes = np.zeros((nodes_in(levels), DIGEST), np.uint8)
    row = leaves
    for depth in range(levels - 1, -1, -1):
        nodes[layout[depth][:len(row)]] = np.frombuffer(b"".join(row), np.uint8).reshape(-1, DIGEST)
        row = [_joined_hash(row[i:i + FANOUT]) for i in range(0, len(row), FANOUT)]
    return nodes.tobytes()


def block_steps(nodes: bytes, leaves: int, total: int, above: bytes) -> list[bytes]:
    """For each leaf of a block, the steps from it to the root of all.

    A step holds the number of siblings before and after the node, then their
    hashes. ``above`` holds the steps from the block's root on.
    """
    levels = _levels(leaves, total)
    layout = _layout(levels)
    rows = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST)
    steps, counts = [above], [leaves]
    while len(counts) < levels:
        counts.append(-(-counts[-1] // FANOUT))
    for depth, count in zip(range(1, levels), counts[-2::-1]):
        flat = rows[layout[depth][:count]].tobytes()
        lower = []
        for place in range(count):
            first = place - place % FANOUT
            last = min(first + FANOUT, count)
            lower.append(bytes((place - first, last - place - 1))
                         + flat[first * DIGEST:place * DIGEST]
                         + flat[(place + 1) * DIGEST:last * DIGEST] + steps[place // FANOUT])
        steps = lower
    return steps


def siblings(steps: bytes) -> list[tuple[bytes, bytes]]:
    """Digests before and after the node, for each step."""
    found, at = [], 0
    while at < len(steps):
        middle = at + 2 + steps[at] * DIGEST
        end = middle + steps[at + 1] * DIGEST
        found.append((steps[at + 2:middle], steps[middle:end]))
        at = end
    return found


def fold(leaf: bytes, steps: list[tuple[bytes, bytes]]) -> bytes:
    """The root that a leaf and the siblings on its path lead to."""
    for before, after in steps:
        leaf = _joined_hash([before, leaf, after])
    return leaf


def _build(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    total = table["total"][0].as_py()
    nodes = build_block(table["digest"].to_pylist(), total)
    ids = received = None
    if "doc_id" in table.column_names:
        # Unset ids are empty; others are decimal text.
        ids = ",".join("" if i is None else str(i) for i in table["doc_id"].to_pylist()).encode()
        received = b"".join(table["received"].to_pylist())
    return pa.table([[table["tree"][0].as_py()], [table["block"][0].as_py()], [total], [nodes],
                     [len(table)], [ids], [received]],
                    schema=pa.schema([("tree", pa.string()), ("block", pa.int64()),
                                      ("total", pa.int64()), ("nodes", pa.binary()),
                                      ("leaves", pa.int32()), ("doc_ids", pa.binary()),
                                      ("received", pa.binary())]))


def _layers(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of every layer of the trees, lowest first.

    ``leaves`` has tree, place, total (leaves of the tree) and digest.
    """
    width = FANOUT ** BLOCK_HEIGHT
    layers = []
    largest = leaves.agg(F.max("total")).first()[0] or 0
    while largest:
        block = F.floor(F.col("place") / width)
        layers.append(stored(leaves.withColumn("block", block).groupBy("tree", "block")
                             .applyInArrow(_build, _BLOCK), "hash_blocks"))
        largest = -(-largest // width) if largest > width else 0
        leaves = layers[-1].where(F.col("total") > width).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / width).alias("total"),
            _root(F.col("nodes")).alias("digest"))
    return layers


def _root(nodes: Column) -> Column:
    return F.substring(nodes, 1, DIGEST)


def _tops(layers: list[DataFrame]) -> DataFrame:
    """Tree and digest of the root of every tree."""
    width = FANOUT ** BLOCK_HEIGHT
    tops = [x.where(F.col("total") <= width).select("tree", _root(F.col("nodes")).alias("digest"))
            for x in layers]
    for more in tops[1:]:
        tops[0] = tops[0].unionByName(more)
    return tops[0]


def _descend(table: pa.Table) -> pa.Table:
    """Steps of every block below the given one."""
    row = table.to_pylist()[0]
    steps = block_steps(row["nodes"], row["leaves"], row["total"], row["steps"])
    first = row["block"] * FANOUT ** BLOCK_HEIGHT
    return pa.table([[row["tree"]] * len(steps), list(range(first, first + len(steps))), steps],
                    schema=pa.schema([("tree", pa.string()), ("block", pa.int64()),
                                      ("steps", pa.binary())]))


def _prove(table: pa.Table) -> pa.Table:
    """Leaf, proof and refolded root of every row of a block."""
    row = table.to_pylist()[0]
    found = block_steps(row["nodes"], row["leaves"], row["total"], row["steps"])
    spots = _layout(_levels(row["leaves"], row["total"]))[-1]
    columns: list[list] = [[], [], [], []]
    for place, (doc_id, steps) in enumerate(zip(row["doc_ids"].decode().split(","), found)):
        path = siblings(steps)
        leaf = row["nodes"][spots[place] * DIGEST:(spots[place] + 1) * DIGEST]
        copy = row["received"][place * DIGEST:(place + 1) * DIGEST]
        proof = sha256(b"".join(x + y for x, y in path).hex().encode()).hexdigest()
        for column, value in zip(columns, (int(doc_id) if doc_id else None, leaf.hex(), proof,
                                           fold(copy, path).hex())):
            column.append(value)
    return pa.table([[row["tree"]] * len(found), *columns],
                    schema=pa.schema([("tree", pa.string()), ("doc_id", pa.int64()),
                                      ("leaf", pa.string()), ("proof_sha256", pa.string()),
                                      ("folded_root", pa.string())]))


def _row_digest(docs: DataFrame, text: Column) -> Column:
    parts = []
    for name in _FIELDS:
        value = text if name == "text" else docs[name].cast("string")
        sized = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        parts.append(F.coalesce(sized, F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts), 256))


def verify_manifest(docs: DataFrame, received_col: str = "received_text") -> DataFrame:
    """Hash the rows of ``docs`` into a manifest and check received copies against it.

    ``docs`` has doc_id, source, lang, n_chars and text, and in ``received_col``
    the text as a copy of the row arrived; other columns are ignored. The copy's
    path is folded from its own hash and the manifest's hashes beside it. It is
    verified if that gives the manifest's root.

    Nulls in any column are part of a row's hash. Rows without a source form a
    source of their own, before all others; rows without an id come first.
    Rows that share an id are ordered by their hash, and rows repeated whole
    are leaves of their own. Texts of any length are hashed inside Spark. An
    empty table gives an empty result.

    Returns doc_id, source, leaf, subroot (of the source), root (of the
    table), proof_sha256 (hash of all siblings on the path), folded_root and
    verified.
    """
    width = FANOUT ** BLOCK_HEIGHT
    # A leading mark keeps an unset source apart from an empty one, and first.
    tree = F.coalesce(F.concat(F.lit("="), docs["source"]), F.lit(""))
    rows = stored(docs.select(
        tree.alias("tree"), docs["doc_id"].cast("long").alias("doc_id"),
        _row_digest(docs, docs["text"]).alias("digest"),
        _row_digest(docs, docs[received_col]).alias("received")), "leaves")
    lower = _layers(numbered(rows, ["doc_id", "digest"], ["tree"]))
    if not lower:
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, source string, leaf string, subroot string, root string, "
                "proof_sha256 string, folded_root string, verified boolean")
    sources = stored(numbered(_tops(lower), ["tree"]), "sources")
    upper = _layers(sources.withColumnRenamed("tree", "source").withColumn("tree", F.lit("")))
    root = upper[-1].select(F.lower(F.hex(_root(F.col("nodes"))))).first()[0]

    steps = upper[-1].select("tree", "block", F.lit(b"").alias("steps"))
    for layer in reversed(upper):
        steps = _below(layer, steps)
    # The place of a source among the sources leads to the top block of its own tree.
    steps = (steps.select(F.col("block").alias("place"), "steps")
             .join(sources.select("place", "tree"), "place")
             .select("tree", F.lit(0).cast("long").alias("block"), "steps"))
    for layer in reversed(lower[1:]):
        # Lower trees have no block in this layer yet.
        reached = layer.where("block = 0").select("tree")
        steps = _below(layer, steps).unionByName(steps.join(reached, "tree", "left_anti"))
    proofs = (lower[0].join(steps, ["tree", "block"]).groupBy("tree", "block")
              .applyInArrow(_prove, "tree string, doc_id long, leaf string, proof_sha256 string, "
                                    "folded_root string"))
    return proofs.join(sources, "tree").select(
        "doc_id", F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias("source"),
        "leaf", F.lower(F.hex("digest")).alias("subroot"), F.lit(root).alias("root"),
        "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))


def _below(layer: DataFrame, steps: DataFrame) -> DataFrame:
    return stored(layer.join(steps, ["tree", "block"]).groupBy("tree", "block")
                  .applyInArrow(_descend, _STEPS), "steps")
