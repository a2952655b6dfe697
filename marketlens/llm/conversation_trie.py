"""What conversations share from their start: a prefix trie with counts per node.

The trie is found from its deepest nodes upwards. Conversations that end at a
depth join the nodes that survive from below, every node loses its last turn,
and nodes that are now equal become one. So each node is complete, with the
sums over its subtree, when it is found.

Subtrees that fit a task are peeled there, many at a time. Only the few levels
above them, whose nodes may hold any share of the conversations, are peeled by
Spark, one aggregation a level.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

#: A subtree is peeled in one task if its distinct conversations have no more turns than this
#: below its root. It sets who does the work, not the result.
TASK_TURNS = 20_000
#: Bytes that name a prefix: a hash over the hash of the prefix one turn shorter and the last turn.
KEY = 16
NO_IDS = sha256(b"").hexdigest()
_WORD = r"[^\x20\x09-\x0D]+"
_NODE = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string")
_OPEN = f"{_NODE}, path binary, words array<int>"


def gathered_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation from one row per turn: conv_id, turns array<struct<role, text>>.

    Turns are in order of ``turn``, unset ones first; turns that share a number
    are in order of role and text. Unset roles and texts become empty. Rows
    without conv_id belong to no conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    return (turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"),
                                                         t["text"].alias("text"))).alias("turns")))


@dataclass
class Node:
    """A prefix under way: its members, and sums over the subtree below it."""

    conv_id: int
    n_convs: int
    path: bytes
    words: list[int]
    ends: str = NO_IDS
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    parent: int | None = None

    def take(self, other: Node) -> None:
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved += other.saved
        if other.ends != NO_IDS:
            self.ends = other.ends


def peel(ended: Iterable[Node], floor: int) -> Iterator[tuple[int, Node]]:
    """Depth and node of every prefix of ``floor`` turns or more.

    ``ended`` holds one node per distinct conversation. Nodes at the floor have
    no parent yet.
    """
    by_depth: dict[int, list[Node]] = defaultdict(list)
    for node in ended:
        by_depth[len(node.path) // KEY].append(node)
    alive: dict[bytes, Node] = {}
    below: dict[bytes, Node] = {}
    for depth in range(max(by_depth, default=0), floor - 1, -1):
        for node in by_depth.pop(depth, ()):
            key = node.path[-KEY:]
            if key in alive:
                alive[key].take(node)
            else:
                alive[key] = node
        for node in below.values():
            node.parent = alive[_key(node.path, depth)].conv_id
            yield depth + 1, node
        shorter: dict[bytes, Node] = {}
        for node in alive.values():
            node.n_leaves = node.n_leaves or 1
            node.saved += (node.n_convs - 1) * node.words[depth - 1]
            if depth > floor:
                rest = Node(node.conv_id, node.n_convs, node.path, node.words, n_children=1,
                            n_leaves=node.n_leaves, saved=node.saved)
                key = _key(node.path, depth - 1)
                if key in shorter:
                    shorter[key].take(rest)
                else:
                    shorter[key] = rest
        below, alive = alive, shorter
    for node in below.values():
        yield floor, node


def _key(path: bytes, depth: int) -> bytes:
    return path[(depth - 1) * KEY:depth * KEY]


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names of all prefixes of each conversation, from the hashes of its turns."""
    for batch in batches:
        paths = []
        for turns in batch["turns"].to_pylist():
            names, last = [], b""
            for turn in turns:
                last = md5(last + turn, usedforsecurity=False).digest()
                names.append(last)
            paths.append(b"".join(names))
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array([p[-KEY:] for p in paths], pa.binary()),
             pa.array(paths, pa.binary()), batch["words"]], ["conv_id", "last", "path", "words"])


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversation ids as text, one row per run of equal conversations in a batch."""
    for batch in batches:
        if not len(batch):
            continue
        names = batch["last"].to_pylist()
        starts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]
        ids = batch["conv_id"].to_pylist()
        ends = [*starts[1:], len(names)]
        first = batch.take(pa.array(starts))
        yield pa.RecordBatch.from_arrays(
            [first["conv_id"], first["last"], first["path"], first["words"],
             pa.array([b - a for a, b in zip(starts, ends)], pa.int64()),
             pa.array([",".join(map(str, ids[a:b])) for a, b in zip(starts, ends)], pa.string())],
            ["conv_id", "last", "path", "words", "n_convs", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct conversation; its ids are hashed as they come, never held together."""
    schema = pa.schema([("conv_id", pa.int64()), ("n_convs", pa.int64()), ("path", pa.binary()),
                        ("words", pa.list_(pa.int32())), ("ends_sha256", pa.string())])
    done: list[tuple] = []
    name = row = digest = None
    count = 0
    for batch in batches:
        for new in batch.to_pylist():
            if digest is not None and new["last"] == name:
                digest.update(b"," + new["ids"].encode())
                count += new["n_convs"]
                continue
            if digest is not None:
                done.append((row["conv_id"], count, row["path"], row["words"], digest.hexdigest()))
            name, row, count = new["last"], new, new["n_convs"]
            digest = sha256(new["ids"].encode())
        if done:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
            done = []
    if digest is not None:
        last = (row["conv_id"], count, row["path"], row["words"], digest.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(last, schema)],
                                         schema=schema)


def _distinct(conversations: DataFrame) -> DataFrame:
    """One row per distinct conversation: conv_id (smallest), n_convs, path, words, ends_sha256."""
    def digest(turn: Column) -> Column:
        sized = F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"])
        return F.unhex(F.md5(sized))

    turns = F.coalesce("turns", F.array())
    slim = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.transform(turns, digest).alias("turns"),
        F.transform(turns, lambda t: F.regexp_count(t["text"], F.lit(_WORD))).alias("words"))
    row = "conv_id long, last binary, path binary, words array<int>"
    paths = stored(slim.mapInArrow(_chain, row), "conversations")
    # Ranges split a much repeated conversation; only its lists of ids then meet in one task.
    lists = (paths.repartitionByRange("last", "conv_id").sortWithinPartitions("last", "conv_id")
             .mapInArrow(_listed, f"{row}, n_convs long, ids string"))
    return stored(lists.repartition("last").sortWithinPartitions("last", "conv_id").mapInArrow(
        _hashed, "conv_id long, n_convs long, path binary, words array<int>, ends_sha256 string"),
        "distinct_conversations")


def _peeler(floor: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([(n, pa.int64()) for n in ("conv_id",)] + [("depth", pa.int32())]
                       + [(n, pa.int64()) for n in ("parent_conv_id", "n_convs", "n_children",
                                                    "n_leaves", "saved_tokens")]
                       + [("ends_sha256", pa.string()), ("path", pa.binary()),
                          ("words", pa.list_(pa.int32()))])

    def rows(nodes: list[Node]) -> Iterator[pa.RecordBatch]:
        found = [(n.conv_id, depth, n.parent, n.n_convs, n.n_children, n.n_leaves, n.saved, n.ends,
                  n.path[:floor * KEY] if depth == floor else None,
                  n.words[:floor] if depth == floor else None) for depth, n in peel(nodes, floor)]
        for start in range(0, len(found), 10_000):
            part = zip(*found[start:start + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(part, schema)],
                                             schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows of a subtree follow each other; the last one may go on in the next batch.
        held: list[Node] = []
        turns = 0
        for batch in batches:
            for row in batch.to_pylist():
                node = Node(row["conv_id"], row["n_convs"], row["path"], row["words"],
                            row["ends_sha256"])
                if turns > TASK_TURNS and _key(held[-1].path, floor) != _key(node.path, floor):
                    yield from rows(held)
                    held, turns = [], 0
                held.append(node)
                turns += len(node.words)
        yield from rows(held)

    return run


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Every sequence of turns that some conversation starts with, and what sharing it saves.

    ``conversations`` has conv_id and turns, an array of structs with role and
    text, as `gathered_turns` gives it. A node is a distinct sequence of the
    first d turns; conversations that start with it are its members. The root
    has no turns and all conversations. Conversations without turns are members
    of the root alone. Rows without conv_id are left out; rows that repeat a
    conv_id count as conversations of their own. Texts and conversations may be
    of any length. An empty table gives an empty result.

    Returns conv_id (smallest member), depth, parent_conv_id (conv_id of the
    parent; null for the root), n_convs, n_children, n_leaves (childless nodes
    in the subtree), saved_tokens (words of each node's last turn, once for each
    member but one, over the subtree) and ends_sha256 (hash of the ids, in order
    and with commas, of members that end here).
    """
    spark = conversations.sparkSession
    ended = _distinct(conversations).withColumn("depth", (F.length("path") / KEY).cast("int"))
    floor = 1
    while not (ended.where(F.col("depth") >= floor).groupBy(_prefix(floor))
               .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("depth") - floor + 1).alias("turns"))
               .where((F.col("rows") > 1) & (F.col("turns") > TASK_TURNS)).isEmpty()):
        floor += 1
    deep = ended.where(F.col("depth") >= floor)
    lower = stored(deep.repartition(_prefix(floor)).sortWithinPartitions(_prefix(floor))
                   .mapInArrow(_peeler(floor), _OPEN), "lower_nodes")
    names = [c.split(" ")[0] for c in _NODE.split(", ")]
    found = lower.where(F.col("depth") > floor).select(names)
    level = lower.where(F.col("depth") == floor)
    for depth in range(floor - 1, -1, -1):
        parents = stored(_strip(level, ended.where(F.col("depth") == depth), depth), "upper_nodes")
        up = parents.select(F.col("path").alias("up"), F.col("conv_id").alias("above"))
        if depth:
            joined = level.join(up, _prefix(depth) == F.col("up"))
        else:
            root = parents.first()
            if root is None:
                return spark.createDataFrame([], _NODE)
            joined = level.withColumn("above", F.lit(root["conv_id"]))
        found = found.unionByName(joined.withColumn("parent_conv_id", F.col("above")).select(names))
        level = parents
    return found.unionByName(level.select(names))


def _prefix(depth: int) -> Column:
    return F.substring("path", 1, depth * KEY)


def _strip(level: DataFrame, ended: DataFrame, depth: int) -> DataFrame:
    """Nodes at ``depth``, from those one turn longer and the conversations that end here."""
    none = F.lit(0).cast("long")
    shorter = level.select(
        "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.lit(None).cast("string").alias("ends_sha256"), _prefix(depth).alias("path"),
        F.slice("words", 1, depth).alias("words"))
    ending = ended.select("conv_id", "n_convs", none.alias("n_children"), none.alias("n_leaves"),
                          none.alias("saved_tokens"), "ends_sha256", "path", "words")
    last = F.element_at("words", depth) if depth else F.lit(0)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return (shorter.unionByName(ending).groupBy("path", "words")
            .agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
            .select("conv_id", F.lit(depth).alias("depth"),
                    F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children",
                    F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
                    (F.col("saved_tokens") + (F.col("n_convs") - 1) * last).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"), "path", "words"))
