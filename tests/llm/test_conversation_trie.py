"""The prefix trie against a plain count over all prefixes. All chat turns are made up."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from marketlens.llm import conversation_trie as trie
from marketlens.llm.conversation_trie import conversation_trie, gathered_turns

NESTED = "conv_id long, turns array<struct<role string, text string>>, depth int, path string"


def expected(conversations):
    members = {}
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    ends = {tuple(turns): [] for _, turns in conversations}
    for conv_id, turns in conversations:
        ends[tuple(turns)].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) > len(n) and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1]))
                    for n in below if n)
        listed = ",".join(map(str, sorted(ends.get(node, []))))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     len(children), len(leaves), saved, sha256(listed.encode()).hexdigest()))
    return sorted(rows, key=repr)


def made_up(seed=3):
    draw = random.Random(seed)
    texts = ["", "hi", "how are you", "\tfine,\n thanks ", "a b   c", "word " * 3000]
    found = [(900, ()), (901, ()), (-5, (("user", "hi"),))]
    for i in range(60):
        start = [("system", "be kind")] * (i % 3 > 0)
        found.append((i, tuple(start + [(draw.choice(["user", "assistant"]), draw.choice(texts))
                                        for _ in range(draw.randrange(5))])))
    long = tuple(("user", f"turn {i}") for i in range(120))
    return found + [(1000 + i, long) for i in range(4)] + [(2000, long[:60]), (2001, long + long)]


@pytest.mark.parametrize("task_turns", [40, 20_000])
def test_equals_a_count_over_all_prefixes(spark, monkeypatch, task_turns):
    monkeypatch.setattr(trie, "TASK_TURNS", task_turns)
    rows = made_up() if task_turns > 40 else [c for c in made_up() if len(c[1]) < 9]
    df = spark.createDataFrame([(i, list(t), 1, "x") for i, t in rows], NESTED).repartition(3)
    assert sorted(map(tuple, conversation_trie(df).collect()), key=repr) == expected(rows)


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 0, "user", None), (1, 2, "user", "b"),
            (1, 2, "user", "b"), (2, None, None, None), (None, 1, "user", "lost")]
    found = gathered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        1: [("", "a"), ("user", ""), ("user", "b"), ("user", "b"), ("user", "c")], 2: [("", "")]}


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], NESTED)).collect() == []
    (root,) = conversation_trie(spark.createDataFrame([(4, [], 0, "")], NESTED)).collect()
    assert tuple(root) == (4, 0, None, 1, 0, 1, 0, sha256(b"4").hexdigest())
