"""The manifest against a plain tree built in one go. All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from marketlens.llm import merkle_manifest
from marketlens.llm.merkle_manifest import addresses, nodes_in, verify_manifest

COLUMNS = ("doc_id long, source string, lang string, n_chars long, text string, "
           "received_text string, tree string, place long, total long, block int, digest string")


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(doc_id, source, lang, n_chars, text) -> str:
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root and, per leaf, the siblings before and after it on each level."""
    paths = [[] for _ in leaves]
    row, spots = leaves, list(range(len(leaves)))
    while len(row) > 1:
        for i, spot in enumerate(spots):
            run = spot - spot % 3
            paths[i].append((row[run:spot], row[spot + 1:run + 3]))
            spots[i] = spot // 3
        row = [h(*row[i:i + 3]) for i in range(0, len(row), 3)]
    return row[0], paths


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(*row[:5]), row))
    keys = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    for key in keys:
        trees[key].sort(key=lambda x: x[:3])
    lower = {key: plain_tree([x[2] for x in trees[key]]) for key in keys}
    root, upper = plain_tree([lower[key][0] for key in keys])
    found = []
    for key, above in zip(keys, upper):
        subroot, paths = lower[key]
        for (_, _, leaf, row), path in zip(trees[key], paths):
            folded = leaf_of(*row[:4], row[5])
            for before, after in path + above:
                folded = h(*before, folded, *after)
            proof = h(*(s for before, after in path + above for s in before + after))
            found.append((row[0], key, leaf, subroot, root, proof, folded, folded == root))
    return found


@pytest.mark.parametrize("height", [1, 7])
def test_equals_a_plain_tree(spark, monkeypatch, height):
    monkeypatch.setattr(merkle_manifest, "BLOCK_HEIGHT", height)
    rows = []
    # One source holds most rows; one has a single row; one is unset and one empty.
    for source, count in (("news", 101), ("é", 1), (None, 4), ("", 10), ("=x", 27)):
        for i in range(count):
            text = (None, "", "one\ntwo", "ä" * 5000, f"text {i}")[i % 5]
            received = text.replace("\n", "") if text and i % 2 else text
            rows.append((1000 - i if i != 3 else None, source, "en" if i % 3 else None,
                         i if i % 4 else None, text, received))
    rows += [rows[0], rows[0], (1000, "news", None, None, "other text of that id", "altered")]
    docs = spark.createDataFrame([(*r, "x", 1, 2, 3, "y") for r in rows], COLUMNS).repartition(5)
    found = [tuple(r) for r in verify_manifest(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected(rows), key=repr)


def test_one_row_and_none(spark):
    row = (7, "a", None, 3, "abc", "abc")
    docs = spark.createDataFrame([(*row, "x", 1, 2, 3, "y")], COLUMNS)
    (found,) = verify_manifest(docs).collect()
    assert found.root == found.subroot == found.leaf == leaf_of(*row[:5]) and found.verified
    assert found.proof_sha256 == h("")
    assert verify_manifest(docs.limit(0)).collect() == []


@pytest.mark.parametrize("levels", range(1, 9))
def test_addresses_keep_subtrees_together(levels):
    spots = [addresses(d, np.arange(3 ** d), levels) for d in range(levels)]
    assert sorted(np.concatenate(spots)) == list(range(nodes_in(levels))) and spots[0][0] == 0
    # Every subtree below half the height fills one stretch of addresses.
    top = levels // 2
    for root in range(3 ** top if levels > 1 else 0):
        below = [spots[top + d][root * 3 ** d:(root + 1) * 3 ** d] for d in range(levels - top)]
        flat = np.concatenate(below)
        assert flat.max() - flat.min() + 1 == len(flat) == nodes_in(levels - top)
