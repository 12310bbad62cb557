"""Roots and proofs of the manifest against trees hashed in one place."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from concord.llm import manifest as module
from concord.llm.manifest import field_text, folded, level_counts, manifest, missing_nodes

LEAVES = "group string, rank long, digest string, root string, place long"


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def whole_tree(digests: list[str]) -> list[list[str]]:
    levels = [digests]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([hashed(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def way_up(levels: list[list[str]], place: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        found.append(level[place ^ 1] if place ^ 1 < len(level) else "")
        place >>= 1
    return found


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs_equal_those_of_whole_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(module, "LEVELS", levels)  # small blocks make trees of several tiers
    sizes = {"b": 77, None: 1, "a": 16, "é": 5, "": 2}
    rows = [(group, i // 2 if group == "a" else i, hashed(str((group, i))), "clash", i)
            for group, size in sizes.items() for i in range(size)]
    rows += [("b", 500, hashed("same"), "clash", 1)] * 3 + [("b", None, hashed("no rank"), None, None)]
    trees = {}
    for group in sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode())):
        own = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        trees[group] = whole_tree([r[2] for r in own])
    top = whole_tree([tree[-1][0] for tree in trees.values()])
    wanted = sorted((str(group), tree[0][i], tree[-1][0], top[-1][0], way_up(tree, i) + way_up(top, k))
                    for k, (group, tree) in enumerate(trees.items()) for i in range(len(tree[0])))
    found = manifest(spark.createDataFrame(rows, LEAVES).repartition(5)).withColumn(
        "folded", folded(F.col("digest"), F.col("siblings"), F.col("turns"))).collect()
    assert sorted((str(r["group"]), r["digest"], r["group_root"], r["root"], r["siblings"]) for r in found) == wanted
    assert {r["folded"] for r in found} == {top[-1][0]}


def test_empty_table_has_no_leaves(spark):
    assert manifest(spark.createDataFrame([], LEAVES)).collect() == []


def test_missing_nodes_are_the_fewest_that_do():
    random = np.random.default_rng(3)
    for _ in range(300):
        size = int(random.integers(1, 70))
        places = np.unique(random.integers(0, size, random.integers(1, 9)))
        counts = level_counts(size)
        # What the leaves' proofs hold, less what can be derived from the leaves.
        needed, derived = set(), set()
        for place in places.tolist():
            for level, count in enumerate(counts[:-1]):
                derived.add((level, place >> level))
                if (beside := place >> level ^ 1) < count:
                    needed.add((level, beside))
        lacking = missing_nodes(places, counts)
        assert len(lacking) == len(set(lacking)) and set(lacking) == needed - derived


def test_field_text_is_unambiguous(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, "", "é"), (None, "-", "1:a"), (None, "-1:1:a", None)],
                                 "a long, b string, c string")
    assert [r[0] for r in rows.select(field_text("a", "b", F.col("c"))).collect()] == [
        "1:12:é-", "1:10:2:é", "-1:-3:1:a", "-6:-1:1:a-"]
