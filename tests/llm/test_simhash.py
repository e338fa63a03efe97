"""SimHash groups against a comparison of all pairs, and components against a plain search."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from basketry.llm import simhash
from basketry.llm.components import connected_components


def plain_print(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_groups(keys: list[int], linked) -> dict[int, int]:
    root = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("slice_rows", [8192, 5])
def test_groups_equal_all_pairs(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(simhash, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(3)
    words = [f"w{k}" for k in range(50)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "two words"), (6, "Ünï Code x y"), (7, "a b " * 40_000)]
    for base in range(12):
        text = list(rng.choice(words, 150))
        for _ in range(6):
            copy = list(text)
            copy[int(rng.integers(150))] = "changed"
            rows.append((len(rows) * 7 % 1009 + 100, " ".join(copy)))
    rows.append(rows[-1])
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {k: plain_print(t) for k, t in rows}
    assert len(got) == len(rows) and {r.doc_id: int(r.fingerprint, 16) for r in got} == prints
    want = plain_groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < len(want) - 30


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 30)] + [(50, 50), (61, 60), (60, 61), (62, 61)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 100 for k in range(101, 141)} | {k: 7 for k in range(8, 30)} | {61: 60, 62: 60}
