"""Leaks against a search of all windows by edit distance; edits in made-up texts."""

from __future__ import annotations

import numpy as np

from basketry.llm.decontamination import Benchmark, drop_leaks, edit_distance, edits_allowed, find_leaks

RNG = np.random.default_rng(5)
WORDS = [f"w{k}" for k in range(400)]
ITEMS = [(k, " ".join(RNG.choice(WORDS, int(RNG.integers(8, 60))))) for k in range(40)]


def edited(text: str, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        at = int(RNG.integers(len(words)))
        kind = RNG.integers(3)
        words[at:at + (kind != 0)] = [str(RNG.choice(WORDS))] if kind != 1 else []
    return " ".join(words)


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


def plain_distance(item: list[str], text: list[str]) -> int:
    row = [0] * (len(text) + 1)
    for i, w in enumerate(item):
        new = [i + 1]
        for j, v in enumerate(text):
            new.append(min(row[j + 1] + 1, new[j] + 1, row[j] + (w != v)))
        row = new
    return min(row)


def test_edit_distance():
    items, windows = np.array([[1, 2, 3, 4], [1, 2, -2, -2]]), np.array([[1, 3, 4, 9, 9], [2, 1, 2, 3, 4]])
    assert edit_distance(windows, items, np.array([4, 2])).tolist() == [1, 1]


def test_recall_and_precision_against_all_windows():
    block = Benchmark(ITEMS)
    texts, within = [], []
    for k in range(240):
        item = ITEMS[k % 40][1]
        words = item.split()
        texts.append(f"{prose(30)} {edited(item, int(RNG.integers(0, edits_allowed(len(words)) + 3)))} {prose(30)}")
        within.append(plain_distance(words, texts[-1].split()) <= edits_allowed(len(words)))
    found = {(d, block.classes[c].names[i]) for d, c, i in block.find(texts)}
    assert all(within[d] for d, item in found if item == d % 40) and all(item == d % 40 for d, item in found)
    assert len(found) >= 0.95 * sum(within)


def test_scripts_without_spaces_and_long_items():
    sentence, long = "今日はとても良い天気なので公園まで散歩に行きました", " ".join(f"w{k * k % 997}" for k in range(2_000))
    block = Benchmark([("a", sentence), ("b", "良い天気"), ("c", long)])
    texts = [f"昨日。{sentence.replace('公園', '海岸')}。そして帰りました", "良い天気ですね", f"x {edited(long, 5)} y", prose(500)]
    assert {(doc, block.classes[c].names[i]) for doc, c, i in block.find(texts)} == {(0, "a"), (2, "c")}


def test_a_clean_text_before_one_that_begins_with_an_item():
    block = Benchmark(ITEMS)
    texts = [t for _, item in ITEMS for t in ("nothing to see", item)]
    assert {doc for doc, _, _ in block.find(texts)} == set(range(1, len(texts), 2))


def test_odd_rows(spark):
    benchmark = spark.createDataFrame([*ITEMS, ITEMS[0], (98, None), (99, "too short")], "item_id long, text string")
    rows = [(1, None, 1), (2, "", 1), (3, ITEMS[3][1].upper().replace(" ", ",\n"), 1), (3, ITEMS[3][1], 2), (4, "too short", 1),
            (5, prose(60_000) + " " + ITEMS[5][1], 1), (6, ITEMS[6][1][:40], 1), (7, " ".join(ITEMS[7][1].split()[:-1] * 2), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id long")
    got = find_leaks(docs, benchmark)
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got.collect()) == [(3, 3, 0), (3, 3, 0), (5, 5, 0), (7, 7, 1)]
    assert sorted(r.doc_id for r in drop_leaks(docs, benchmark).collect()) == [1, 2, 4, 6]
    assert find_leaks(docs.limit(0), benchmark).count() == 0 and find_leaks(docs, benchmark.limit(0)).count() == 0
    assert drop_leaks(docs, benchmark.limit(0)).count() == len(rows)
