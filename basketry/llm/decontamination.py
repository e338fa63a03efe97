"""Benchmark decontamination: finds benchmark passages in documents, also edited ones.

A passage matches if at most a fifth of the item's words must be inserted,
deleted or replaced. Every word of a document starts an item-sized window. The
CGK random walk turns windows and items into strings of equal length: at each
step a random bit of the current word decides whether the walk moves on, so that
texts at a small edit distance mostly agree position by position. Samples of
those positions are the hash keys; enough of them are drawn to reach the target
recall. Windows and items that share a key are then compared by exact edit
distance.

Before the walk, windows are dropped that can't match: an edit spoils at most two
pairs of neighbouring words, so a matching window holds enough pairs of the
benchmark's words. This loses nothing.

The benchmark is read in blocks of bounded size, and documents are scanned where
they lie: nothing is shuffled.

In scripts written without spaces every character is a word of its own.

Defined cases: null and empty texts match nothing; items with fewer than
``MIN_WORDS`` words, two characters of such scripts counting as one, are too
common to prove a leak and are skipped; rows that
repeat give a row each; an item that occurs several times in a document is
reported once, with its best match; other columns are ignored or kept as they are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import slices

WORD = re.compile(r"\w+")
# Thai, Lao, Burmese, Khmer, Japanese kana and Chinese characters.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
UNSPACED_CHARACTER = re.compile(f"[{UNSPACED}]")
WORD_OR_CHARACTER = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
MIN_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
# Share of walk positions on which an item and a window at the largest distance agree, on the safe side.
AGREEMENT = 0.4
SAMPLE = 3
WALKS = 8
# Items per pass over the documents: bounds what every task holds.
BLOCK_ITEMS = 20_000
# Words of all windows that are compared at once, whatever their length.
WINDOW_WORDS = 1_000_000
_PAIR_BITS = 22


def words_of(text: str) -> list[str]:
    """Lower-case words of a text, in scripts without spaces its characters."""
    return (WORD_OR_CHARACTER if UNSPACED_CHARACTER.search(text) else WORD).findall(text.lower())


def _proves_a_leak(words: list[str]) -> bool:
    return sum(0.5 if UNSPACED_CHARACTER.match(w) else 1 for w in words) >= MIN_WORDS


def edits_allowed(words: np.ndarray | int) -> np.ndarray | int:
    return np.floor((1 - SIMILARITY) * words + 1e-9).astype(np.int64) if isinstance(words, np.ndarray) else int((1 - SIMILARITY) * words + 1e-9)


def edit_distance(windows: np.ndarray, items: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Least edits between each item and any beginning of its window, for all pairs at once."""
    columns = np.arange(windows.shape[1] + 1)
    row = np.broadcast_to(columns, (len(windows), len(columns))).copy()
    best = np.zeros(len(windows), np.int64)
    for i in range(items.shape[1]):
        new = row + 1
        np.minimum(new[:, 1:], row[:, :-1] + (windows != items[:, i:i + 1]), out=new[:, 1:])
        row = np.minimum.accumulate(new - columns, axis=1) + columns
        done = lengths == i + 1
        best[done] = row[done].min(axis=1)
    return best


class SizeClass:
    """Items of similar length with their hash keys."""

    def __init__(self, names: list, items: list[np.ndarray], rng: np.random.Generator):
        self.lengths = np.array([len(x) for x in items], np.int64)
        self.shortest, longest = int(self.lengths.min()), int(self.lengths.max())
        self.names = names
        self.window = longest + edits_allowed(longest)
        self.pairs_needed = max(1, int((self.lengths - 1 - 2 * edits_allowed(self.lengths)).min()))
        self.items = np.full((len(items), self.window), -2, np.int64)
        for row, x in zip(self.items, items):
            row[:len(x)] = x
        samples = ceil(log(1 - RECALL) / log(1 - AGREEMENT ** SAMPLE))
        self.steps = max(SAMPLE, int(1.5 * self.shortest))
        self.positions = [[rng.choice(self.steps, SAMPLE, replace=False) for _ in range(ceil(samples / WALKS))] for _ in range(WALKS)]
        self.moves = rng.integers(0, 2, (WALKS, self.steps, 1024), np.int8)
        keys = self.keys(self.items)
        self.order = np.argsort(keys, axis=1, kind="stable")
        self.sorted = np.take_along_axis(keys, self.order, axis=1)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """One row of keys per sample of walk positions."""
        out, rows = [], np.arange(len(windows))
        for positions, moves in zip(self.positions, self.moves):
            at, walked = np.zeros(len(windows), np.int64), []
            for step in range(self.steps):
                word = windows[rows, np.minimum(at, windows.shape[1] - 1)]
                walked.append(word)
                at += moves[step, word & 1023]
            out += [sum((walked[p] + 3) * m for p, m in zip(sample, (1, 0x9E3779B1, 0x85EBCA77C2B2))) for sample in positions]
        return np.stack(out)

    def matches(self, words: np.ndarray, pairs_before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, item and edits of every matching window in ``words``."""
        last = len(words) - self.window
        held = pairs_before[self.window - 1:self.window - 1 + last] - pairs_before[:last]
        starts = np.flatnonzero((held >= self.pairs_needed) & (words[:last] >= 0))  # not between two texts
        found, at_once = [], max(1, WINDOW_WORDS // self.window)
        for part in np.array_split(starts, ceil(len(starts) / at_once) or 1):
            if not len(part):
                continue
            windows = words[part[:, None] + np.arange(self.window)]
            candidates = []
            for keys, names, order in zip(self.keys(windows), self.sorted, self.order):
                low, high = np.searchsorted(names, keys, side="left"), np.searchsorted(names, keys, side="right")
                while (more := np.flatnonzero(low < high)).size:
                    candidates.append(more * len(self.items) + order[low[more]])
                    low = low + 1
            if not candidates:
                continue
            for pairs in np.array_split(both := np.unique(np.concatenate(candidates)), ceil(len(both) / at_once) or 1):
                row, item = np.divmod(pairs, len(self.items))
                edits = edit_distance(windows[row], self.items[item, :int(self.lengths.max())], self.lengths[item])
                good = edits <= edits_allowed(self.lengths[item])
                found.append((part[row[good]], item[good], edits[good]))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


class Benchmark:
    """A block of benchmark items, ready to be looked for."""

    def __init__(self, items: list[tuple[object, str]], seed: int = 7):
        split = [(name, words_of(text or "")) for name, text in items]
        split = sorted(((n, w) for n, w in split if _proves_a_leak(w)), key=lambda x: len(x[1]))
        self.vocabulary: dict[str, int] = {}
        rng, classes = np.random.default_rng(seed), defaultdict(list)
        self.pairs = np.zeros(1 << _PAIR_BITS, bool)
        for name, words in split:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int64)
            self.pairs[self._pair(ids)] = True
            classes[int(log(len(ids)) / log(1.15))].append((name, ids))
        self.classes = [SizeClass([n for n, _ in c], [x for _, x in c], rng) for c in classes.values()]
        self.gap = max((c.window for c in self.classes), default=0)

    @staticmethod
    def _pair(ids: np.ndarray) -> np.ndarray:
        return ((ids[:-1] * 0x9E3779B1 + ids[1:]) * 0x85EBCA77) >> 7 & ((1 << _PAIR_BITS) - 1)

    def find(self, texts: list[str]) -> dict[tuple[int, int, int], int]:
        """Fewest edits for every (text number, size class, item number) that matches."""
        if not self.classes:
            return {}
        # Texts lie a window apart, so that no match crosses from one to the next.
        parts, starts, at, gap = [], [], 0, np.full(self.gap, -1, np.int64)
        for text in texts:
            found = words_of(text)
            parts += [np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.int64, len(found)), gap]
            starts.append(at)
            at += len(found) + len(gap)
        words = np.concatenate(parts)
        known = self.pairs[self._pair(words)] & (words[:-1] > 0) & (words[1:] > 0)
        pairs_before = np.concatenate([[0], np.cumsum(known)])
        best: dict[tuple[int, int, int], int] = {}
        for k, size in enumerate(self.classes):
            place, item, edits = size.matches(words, pairs_before)
            for key in zip(np.searchsorted(starts, place, side="right") - 1, repeat(k), item, edits):
                key, n = (int(key[0]), k, int(key[2])), int(key[3])
                best[key] = min(n, best.get(key, n))
        return best


def benchmark_blocks(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> Iterator[Benchmark]:
    """The benchmark in blocks of about ``BLOCK_ITEMS`` items."""
    rows = benchmark.select(F.col(item_col).alias("item"), F.col(text_col).alias("text")).where("text is not null").distinct()
    blocks = ceil(rows.count() / BLOCK_ITEMS)
    for k in range(blocks):
        yield Benchmark(sorted((r.item, r.text) for r in rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row per document and benchmark item found in it: ids, ``edits`` and ``item_words``."""
    rows = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kinds = rows.schema["doc"].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    schema = f"`{id_col}` {kinds[0]}, `{item_col}` {kinds[1]}, edits long, item_words long"

    def search(block: Benchmark):
        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches):
                found = block.find(part.column("text").to_pylist())
                if found:
                    yield pa.RecordBatch.from_arrays([
                        part.column("doc").take(pa.array([d for d, _, _ in found])),
                        pa.array([block.classes[c].names[i] for _, c, i in found]), pa.array(found.values(), pa.int64()),
                        pa.array([int(block.classes[c].lengths[i]) for _, c, i in found], pa.int64())],
                        names=[id_col, item_col, "edits", "item_words"])
        return leaks

    out = docs.sparkSession.createDataFrame([], schema)
    for block in benchmark_blocks(benchmark, item_col):
        out = out.unionByName(rows.mapInArrow(search(block), schema))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""

    def clean(block: Benchmark):
        def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices((b for b in batches), text_col):
                hit = {d for d, _, _ in block.find([t or "" for t in part.column(text_col).to_pylist()])}
                yield part.filter(pa.array([k not in hit for k in range(part.num_rows)]))
        return rest

    for block in benchmark_blocks(benchmark):
        docs = docs.mapInArrow(clean(block), docs.schema)
    return docs
