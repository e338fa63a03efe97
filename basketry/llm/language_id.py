"""Language identification by prediction by partial matching over bytes.

For every language, the counts of all byte strings of up to four bytes in its
training texts form a context tree. A byte is coded in the longest context that
has seen it; each shorter context on the way costs an escape, whose probability
comes from the number of different bytes seen there. The statistics are frozen:
a text's code length under a language is the exact sum over its bytes, and the
shortest code wins.

Letters are folded to lower case, digits to one digit and other ASCII characters
to a space before coding, in training and in prediction.

Defined cases: a text that is null or has no letter is ``und`` with score 0, as
is every text if there is nothing to learn from; equal code lengths give the
first language in alphabetical order; rows that repeat count each time; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.common import slices, text_bytes

UNKNOWN = "und"
ORDER = 3
# Room for this many four-byte strings. Every language puts in its most frequent ones in turn, so that none is crowded out.
MAX_STRINGS = 400_000
SLICE = 1_000_000

_fold = np.arange(256, dtype=np.uint32)
_fold[:128] = ord(" ")
_fold[ord("a"):ord("z") + 1] = _fold[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_fold[ord("0"):ord("9") + 1] = ord("0")
FOLDED = _fold


def strings(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte, the string of the four bytes that end there, as a number; a text begins after spaces."""
    code, pad = np.zeros(len(flat), np.uint32), np.uint32(ord(" "))
    folded = FOLDED[flat]
    starts = offsets[:-1][np.diff(offsets) > 0]
    for back in range(ORDER, -1, -1):
        code <<= np.uint32(8)
        shifted = np.full(len(flat), pad)
        shifted[back:] = folded[:len(flat) - back]
        for first in range(back):  # bytes before the text's own are padding
            at = starts + first
            shifted[at[at < len(flat)]] = pad
        code |= shifted
    return code


class Lookup:
    """Finds the positions of numbers in a sorted array by a hash table, with binary search where slots collide."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = max(4, len(keys).bit_length() + 2)
        self.table = np.zeros(1 << self.bits, np.int32)
        self.table[self._slot(keys)] = np.arange(len(keys))
        self.lost = keys[self.table[self._slot(keys)] != np.arange(len(keys))]
        self.full = np.zeros(1 << self.bits, bool)
        self.full[self._slot(self.lost)] = True

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint32(0x9E3779B1)) >> np.uint32(32 - self.bits)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Position of every key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        slot = self._slot(keys)
        at = self.table[slot]
        at[self.keys[at] != keys] = -1
        again = np.flatnonzero((at < 0) & self.full[slot])
        place = np.minimum(np.searchsorted(self.keys, keys[again]), len(self.keys) - 1)
        at[again] = np.where(self.keys[place] == keys[again], place, -1)
        return at


@dataclass
class ContextTrees:
    """Frozen code lengths in bits: per order, of the known strings and of the escapes from the known contexts."""

    languages: list[str]
    known: list[tuple[Lookup, np.ndarray]]
    escapes: list[tuple[Lookup, np.ndarray]]

    @classmethod
    def learn(cls, languages: list[str], language: np.ndarray, code: np.ndarray, count: np.ndarray) -> ContextTrees:
        """From the count of each four-byte string in each language."""
        known, escapes = [], []
        for order in range(ORDER + 1):
            names, at = np.unique(code & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.zeros((len(names), len(languages)))
            np.add.at(seen, (at, language), count)
            contexts, inside = np.unique(names >> np.uint32(8), return_inverse=True)
            # names are strings whose first byte is the context's farthest; the coded byte is the last.
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, inside, seen)
            np.add.at(kinds, inside, seen > 0)
            room = total + kinds
            escape = np.where(kinds > 0, -np.log2(np.where(kinds > 0, kinds, 1) / np.maximum(room, 1)), 0)
            if order:
                shorter = known[-1][1][known[-1][0](names & np.uint32((1 << 8 * order) - 1))]
            else:
                shorter = np.full((1, len(languages)), 8.0)
            bits = np.where(seen > 0, -np.log2(np.maximum(seen, 1) / np.maximum(room[inside], 1)), escape[inside] + shorter)
            known.append((Lookup(names), bits.astype(np.float32)))
            escapes.append((Lookup(contexts), escape.astype(np.float32)))
        return cls(languages, known, escapes)

    def code_lengths(self, flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of every text under every language."""
        code = strings(flat, offsets)
        bits = np.zeros((len(code) + 1, len(self.languages)), np.float32)
        left = np.arange(len(code))
        for order in range(ORDER, -1, -1):
            lookup, cost = self.known[order]
            at = lookup(code & np.uint32((1 << 8 * (order + 1)) - 1))
            hit = at >= 0
            bits[left[hit]] += cost[at[hit]]
            left, code = left[~hit], code[~hit]
            lookup, cost = self.escapes[order]
            at = lookup((code & np.uint32((1 << 8 * (order + 1)) - 1)) >> np.uint32(8))
            bits[left[at >= 0]] += cost[at[at >= 0]]
        bits[left] += 8
        sums = np.add.reduceat(bits, offsets[:-1], axis=0, dtype=np.float64)
        sums[np.diff(offsets) == 0] = 0
        return sums


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ContextTrees:
    """Context trees from all labelled rows of ``docs``."""
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            flat, offsets = text_bytes(part.column("text"))
            code = strings(flat, offsets)
            names = part.column("lang").dictionary_encode()
            owner = np.repeat(names.indices.to_numpy(), np.diff(offsets))
            for k, name in enumerate(names.dictionary.to_pylist()):
                found, n = np.unique(code[owner == k], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(found), pa.string()), "code": found.astype(np.int64), "n": n})

    counts = rows.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    ranked = counts.withColumn("place", place).where(F.col("place") <= MAX_STRINGS)
    kept = ranked.orderBy("place", "lang").limit(MAX_STRINGS).toArrow()
    languages = sorted(set(kept.column("lang").to_pylist()))
    number = {x: k for k, x in enumerate(languages)}
    return ContextTrees.learn(languages, np.array([number[x] for x in kept.column("lang").to_pylist()], np.int64),
                              kept.column("code").to_numpy().astype(np.uint32), kept.column("n").to_numpy())


def has_letter(flat: np.ndarray, offsets: np.ndarray, texts: pa.Array) -> np.ndarray:
    ascii_letter = (FOLDED[flat] >= ord("a")) & (flat < 128)
    found = np.diff(np.concatenate([[0], np.cumsum(ascii_letter)])[offsets]) > 0
    for k in np.flatnonzero(~found):
        found[k] = any(c.isalpha() for c in texts[int(k)].as_py())
    return found


def languages_of(texts: pa.Array, trees: ContextTrees) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of every text."""
    texts = pc.fill_null(texts, "")
    flat, offsets = text_bytes(texts)
    known = has_letter(flat, offsets, texts) & bool(trees.languages)
    names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if known.any():
        bits = trees.code_lengths(flat, offsets)
        names[known] = np.array(trees.languages, object)[bits.argmin(axis=1)][known]
        score[known] = (1 / np.exp2(np.minimum(0, bits.min(axis=1, keepdims=True) - bits)).sum(axis=1))[known]
    return names, score


def predict_language(docs: DataFrame, trees: ContextTrees, text_col: str = "text", *keep: Column) -> DataFrame:
    """``keep`` with ``lang_pred`` and ``score``, the language's share of probability by the code lengths."""
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            names, score = languages_of(part.column("text"), trees)
            yield pa.RecordBatch.from_arrays([part.column("kept"), pa.array(names, pa.string()), pa.array(score)],
                                             names=["kept", "lang_pred", "score"])

    schema = f"kept {rows.schema['kept'].dataType.simpleString()}, lang_pred string, score double"
    return rows.mapInArrow(predict, schema).select("kept.*", "lang_pred", "score")


def label_languages(docs: DataFrame, trees: ContextTrees, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the texts that have no letter; a missing language is filled with the predicted one.

    Languages that are given stay, so only the other texts are scored. If nothing
    was learned, these stay without a language.
    """

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(iter([batch.filter(pc.is_valid(batch.column(text_col)))]), text_col, SLICE):
                texts, langs = part.column(text_col), part.column(lang_col)
                written = has_letter(*text_bytes(texts), texts)
                open_ = written & pc.is_null(langs).to_numpy(zero_copy_only=False)
                if open_.any() and trees.languages:
                    found = np.full(len(langs), None, object)
                    found[open_] = languages_of(texts.filter(pa.array(open_)), trees)[0]
                    langs = pc.coalesce(langs, pa.array(found, langs.type))
                yield part.set_column(part.schema.get_field_index(lang_col), lang_col, langs).filter(pa.array(written))

    return docs.mapInArrow(labelled, docs.schema)
