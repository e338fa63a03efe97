"""Counts the tokens of whole texts under a byte-level BPE vocabulary, without making the tokens.

A batch of pre-tokens is one ragged array of symbols. In every round each
pre-token merges its own pair of lowest rank, wherever that occurs in it, all
pre-tokens at once; a pre-token without a pair to merge is done, and its
surviving symbols are counted. New pairs always rank behind the pair that made
them, so this gives the same symbols as merging one pair at a time.

Texts are cut into pre-tokens by the classes of their bytes where these leave no
doubt, and by the tokenizer's own rule elsewhere. A worker remembers the counts
of what it has seen, so each distinct pre-token is merged once. Nothing is shuffled.

Defined cases: a null or empty text has no tokens; special strings inside a text
count as one token each, as the tokenizers library reads them; rows that repeat
an id stay apart; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import slices, text_bytes
from basketry.llm.subwords import BYTE_CHARACTERS

COUNTS = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
# Pieces of text remembered per Python worker; beyond this the memory starts afresh.
MAX_PIECES = 1_000_000
# Classes of bytes. Runs of one class are pre-tokens, with a space before them; the bytes in doubt are
# other white space, apostrophes, which may start a contraction, and characters beyond Latin letters.
DOUBT, SPACE, LINE, LETTER, DIGIT, SIGN = range(6)
# First bytes of characters that may be white space, in UTF-8.
MAYBE_SPACE = [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]
CLASSES = np.zeros(256, np.uint8)
CLASSES[33:127] = SIGN
CLASSES[[*range(65, 91), *range(97, 123), *range(0x80, 0xC0), *range(0xC3, 0xCA)]] = LETTER
CLASSES[48:58] = DIGIT
CLASSES[[ord(" "), ord("\n"), ord("'")]] = SPACE, LINE, DOUBT
PRE_TOKEN = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ʯ]+|[0-9]+|[!-&(-/:-@[-`{-~]+)|\n")
NO_PAIR = np.int32(2**31 - 1)


class TokenCounter:
    """Counts tokens by the merge ranks of a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        model, added = settings["model"], settings["added_tokens"]
        if (model["type"], (settings["pre_tokenizer"] or {}).get("type"), settings["normalizer"]) != ("BPE", "ByteLevel", None) \
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"not a plain byte-level BPE tokenizer: {tokenizer_file}")
        self.cut = Tokenizer.from_file(tokenizer_file).pre_tokenizer.pre_tokenize_str
        self.special = re.compile("|".join(re.escape(t["content"]) for t in added) or r"(?!)")
        self.starts_word = np.ones(256, bool)
        self.starts_word[MAYBE_SPACE + [t["content"].encode()[0] for t in added]] = False
        self.classes = CLASSES.copy()
        self.classes[[t["content"].encode()[0] for t in added]] = DOUBT

        vocab = model["vocab"]
        self.symbols = np.array([vocab[chr(BYTE_CHARACTERS.get(byte, byte))] for byte in range(256)], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = np.append(pairs[order], -1), np.append(order.astype(np.int32), NO_PAIR)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.pieces: dict[str, int] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of every pair of symbols; NO_PAIR for those that never merge."""
        wanted = (left << 32) | right
        at = np.searchsorted(self.pairs[:-1], wanted)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_PAIR)

    def count_parts(self, parts: list[str]) -> np.ndarray:
        """Surviving symbols of every pre-token."""
        flat, offsets = text_bytes(pa.array(parts, pa.string()))
        ids, lengths = self.symbols[flat], np.diff(offsets)
        counts, owner = np.zeros(len(parts), np.int64), np.arange(len(parts))
        # rank[i] is of the pair that symbol i starts; the last symbol of a pre-token starts none.
        rank = np.full(len(ids), NO_PAIR)
        rank[:-1] = self.rank(ids[:-1], ids[1:])
        rank[np.cumsum(lengths) - 1] = NO_PAIR
        while len(ids):
            starts = np.cumsum(lengths) - lengths
            least = np.minimum.reduceat(rank, starts)
            done = least == NO_PAIR
            counts[owner[done]] = lengths[done]
            hits = np.flatnonzero((rank == np.repeat(least, lengths)) & (rank != NO_PAIR))
            # Of overlapping pairs (three or more equal symbols), the first, third, ... merge.
            new_run = np.diff(hits, prepend=-2) != 1
            hits = hits[(np.arange(len(hits)) - np.flatnonzero(new_run)[np.cumsum(new_run) - 1]) % 2 == 0]

            ids[hits] = self.merged[rank[hits]]
            stays = np.repeat(~done, lengths)
            stays[hits + 1] = False
            last = np.zeros(len(ids), bool)
            last[starts + lengths - 1] = True
            last[hits] |= last[hits + 1]
            changed = np.zeros(len(ids), bool)
            changed[hits] = True
            lengths = (lengths - np.bincount(np.searchsorted(starts, hits, side="right") - 1, minlength=len(lengths)))[~done]
            owner, ids, rank, last, changed = owner[~done], ids[stays], rank[stays], last[stays], changed[stays]
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed & ~last)
            rank[last] = NO_PAIR
            rank[at] = self.rank(ids[at], ids[at + 1])
        return counts

    def _learn(self, pieces: list[str]) -> None:
        """Remember the counts of new pieces; those that aren't pre-tokens are cut by the tokenizer's rule."""
        whole = [piece for piece in pieces if PRE_TOKEN.fullmatch(piece) and not self.special.search(piece)]
        self.pieces.update(zip(whole, self.count_parts(whole).tolist()))
        others = [self.special.split(piece) for piece in pieces if piece not in self.pieces]
        parts = [[text[a:b] for text in texts for _, (a, b) in self.cut(text)] for texts in others]
        ends = np.cumsum([0, *map(len, parts)])
        counts = np.concatenate([[0], np.cumsum(self.count_parts([part for each in parts for part in each]))])
        self.pieces.update(zip([piece for piece in pieces if piece not in self.pieces],
                               (np.diff(counts[ends]) + np.fromiter(map(len, others), np.int64, len(others)) - 1).tolist()))

    def _bounds(self, flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bounds of pieces that the tokenizer keeps apart: pre-tokens, or more where bytes are in doubt."""
        kind = self.classes[flat]
        kind[1:][(flat[:-1] == 0xC3) & ((flat[1:] == 0x97) | (flat[1:] == 0xB7))] = DOUBT  # the signs × and ÷
        space = kind == SPACE
        cuts = np.zeros(len(flat) + 1, bool)
        cuts[:-2] = space[:-1] & self.starts_word[flat[1:]]
        doubt = (kind == DOUBT) | (space & ~cuts[:-1])
        doubt[1:] |= (kind[1:] == LINE) & (kind[:-1] == LINE)
        cuts[offsets] = True
        bounds = np.flatnonzero(cuts)
        clear = np.repeat(~np.logical_or.reduceat(doubt, bounds[:-1]), np.diff(bounds))
        cuts[1:-1] |= clear[1:] & (kind[1:] != kind[:-1]) & ~space[:-1]
        return np.flatnonzero(cuts)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of every text of a column without nulls."""
        if len(self.pieces) > MAX_PIECES:
            self.pieces = {}
        flat, offsets = text_bytes(texts)
        if not len(flat):
            return np.zeros(len(texts), np.int64)
        bounds = self._bounds(flat, offsets)
        coded = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(flat)).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn([piece for piece in distinct if piece not in self.pieces])
        counts = np.fromiter(map(self.pieces.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(bounds, offsets)])


@functools.lru_cache(maxsize=1)
def token_counter(tokenizer_file: str) -> TokenCounter:
    """The worker's counter, which later tasks of the same worker use again."""
    return TokenCounter(tokenizer_file)


def count_tokens(docs: DataFrame, limit: int, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer_file: str | None = None) -> DataFrame:
    """One row per document: its UTF-8 bytes, its tokens, and whether these are more than ``limit``.

    ``tokenizer_file`` defaults to the byte-level tokenizer in the folder that TOKENIZER_DIR names.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for part in slices(batches):
            n = counter.count(part.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("id"), "n_bytes": np.diff(text_bytes(part.column("text"))[1]),
                                              "n_tokens": n, "over_limit": n > limit})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(counts, COUNTS)
