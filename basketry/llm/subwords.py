"""Fast subword ids: every distinct word is encoded once per worker.

The word tokenizer drops white space and never joins characters across it, so
the ids of a text are the ids of its words, one after the other. A worker keeps
the ids of the words that it has seen and only sends new ones to the tokenizers
library.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words remembered per Python worker; beyond this the memory starts afresh.
MAX_WORDS = 600_000
# Lower-case words of printable Latin characters without apostrophes and angle brackets, and how the
# tokenizer cuts them: runs of letters, single digits, runs of other characters.
LATIN = re.compile("[!-&(-;=-~¡-¬®-ɏ]+")
LATIN_PARTS = re.compile("[a-zªµºß-öø-ɏ]+|[0-9²³¹¼-¾]|[^a-zªµºß-öø-ɏ0-9²³¹¼-¾]+")
# The tokenizer writes each byte as one character: itself if printable, else the next one from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class _Numbers(dict):
    """Numbers new words in order of appearance."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


class _Parts(dict):
    """Ids of the parts of words, as bytes, by the tokenizer's own merge rules."""

    def __init__(self, model):
        self.model = model

    def __missing__(self, part: str) -> bytes:
        self[part] = ids = packed(x.id for x in self.model.tokenize(part.encode().decode("latin-1").translate(BYTE_CHARACTERS)))
        return ids


class WordEncoder:
    """Ids of whole texts by a tokenizer that works word by word."""

    def __init__(self, tokenizer_file: str | None = None):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file or default_tokenizer())
        self._forget()

    def _forget(self) -> None:
        self.words, self.parts = _Numbers(), _Parts(self.tokenizer.model)
        self.starts, self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self) -> None:
        new = list(self.words)[len(self.starts):]
        if not new:
            return
        lower = [w.lower() for w in new]
        plain = [LATIN.fullmatch(w) is not None for w in lower]
        others = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(new, plain) if not p], add_special_tokens=False))
        found = [b"".join(map(self.parts.__getitem__, LATIN_PARTS.findall(w))) if p else packed(next(others).ids)
                 for w, p in zip(lower, plain)]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after the other, and the number of ids of each; null counts as empty."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        if len(self.words) > MAX_WORDS:
            self._forget()
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        each = np.diff(split.offsets.to_numpy())
        coded = split.flatten().dictionary_encode()
        known = np.fromiter(map(self.words.__getitem__, coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
        self._learn()
        words = known[coded.indices.to_numpy()]
        lengths = self.lengths[words]
        return self.ids[gather(self.starts[words], lengths)], np.add.reduceat(lengths, np.cumsum(each) - each)


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str | None = None) -> WordEncoder:
    """The worker's encoder, which later tasks of the same worker use again."""
    return WordEncoder(tokenizer_file)


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
