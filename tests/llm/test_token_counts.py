"""Token counts equal those of the tokenizers library, on every kind of text."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from basketry.llm.token_counts import TokenCounter, count_tokens

TEXTS = ["The cat's mat, it'll do!! 42 times", " \t a\x1cb\x85c\xa0d  ", "<|endoftext|>  a  <|endoftext|>b <|endoftext|> \n", "", " ", "   ",
         "a　b   c \r\n\n x", "ﬁ xͅ á", "the cat " * 6000, "x" * 5000, "aaa aaaa aaaaa", "   x  \n\n  y\n", "日本語の文章です。 日本",
         "a \x1fb \x1cc", "it 's <b> < b", "🙂🙂 👩‍👩‍👧 x"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library_counts(path, texts):
    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_the_library(path):
    assert TokenCounter(path).count(pa.array(TEXTS)).tolist() == library_counts(path, TEXTS)


def test_random_texts(path):
    rnd = random.Random(5)
    alphabet = list("aaabethin  \n\t'sdl.,<|>019é日 　ß") + ["<|endoftext|>", "  ", " the", "ing"]
    texts = ["".join(rnd.choices(alphabet, k=rnd.randrange(60))) for _ in range(3000)]
    texts.append("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)))
    assert TokenCounter(path).count(pa.array(texts)).tolist() == library_counts(path, texts)


def test_table_of_odd_rows(spark, path):
    rows = [(k % 12, t, "x") for k, t in enumerate([*TEXTS, None])]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    want = sorted((k, len((t or "").encode()), n, n > 9) for (k, t, _), n in zip(rows, library_counts(path, [t or "" for _, t, _ in rows])))
    assert sorted(map(tuple, count_tokens(df.repartition(3), limit=9).collect())) == want
    assert count_tokens(df.limit(0), limit=9).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        TokenCounter(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
