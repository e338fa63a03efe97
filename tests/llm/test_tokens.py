"""Token ids, the compressed token store and sequence packing: exact round trips."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from basketry.llm.common import shared_folder
from basketry.llm.packing import difference, pack, pack_documents
from basketry.llm.subwords import WordEncoder
from basketry.llm.token_store import compress, decode_range, expand, read_tokens, write_tokens

TEXTS = ["The cat's mat, it'll do!! 42 times", " \t a\x1cb\x85c\xa0d  ", "<|endoftext|> a<|endoftext|>b", "İstanbul ΑΣ Σ", "", None,
         "a　b ​ c \r\n\n x", "ﬁ xͅ á", "the cat " * 6000, "x" * 5000, "é́ ß", "Éa²b3¼ ñ×÷Ñ! Ǆx ÿ\xad·", "naïve's <b>ÀB</b>"]


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder()


def plain_ids(encoder, text, end):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def test_word_ids_equal_the_library(encoder):
    ids, counts = encoder.encode(pa.array(TEXTS))
    want = [plain_ids(encoder, t, 0)[:-1] for t in TEXTS]
    assert [list(x) for x in np.split(ids, np.cumsum(counts)[:-1])] == want


@pytest.mark.parametrize("ids", [[], [7], [5] * 101, [1, 2, 1, 2, 1, 2, 1], list(np.random.default_rng(1).integers(0, 9, 5000))])
def test_grammar_round_trip_and_random_access(ids):
    ids = np.array(ids, np.int64)
    packed = compress(ids, 10, min_count=2)
    assert (expand(packed["symbols"], packed["rules"], packed["rounds"], 10) == ids).all()
    assert packed["spans"].sum() == len(ids)
    block = {k: v.astype("<u4").tobytes() for k, v in packed.items()} | {"first_symbol": 10}
    for start in range(0, len(ids), 37):
        assert (decode_range(block, start, start + 50) == ids[start:start + 50]).all()


def test_store_round_trip(spark, encoder):
    rows = [(k * 3 % 41, t) for k, t in enumerate(TEXTS * 3)]
    path = shared_folder(spark, "tokens")
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, end_id=1, block_bytes=100)
    got = sorted((r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in read_tokens(spark, path).collect())
    want, start = [], 0
    for key, text in sorted(rows):
        ids = plain_ids(encoder, text, 1)
        want.append((key, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want


def test_store_of_an_empty_table(spark):
    path = shared_folder(spark, "tokens")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, end_id=1)
    assert read_tokens(spark, path).count() == 0


def test_differencing_is_nearly_equal():
    sizes = [int(x) for x in np.random.default_rng(2).integers(1, 1000, 300)]
    windows = difference(sizes, 20)
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(300))
    assert max(sums) - min(sums) <= 20


@pytest.mark.parametrize("lengths", [[], [1], [8], [3, 3, 3], [100], [7, 7, 7, 7, 1], list(range(1, 60))])
def test_packing_covers_every_id_once_without_padding(lengths):
    windows = pack(np.array(lengths, np.int64), 8)
    seen = sorted((d, s + i) for w in windows for d, s, n in w for i in range(n))
    assert seen == [(d, i) for d, n in enumerate(lengths) for i in range(n)]
    assert all(sum(p[2] for p in w) in (1, 2, 4, 8) for w in windows)


def test_packed_documents(spark, encoder):
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, start string")
    rows = pack_documents(df.repartition(2), end_id=2, capacity=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, text in enumerate(TEXTS):
        ids, at = plain_ids(encoder, text, 2), 0
        for r in sorted(pieces[key], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert pack_documents(df.limit(0), end_id=2).count() == 0
