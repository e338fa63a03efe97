"""Language identification: code lengths against a plain model, held-out accuracy, odd rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketry.llm import language_id, queries
from basketry.llm.common import text_bytes
from basketry.llm.language_id import FOLDED, label_languages, learn_languages, predict_language

LABELLED = [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, "The 3 birds of the sea", "en"), (4, None, "fr"),
            (5, "été à la mer", "fr"), (6, "unlabelled", None), (7, "", "en"), (8, "...", "fr")]


def plain_bits(text: str, training: list[str]) -> float:
    """Escape method C without exclusion, written out byte by byte."""
    fold = lambda t: b"   " + bytes(int(FOLDED[b]) for b in t.encode())
    seen: dict[bytes, Counter] = defaultdict(Counter)
    for t in map(fold, training):
        for i in range(3, len(t)):
            for order in range(4):
                seen[t[i - order:i]][t[i]] += 1
    bits, t = 0.0, fold(text)
    for i in range(3, len(t)):
        for order in (3, 2, 1, 0):
            counts = seen.get(t[i - order:i])
            if not counts:
                continue
            room = sum(counts.values()) + len(counts)
            if t[i] in counts:
                bits -= log2(counts[t[i]] / room)
                break
            bits -= log2(len(counts) / room)
        else:
            bits += 8
    return bits


def test_code_lengths_equal_the_plain_model(spark):
    trees = learn_languages(spark.createDataFrame(LABELLED, "doc_id long, text string, lang string"))
    assert trees.languages == ["en", "fr"]
    texts = ["the chat", "", "Zz été 42 the", "x", "la mer"]
    got = trees.code_lengths(*text_bytes(pa.array(texts)))
    for k, lang in enumerate(trees.languages):
        training = [t for _, t, name in LABELLED if name == lang and t]
        assert got[:, k] == pytest.approx([plain_bits(t, training) for t in texts], abs=1e-3)


def test_odd_rows(spark):
    df = spark.createDataFrame(LABELLED + LABELLED[:1] + [(9, "the sea " * 40_000, "fr")], "doc_id long, text string, lang string")
    trees = learn_languages(df.where("doc_id < 9"))
    got = predict_language(df, trees, "text", df.doc_id, df.lang.alias("score_of"))
    rows = {r.doc_id: r for r in got.collect()}
    assert got.count() == 10 and got.columns == ["doc_id", "score_of", "lang_pred", "score"]
    assert {k: r.lang_pred for k, r in rows.items()} | {6: None} == {
        1: "en", 2: "fr", 3: "en", 4: "und", 5: "fr", 6: None, 7: "und", 8: "und", 9: "en"}
    assert all(0 <= r.score <= 1 for r in rows.values())
    nothing = learn_languages(df.limit(0))
    assert {r.lang_pred for r in predict_language(df, nothing, "text", df.doc_id).collect()} == {"und"}
    assert predict_language(df.limit(0), trees, "text", df.doc_id).count() == 0


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r.doc_id: r.lang for r in queries.documents(spark, folder).select("doc_id", "lang").collect()}
    rows = [r for r in queries.languages(spark, folder).collect() if r.held_out and truth[r.doc_id]]
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) > 0.95


def test_a_large_language_leaves_room_for_a_small_one(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_STRINGS", 60)
    rows = [("the cat sat on the mat and the dog ran over the hill", "en")] * 50 + [("der hund und die katze", "de")]
    trees = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert trees.languages == ["de", "en"]
    docs = spark.createDataFrame([("die katze",), ("the mat",)], "text string")
    assert {r.text: r.lang_pred for r in predict_language(docs, trees, "text", F.col("text")).collect()} == {"die katze": "de", "the mat": "en"}


def test_missing_labels_are_filled_and_unlabelled_corpora_stay(spark):
    rows = [(1, "the sea and the hat", None), (2, "le chat et la mer", "xx"), (3, "12 !?", "en"), (4, None, "en"), (5, "", None), (6, "la mer", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = learn_languages(spark.createDataFrame(LABELLED, "doc_id long, text string, lang string"))
    labelled = {r.doc_id: r.lang for r in label_languages(docs, learned).collect()}
    assert labelled == {1: "en", 2: "xx", 6: "fr"}
    blank = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id: r.lang for r in label_languages(blank, learn_languages(blank)).collect()} == {1: None, 2: None, 6: None}
