"""Attention model: gradients, probabilities that add up to one, each token scored once; the baseline by plain counting."""

from __future__ import annotations

import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm import attention_lm as lm


def small_model() -> lm.AttentionModel:
    rng = np.random.default_rng(1)
    size = 300
    vocabulary = lm.Vocabulary(rng.integers(0, 50, size).astype(float))
    code = np.unique(vocabulary.context[rng.integers(0, size, 4000)] * size + rng.integers(0, size, 4000))
    vocabulary.learn_pairs(code, rng.integers(1, 9, len(code)).astype(float))
    weights = lm.start_weights()
    weights["out"] = rng.normal(0, 0.5, weights["out"].shape).astype(np.float32)
    return lm.AttentionModel(vocabulary, weights)


def test_next_tokens_add_up_to_one_wherever_a_window_begins():
    model = small_model()
    size = model.vocabulary.size
    for length in (0, 1, 31, 32, 33, 100):
        before = np.random.default_rng(length).integers(0, size - 1, length)
        ids = np.concatenate([np.append(before, t) for t in range(size)])
        each = lm.log_probabilities(model.weights, model.vocabulary, ids, np.full(size, length + 1)).reshape(size, length + 1)
        assert np.exp(each[:, -1].astype(float)).sum() == pytest.approx(1, abs=1e-3)
        assert np.allclose(each[:, :-1], each[0, :-1], atol=1e-3)  # later tokens don't change earlier scores


def test_a_token_depends_on_the_33_before_it():
    model = small_model()
    ids = np.random.default_rng(3).integers(0, model.vocabulary.size - 1, 128)
    for at in (64, 95, 100):
        other = ids.copy()
        other[at - 33] = (ids[at - 33] + 1 + np.flatnonzero(model.vocabulary.group[(ids[at - 33] + 1 + np.arange(99)) % 299] != model.vocabulary.group[ids[at - 33]])[0]) % 299
        a, b = (lm.log_probabilities(model.weights, model.vocabulary, x, np.array([128]))[at] for x in (ids, other))
        assert abs(a - b) > 1e-5


def test_gradients():
    model, rng = small_model(), np.random.default_rng(2)
    x, y = rng.integers(0, lm.CLASSES, (2, 3, lm.WINDOW))
    prior = rng.normal(0, 1, (3, lm.WINDOW, lm.CLASSES))
    weights = {k: v.astype(float) for k, v in model.weights.items()}
    _, found = lm.gradients(weights, prior, x, y)
    for name, g in found.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        old, losses = weights[name][at], []
        for step in (1e-4, -1e-4):
            weights[name][at] = old + step
            losses.append(lm.gradients(weights, prior, x, y)[0])
        weights[name][at] = old
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(g[at], rel=0.02, abs=1e-6)


def test_training_sees_every_token_after_the_one_before():
    counts, end = np.array([1, lm.WINDOW, lm.WINDOW + 1, 5 * lm.WINDOW + 7]), 999
    ids = np.arange(counts.sum())
    ids[np.cumsum(counts) - 1] = end
    rows, real = lm.training_windows(ids, counts, end)
    assert np.array_equal(rows[:, 1:][real], ids)
    assert np.array_equal(rows[:, :-1][real], np.roll(ids, 1))


@pytest.mark.parametrize("common", [200_000, 3])
def test_scores_and_baseline(spark, monkeypatch, common):
    monkeypatch.setattr(lm, "COMMON_WORDS", common)
    rows = [(k, " ".join(f"Word{(k * j) % 23}" for j in range(40))) for k in range(40)]
    rows += [(40, None), (41, ""), (42, "Été \t\x0b new\x85word Word1\n"), (43, "word1 " * 20_000)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in lm.score_texts(docs, F.col("doc_id") % 7 == 2).collect()}
    tokens = {k: re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [""] for k, t in rows}
    counts = Counter(w for k, ws in tokens.items() if k % 7 != 2 for w in ws)
    total = sum(counts.values())
    assert len(got) == len(rows)
    for k, ws in tokens.items():
        r = got[k]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (k % 7 == 2, len(ws), sum(w in counts for w in ws), total)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
        assert np.isfinite(r.score) and r.score < 0
    nothing = lm.score_texts(docs, F.lit(True)).collect()
    assert len(nothing) == len(rows) and all(r.n_known == 0 and np.isfinite(r.score) for r in nothing)
    assert lm.score_texts(docs.limit(0), F.lit(False)).count() == 0


def test_scores_do_not_depend_on_how_many_pairs_a_task_holds(spark, monkeypatch):
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcdefghijklmnop"), 5)) for _ in range(300)]
    rows = [(k, " ".join(rng.choice(words, 60))) for k in range(60)] + [(60, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = []
    for common in (1_000_000, 5):
        monkeypatch.setattr(lm, "COMMON_PAIRS", common)
        found.append({r.doc_id: r.score for r in lm.score_texts(docs, F.col("doc_id") % 7 == 2).collect()})
    assert found[1] == pytest.approx(found[0], abs=1e-4)
