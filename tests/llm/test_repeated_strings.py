"""Repeated strings against a plain count of all strings, on made-up texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from basketry.llm import repeated_strings as rs


def plain(texts: list[str | None]) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + rs.LENGTH] for d in data for i in range(len(d) - rs.LENGTH + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - rs.LENGTH + 1):
            if seen[d[i:i + rs.LENGTH]] > 1:
                gone[i:i + rs.LENGTH] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((len(d), int(gone.sum()), runs, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return out


@pytest.mark.parametrize("batch_runs, many_runs", [(20_000, 1_000), (3, 1_000), (20_000, 3), (20_000, 1)])
def test_equals_plain_search(spark, monkeypatch, batch_runs, many_runs):
    monkeypatch.setattr(rs, "BATCH_RUNS", batch_runs)
    monkeypatch.setattr(rs, "MANY_RUNS", many_runs)
    rng = np.random.default_rng(4)
    new = lambda n: "".join(rng.choice(list("abcdefgh é\n"), n))
    a, b, line = new(700), new(260), new(150)
    texts = [None, "", "short", a, a, a[:350] + "X" + a[351:], f"{new(90)}{b}{new(300)}{b[:199]}", f"{new(400)}{b}", "x" * 900, "ab" * 300, "ab" * 100,
             new(5000), f"{new(130)}{a[100:320]}{new(70)}{a[400:650]}{new(10)}", b[:200], b[1:200], *[f"{new(120)}{line}{new(120)}" for _ in range(12)],
             f"{b[:100]}é{b[100:]}"]
    docs = spark.createDataFrame([(k * 7, t, k) for k, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    got = {r.doc_id: r for r in rs.remove_repeats(docs).collect()}
    for k, want in enumerate(plain(texts)):
        r = got[k * 7]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == want, k


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "0123456789" * 15 + "x" * 60), (1, "0123456789" * 15 + "x" * 60), (2, "y")], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in rs.remove_repeats(docs).collect()) == [(1, 210), (1, 210), (2, 0)]
    assert rs.remove_repeats(docs.limit(0)).count() == 0
