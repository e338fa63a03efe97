"""Source divergence equals a plain count over whole texts, also where terms share digests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basketry.llm.divergence import source_divergence

SHARE = 10**9


def plain(rows, min_docs, top):
    uses, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in [[v or "" for v in r[:3]] for r in rows]:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)]
        groups[lang].add(source)
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= min_docs)
        whole = Counter({t: sum(uses[lang, s][t] for s in sources) for t in kept})

        def shares(counts):
            size = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + SHARE * (counts[t] + 1) // size for t in kept}

        p, q = {s: shares(uses[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in sources if o != s]
            terms = [(t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(items, 1) if part == "pair" or rank <= top]
    return sorted(out)


def made_rows():
    rnd = random.Random(3)
    words = ["the", "The", "of", "straße", "日本", "Éa", "éa", "x", "yes", "no", "a-b", "it's", "q1w"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = [(" ".join(rnd.choices(words, k=rnd.randrange(40))), rnd.choice(["en", "fr", None]), rnd.choice(["a", "b", "c", None])) for _ in range(120)]
    return rows + [(None, "en", "silent"), ("", None, None), ("only", "xx", "s"), ("other", "xx", "t"), ("the " * 5000, "en", "a"), *rows[:3]]


@pytest.mark.parametrize("digest", [F.xxhash64, lambda term: F.length(term).cast("long")])
def test_equals_a_plain_count(spark, digest):
    rows = made_rows()
    df = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, source string, term string").repartition(4)
    assert sorted(map(tuple, source_divergence(df, min_docs=3, top=7, digest=digest).collect())) == plain(rows, 3, 7)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
