"""Repairs of conversations against a search over all lists of edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from basketry.llm.dialogues import audit_conversations, price, repair, repaired_turns

SOUND = re.compile("(s?(ua)+)?")


def least_edits(codes):
    """Cheapest and then first list of edits, by trying them in order of cost and name."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(codes) and SOUND.fullmatch(roles):
            return cost, audit
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        steps = [(3, "I", at, roles + r) for r in "ua"]
        if at < len(codes):
            fault, role = codes[at][0], codes[at][1:]
            steps.append((4, "D", at + 1, roles))
            if fault not in "bd":
                extra = 3 * (fault == "t")
                steps += [(extra, "K", at + 1, roles + (role or "?"))] + [(3 + extra, "R", at + 1, roles + r) for r in "ua"]
        for more, letter, to, now in steps:
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(heap, (cost + more, audit + letter, to, now))


def test_edits_equal_a_full_search():
    rnd = random.Random(1)
    for _ in range(4000):
        codes = tuple(rnd.choice("   tbd") + rnd.choice(["u", "a", "u", "a", "s", "x", ""]) for _ in range(rnd.randrange(9)))
        audit = repair(codes)
        assert (price(codes, audit), audit) == least_edits(codes), codes


def test_long_conversation():
    codes = tuple(random.Random(2).choice("  t") + random.Random(k).choice("uas") for k in range(3000))
    assert (price(codes, repair(codes)), repair(codes)) == least_edits(codes)


# Made up for the test: turns of broken conversations.
ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 3, "assistant", "Because"), (1, 3, "assistant", "Because"),
    (2, 5, "assistant", "Hello."), (2, None, None, "x"), (2, 4, "user", None),
    (3, 0, "user", " \n"), (4, 0, "user", "Yes. \n "), (4, 1, "assistant", "No!" * 50_000), (6, 7, "assistant", "Hi."),
]


def test_summaries_and_turns(spark):
    df = spark.createDataFrame([(*r, 1) for r in ROWS], "conv_id long, turn long, role string, text string, place int").repartition(3)
    known = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 4, 5, 6)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in audit_conversations(df, known).collect()}
    sha = {k: hashlib.sha256(t.encode()).hexdigest() for k, t in {
        1: "system:Be brief.\nuser:Why?\nassistant:Because", 2: "user:x\nassistant:Hello.", 3: "",
        4: "user:Yes. \n \nassistant:" + "No!" * 50_000, 5: "", 6: "user:\nassistant:Hi."}.items()}
    assert got == {
        1: (1, 0, 1, 1, 1, 7, "KKKD", sha[1]),
        2: (0, 1, 0, 1, 1, 10, "RDK", sha[2]),
        3: (0, 1, 0, 0, 0, 4, "D", sha[3]),
        4: (0, 0, 0, 0, 0, 0, "KK", sha[4]),
        5: (0, 0, 0, 0, 0, 0, "", sha[5]),
        6: (0, 0, 0, 0, 0, 3, "IK", sha[6]),
    }
    turns = sorted(map(tuple, repaired_turns(df).where("conv_id < 3").collect()))
    assert turns == [(1, 0, "K", "system", "Be brief."), (1, 1, "K", "user", "Why?"), (1, 2, "K", "assistant", "Because"),
                     (2, 0, "R", "user", "x"), (2, 1, "K", "assistant", "Hello.")]
    assert audit_conversations(df.limit(0)).count() == 0 == repaired_turns(df.limit(0)).count()
