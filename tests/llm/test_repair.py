"""Conversation repair against a search through all edits; the chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from matchform.llm.repair import SYMBOLS, audit_conversations, cheapest_edits, repaired_digests, repaired_turns

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, edits string, who int"


def search(symbols: str) -> tuple[int, str]:
    """Cheapest first, then in ASCII order; a role string is followed as long as it can become sound."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        state = (at, roles if len(roles) < 2 else ("", "u", "a")[1 + (roles[-1] == "a")] + "+")
        if state in seen:
            continue
        seen.add(state)
        if at == len(symbols) and SOUND.fullmatch(roles):
            return cost, edits
        steps = [(5, "I", at, r) for r in "ua"]
        if at < len(symbols):
            symbol = symbols[at]
            late = 5 if symbol.isupper() else 0
            steps.append((2, "D", at + 1, ""))
            if symbol != "x":
                steps += [(1 + late, "R", at + 1, r) for r in "ua"] + [(late, "K", at + 1, symbol.lower())]
        for more, edit, then, role in steps:
            new = roles + role
            if re.fullmatch("s?(ua)*u?", new):
                heapq.heappush(queue, (cost + more, edits + edit, then, new))
    raise AssertionError


def test_cheapest_edits_equal_a_search():
    rng = random.Random(4)
    texts = ["".join(rng.choice(SYMBOLS) for _ in range(rng.randrange(1, 9))) for _ in range(400)]
    texts += ["u", "a", "s", "o", "x", "ss", "uu", "aa", "suauaua", "ua" * 8, "aaaaaaa", "UAUA"]
    assert cheapest_edits(texts) == [search(t) for t in texts]


def test_long_conversations_join_in_any_order():
    rng = random.Random(5)
    text = "".join(rng.choice("uauauauaxUso") for _ in range(6_000))
    (cost, edits), = cheapest_edits([text])
    assert len(edits.replace("I", "")) == len(text)
    price = {"K": 0, "R": 1, "D": 2}
    turns = [e for e in edits if e != "I"]
    assert cost == edits.count("I") * 5 + sum(price[e] + 5 * (s.isupper() and e != "D") for e, s in zip(turns, text))
    assert cheapest_edits(["ua" * 50_000]) == [(0, "K" * 100_000)]


def conversations():
    ok = [("system", "Be kind."), ("user", "Hi?"), ("assistant", "Hello."), ("user", "Bye!"), ("assistant", "Bye. ")]
    rows = [(1, i, *t) for i, t in enumerate(ok)]
    rows += [(2, i + i // 3, *t) for i, t in enumerate(ok[1:] + ok[1:2] * 2)]            # copies, a gap
    rows += [(3, None, "user", None), (3, 4, None, "Who?"), (3, 7, "tool", "cut"), (3, 7, "tool", "cut")]
    rows += [(None, 1, "assistant", "Only an answer."), (5, None, None, None), (6, 0, "user", "long " * 50_000 + ".")]
    return [(c, t, r, x, "clash", 1) for c, t, r, x in rows]


def test_faults_and_repaired_text(spark):
    turns = spark.createDataFrame(conversations(), SCHEMA)
    audits = audit_conversations(turns)
    got = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert {c: r for c, r in got.items() if c != 3} == {
        1: (0, 0, 0, 0, 0, 0, "KKKKK"), 2: (1, 0, 2, 0, 1, 4, "KKKKDD"),
        None: (0, 0, 0, 0, 0, 2, "D"), 5: (0, 1, 0, 0, 0, 2, "D"), 6: (0, 0, 0, 0, 0, 2, "D")}
    assert got[3][:5] == (2, 1, 1, 1, 3) and got[3][5:] == search("xoOx")
    repaired = {}
    for r in sorted(repaired_turns(turns, audits).collect(), key=lambda r: (r.conv_id or 0, r.turn)):
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert repaired[1] == ["system:Be kind.", "user:Hi?", "assistant:Hello.", "user:Bye!", "assistant:Bye. "]
    assert repaired[2] == repaired[1][1:]
    digests = {r.conv_id: r.repaired_sha256 for r in repaired_digests(turns, audits).collect()}
    assert digests == {c: hashlib.sha256("\n".join(repaired.get(c, [])).encode()).hexdigest() for c in got}


def test_order_of_rows_and_repeated_rows(spark):
    rows = conversations() * 2
    random.Random(1).shuffle(rows)
    got = {r.conv_id: r for r in audit_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert got[1].duplicate == 5 and got[1].edits == "KDKDKDKDKD" and got[1].gaps == 0


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert repaired_digests(turns, audit_conversations(turns)).count() == 0
    assert repaired_turns(turns, audit_conversations(turns)).count() == 0
