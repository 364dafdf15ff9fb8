"""Repairs against a search over all edit sequences, on made-up conversations."""

import random
import re
from collections import defaultdict

import pytest

from tallyflow.llm.conversations import repair_summary, repair_turns

SPACE = " \t\n\v\f\r"


def judge(rows):
    """Fault of each ``(turn, role, text)`` in order."""
    seen, out = set(), []
    for _, role, text in rows:
        shown = text.rstrip(SPACE)
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows, faults):
    """Least ``(cost, letters, roles)``: all ways are tried, the best to each pattern state and row is kept whole."""
    best = {"": (0, "", ())}  # by last role letter
    following = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    def offer(into, state, value):
        if state not in into or value < into[state]:
            into[state] = value

    def with_inserts(fronts):
        out = {}
        for state, (cost, letters, kept) in fronts.items():
            for _ in range(3):
                out.setdefault(state, []).append((cost, letters, kept))
                state = following[state]
                cost, letters, kept = cost + 2, letters + "I", (*kept, (names[state], ""))
        return out

    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for state, ways in with_inserts(best).items():
            for cost, letters, kept in ways:
                offer(after, state, (cost + 3, letters + "D", kept))
                if fault not in ("blank", "duplicate"):
                    extra, new = int(fault == "truncated"), following[state]
                    offer(after, new, (cost + 2 + extra, letters + "R", (*kept, (names[new], text))))
                    if role[:1] == new or role[:1] == "s" and state == "":
                        offer(after, role[:1], (cost + extra, letters + "K", (*kept, (role, text))))
        best = after
    return min(way for state, ways in with_inserts(best).items() if state in ("", "a") for way in ways)


def made_up_turns():
    rng = random.Random(11)
    rows = []
    for conv in range(250):
        for i in range(rng.randint(1, 14)):
            role = rng.choice(("user", "assistant") * 4 + ("system", "tool", None, ""))
            text = rng.choice(("Yes.", "No!", "Why? \n", "cut of", "", " \t", None, f"Turn {i}.", f"turn {i}", f"Long {i}?"))
            rows.append((None if conv == 7 else conv, rng.choice((None, i, i, i, i + 3)), role, text))
    return rows + rows[:5]


@pytest.mark.parametrize("part_turns", [3, 4096])
def test_repairs_are_the_cheapest(spark, part_turns):
    rows, by_conv = made_up_turns(), defaultdict(list)
    for conv, *turn in rows:
        by_conv[conv].append(tuple(" " if v is None and i else v for i, v in enumerate(turn)))
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, cost int")
    got = repair_summary(repair_turns(turns, part_turns)).collect()
    assert len(got) == len(by_conv)
    for row in got:
        own = sorted(by_conv[row.conv_id], key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        faults = judge(own)
        cost, audit, repaired = cheapest(own, faults)
        assert (row.cost, row.audit, tuple(map(tuple, row.repaired))) == (cost, audit, repaired)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in repaired))
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        known = {r[0] for r in own} - {None}
        assert row.gaps == (max(known) - min(known) + 1 - len(known) if known else 0)


def test_a_conversation_of_many_parts(spark):
    turns = spark.range(3000).selectExpr("1 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    edits = repair_turns(turns.where("turn <> 1500"), part_turns=8)
    assert edits.groupBy("edit").count().orderBy("edit").collect() == [("I", 1), ("K", 2999)]
    assert edits.where("edit = 'I'").first().role == "user"


def test_no_turns(spark):
    assert repair_summary(repair_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
