"""Conversation repair against a search through all possible edits.

All turns here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

from hydrolake.llm import conversations

WELL_FORMED = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, position string, fault int"


def all_repairs(looks):
    """(cost, edits) of every way to edit the turns into a well-formed conversation, few inserts at a time."""
    per_turn = [
        [("D", 3, "")]
        + ([] if look == "x" else [("K", look.isupper(), look.lower()), *(("R", 2 + look.isupper(), r) for r in "ua")])
        for look in looks
    ]
    for chosen in product(*per_turn):
        for gaps in product(["", "u", "a", "ua", "au"], repeat=len(looks) + 1):
            roles = "".join(g + c[2] for g, c in zip(gaps, [*chosen, ("", 0, "")]))
            if WELL_FORMED.fullmatch(roles):
                audit = "".join("I" * len(g) + c[0] for g, c in zip(gaps, [*chosen, ("", 0, "")]))
                yield 2 * len("".join(gaps)) + sum(c[1] for c in chosen), audit


def test_edits_are_the_cheapest_and_first_in_order():
    pick = random.Random(3)
    cases = ["", "s", "u", "a", "x", "o", "aA", "su", "sS", "us", "ooo", "xsua", "Uxs"]
    cases += ["".join(pick.choices("suaSUAxo", k=pick.randint(2, 3))) for _ in range(60)]
    for looks in cases:
        cost, edits = conversations.cheapest_edits(looks)
        assert (cost, "".join(edits)) == min(all_repairs(looks)), looks


def test_long_conversations_need_few_parser_states():
    """Hundreds of thousands of turns that leave two repairs open to the end."""
    conversations.parse_turn.cache_clear()
    cost, edits = conversations.cheapest_edits("o" * 300_001)
    assert cost == 2 * 300_000 + 3 and edits[:2] == ["D", "R"] and len(edits) == 300_002
    pick = random.Random(4)
    conversations.cheapest_edits("".join(pick.choices("suaSUAxo", k=200_000)))
    assert conversations.parse_turn.cache_info().currsize < 20_000


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults, seen, looks = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), ""
    for _, role, text in rows:
        said = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        look = role[:1] if role[:1] and role[:1] in "sua" else "o"
        looks += "x" if fault in ("blank", "duplicate") else look.upper() if fault else look
    cost, audit = min(all_repairs(looks))
    left, lines, previous = iter(rows), [], "a"
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        role = role if edit == "K" else "assistant" if previous == "u" else "user"
        previous = role[0]
        lines.append(f"{role}:{text}")
    turns = {t for t, _, _ in rows if t is not None}
    pairs = zip(rows, rows[1:])
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *faults.values(), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def test_summary_of_odd_conversations(spark):
    talks = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello!")],
        2: [(4, "assistant", "Sure."), (9, "user", "and then")],
        3: [(None, "user", "Why?"), (None, "user", "Why?"), (0, "assistant", None), (1, None, "So.")],
        4: [(None, None, None)],
        5: [(2, "user", "B."), (2, "assistant", "A."), (2, "user", "B."), (3, "tool", "42.")],
        6: [(0, "user", "long " * 600_000 + "."), (1, "assistant", "é \n")],
    }
    rows = [(k, *r, "x", 1) for k, talk in talks.items() for r in talk]
    turns = spark.createDataFrame(rows, SCHEMA)
    everyone = spark.createDataFrame([(k,) for k in [*talks, 7]], "conv_id long")
    log = conversations.repair_conversations(turns)
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_summary(log, everyone).collect()}
    assert got.pop(7) == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert got == {k: expected(talk) for k, talk in talks.items()}


def test_log_holds_the_repaired_turns(spark):
    rows = [(1, 1, "assistant", "Yes.", "", 0), (2, 1, "assistant", "Yes.", "", 0), (2, 2, "narrator", "Go on.", "", 0)]
    turns = spark.createDataFrame(rows, SCHEMA)
    log = conversations.repair_conversations(turns).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.edit, r.turn, r.old_role, r.role, r.text) for r in log] == [
        (1, "I", None, None, "user", ""),
        (1, "K", 1, "assistant", "assistant", "Yes."),
        (2, "R", 1, "assistant", "user", "Yes."),
        (2, "R", 2, "narrator", "assistant", "Go on."),
    ]
    assert conversations.repair_conversations(turns.limit(0)).count() == 0
