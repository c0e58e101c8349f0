"""The filter audit against a plain count over every order."""

from __future__ import annotations

import random
import re
from itertools import permutations

from hydrolake.llm import filter_audit


def failures(rows):
    """The letters of the filters that each row fails."""
    for key, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield "".join(
            letter
            for letter, fails in {
                "A": len(words) < 200,
                "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                "D": bool(re.search("[#$%&*|]", text)),
                "E": any((other or "") == text and k < key for k, other, _ in rows),
            }.items()
            if fails
        )


def expected(rows, labels):
    failed, result = list(failures(rows)), {}
    for order in map("".join, permutations("ABCDE")):
        for step, letter in enumerate(order, 1):
            for part in {r[2] or "" for r in rows}:
                held = [(r, f) for r, f in zip(rows, failed) if (r[2] or "") == part]
                reach = [(r, f) for r, f in held if not set(f) & set(order[: step - 1])]
                gone = [r for r, f in reach if letter in f]
                result[part, order, step] = [
                    len(reach) - len(gone),
                    len(gone),
                    sum(letter in f for _, f in held) - len(gone),
                    sum(f == letter for _, f in held),
                    sum(labels.get(r[0], (0, 0))[0] == 1 for r in gone),
                    sum(labels.get(r[0], (0, 0))[1] == 1 for r in gone),
                ]
    over_orders = {}
    for (part, order, step), numbers in result.items():
        key = part, order[step - 1]
        over_orders[key] = over_orders.get(key, 0) + numbers[1]
    return {k: (*v, over_orders[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def test_every_order_equals_a_plain_count(spark, monkeypatch):
    """Copies in a group that is dealt over several tasks, labels with gaps, nulls, and clashing column names."""
    monkeypatch.setattr(filter_audit, "COPIES_PER_TASK", 3)
    pick = random.Random(6)
    long = " ".join(f"w{n}" for n in range(250))
    texts = [None, "", long, long + " #", long + " X" * 60, "a " * 250, "Ab é", "SHOUT $", long.upper()]
    rows = [(n, pick.choice(texts), pick.choice(["en", "de", None, ""])) for n in range(60)]
    labels = {n: (pick.choice([0, 1, None]), pick.choice([0, 1, None])) for n in range(0, 60, 2)}
    docs = spark.createDataFrame([(*r, 1, "x", "x") for r in rows], "doc_id long, text string, lang string, toxic int, hash string, id string")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_interactions(docs, marks).collect()
    assert len(got) == 3 * 600
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == expected(rows, labels)
    assert filter_audit.filter_interactions(docs.limit(0), marks).count() == 0
