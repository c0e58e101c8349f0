"""Repair of chat structure: a generalised LR parser that may delete, rerole and insert turns.

A well-formed conversation follows this grammar over the first letters of its
roles (system, user, assistant)::

    Conversation -> nothing | Turns | s Turns
    Turns        -> Pair | Turns Pair
    Pair         -> u a
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.session import ship_package

BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1

# How a turn looks to the parser: the first letter of its role, in upper case
# if its text is cut off, or one of these.
UNUSABLE, OTHER_ROLE = "x", "o"

# A stack is its top symbol and the stack below; "T" stands for finished Turns.
Stack = tuple[str, "Stack"] | None
SHIFTS = {"": "su", "s": "u", "u": "a", "T": "u"}

# Any stack is at most two inserts and one delete away from the cheapest one.
# A stack that already costs more than those can never be part of the best repair.
WORST_LEAD = 2 * COSTS[INSERT] + COSTS[DELETE]

Tops = tuple[tuple[Stack, int], ...]
BATCH_ROWS, BATCH_CHARACTERS = 10_000, 2_000_000


def shift(stack: Stack, role: str) -> Stack:
    """The stack after ``role`` and all reductions it allows; raises KeyError where it cannot stand."""
    if role not in SHIFTS[stack[0] if stack else ""]:
        raise KeyError(role)
    if role != "a":
        return role, stack
    below = stack[1]
    return "T", below[1] if below and below[0] == "T" else below


def with_inserts(stack: Stack) -> Iterator[tuple[int, Stack]]:
    """The stack after zero, one and two inserted turns; more lead nowhere new."""
    yield 0, stack
    for count in (1, 2):
        stack = shift(stack, "a" if stack and stack[0] == "u" else "u")
        yield count, stack


def row_edits(stack: Stack, look: str) -> Iterator[tuple[str, int, Stack]]:
    """Every edit of one turn that the grammar allows on ``stack``, with its cost and the stack after it."""
    yield DELETE, COSTS[DELETE], stack
    if look == UNUSABLE:
        return
    cut_off = TRUNCATED_COST if look.isupper() else 0
    for edit, roles in ((KEEP, look.lower()), (REROLE, "ua")):
        for role in roles:
            try:
                yield edit, COSTS[edit] + cut_off, shift(stack, role)
            except KeyError:
                continue


@lru_cache(maxsize=100_000)
def parse_turn(tops: Tops, look: str) -> tuple[int, Tops, tuple[tuple[int, str], ...]]:
    """Move all stacks over one turn and merge equal ones by the least (cost, audit).

    ``tops`` holds the stacks in the order of their audits, each with its cost
    above the cheapest.  Returns what the cheapest one now costs more, the new
    stacks, and for each of them the stack it came from and the edits between.
    Audits all end with an edit of the same turn, so none is the beginning of
    another and comparing origin and new edits compares whole audits.
    """
    best: dict[Stack, tuple[int, int, str]] = {}
    for place, (start, lead) in enumerate(tops):
        for inserts, stack in with_inserts(start):
            for edit, cost, after in row_edits(stack, look):
                path = (lead + inserts * COSTS[INSERT] + cost, place, INSERT * inserts + edit)
                best[after] = min(best.get(after, path), path)
    least = min(cost for cost, _, _ in best.values())
    live = sorted(
        (place, edits, cost - least, stack) for stack, (cost, place, edits) in best.items() if cost - least <= WORST_LEAD
    )
    return least, tuple((stack, lead) for _, _, lead, stack in live), tuple((place, edits) for place, edits, _, _ in live)


def cheapest_edits(looks: str) -> tuple[int, list[str]]:
    """The least cost that makes a conversation well-formed, and the edits up to each turn.

    The last entry holds inserts after the last turn.  Of equally cheap
    repairs the one whose edits come first in ASCII order is taken.
    """
    tops: Tops = ((None, 0),)
    total, steps = 0, []
    for look in looks:
        added, tops, origins = parse_turn(tops, look)
        total += added
        steps.append(origins)
    lead, place, inserts = min(
        (lead + count * COSTS[INSERT], place, count)
        for place, (start, lead) in enumerate(tops)
        for count, stack in with_inserts(start)
        if stack is None or stack[0] == "T"
    )
    edits = [INSERT * inserts]
    for origins in reversed(steps):
        place, before = origins[place]
        edits.append(before)
    return total + lead, edits[::-1]


class _Conversation:
    """The turns of one conversation in order; long ones are spooled to disk until their edits are known."""

    def __init__(self, key: object) -> None:
        self.key = key
        self.turns = SpooledTemporaryFile(max_size=BATCH_CHARACTERS)
        self.seen: set[bytes] = set()
        self.looks: list[str] = []

    def add(self, turn: int | None, role: str, text: str) -> None:
        said = text.rstrip(BLANKS)
        mark = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if mark in self.seen else None if said[-1] in ".!?" else "truncated"
        self.seen.add(mark)
        look = role[:1] if role[:1] in ("s", "u", "a") else OTHER_ROLE
        self.looks.append(UNUSABLE if fault in ("blank", "duplicate") else look.upper() if fault else look)
        pickle.dump((turn, role, text, fault), self.turns)

    def log(self) -> Iterator[tuple]:
        """Every turn and every inserted one with its edit, in order."""
        _, edits = cheapest_edits("".join(self.looks))
        self.turns.seek(0)
        position, next_role = 0, "u"
        for step in edits:
            for edit in step:
                turn, old_role, text, fault = (None, None, "", None) if edit == INSERT else pickle.load(self.turns)
                role = old_role if edit in (KEEP, DELETE) else ROLES[next_role]
                if edit != DELETE:
                    next_role = "a" if role[:1] == "u" else "u"
                yield self.key, position, turn, fault, edit, old_role, role, text
                position += 1
        self.turns.close()


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The cheapest edits that make every conversation well-formed, as a log of its turns.

    Turns are taken by number (null first), then role and text.  Returns one
    row per turn or inserted turn: ``id_col``, ``position`` (from 0),
    ``turn`` (null if inserted), ``fault`` (``blank``, ``duplicate`` of an
    earlier turn, ``truncated``: no closing ``.!?``; else null), ``edit``
    (K keep, R rerole, D delete, I insert), ``old_role``, ``role`` and
    ``text``.  The rows not deleted, in order, are the repaired conversation.

    Blank and repeated turns are always deleted.  Null roles and texts count
    as empty; a conversation in which nothing is usable loses all its turns.
    An empty table gives an empty log; other columns are ignored.

    Each conversation is read by one task, in order.  It holds a few bytes per
    turn; the texts wait on the task's scratch disk if they are long.
    """
    ship_package(turns.sparkSession)
    slim = turns.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).cast("long").alias("turn"),
        *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))),
    )
    kind = slim.schema["id"].dataType.simpleString()
    ordered = slim.repartition("id").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text")
    fields = pa.schema(
        [
            ("position", pa.int64()),
            ("turn", pa.int64()),
            *((name, pa.string()) for name in ("fault", "edit", "old_role", "role", "text")),
        ]
    )

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[_Conversation]:
        held = None
        for batch in batches:
            for key, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if held is None or key != held.key:
                    if held is not None:
                        yield held
                    held = _Conversation(key)
                held.add(turn, role, text)
        if held is not None:
            yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type, rows, characters = None, [], 0

        def packed() -> pa.RecordBatch:
            ids, *columns = zip(*rows)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, fields)]
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *arrays], ["id", *fields.names])

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field("id").type
                yield batch

        for conversation in conversations(typed()):
            for row in conversation.log():
                rows.append(row)
                characters += len(row[-1])
                if len(rows) >= BATCH_ROWS or characters >= BATCH_CHARACTERS:
                    yield packed()
                    rows, characters = [], 0
        if rows:
            yield packed()

    text = ", ".join(f"{name} string" for name in ("fault", "edit", "old_role", "role", "text"))
    return ordered.mapInArrow(run, f"id {kind}, position long, turn long, {text}").withColumnRenamed("id", id_col)


def repair_summary(log: DataFrame, conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``conversations``: its faults, the repair's cost, and a digest of the result.

    Columns: ``id_col``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbouring roles that may not
    follow each other), ``cost``, ``audit`` (the edits in order) and
    ``repaired_sha256`` of the repaired ``role:text`` lines.  Conversations
    without a turn in ``log`` get zeros and the digest of nothing.

    A digest covers a whole conversation, so each is put together in one row.
    """
    cost = F.when(F.col("edit") == DELETE, COSTS[DELETE]).otherwise(
        F.when(F.col("edit") == KEEP, COSTS[KEEP]).otherwise(COSTS[REROLE])
        + F.when(F.col("fault") == "truncated", TRUNCATED_COST).otherwise(0)
    )
    line = F.when(F.col("edit") != DELETE, F.concat_ws(":", "role", "text"))
    initial = F.when(F.col("edit") != INSERT, F.rpad(F.substring("old_role", 1, 1), 1, "-"))
    in_order = lambda value: F.array_compact(
        F.transform(F.array_sort(F.collect_list(F.struct("position", value.alias("value")))), lambda r: r["value"])
    )
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    found = log.groupBy(id_col).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).alias("gaps"),
        *faults,
        F.array_join(in_order(initial), "").alias("_initials"),
        F.sum(cost).alias("cost"),
        F.array_join(in_order(F.col("edit")), "").alias("audit"),
        F.array_join(in_order(line), "\n").alias("_lines"),
    )
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    pairs = F.length("_initials") - 1
    found = found.withColumn("illegal", pairs - F.regexp_count("_initials", F.lit("(?=su|ua|au)")))
    return conversations.select(id_col).distinct().join(found, id_col, "left").select(
        id_col,
        *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("_lines", F.lit("")).cast("binary"), 256).alias("repaired_sha256"),
    )
