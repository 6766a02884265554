"""Repair of damaged conversations at the least cost.

A whole conversation is nothing, or a system turn at most and then user and assistant
in turn, ending with the assistant.  Turns may be kept, given another role,
deleted or inserted, each at a price.  The cheapest repair is found as a lightest derivation: an item says that the
turns from some place on can follow some state of the conversation, and every edit
deduces a longer item from a shorter one.  An agenda gives the items out in the order
of their weights, so the first derivation of an item is its lightest, and the search ends
when the whole conversation comes out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertflow.llm import streams

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a truncated turn adds to the cost unless it is deleted.
TRUNCATED = 1
#: State of a conversation, role initial that may follow, and state after it; a state is the last initial.
FOLLOWS = [("", "s", "s"), ("", "u", "u"), ("s", "u", "u"), ("u", "a", "a"), ("a", "u", "u")]
ENDS = ("", "a")
NEIGHBOURS = {(before, initial) for before, initial, _ in FOLLOWS if before}
#: Roles that an edit may give.
ROLES = {"u": "user", "a": "assistant"}

_WORD = r"[^\x20\x09-\x0D]"
_EDITS = "conv_id long, turn long, old_role string, role string, text string, fault string, edit string, cost long"
_REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def lightest_repair(initials: Sequence[str], faults: Sequence[str | None]) -> list[tuple[str, str, int]]:
    """The cheapest edits in order, as ``(edit, initial of the role, cost)``; of equally cheap ones, those whose letters sort first.

    Turns are described by the initials of their roles and their ``faults``.
    An item's weight is its cost, then the number of turns it covers, then its edits' letters.
    Every deduction puts an edit in front, which keeps the order of
    weights and always makes them larger, as the agenda needs.  Items of equal cost and
    length come out in the order of their letters, so that comparing an item's first letter and the place
    where its rest came out is comparing all its letters.
    """
    n = len(initials)
    agenda = [(0, 0, "", -1, state, "", 0) for state in ENDS]
    done: list[tuple[str, str, int, int]] = []
    final = set()
    while True:
        cost, covered, edit, rest, state, initial, own = heappop(agenda)
        if (covered, state) in final:
            continue
        final.add((covered, state))
        done.append((edit, initial, own, rest))
        if covered == n and state == "":
            break
        here = len(done) - 1

        def deduce(edit: str, before: str, initial: str, turns: int, extra: int = 0) -> None:
            own = COST[edit] + extra
            heappush(agenda, (cost + own, covered + turns, edit, here, before, initial, own))

        fault = faults[n - covered - 1] if covered < n else None
        if covered < n:
            deduce(DELETE, state, "", 1)
        for before, initial, after in FOLLOWS:
            if after != state:
                continue
            if initial in ROLES:
                deduce(INSERT, before, initial, 0)
            if covered < n and fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                if initials[n - covered - 1] == initial:
                    deduce(KEEP, before, initial, 1, extra)
                elif initial in ROLES:
                    deduce(REROLE, before, initial, 1, extra)
    edits, at = [], len(done) - 1
    while done[at][0]:
        edits.append(done[at][:3])
        at = done[at][3]
    return edits


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edited turns from the turns of whole conversations: first all without their texts, then all with them."""
    for conv_id, of_conversation in groupby(rows, key=lambda r: r[0]):
        initials, faults, seen, edits = [], [], set(), None
        for _, turn, role, fault, digest, text in of_conversation:
            if text is None:
                faults.append(fault if fault == "blank" else "duplicate" if digest in seen else fault)
                initials.append(role[:1])
                seen.add(digest)
                continue
            if edits is None:
                edits, found = iter(lightest_repair(initials, faults)), iter(faults)
            for edit, initial, cost in edits:
                if edit == INSERT:
                    yield conv_id, None, None, ROLES[initial], "", None, edit, cost
                    continue
                new = {KEEP: role, DELETE: None}.get(edit, ROLES.get(initial))
                yield conv_id, turn, role, new, text, next(found), edit, cost
                break
        for _, initial, cost in edits or ():
            yield conv_id, None, None, ROLES[initial], "", None, INSERT, cost


def repair_turns(turns: DataFrame) -> DataFrame:
    """The turns (``conv_id``, ``turn``, ``role``, ``text``) of every conversation with the edits that repair it.

    One row per turn, kept or not, and per inserted turn: ``old_role`` and
    ``role`` after the repair (null if deleted), ``fault`` (``blank``,
    ``duplicate`` of an earlier turn, ``truncated``: without an end mark, or null), ``edit`` and its ``cost``.  The
    rows of a conversation are consecutive and in order.

    Null roles and texts count as empty, turns without a number come first, and turns of
    equal number are ordered by role, then text.  Rows without ``conv_id`` are
    one conversation.  Other columns are left out.  Texts stream through; a task only holds a few
    bytes for each turn of one conversation.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    blank = ~text.rlike(_WORD)
    fault = F.when(blank, "blank").when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        role.alias("role"),
        fault.alias("fault"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.substring(text, 1, 64).alias("start"),
        F.explode(F.array(F.lit(None).cast("string"), text)).alias("text"),
    )
    # Texts of equal start are ordered by digest, so that the rows without text have the same order.
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("text").isNotNull(), "turn", "role", "start", "digest").drop("start")
    return ordered.mapInArrow(lambda batches: streams.batches(_edited(streams.rows(batches)), _EDITS), _EDITS)


def _reported(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, of_conversation in groupby(rows, key=lambda r: r[0]):
        counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        first = last = before = None
        distinct = illegal = total = 0
        audit, digest, mark = [], hashlib.sha256(), b""
        for _, turn, old_role, role, text, fault, edit, cost in of_conversation:
            audit.append(edit)
            total += cost
            if edit != INSERT:
                if fault:
                    counts[fault] += 1
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                illegal += before is not None and (before, old_role[:1]) not in NEIGHBOURS
                before = old_role[:1]
            if role is not None:
                digest.update(mark + f"{role}:{text}".encode())
                mark = b"\n"
        gaps = last - first + 1 - distinct if distinct else 0
        yield conv_id, gaps, *counts.values(), illegal, total, "".join(audit), digest.hexdigest()


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``, straight from its result: what was wrong, and what the repair did.

    ``gaps`` counts the missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the faults, ``illegal`` the neighbours whose roles may not follow each other;
    ``audit`` has the letters of all edits, and ``repaired_sha256`` is the
    checksum of the repaired turns as lines of ``role:text``.
    """
    return edits.mapInArrow(lambda batches: streams.batches(_reported(streams.rows(batches)), _REPORT), _REPORT)
