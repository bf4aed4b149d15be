"""Repairing the structure of chat conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn. Rows are kept (K), given another role (R) or deleted (D),
and empty turns are inserted (I). Of the cheapest repairs, the one whose edits
come first in ASCII order is taken. It is found by iterative deepening: a
depth-first search tries edits in that order within a bound on the whole cost,
which grows until the search succeeds. What can't be avoided any more counts
towards the bound, and a place that failed with as much left to spend is not
searched again.

Long conversations are searched in parts, from the last to the first. The cost
of everything after a part depends only on the role that it ends with, so four
searches a part cover all cases. All repairs of a part treat the same number of
rows and end with one, so none is the beginning of another, and the first in
order within each part is the first in order overall.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.shipping import ready

# Where a sound conversation can stand: at its start, after system, user and assistant. What may follow, and where that leads.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
# The role that an inserted row or a row with a new role gets there.
ROLES = ("user", "user", "assistant", "user")
# Edits that complete a conversation which ends there.
FINISH = ("", "II", "I", "")
INSERT, RENAME, DELETE, TRUNCATED = 3, 3, 4, 3
PART = 32
SPACE = " \t\n\x0b\x0c\r"
EDITS = (
    "conv_id long, edit string, cost long, turn long, fault string, old_role string, role string, text string"
)
SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


@lru_cache(1 << 16)
def cheapest(rows: str, start: int, after: tuple[int, ...]) -> tuple[int, str, int]:
    """Cost, edits and end of the best repair of ``rows`` from place ``start``.

    A row is the first letter of its role (t for other roles), in upper case if
    its text is truncated, or x if it has to go. ``after`` is the cost of what
    follows, for each place where the rows can end.
    """
    sure = [min(after)]
    for row in reversed(rows):
        sure.append(sure[-1] + (DELETE if row == "x" else TRUNCATED if row.isupper() else 0))
    sure.reverse()
    failed: dict[tuple[int, int], int] = {}

    def search(at: int, place: int, left: int) -> tuple[str, int] | None:
        if left < sure[at] or failed.get((at, place), -1) >= left:
            return None
        if at == len(rows):
            return ("", place) if after[place] <= left else None
        row = rows[at]
        renamed = FOLLOWS[place][ROLES[place][0]]
        edits = [("D", at + 1, place, DELETE), ("I", at, renamed, INSERT)]
        if row != "x":
            extra = TRUNCATED if row.isupper() else 0
            if row.lower() in FOLLOWS[place]:
                edits.append(("K", at + 1, FOLLOWS[place][row.lower()], extra))
            edits.append(("R", at + 1, renamed, RENAME + extra))
        for edit, to, then, cost in edits:
            rest = search(to, then, left - cost)
            if rest:
                return edit + rest[0], rest[1]
        failed[at, place] = left
        return None

    bound = sure[0]
    while not (found := search(0, start, bound)):
        bound += 1
    return bound, *found


def repair(rows: str) -> str:
    """The edits of the cheapest repair of a whole conversation, first in ASCII order."""
    after = tuple(INSERT * len(edits) for edits in FINISH)
    plans = []
    for begin in reversed(range(0, len(rows), PART)):
        least = min(after)
        known = tuple(cost - least for cost in after)
        plans.append([cheapest(rows[begin : begin + PART], place, known) for place in range(4 if begin else 1)])
        after = tuple(cost for cost, _, _ in plans[-1])
    edits, place = [], 0
    for plan in reversed(plans):
        _, done, place = plan[place]
        edits.append(done)
    return "".join(edits) + FINISH[place]


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of each conversation come twice: first to plan its repair, then with their texts to apply it."""
    conv, rows, edits, at, place = None, [], None, 0, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, place
        while edits and at < len(edits) and edits[at] == "I":
            role = ROLES[place]
            yield conv, "I", INSERT, None, None, None, role, ""
            at, place = at + 1, FOLLOWS[place][role[0]]

    def table(out: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4]
        names = [f.split()[0] for f in EDITS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    for batch in batches:
        out = []
        for conv_id, second, row, turn, fault, old, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not second:
                if edits is not None:
                    out += inserted()
                    rows, edits = [], None
                rows.append(row)
                continue
            if edits is None:
                conv, edits, at, place = conv_id, repair("".join(rows)), 0, 0
            out += inserted()
            edit, cost = edits[at], TRUNCATED if row.isupper() else 0
            at += 1
            if edit == "D":
                out.append((conv, edit, DELETE, turn, fault, old, None, None))
                continue
            role = old if edit == "K" else ROLES[place]
            place = FOLLOWS[place][role[0]]
            out.append((conv, edit, cost + (RENAME if edit == "R" else 0), turn, fault, old, role, text))
        if out:
            yield table(out)
    if last := list(inserted()):
        yield table(last)


def repair_dialogues(turns: DataFrame) -> DataFrame:
    """One row per edit of each conversation; those with a role are the repaired conversation.

    ``turns`` has conv_id, turn, role and text; other columns are left out.
    Rows are taken by turn (unknown ones first), then role and text. A null role
    or text counts as one space. Blank rows and rows whose role and text came
    before are deleted; a text that doesn't end in . ! or ? is truncated, which
    costs 3 unless the row is deleted. The edits of a conversation come together
    and in order. Its planning holds one letter per row, and its texts pass by.
    """
    ready(turns.sparkSession)
    t = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    t = t.withColumn("again", F.row_number().over(seen) > 1)
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    t = t.withColumn("fault", F.when(end == "", "blank").when(F.col("again"), "duplicate").when(~end.isin(".", "!", "?"), "truncated"))
    first = F.left("role", F.lit(1))
    letter = F.when(first.isin("s", "u", "a"), first).otherwise("t")
    row = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault").isNotNull(), F.upper(letter)).otherwise(letter)
    t = t.withColumn("row", row).withColumn("second", F.explode(F.array(F.lit(False), F.lit(True))))
    t = t.repartition("conv_id").sortWithinPartitions("conv_id", "second", "turn", "role", "text", "again")
    text = F.when(F.col("second"), F.col("text"))
    return t.select("conv_id", "second", "row", "turn", "fault", "role", text.alias("text")).mapInArrow(_repaired, EDITS)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, facts = None, None

    def row() -> tuple:
        turns = facts["turns"]
        gaps = facts["last"] - facts["first"] + 1 - turns if turns else 0
        return (conv, gaps, facts["blank"], facts["duplicate"], facts["truncated"], facts["illegal"], facts["cost"],
                "".join(facts["audit"]), facts["digest"].hexdigest())

    def table(out: list[tuple]) -> pa.RecordBatch:
        names = [f.split()[0] for f in SUMMARY.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if i < 7 else pa.string()) for i, c in enumerate(zip(*out))], names)

    for batch in batches:
        out = []
        for conv_id, edit, cost, turn, fault, old, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if facts is None or conv_id != conv:
                if facts:
                    out.append(row())
                conv = conv_id
                facts = dict(turns=0, first=None, last=None, blank=0, duplicate=0, truncated=0, illegal=0, cost=0, audit=[], digest=hashlib.sha256(), old=None, any=False)
            facts["audit"].append(edit)
            facts["cost"] += cost
            if fault:
                facts[fault] += 1
            if edit != "I":
                if facts["old"] is not None and facts["old"][:1] + old[:1] not in ("su", "ua", "au"):
                    facts["illegal"] += 1
                facts["old"] = old
                if turn is not None and turn != facts["last"]:
                    facts["first"] = turn if facts["first"] is None else facts["first"]
                    facts["last"], facts["turns"] = turn, facts["turns"] + 1
            if role is not None:
                facts["digest"].update((("\n" if facts["any"] else "") + f"{role}:{text}").encode())
                facts["any"] = True
        if out:
            yield table(out)
    if facts:
        yield table([row()])


def dialogue_reports(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns per conversation.

    gaps counts missing turn numbers; blank, duplicate and truncated count rows
    by their first fault; illegal counts neighbours whose roles don't follow
    each other. repaired_sha256 is the digest of ``role:text`` lines.
    """
    return repair_dialogues(turns).mapInArrow(_summed, SUMMARY)
