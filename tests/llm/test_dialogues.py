"""Repairs of conversations against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random

from stockflow.llm.dialogues import DELETE, FINISH, FOLLOWS, INSERT, RENAME, ROLES, TRUNCATED, dialogue_reports, repair, repair_dialogues


def plain_repair(rows):
    """Uniform-cost search over whole edit strings."""
    queue, done = [(0, "", 0, 0)], set()
    while True:
        cost, edits, at, place = heapq.heappop(queue)
        if (at, place) in done:
            continue
        done.add((at, place))
        if at > len(rows):
            return cost, edits
        if at == len(rows) and place in (0, 3):
            heapq.heappush(queue, (cost, edits, at + 1, place))
        new = FOLLOWS[place][ROLES[place][0]]
        heapq.heappush(queue, (cost + INSERT, edits + "I", at, new))
        if at < len(rows):
            row, extra = rows[at], TRUNCATED if rows[at].isupper() else 0
            heapq.heappush(queue, (cost + DELETE, edits + "D", at + 1, place))
            if row != "x":
                heapq.heappush(queue, (cost + RENAME + extra, edits + "R", at + 1, new))
                if row.lower() in FOLLOWS[place]:
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, FOLLOWS[place][row.lower()]))


def cost_of(rows, edits):
    at = cost = 0
    for edit in edits:
        if edit == "I":
            cost += INSERT
            continue
        cost += DELETE if edit == "D" else (RENAME if edit == "R" else 0) + (TRUNCATED if rows[at].isupper() else 0)
        at += 1
    assert at == len(rows)
    return cost


def test_cheapest_and_first_in_order():
    deal = random.Random(5)
    for n in [*range(9)] * 40 + [31, 32, 33, 64, 65, 97, 150, 200] * 3:
        rows = "".join(deal.choice("suauauaSUAtTxx") for _ in range(n))
        found = repair(rows)
        assert (cost_of(rows, found), found) == plain_repair(rows), rows


def test_long_conversation_in_linear_time():
    rows = "suaauuxt" * 20_000
    assert len(repair(rows)) >= len(rows)


def test_rows(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "assistant", "Hello"), (1, 4, "assistant", " \t"),
        (2, None, None, None), (2, None, "user", "Why?"), (2, 2, "user", "Why?"), (2, 2, "tool", "12."),
        (None, 5, "assistant", "So."), (3, 0, "user", ""), (4, 0, "user", "x" * 100_000 + "."), (4, 1, "assistant", "Yes! \n"),
    ]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    got = {r.conv_id: r for r in dialogue_reports(turns).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got[1][1:] == (1, 1, 0, 1, 1, 7, "KKKD", digest("system:Be kind.", "user:Hi?", "assistant:Hello"))
    assert got[2][1:] == (0, 1, 1, 0, 3, 11, "DKRD", digest("user:Why?", "assistant:12."))
    assert got[None][1:] == (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:So."))
    assert got[3][1:] == (0, 1, 0, 0, 0, 4, "D", digest())
    assert got[4].audit == "KK" and got[4].cost == 0
    edits = repair_dialogues(turns).where("conv_id = 2").collect()
    assert [(e.edit, e.role) for e in edits] == [("D", None), ("K", "user"), ("R", "assistant"), ("D", None)]
    assert dialogue_reports(turns.limit(0)).count() == 0


def test_batches_may_end_anywhere(spark):
    deal = random.Random(3)
    rows = [(c, t, deal.choice(["user", "assistant", "system"]), deal.choice(["A.", "B", "C!", "", "D?"])) for c in range(300) for t in range(deal.randrange(1, 30))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = sorted(map(tuple, dialogue_reports(turns).collect()))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert sorted(map(tuple, dialogue_reports(turns).collect())) == whole
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert len(whole) == 300 and all(set(r[7]) <= set("DIKR") for r in whole)
