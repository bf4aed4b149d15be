"""Mixed-action posting equals applying commands one at a time, and each kind's own job on its kind."""

from __future__ import annotations

import copy
import random
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from stockflow.plans import posting
from stockflow.session import stored as stored_rows
from stockflow.sources.tables import PERMISSION_FLAGS, warehouse
from stockflow.sources.versions import latest_version
from tests.helpers import doc, drawn, line, tables

KINDS = [
    ("approve", ("disbursement", "writeoff"), posting.approve_outflows, True),
    ("approve", ("purchase",), posting.approve_purchases, False),
    ("unapprove", ("purchase",), posting.unapprove_purchases, False),
    ("unapprove", ("disbursement",), posting.unapprove_disbursements, False),
    ("cancel", ("purchase", "disbursement", "writeoff"), posting.cancel_drafts, False),
]


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


OUT = ("disbursement", "writeoff")


def world(base: int, rng: random.Random) -> dict:
    """Three items, approved and draft documents on them, and mixed commands in random order."""
    items = [base + n for n in range(3)]
    w = {"stock": dict.fromkeys(items, rng.choice([0, 5])), "docs": {}, "lines": {}, "batches": {}, "draws": [], "commands": []}
    for n in range(11):
        kind = "purchase" if n < 5 else rng.choice(OUT)
        doc = (kind, base + n)
        w["docs"][doc] = "draft"
        w["lines"][doc] = [
            (item, rng.choice([5, 10]), rng.choice([None, date(2027, 1, rng.randint(1, 28))])) for item in items if rng.random() < 0.6
        ]
        if n < 3 and w["lines"][doc]:
            apply_one(w, "approve", doc)
    if w["lines"][doc]:
        apply_one(w, "approve", doc)
    for _ in range(15):
        doc = rng.choice(list(w["docs"]))
        w["commands"].append((rng.choice(["approve", "approve", "unapprove", "cancel"] if rng.random() < 0.3 else ["approve", "unapprove"]), doc))
    return w


def apply_one(w: dict, action: str, doc: tuple) -> str | None:
    """Apply one command to a world as a clerk would, or say why not. Batches are known by purchase and item."""
    kind, lines, stock, batches = doc[0], w["lines"][doc], w["stock"], w["batches"]
    if action == "unapprove" and kind == "writeoff":
        return "forbidden"
    if w["docs"][doc] != ("approved" if action == "unapprove" else "draft"):
        return "not_approved" if action == "unapprove" else "not_draft"
    if action == "approve" and not lines:
        return "no_lines"
    takes = action == "approve" and kind != "purchase" or action == "unapprove" and kind == "purchase"
    if action != "cancel":
        if takes and any(stock[item] < q for item, q, _ in lines):
            return "insufficient_stock"
        if takes and kind == "purchase" and any((doc[1], item) in {key for _, key, _ in w["draws"]} for item, _, _ in lines):
            return "batch_consumed"
        for item, q, _ in lines:
            stock[item] += -q if takes else q
    if action == "approve" and kind == "purchase":
        for item, q, expiry in lines:
            w["made"] = w.get("made", 0) + 1
            batches[doc[1], item] = [expiry or date.max, w["made"], q]
    elif action == "approve":
        for item, need, _ in lines:
            for key in sorted((k for k in batches if k[1] == item), key=batches.get):
                take = min(need, batches[key][2])
                if take:
                    batches[key][2] -= take
                    need -= take
                    w["draws"].append((doc, key, take))
    elif action == "unapprove" and kind == "purchase":
        for item, _, _ in lines:
            del batches[doc[1], item]
    elif action == "unapprove":
        for _, key, q in (d for d in w["draws"] if d[0] == doc):
            batches[key][2] += q
        w["draws"] = [d for d in w["draws"] if d[0] != doc]
    w["docs"][doc] = {"approve": "approved", "unapprove": "draft", "cancel": "cancelled"}[action]
    return None


def reversal_after_a_rejected_issue() -> dict:
    """An issue that is refused must not hide that a later one draws on the reversed purchase's batch."""
    d = {n: ("disbursement", n) for n in (1, 2, 3, 4)}
    p1, p2 = ("purchase", 1), ("purchase", 2)
    return {
        "stock": {7: 60, 8: 15}, "docs": dict.fromkeys(d.values(), "draft") | {p1: "approved", p2: "approved"},
        "lines": {d[1]: [(8, 10, None)], d[2]: [(8, 10, None), (7, 10, None)], d[3]: [(7, 10, None)], d[4]: [(7, 10, None)],
                  p1: [(7, 10, date(2027, 1, 1))], p2: [(7, 10, date(2027, 2, 1))]},
        "batches": {(1, 7): [date(2027, 1, 1), 1, 10], (2, 7): [date(2027, 2, 1), 2, 10]}, "draws": [],
        "commands": [("approve", d[1]), ("approve", d[2]), ("approve", d[3]), ("approve", d[4]), ("unapprove", d[3]), ("unapprove", p2)],
    }


def stored(spark, worlds: list[dict]):
    """The worlds as stock tables, their commands interleaved."""
    rows = {n: [] for n in ("stock_items", "stock_documents", "document_lines", "item_batches", "batch_consumptions")}
    ids = {}
    for w in worlds:
        rows["stock_items"] += [dict(item_id=i, quantity=q, is_active=True) for i, q in w["stock"].items()]
        for (kind, doc_id), status in w["docs"].items():
            rows["stock_documents"].append(doc(kind, doc_id, status=status))
            for item, q, expiry in w["lines"][kind, doc_id]:
                number = f"{doc_id}-{item}" if kind == "purchase" else None
                rows["document_lines"].append(line(kind, doc_id, len(rows["document_lines"]) + 1, item, q) | dict(batch_number=number, expiry_date=expiry))
        for key, (expiry, _, q) in sorted(w["batches"].items(), key=lambda kv: kv[1][1]):
            ids[key] = len(ids) + 1
            rows["item_batches"].append(dict(
                batch_id=ids[key], item_id=key[1], quantity=q, batch_number=f"{key[0]}-{key[1]}", source_invoice_id=key[0],
                expiry_date=None if expiry == date.max else expiry))
        for (kind, doc_id), key, q in w["draws"]:
            rows["batch_consumptions"].append(drawn(len(rows["batch_consumptions"]) + 1, kind, doc_id, ids[key], q))
    turns = [(n, w, c) for w in worlds for n, c in enumerate(w["commands"])]
    turns = [(w, *c) for _, w, c in sorted(turns, key=lambda t: t[0])]
    commands = [dict(seq=n, user_id=1, action=a, doc_type=d[0], doc_id=d[1]) for n, (_, a, d) in enumerate(turns, 1)]
    rights = dict.fromkeys(PERMISSION_FLAGS, True)
    wh = tables(spark, access_roles=[dict(role_id=1, role_name="all") | rights], app_users=[dict(user_id=1, role_id=1, is_active=True)],
                posting_commands=commands, **rows)
    return wh, turns


def test_stored_rows_keep_no_growing_constraints(spark):
    """Planning a loop's next turn must not get slower with every turn."""
    known = []
    rows = spark.range(5).select("id", F.lit("U").alias("st"))
    for turn in range(4):
        rows = stored_rows(rows.select("id", F.when(F.col("id") == turn, F.lit("A")).otherwise(F.col("st")).alias("st")))
        known.append(rows._jdf.queryExecution().optimizedPlan().constraints().size())
    assert known == [0] * 4
    assert {r.id: r.st for r in rows.collect()} == {0: "A", 1: "A", 2: "A", 3: "A", 4: "U"}
