"""FEFO allocation and serial admission against unit-by-unit Python models."""

from __future__ import annotations

import collections

import pandas as pd
from pyspark.sql import functions as F

from stockflow.operators.admission import admit_serially
from stockflow.operators.fefo import allocate, fefo_order
from stockflow.plans import allocation


def _draft_demand(base):
    docs = pd.read_parquet(f"{base}/stock_documents.parquet")
    lines = pd.read_parquet(f"{base}/document_lines.parquet")
    docs = docs[docs.doc_type.isin(["disbursement", "writeoff"]) & (docs.status == "draft")]
    lines = lines[lines.doc_type.isin(["disbursement", "writeoff"])]
    per = lines.groupby(["doc_type", "doc_id", "item_id"], as_index=False).agg(
        required=("quantity", "sum"), first_detail_id=("detail_id", "min")
    )
    per = per.merge(docs[["doc_type", "doc_id", "created_at"]], on=["doc_type", "doc_id"])
    per["_null"] = per.created_at.isna()
    return per.sort_values(["_null", "created_at", "doc_type", "doc_id"], kind="mergesort")


def test_fefo_allocate_matches_unit_model(spark, sf01):
    got = {
        (r.doc_type, r.doc_id, r.batch_id): r.quantity
        for r in allocation.fefo_allocate(spark, sf01).collect()
    }
    batches = pd.read_parquet(f"{sf01}/item_batches.parquet")
    batches = batches[batches.quantity > 0].copy()
    batches["_undated"] = batches.expiry_date.isna()
    batches = batches.sort_values(["_undated", "expiry_date", "batch_id"], kind="mergesort")
    queues = collections.defaultdict(collections.deque)
    for b in batches.itertuples():
        queues[b.item_id].append([b.batch_id, int(b.quantity)])
    want = collections.Counter()
    for d in _draft_demand(sf01).itertuples():
        need = int(d.required)
        q = queues[d.item_id]
        while need and q:
            take = min(need, q[0][1])
            want[(d.doc_type, d.doc_id, q[0][0])] += take
            need -= take
            q[0][1] -= take
            if q[0][1] == 0:
                q.popleft()
    assert got == dict(want)


def test_admit_in_order_matches_serial_model(spark, sf01):
    got = {(r.doc_type, r.doc_id): r.accepted for r in allocation.admit_in_order(spark, sf01).collect()}
    items = pd.read_parquet(f"{sf01}/stock_items.parquet")
    stock = collections.defaultdict(int, dict(zip(items.item_id, items.quantity)))
    demand = _draft_demand(sf01)
    want = {}
    for key, g in demand.groupby(["_null", "created_at", "doc_type", "doc_id"], sort=False, dropna=False):
        doc = (key[2], key[3])
        ok = all(stock[i] >= r for i, r in zip(g.item_id, g.required))
        if ok:
            for i, r in zip(g.item_id, g.required):
                stock[i] -= r
        want[doc] = ok
    assert got == want
    assert any(want.values()) and not all(want.values())


def test_fefo_hand_case(spark):
    # One item; batches as (id, expiry, quantity); a disbursement of 8 then a write-off of 21.
    supply = spark.createDataFrame(
        [(1, "2026-12-01", 10), (2, "2026-10-01", 5), (3, None, 7), (4, "2026-06-01", 2), (5, "2026-10-01", 3)],
        "batch_id long, expiry string, quantity long",
    ).select(F.lit(7).cast("long").alias("item_id"), "batch_id", F.to_date("expiry").alias("expiry_date"), "quantity")
    demand = spark.createDataFrame(
        [("disbursement", 1, 1, 8), ("writeoff", 1, 2, 21)],
        "doc_type string, doc_id long, seq long, quantity long",
    ).withColumn("item_id", F.lit(7).cast("long"))
    out = allocate(supply, demand, fefo_order(), [F.col("seq")], ["doc_type", "doc_id"])
    got = {(r.doc_type, r.batch_id): r.quantity for r in out.collect()}
    assert got == {
        ("disbursement", 4): 2,
        ("disbursement", 2): 5,
        ("disbursement", 5): 1,
        ("writeoff", 5): 2,
        ("writeoff", 1): 10,
        ("writeoff", 3): 7,
    }


def test_admission_hand_case(spark):
    # Stock A=10, B=1; D1 {A 8, B 2} rejected, D2 {A 6} accepted, D3 {A 5} rejected, D4 {A 4} accepted.
    demand = spark.createDataFrame(
        [(1, 1, 8), (1, 2, 2), (2, 1, 6), (3, 1, 5), (4, 1, 4)], "doc long, item_id long, required long"
    )
    stock = spark.createDataFrame([(1, 10), (2, 1)], "item_id long, stock long")
    out = admit_serially(demand, stock, ["doc"], [F.col("doc")])
    got = {r.doc: r.accepted for r in out.collect()}
    assert got == {1: False, 2: True, 3: False, 4: True}
