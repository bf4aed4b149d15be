"""What posting and form runs store, on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockflow.operators.admission import admit_serially
from stockflow.operators.fefo import allocate, fefo_bucket, fefo_order
from stockflow.operators.running import value_range
from stockflow.plans import posting
from stockflow.sources import versions
from stockflow.sources.tables import table_path
from tests.test_drafts import DAY, tables
from tests.test_masterdata import ROLES, USERS

NOW = "2026-05-05 10:00:00"


def item(i, quantity, price=1):
    return dict(item_id=i, item_name=f"item {i}", quantity=quantity, purchase_price=Decimal(price), is_active=True)


def stored(spark, wh, folder):
    for name, df in wh._tables.items():
        df.write.parquet(table_path(folder, name))
    return folder


def test_posting_runs_build_on_each_other(spark, scratch):
    """A purchase of two lots is approved, then issued in part; a third run takes the issue back."""
    doc = lambda kind, i, n: dict(doc_id=i, doc_type=kind, doc_number=n, doc_date=DAY, status="draft")
    line = lambda i, kind, q, price, **lot: dict(detail_id=i, doc_type=kind, doc_id=1, item_id=1, quantity=q, price=Decimal(price)) | lot
    command = lambda seq, action, kind, d=1: dict(seq=seq, user_id=1, action=action, doc_type=kind, doc_id=d)
    base = stored(spark, tables(
        spark, access_roles=ROLES, app_users=USERS, stock_items=[item(1, 0), item(2, 5)],
        stock_documents=[doc("purchase", 1, "PUR-2026-0001"), doc("disbursement", 1, "DIS-2026-0001")],
        document_lines=[line(1, "purchase", 4, 2, batch_number="A", expiry_date=dt.date(2027, 2, 1)), line(2, "purchase", 6, 3, expiry_date=dt.date(2027, 1, 1)),
                        line(3, "purchase", 1, 5, batch_number=""), line(1, "disbursement", 8, 0)],
        posting_commands=[command(1, "approve", "purchase"), command(2, "approve", "purchase"), command(3, "approve", "disbursement"),
                          command(4, "approve", "disbursement", 9), command(5, "unapprove", "disbursement")],
    ), f"{scratch}/base")
    root = f"{scratch}/versions"
    now = lambda: versions.latest_version(spark, root, base)
    balance = lambda wh: {r.item_id: (r.quantity, r.purchase_price) for r in wh.stock_items.collect()}
    lots = lambda wh: {r.batch_id: (r.batch_number, r.quantity, r.purchase_price, r.source_invoice_id) for r in wh.item_batches.collect()}

    got = posting.approve_purchases(spark, now(), NOW, root, "one")
    assert {r.seq: r.reason for r in got.collect()} == {1: None, 2: "not_draft"}
    first = now()
    assert balance(first) == {1: (11, 5), 2: (5, 1)}
    assert lots(first) == {1: ("A", 4, 2, 1), 2: (None, 6, 3, 1)}
    stamp = first.stock_documents.where("doc_type = 'purchase'").first()
    assert (stamp.status, stamp.approved_by, str(stamp.approved_at)) == ("approved", 1, NOW)
    rejected = spark.read.parquet(table_path(versions.version_dir(root, "one"), "rejections"))
    assert [(r.seq, r.reason) for r in rejected.collect()] == [(2, "not_draft")]

    got = posting.approve_outflows(spark, now(), NOW, root, "two")
    assert {r.seq: r.reason for r in got.collect()} == {3: None, 4: "not_found"}
    second = now()
    assert balance(second)[1] == (3, 5)
    assert {k: v[1] for k, v in lots(second).items()} == {1: 2, 2: 0}
    assert {(r.batch_id, r.quantity) for r in second.batch_consumptions.collect()} == {(1, 2), (2, 6)}

    # A run that stopped before its commit changes nothing that readers see.
    second.stock_items.limit(0).write.parquet(table_path(f"{versions.version_dir(root, 'stopped')}/changes", "stock_items"))
    assert balance(now()) == balance(second)

    got = posting.unapprove_disbursements(spark, now(), NOW, root, "three")
    assert [(r.seq, r.accepted, r.returned_to_batches) for r in got.collect()] == [(5, True, 8)]
    third = now()
    assert balance(third) == balance(first) and lots(third) == lots(first)
    assert third.batch_consumptions.isEmpty()
    assert [(r.log_id, r.action, r.entity) for r in third.audit_entries.orderBy("log_id").collect()] == [
        (1, "approve", "purchase"), (2, "approve", "disbursement"), (3, "unapprove", "disbursement")]

    # Whole tables saved later take the place of the changes before them.
    versions.save_tables(spark, third, root, "whole")
    assert balance(now()) == balance(third) and lots(now()) == lots(third)


def test_one_item_in_many_parts_gives_the_same_result(spark):
    """All rows belong to one item; buckets must change neither draws nor decisions."""
    rows = spark.range(1, 401)
    supply = rows.select(F.lit(1).alias("item_id"), F.col("id").alias("batch_id"), (F.pmod("id", F.lit(7)) * 9000 + 1).alias("quantity"),
                         F.when(F.col("id") % 5 > 0, F.date_add(F.lit(DAY), (F.col("id") % 11).cast("int"))).alias("expiry_date"))
    demand = rows.select(F.lit(1).alias("item_id"), F.col("id").alias("seq"), (F.pmod("id", F.lit(13)) * 5000 + 3).alias("quantity"))
    draws = [allocate(supply, demand, fefo_order(), [F.col("seq")], ["seq"], supply_bucket=s, demand_bucket=d)
             for s, d in ((None, None), (fefo_bucket(), value_range("seq", 16)))]
    assert len({tuple(sorted(map(tuple, df.collect()))) for df in draws}) == 1
    left, want = {r.batch_id: r.quantity for r in supply.orderBy(*fefo_order()).collect()}, set()
    for need in demand.orderBy("seq").collect():
        q = need.quantity
        for lot in [b for b in left if left[b]]:
            take = min(q, left[lot])
            left[lot], q = left[lot] - take, q - take
            want |= {(need.seq, 1, lot, take)} if take else set()
            if not q:
                break
    assert {tuple(r) for r in draws[1].collect()} == want

    stock = spark.createDataFrame([(1, 1_000_000)], "item_id int, stock long")
    asked = demand.withColumnRenamed("quantity", "required")
    got = {r.seq: (r.accepted, r.available) for r in admit_serially(asked, stock, ["seq"], [F.col("seq")], value_range("seq", 16)).collect()}
    free, model = 1_000_000, {}
    for r in asked.orderBy("seq").collect():
        model[r.seq] = (r.required <= free, free)
        free -= r.required if r.required <= free else 0
    assert got == model


def test_a_run_on_a_replaced_version_is_refused(spark, scratch):
    """Two desks start from one version and both issue the last unit of an item."""
    doc = lambda i: dict(doc_id=i, doc_type="disbursement", doc_number=f"DIS-2026-000{i}", doc_date=DAY, status="draft")
    base = stored(spark, tables(
        spark, access_roles=ROLES, app_users=USERS, stock_items=[item(1, 1)], stock_documents=[doc(1), doc(2)],
        document_lines=[dict(detail_id=i, doc_type="disbursement", doc_id=i, item_id=1, quantity=1, price=Decimal(0)) for i in (1, 2)],
    ), f"{scratch}/base")
    root = f"{scratch}/versions"
    asks = lambda wh, i: wh.replace(posting_commands=tables(spark, posting_commands=[dict(seq=i, user_id=1, action="approve", doc_type="disbursement", doc_id=i)]).posting_commands)
    start = versions.latest_version(spark, root, base)
    assert [r.accepted for r in posting.approve_outflows(spark, asks(start, 1), NOW, root, "one").collect()] == [True]
    with pytest.raises(versions.Conflict):
        posting.approve_outflows(spark, asks(start, 2), NOW, root, "two")
    assert not list(Path(versions.version_dir(root, "two")).rglob("*.parquet"))
    tries = []

    def late(wh):
        tries.append(wh.version)
        if len(tries) == 1:  # a third desk commits while this run is being worked out
            posting.cancel_drafts(spark, wh, NOW, root, "three")
        return posting.approve_outflows_run(spark, asks(wh, 2), NOW)

    assert [(r.accepted, r.available) for r in versions.post(spark, late, base, root, "two").collect()] == [(False, 0)]
    assert tries == [1, 2]
    after = versions.latest_version(spark, root, base)
    assert after.version == 3 and after.stock_items.first().quantity == 0
    assert [r.run_id for r in versions.committed_runs(spark, root).orderBy("version").collect()] == ["one", "three", "two"]
    # A rerun of a committed run changes nothing, whatever it is based on.
    posting.approve_outflows(spark, asks(start, 1), NOW, root, "one")
    assert versions.last_version(spark, root) == 3


def test_whole_copies_take_the_place_of_many_changes(spark, scratch, monkeypatch):
    monkeypatch.setattr(versions, "WHOLE_AFTER", 2)
    base = stored(spark, tables(spark, stock_items=[item(1, 1)]), f"{scratch}/base")
    root = f"{scratch}/versions"

    def count_up(wh):
        return versions.Run(wh.stock_items.select("item_id"), {"stock_items": wh.stock_items.withColumn("quantity", F.col("quantity") + 1)})

    for _ in range(5):
        versions.post(spark, count_up, base, root)
        seen = versions.latest_version(spark, root, base)
    assert seen.stock_items.first().quantity == 6
    assert versions.committed_runs(spark, root).where(F.array_contains("tables", "stock_items")).count() >= 2
