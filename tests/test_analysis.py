"""Stock analysis on small hand-built tables, with NULLs, ties and repeated lines."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from stockflow.plans import analysis
from tests.helpers import doc, drawn, line, rows_of, tables


def test_movement_fills_months_and_ends_at_the_stored_quantity(spark):
    wh = tables(
        spark,
        stock_items=[dict(item_id=1, quantity=7), dict(item_id=2, quantity=3, is_active=False)],
        stock_documents=[
            doc("purchase", 1, datetime(2026, 1, 31, 23, 59)), doc("disbursement", 1, datetime(2026, 3, 1)),
            doc("writeoff", 1), doc("purchase", 2, None, status="draft"),
        ],
        document_lines=[
            line("purchase", 1, 1, 1, 10), line("disbursement", 1, 1, 1, 2), line("disbursement", 1, 2, 1, 2),
            line("writeoff", 1, 1, 1, 1), line("purchase", 2, 2, 1, 99), line("purchase", 1, 3, 77, 5),
        ],
    )
    months = [date(2026, 1, 1), date(2026, 2, 1), date(2026, 3, 1)]
    want = [(1, months[0], 2, 10, 0, 0, 12), (1, months[1], 12, 0, 0, 0, 12), (1, months[2], 12, 0, 4, 0, 8), (1, None, 8, 0, 0, 1, 7)]
    want += [(2, m, 3, 0, 0, 0, 3) for m in months]
    assert rows_of(analysis.item_movement_report(spark, wh)) == sorted(want, key=repr)


def test_recall_joins_spellings_of_a_lot(spark):
    wh = tables(
        spark,
        item_batches=[
            dict(batch_id=1, item_id=1, batch_number=" ab ", quantity=4), dict(batch_id=2, item_id=1, batch_number="AB", quantity=1),
            dict(batch_id=3, item_id=2, batch_number="AB", quantity=9), dict(batch_id=4, item_id=1, batch_number="  ", quantity=9),
        ],
        trade_partners=[dict(partner_id=5, partner_kind="customer", partner_name="Clinic", phone="1"),
                        dict(partner_id=5, partner_kind="supplier", partner_name="Maker")],
        stock_documents=[doc("disbursement", 1, partner=5, day=date(2026, 1, 2)), doc("disbursement", 2, partner=5),
                         doc("disbursement", 3, day=date(2026, 1, 5)), doc("writeoff", 1)],
        batch_consumptions=[drawn(1, "disbursement", 1, 1, 3), drawn(2, "disbursement", 1, 2, 1), drawn(3, "disbursement", 2, 2, 2),
                            drawn(4, "disbursement", 3, 1, 6), drawn(5, "writeoff", 1, 1, 8), drawn(6, "disbursement", 1, 4, 8)],
    )
    assert rows_of(analysis.batch_recall(spark, wh)) == [
        (1, "AB", 5, "Clinic", "1", 6, 2, date(2026, 1, 2), date(2026, 1, 2), 5),
        (1, "AB", None, None, None, 6, 1, date(2026, 1, 5), date(2026, 1, 5), 5),
    ]


def test_outflow_costs(spark):
    wh = tables(
        spark,
        stock_items=[dict(item_id=1, purchase_price=Decimal(2)), dict(item_id=2)],
        item_batches=[dict(batch_id=1, item_id=1, purchase_price=Decimal(3)), dict(batch_id=2, item_id=1), dict(batch_id=3, item_id=2)],
        stock_documents=[doc("disbursement", 1), doc("writeoff", 1), doc("writeoff", 2), doc("disbursement", 2, status="draft")],
        document_lines=[line("disbursement", 1, 1, 1, 4, "5"), line("disbursement", 1, 2, 1, 6, "5"), line("disbursement", 1, 3, 2, 1, "1"),
                        line("writeoff", 1, 1, 2, 5, "1"), line("disbursement", 2, 4, 1, 9, "9")],
        batch_consumptions=[drawn(1, "disbursement", 1, 1, 5), drawn(2, "disbursement", 1, 2, 2), drawn(3, "writeoff", 1, 3, 6)],
    )
    got = {r[:2]: r[2:] for r in rows_of(analysis.outflow_costs(spark, wh))}
    # 5 units at 3, 2 at the item's 2, and 3 + 1 outside batches, of which only item 1 has a price.
    assert got == {("disbursement", 1): (51, 19, 4, 6, 25, 26), ("writeoff", 1): (5, 0, 0, 0, 0, None), ("writeoff", 2): (0, 0, 0, 0, 0, None)}


def test_supplier_performance(spark):
    wh = tables(
        spark,
        trade_partners=[dict(partner_id=n, partner_kind="supplier", partner_name=f"S{n}") for n in (1, 2, 3)]
        + [dict(partner_id=1, partner_kind="customer", partner_name="C1")],
        stock_documents=[doc("purchase", 1, partner=1), doc("purchase", 2, partner=2), doc("purchase", 3), doc("purchase", 4, partner=1),
                         doc("purchase", 5, partner=2, status="draft"), doc("disbursement", 1, partner=1)],
        document_lines=[line("purchase", 1, 1, 1, 10, "1"), line("purchase", 2, 2, 1, 10, "3"), line("purchase", 3, 3, 1, 20, "2"),
                        line("purchase", 5, 4, 1, 50, "9"), line("disbursement", 1, 1, 1, 5, "9")],
        item_batches=[dict(batch_id=1, item_id=1, quantity=4, source_invoice_id=1, expiry_date=date(2027, 1, 15)),
                      dict(batch_id=2, item_id=1, quantity=4, source_invoice_id=1, expiry_date=date(2027, 1, 16)),
                      dict(batch_id=3, item_id=1, quantity=4, source_invoice_id=5, expiry_date=date(2020, 1, 1))],
        batch_consumptions=[drawn(1, "writeoff", 9, 1, 2), drawn(2, "writeoff", 8, 1, 1), drawn(3, "disbursement", 1, 1, 1)],
    )
    assert rows_of(analysis.supplier_performance(spark, wh)) == [
        (1, "S1", 2, 10, 10, 3, 4, 0.5), (2, "S2", 1, 10, 30, 0, 0, 1.5), (3, "S3", 0, 0, 0, 0, 0, None)]


def left_at_expiry(batches, recent):
    """Serve one item's demand day by day; batches are (days_left, batch_id, quantity)."""
    left = {b: q for _, b, q in batches}
    met = 0
    for day in range(1, max(d for d, _, _ in batches) + 1):
        need = recent * day // 90 - met
        met += need
        for d, b, _ in sorted(batches):
            if d >= day:
                take = min(need, left[b])
                left[b] -= take
                need -= take
    return left


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expiry_risk_equals_serving_demand_by_day(spark, data_dir, folder):
    rows = analysis.expiry_risk(spark, f"{data_dir}/{folder}").collect()
    items = {}
    for r in rows:
        items.setdefault((r.item_id, r.recent_units), []).append((r.days_left, r.batch_id, r.quantity))
    assert rows and len({i for i, _ in items}) == len(items)
    want = {b: q for (_, recent), batches in items.items() for b, q in left_at_expiry(batches, recent).items()}
    assert {r.batch_id: r.at_risk for r in rows} == want
    assert all(r.at_risk == r.quantity for r in rows if r.recent_units == 0)


def test_expiry_risk_counts_the_last_90_days(spark):
    wh = tables(
        spark,
        stock_items=[dict(item_id=1, is_active=True), dict(item_id=2, is_active=False)],
        stock_documents=[doc("disbursement", 1, datetime(2026, 10, 17, 12)), doc("disbursement", 2, datetime(2026, 10, 17, 11, 59)),
                         doc("disbursement", 3, datetime(2027, 1, 15, 12)), doc("disbursement", 4)],
        document_lines=[line("disbursement", n, n, 1, 90) for n in (1, 2, 3, 4)],
        item_batches=[
            dict(batch_id=1, item_id=1, quantity=8, expiry_date=date(2027, 1, 20), purchase_price=Decimal("1.5")),
            dict(batch_id=2, item_id=1, quantity=4, expiry_date=date(2027, 1, 25)),
            dict(batch_id=3, item_id=1, quantity=4, expiry_date=date(2027, 1, 25), purchase_price=Decimal(2)),
            dict(batch_id=4, item_id=1, quantity=4, expiry_date=date(2027, 1, 15)),
            dict(batch_id=5, item_id=2, quantity=4, expiry_date=date(2027, 1, 25)),
        ],
    )
    got = [(r.batch_id, r.days_left, r.recent_units, r.at_risk, r.at_risk_value) for r in analysis.expiry_risk(spark, wh).orderBy("batch_id").collect()]
    assert got == [(1, 5, 90, 3, Decimal("4.5")), (2, 10, 90, 0, 0), (3, 10, 90, 3, 6)]


def test_outflow_costs_join_in_parts_that_follow_the_number_of_lines(spark, monkeypatch):
    """More lines must mean more tasks, not larger ones."""
    wh = tables(
        spark, stock_items=[dict(item_id=1, quantity=0)], stock_documents=[doc("disbursement", n) for n in range(60)],
        document_lines=[line("disbursement", n, n, 1, 1) for n in range(60)], item_batches=[], batch_consumptions=[])
    monkeypatch.setattr("stockflow.session.ROWS_AT_ONCE", 1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        costs = analysis.outflow_costs(spark, wh)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert costs.count() == 60
    assert len(costs.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
