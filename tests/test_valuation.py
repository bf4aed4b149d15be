"""Moving average cost against a model that takes one line at a time."""

from __future__ import annotations

from datetime import datetime

import duckdb
import pytest

from stockflow.plans.analysis import item_movement_report
from stockflow.plans.valuation import stock_valuation
from tests.helpers import doc, line, tables


def test_average_restarts_when_nothing_is_held(spark):
    wh = tables(
        spark,
        stock_items=[dict(item_id=1, quantity=5), dict(item_id=2, quantity=3)],
        stock_documents=[
            doc("purchase", 1, datetime(2026, 1, 5)), doc("purchase", 2, datetime(2026, 1, 5)), doc("disbursement", 1, datetime(2026, 1, 5, 1)),
            doc("writeoff", 1, datetime(2026, 3, 1)), doc("purchase", 3), doc("purchase", 4, status="draft"),
        ],
        document_lines=[
            line("purchase", 1, 1, 1, 10, "2"), line("purchase", 2, 2, 1, 30, "4"), line("disbursement", 1, 1, 1, 20),
            line("writeoff", 1, 1, 1, 20), line("purchase", 3, 3, 1, 5, "9"), line("purchase", 4, 4, 1, 5, "99"),
        ],
    )
    got = {(r.item_id, r.month and r.month.month): tuple(r)[2:] for r in stock_valuation(spark, wh).collect()}
    assert got == {
        (1, 1): (20, 3.5, 70.0, 70.0), (1, 2): (20, 3.5, 70.0, 0.0), (1, 3): (0, 3.5, 0.0, 70.0), (1, None): (5, 9.0, 45.0, 0.0),
        (2, 1): (3, 0.0, 0.0, 0.0), (2, 2): (3, 0.0, 0.0, 0.0), (2, 3): (3, 0.0, 0.0, 0.0),
    }


def test_whole_table_equals_one_line_at_a_time(spark, sf01):
    lines = duckdb.sql(f"""
        SELECT l.item_id, l.doc_type, l.quantity, coalesce(l.price, 0)::DOUBLE, date_trunc('month', d.approved_at AT TIME ZONE 'UTC')::DATE
        FROM '{sf01}/document_lines.parquet' l JOIN '{sf01}/stock_documents.parquet' d USING (doc_type, doc_id)
        WHERE d.status = 'approved' ORDER BY d.approved_at NULLS LAST, doc_type, doc_id, detail_id""").fetchall()
    items = duckdb.sql(f"SELECT item_id, quantity, coalesce(purchase_price, 0)::DOUBLE FROM '{sf01}/stock_items.parquet'").fetchall()
    held, cost, ends = {i: q for i, q, _ in items}, {i: p for i, _, p in items}, {}
    for item, kind, quantity, price, _ in reversed(lines):
        held[item] -= quantity if kind == "purchase" else -quantity
        if kind == "purchase":
            cost[item] = price
    first = dict(cost)
    for item, kind, quantity, price, month in lines:
        out = ends.get((item, month), (0, 0.0))[1]
        if kind == "purchase":
            cost[item] = (held[item] * cost[item] + quantity * price) / (held[item] + quantity) if held[item] > 0 else price
            held[item] += quantity
        else:
            out += quantity * cost[item]
            held[item] -= quantity
        ends[item, month] = cost[item], out
    rows = sorted(stock_valuation(spark, sf01).collect(), key=lambda r: (r.item_id, r.month is None, r.month))
    closing = {(r.item_id, r.month): r.closing for r in item_movement_report(spark, sf01).collect()}
    assert {(r.item_id, r.month): r.units for r in rows} == closing
    now = first
    for r in rows:
        now[r.item_id], out = ends.get((r.item_id, r.month), (now[r.item_id], 0.0))
        assert (r.unit_cost, r.cost_out) == pytest.approx((now[r.item_id], out))
        assert r.value == pytest.approx(r.units * r.unit_cost)
