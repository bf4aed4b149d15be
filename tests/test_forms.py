"""Numbering, look-ups and small forms on hand-built rows. All forms are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from stockflow.plans import quality
from stockflow.sources.tables import table_path
from tests.helpers import doc, line, tables

NOW = "2027-01-15 12:00:00"


def item(i, active=True, **more):
    return dict(item_id=i, item_name=f"item {i}", quantity=i, unit="box", is_active=active) | more


def typed(i, kind, **more):
    return dict(form_id=i, form_kind=kind, user_id=1) | more


def test_loaded_rows_are_counted_as_read(spark, scratch):
    lines = [line("purchase", 1, 1, 1, 3, "0.3333"), line("purchase", 1, 1, 1, 3, "0.3333"), line("writeoff", 1, 1, 1, 10**12, "99999999.9999")]
    wh = tables(spark, document_lines=lines, stock_items=[item(1)])
    for name in ("document_lines", "stock_items"):
        wh.table(name).write.parquet(table_path(scratch, name))
    got = {r.table_name: (r.row_count, r.subtotal_sum) for r in quality.load_tables(spark, scratch).collect()}
    assert len(got) == 9 and got["stock_items"] == (1, None) and got["app_users"] == (0, None)
    assert got["document_lines"] == (3, Decimal("99999999999900000000.0000") + Decimal("1.9998"))
