"""Purchase proposals: amounts, suppliers and stored drafts."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from stockflow.plans.purchasing import purchase_proposals
from stockflow.sources.versions import latest_version
from tests.helpers import doc, line, tables

AS_OF = "2027-01-15 12:00:00"


def test_orders_cover_recent_demand_and_go_to_the_last_active_supplier(spark, scratch):
    item = lambda i, quantity, level, **more: dict(item_id=i, quantity=quantity, reorder_level=level, is_active=True, **more)
    base = tables(
        spark,
        stock_items=[
            item(1, 2, 5), item(2, 0, None, purchase_price=Decimal("1.5")), item(3, 4, 9, purchase_price=Decimal(7)), item(4, 9, 5),
            dict(item_id=5, quantity=0, reorder_level=5, is_active=False), item(6, 1, 5),
        ],
        trade_partners=[dict(partner_kind="supplier", partner_id=i, is_active=i != 3) for i in (1, 2, 3)] + [dict(partner_kind="customer", partner_id=3, is_active=True)],
        stock_documents=[
            doc("purchase", 1, None, 1), doc("purchase", 2, datetime(2026, 5, 1), 2), doc("purchase", 3, datetime(2026, 6, 1), 3),
            doc("purchase", 4, None, 1, "draft"), doc("disbursement", 1, datetime(2026, 10, 17, 12)), doc("disbursement", 2, datetime(2026, 10, 17, 11)),
            doc("disbursement", 3, datetime(2027, 1, 15, 12)),
        ],
        document_lines=[
            line("purchase", 1, 1, 1, 5, "1"), line("purchase", 2, 2, 1, 5, "2"), line("purchase", 2, 3, 1, 5, "3"), line("purchase", 3, 4, 1, 5, "4"),
            line("purchase", 4, 5, 1, 1, "5"), line("purchase", 4, 6, 6, 5, "5"), *[line("disbursement", n, n, 1, 10 * n) for n in (1, 2, 3)],
        ],
    )
    for name in ("stock_items", "trade_partners", "stock_documents", "document_lines"):
        base.table(name).write.parquet(f"{scratch}/base/{name}.parquet")
    run = lambda name: {r.item_id: tuple(r)[1:] for r in purchase_proposals(spark, f"{scratch}/base", AS_OF, f"{scratch}/versions", name).collect()}
    assert run("first") == {1: (2, 10, 1, 12, Decimal(3), Decimal(36)), 3: (None, 0, 0, 5, Decimal(7), Decimal(35))}
    after = latest_version(spark, f"{scratch}/versions", f"{scratch}/base")
    drafts = after.stock_documents.where("doc_id > 4").orderBy("doc_id").collect()
    assert [(r.doc_id, r.partner_id, r.status, r.doc_date) for r in drafts] == [(5, 2, "draft", date(2027, 1, 15)), (6, None, "draft", date(2027, 1, 15))]
    assert [r.doc_number for r in drafts] == ["PUR-2027-0005", "PUR-2027-0006"]
    lines = after.document_lines.where("doc_type = 'purchase' AND doc_id > 4").orderBy("detail_id").collect()
    assert [(r.detail_id, r.doc_id, r.item_id, r.quantity, r.price) for r in lines] == [(7, 5, 1, 12, Decimal(3)), (8, 6, 3, 5, Decimal(7))]
    assert run("second") == {}
