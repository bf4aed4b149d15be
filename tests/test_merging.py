"""Merging items entered twice, on hand-built items and on the stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockflow.plans.merging import merge_duplicate_items, merge_duplicate_items_run
from stockflow.sources import versions
from stockflow.sources.tables import warehouse
from tests.helpers import line, rows_of, tables


def test_merges_spellings_of_one_name(spark, scratch):
    names = ["قُفّاز  طبي", " قفاز طبى", "قفاز طبي", "قفاز طبي", "GLOVE", "glove ", " ", "  "]
    items = [dict(item_id=n, item_name=name, unit="box", quantity=n, is_active=True) for n, name in enumerate(names, 1)]
    items[2]["unit"], items[3]["is_active"] = "piece", False
    wh = tables(
        spark, stock_items=items, document_lines=[line("purchase", 1, 1, 2, 5), line("purchase", 1, 2, 2, 5), line("purchase", 1, 3, 1, 5)],
        item_batches=[dict(batch_id=1, item_id=2, quantity=1), dict(batch_id=2, item_id=6, quantity=1)],
    )
    got = merge_duplicate_items(spark, wh, root=scratch, run_id="merge")
    assert rows_of(got) == [(1, 1, 0, 0, 0, 3), (2, 1, 2, 2, 1, 0), (5, 5, 0, 0, 0, 11), (6, 5, 6, 0, 1, 0)]
    stored = {n: spark.read.parquet(f"{scratch}/v=merge/changes/{n}.parquet") for n in ("document_lines", "item_batches", "audit_entries")}
    assert rows_of(stored["document_lines"].select("detail_id", "item_id")) == [(1, 1), (2, 1)]
    assert rows_of(stored["item_batches"].select("batch_id", "item_id")) == [(1, 1), (2, 5)]
    assert rows_of(stored["audit_entries"].select("log_id", "action", "entity_id")) == [(1, "merge", 2), (2, "merge", 6)]
    assert versions.committed_runs(spark, scratch).count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_total_stays_and_a_second_run_merges_nothing(spark, data_dir, folder):
    before = warehouse(spark, f"{data_dir}/{folder}")
    run = merge_duplicate_items_run(spark, before)
    after = run.warehouse(before)
    total = F.sum("quantity")
    assert run.outcomes.count() > 0
    for name in ("stock_items", "item_batches", "document_lines"):
        assert before.table(name).agg(total, F.count("*")).first() == after.table(name).agg(total, F.count("*")).first()
    assert merge_duplicate_items_run(spark, after).outcomes.isEmpty()
