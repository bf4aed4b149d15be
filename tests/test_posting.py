"""Bulk posting against a one-command-at-a-time Python model of the same rules."""

from __future__ import annotations

import collections

import pandas as pd
import pytest

from stockflow.plans import posting

FLAGS = {"purchase": "can_approve_purchases", "disbursement": "can_approve_disbursements", "writeoff": "can_approve_writeoffs"}


class Model:
    def __init__(self, base):
        def rd(t):
            return pd.read_parquet(f"{base}/{t}.parquet")

        self.cmds = rd("posting_commands").drop_duplicates("seq").sort_values("seq")
        docs = rd("stock_documents")
        self.status = {(r.doc_type, r.doc_id): r.status for r in docs.itertuples()}
        lines = rd("document_lines")
        self.demand = collections.defaultdict(dict)
        self.first = collections.defaultdict(dict)
        for r in lines.sort_values("detail_id").itertuples():
            d = self.demand[(r.doc_type, r.doc_id)]
            d[r.item_id] = d.get(r.item_id, 0) + int(r.quantity)
            self.first[(r.doc_type, r.doc_id)].setdefault(r.item_id, r.detail_id)
        items = rd("stock_items")
        self.stock = collections.defaultdict(int, {r.item_id: int(r.quantity) for r in items.itertuples()})
        users = rd("app_users").merge(rd("access_roles"), on="role_id", how="left")
        self.users = {r.user_id: r for r in users.itertuples()}

    def active(self, uid):
        u = self.users.get(uid) if uid is not None and not pd.isna(uid) else None
        return u if u is not None and u.is_active is True else None

    def flag(self, u, name):
        v = getattr(u, name, None)
        return isinstance(v, (bool,)) and v or (v is not None and not pd.isna(v) and bool(v))

    def run(self, action, types, stock_check=None, need_status="draft", new_status="approved", flag=None):
        out = {}
        for c in self.cmds.itertuples():
            if c.action != action or c.doc_type not in types:
                continue
            key = (c.doc_type, c.doc_id)
            u = self.active(c.user_id)
            ok = u is not None
            if ok and flag is not None:
                ok = not pd.isna(u.role_name) and self.flag(u, flag(c.doc_type))
            if not ok:
                out[c.seq] = ("forbidden", None)
                continue
            if key not in self.status:
                out[c.seq] = ("not_found", None)
                continue
            if self.status[key] != need_status:
                out[c.seq] = ("not_draft" if need_status == "draft" else "not_approved", None)
                continue
            if need_status == "draft" and action == "approve" and not self.demand.get(key):
                out[c.seq] = ("no_lines", None)
                continue
            if stock_check is not None:
                bad = stock_check(key)
                if bad is not None:
                    out[c.seq] = bad
                    continue
            self.status[key] = new_status
            out[c.seq] = (None, None)
        return out

    def outflow_check(self, key):
        d = self.demand[key]
        short = [(self.first[key][i], i) for i, q in d.items() if q > self.stock[i]]
        if short:
            _, i = min(short)
            return ("insufficient_stock", (i, self.stock[i], d[i]))
        for i, q in d.items():
            self.stock[i] -= q
        return None


@pytest.fixture(scope="module")
def model(sf01):
    return Model(sf01)


def test_approve_outflows_matches_model(spark, sf01, model):
    want = model.run("approve", ("disbursement", "writeoff"), stock_check=model.outflow_check, flag=FLAGS.get)
    got = {}
    for r in posting.approve_outflows(spark, sf01).collect():
        detail = (r.item_id, r.available, r.required) if r.reason == "insufficient_stock" else None
        got[r.seq] = (r.reason, detail)
    assert got == want
    assert sum(1 for v in want.values() if v[0] is None) > 0


def test_approve_purchases_matches_model(spark, sf01):
    m = Model(sf01)
    want = {k: v[0] for k, v in m.run("approve", ("purchase",), flag=FLAGS.get).items()}
    got = {r.seq: r.reason for r in posting.approve_purchases(spark, sf01).collect()}
    assert got == want


def test_cancel_matches_model(spark, sf01):
    m = Model(sf01)
    want = {k: v[0] for k, v in m.run("cancel", ("purchase", "disbursement", "writeoff"), new_status="cancelled").items()}
    got = {r.seq: r.reason for r in posting.cancel_drafts(spark, sf01).collect()}
    assert got == want


def test_unapprove_disbursements_matches_model(spark, sf01):
    m = Model(sf01)
    want = {
        k: v[0]
        for k, v in m.run(
            "unapprove", ("disbursement",), need_status="approved", new_status="draft",
            flag=lambda t: "can_unapprove_invoices",
        ).items()
    }
    got = {r.seq: r.reason for r in posting.unapprove_disbursements(spark, sf01).collect()}
    assert got == want
