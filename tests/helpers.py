"""Comparison helpers: Spark results against DuckDB SQL or plain-Python models."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

from stockflow.sources.tables import SCHEMAS, Warehouse, table_path


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base, name)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql):
    got, want = rows_of(df), sql_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:5]


def tables(spark, **rows):
    """A warehouse of the given rows, each a dict of the columns that matter."""
    made = {}
    for name, given in rows.items():
        made[name] = spark.createDataFrame([tuple(r.get(f) for f in SCHEMAS[name].fieldNames()) for r in given], SCHEMAS[name])
    return Warehouse(spark, None, made)


def doc(kind, doc_id, approved_at=None, partner=None, status="approved", day=None):
    return dict(doc_type=kind, doc_id=doc_id, approved_at=approved_at, partner_id=partner, status=status, doc_date=day)


def line(kind, doc_id, detail_id, item, quantity, price="0"):
    return dict(doc_type=kind, doc_id=doc_id, detail_id=detail_id, item_id=item, quantity=quantity, price=decimal.Decimal(price))


def drawn(n, kind, doc_id, batch, quantity):
    return dict(consumption_id=n, doc_type=kind, doc_id=doc_id, batch_id=batch, quantity=quantity)
