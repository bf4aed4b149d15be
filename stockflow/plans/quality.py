"""Loading report, legacy-extract upgrade and constraint checks of the stock schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from stockflow.plans.forms import DEFAULT_UNIT
from stockflow.sources.tables import (
    AMOUNT,
    PERMISSION_FLAGS,
    SCHEMAS,
    conform_labels,
    empty_table,
    path_missing,
    read_table,
    table_path,
    warehouse,
    with_subtotal,
)

LOADED_TABLES = [
    "access_roles", "app_users", "stock_items", "item_batches", "trade_partners",
    "stock_documents", "document_lines", "batch_consumptions", "audit_entries",
]
STATUSES = ("draft", "approved", "cancelled")
REASONS = ("expired", "damaged", "count_shortage", "other")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_tables(spark: SparkSession, source) -> DataFrame:
    """Rows read per table with declared types (missing tables count 0), and the line subtotal sum."""
    base = str(source)
    frames = []
    for name in LOADED_TABLES:
        df = conform_labels(name, read_table(spark, base, name))
        if name == "document_lines":
            agg = with_subtotal(df).groupBy().agg(
                F.count(F.lit(1)).alias("row_count"), F.sum("subtotal").cast(AMOUNT).alias("subtotal_sum")
            )
        else:
            agg = df.groupBy().agg(F.count(F.lit(1)).alias("row_count"), F.lit(None).cast(AMOUNT).alias("subtotal_sum"))
        frames.append(agg.select(F.lit(name).alias("table_name"), "row_count", "subtotal_sum"))
    return _union(frames)


# ------------------------------------------------------------ legacy extracts

# Flags that the standard roles always have after an upgrade:
# (can_unapprove_invoices, can_approve_writeoffs).
FORCED_FLAGS = {"manager": (True, True), "storekeeper": (True, False)}
# Role names as older extracts store them.
ROLE_LABELS = {"مدير": "manager", "أمين مخزن": "storekeeper"}
LEGACY_COLUMNS = ("category", "category_id", "category_name")


def read_legacy(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read an extract as stored, whatever columns it has; a missing table is empty."""
    try:
        return spark.read.parquet(table_path(base, name))
    except AnalysisException as exc:
        if not path_missing(exc):
            raise
        return empty_table(spark, name)


def conform(name: str, df: DataFrame) -> DataFrame:
    """Drop retired category columns and add missing ones, cast to the declared schema."""
    df = df.drop(*[c for c in df.columns if c in LEGACY_COLUMNS])
    cols = []
    for f in SCHEMAS[name].fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def upgrade_roles(roles: DataFrame) -> DataFrame:
    """Force the two newer flags on the standard roles, under their present or their older names."""
    name = F.col("role_name")
    for label, code in ROLE_LABELS.items():
        name = F.when(F.col("role_name") == label, code).otherwise(name)
    out = roles
    for place, flag in enumerate(("can_unapprove_invoices", "can_approve_writeoffs")):
        forced = F.col(flag)
        for role, flags in FORCED_FLAGS.items():
            forced = F.when(name == role, F.lit(flags[place])).otherwise(forced)
        out = out.withColumn(flag, forced)
    return out.select("role_id", "role_name", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in PERMISSION_FLAGS])


def upgraded_table(spark: SparkSession, source, table: str) -> DataFrame:
    """One table conformed to the current schema; applying it twice changes nothing.

    Retired category columns are dropped and missing columns added: NULL, but
    the default unit for items. Labels become codes, and the standard roles get
    the flags of ``FORCED_FLAGS``. A missing table is empty.
    """
    raw = read_legacy(spark, str(source), table)
    df = conform_labels(table, conform(table, raw))
    if table == "access_roles":
        return upgrade_roles(df)
    if table == "stock_items" and "unit" not in raw.columns:
        return df.withColumn("unit", F.lit(DEFAULT_UNIT))
    return df


def upgrade_legacy_tables(spark: SparkSession, source) -> DataFrame:
    """The upgraded roles; ``upgraded_table`` gives any other table."""
    return upgraded_table(spark, source, "access_roles")


# ------------------------------------------------------------ constraints


def _key_text(*cols: str):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def _violation(df: DataFrame, table: str, rule: str, key) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), key.alias("key_value"))


def _duplicates(df: DataFrame, table: str, rule: str, cols: list[str]) -> DataFrame:
    dup = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])).groupBy(*cols).count().where(
        F.col("count") > 1
    )
    return _violation(dup, table, rule, _key_text(*cols))


def _row_rules(df: DataFrame, table: str, key, references: list[tuple[DataFrame, dict]], check=None) -> DataFrame:
    """Rows that fail ``check`` or refer to a missing row, found in one pass over ``df``.

    Each reference is a table and its key columns with the values that ``df``
    refers to; a value of NULL refers to nothing.
    """
    lost = F.lit(False)
    for n, (ref, on) in enumerate(references):
        values = {f"_v{n}_{c}": value for c, value in on.items()}
        df = df.withColumns(values)
        known = ref.select(*[F.col(c).alias(f"_r{n}_{c}") for c in on]).distinct().withColumn(f"_known{n}", F.lit(True))
        df = df.join(known, [F.col(f"_v{n}_{c}") == F.col(f"_r{n}_{c}") for c in on], "left")
        present = reduce(lambda a, b: a & b, [F.col(v).isNotNull() for v in values])
        lost = lost | (present & F.col(f"_known{n}").isNull())
    failed = F.lit(False) if check is None else F.coalesce(check, F.lit(False))
    rules = F.array_compact(F.array(F.when(failed, F.lit("check")), F.when(lost, F.lit("foreign_key"))))
    return df.where(failed | lost).select(F.lit(table).alias("table_name"), F.explode(rules).alias("rule"), key.alias("key_value"))


def constraint_violations(spark: SparkSession, source) -> DataFrame:
    """One row per (table, rule, key) that breaks a declared key, unique, check or reference rule."""
    wh = warehouse(spark, source)
    roles, users, items = wh.access_roles, wh.app_users, wh.stock_items
    batches, partners, docs = wh.item_batches, wh.trade_partners, wh.stock_documents
    lines, cons = wh.document_lines, wh.batch_consumptions
    kind = F.col("doc_type")
    document = {"doc_type": kind, "doc_id": F.col("doc_id")}
    item = {"item_id": F.col("item_id")}
    partner_kind = F.when(kind == "purchase", "supplier").when(kind == "disbursement", "customer")
    bad_line = (F.col("quantity") <= 0) | ((kind == "purchase") & (F.col("price") < 0))
    known_status = F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))
    known_reason = F.coalesce(F.col("reason").isin(*REASONS), F.lit(False))
    parts = [
        _duplicates(roles, "access_roles", "duplicate_key", ["role_id"]),
        _duplicates(users, "app_users", "duplicate_key", ["user_id"]),
        _duplicates(items, "stock_items", "duplicate_key", ["item_id"]),
        _duplicates(batches, "item_batches", "duplicate_key", ["batch_id"]),
        _duplicates(cons, "batch_consumptions", "duplicate_key", ["consumption_id"]),
        _duplicates(partners, "trade_partners", "duplicate_key", ["partner_kind", "partner_id"]),
        _duplicates(docs, "stock_documents", "duplicate_key", ["doc_type", "doc_id"]),
        _duplicates(lines, "document_lines", "duplicate_key", ["doc_type", "detail_id"]),
        _duplicates(roles, "access_roles", "duplicate_unique", ["role_name"]),
        _duplicates(users, "app_users", "duplicate_unique", ["username"]),
        _duplicates(docs, "stock_documents", "duplicate_unique", ["doc_number"]),
        _row_rules(lines, "document_lines", _key_text("doc_type", "detail_id"), [(docs, document), (items, item)], bad_line),
        _row_rules(batches, "item_batches", _key_text("batch_id"), [(items, item)]),
        _row_rules(cons, "batch_consumptions", _key_text("consumption_id"), [(batches, {"batch_id": F.col("batch_id")}), (docs, document)]),
        _row_rules(users, "app_users", _key_text("user_id"), [(roles, {"role_id": F.col("role_id")})]),
        _row_rules(
            docs, "stock_documents", _key_text("doc_type", "doc_id"),
            [(users, {"user_id": F.col("created_by")}), (users, {"user_id": F.col("approved_by")}),
             (partners, {"partner_kind": partner_kind, "partner_id": F.col("partner_id")})],
            ~known_status | ((kind == "writeoff") & ~known_reason),
        ),
    ]
    return _union(parts).distinct()
