"""Fixed schemas and loading of the stock tables.

Every table is read with its declared schema (nothing is inferred). A table
that does not exist at the given location is treated as empty, so jobs run
against partial extracts. Document lines get their exact decimal subtotal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

MONEY = T.DecimalType(18, 4)
AMOUNT = T.DecimalType(38, 4)

_L = T.LongType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampType()
_D = T.DateType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


PERMISSION_FLAGS = [
    "can_edit_prices",
    "can_delete_items",
    "can_approve_purchases",
    "can_approve_disbursements",
    "can_unapprove_invoices",
    "can_approve_writeoffs",
    "can_manage_users",
]

SCHEMAS: dict[str, T.StructType] = {
    "access_roles": _schema(("role_id", _L), ("role_name", _S), *[(f, _B) for f in PERMISSION_FLAGS]),
    "app_users": _schema(
        ("user_id", _L), ("username", _S), ("full_name", _S), ("role_id", _L),
        ("is_active", _B), ("created_at", _TS),
    ),
    "stock_items": _schema(
        ("item_id", _L), ("item_name", _S), ("quantity", _L), ("reorder_level", _L), ("unit", _S),
        ("purchase_price", MONEY), ("notes", _S), ("is_active", _B), ("created_at", _TS), ("updated_at", _TS),
    ),
    "item_batches": _schema(
        ("batch_id", _L), ("item_id", _L), ("batch_number", _S), ("expiry_date", _D), ("quantity", _L),
        ("purchase_price", MONEY), ("received_date", _D), ("source_invoice_id", _L), ("notes", _S),
    ),
    "trade_partners": _schema(
        ("partner_id", _L), ("partner_kind", _S), ("partner_name", _S), ("phone", _S), ("address", _S),
        ("is_active", _B),
    ),
    "stock_documents": _schema(
        ("doc_id", _L), ("doc_type", _S), ("doc_number", _S), ("partner_id", _L), ("doc_date", _D),
        ("reason", _S), ("status", _S), ("notes", _S), ("created_by", _L), ("approved_by", _L),
        ("approved_at", _TS), ("created_at", _TS),
    ),
    "document_lines": _schema(
        ("detail_id", _L), ("doc_type", _S), ("doc_id", _L), ("item_id", _L), ("quantity", _L),
        ("price", MONEY), ("batch_number", _S), ("expiry_date", _D), ("batch_id", _L),
    ),
    "batch_consumptions": _schema(
        ("consumption_id", _L), ("doc_type", _S), ("doc_id", _L), ("batch_id", _L), ("quantity", _L),
    ),
    "audit_entries": _schema(
        ("log_id", _L), ("user_id", _L), ("action", _S), ("entity", _S), ("entity_id", _L),
        ("details", _S), ("created_at", _TS),
    ),
    "entry_forms": _schema(
        ("form_id", _L), ("user_id", _L), ("form_kind", _S), ("submitted_at", _TS), ("partner_id", _S),
        ("doc_date", _S), ("reason", _S), ("notes", _S),
        ("item_ids", T.ArrayType(_S)), ("quantities", T.ArrayType(_S)), ("prices", T.ArrayType(_S)),
        ("batch_numbers", T.ArrayType(_S)), ("expiry_dates", T.ArrayType(_S)),
        ("item_name", _S), ("quantity", _S), ("reorder_level", _S), ("purchase_price", _S), ("unit", _S),
        ("body", _S),
    ),
    "posting_commands": _schema(
        ("seq", _L), ("user_id", _L), ("action", _S), ("doc_type", _S), ("doc_id", _L), ("issued_at", _TS),
    ),
    "search_requests": _schema(
        ("query_id", _L), ("user_id", _L), ("target", _S), ("query", _S), ("issued_at", _TS),
    ),
    "draft_edits": _schema(
        ("edit_id", _L), ("user_id", _L), ("doc_type", _S), ("doc_id", _L), ("submitted_at", _TS), ("partner_id", _S),
        ("doc_date", _S), ("reason", _S), ("notes", _S),
        *[(n, T.ArrayType(_S)) for n in ("item_ids", "quantities", "prices", "batch_numbers", "expiry_dates")],
    ),
    "master_requests": _schema(
        ("request_id", _L), ("user_id", _L), ("request_kind", _S), ("submitted_at", _TS), ("item_id", _L),
        ("target_user_id", _L), ("role_id", _L),
        *[(n, _S) for n in ("name", "full_name", "reorder_level", "purchase_price", "unit", "notes", "phone", "address")],
    ),
}

# Tables whose stored state a posting run reads and may rewrite.
STATE_TABLES = [
    "stock_items", "item_batches", "stock_documents", "document_lines", "batch_consumptions", "audit_entries",
]

# What identifies a row of the tables that runs change.
KEYS = {
    "app_users": ["user_id"],
    "stock_items": ["item_id"],
    "item_batches": ["batch_id"],
    "trade_partners": ["partner_kind", "partner_id"],
    "stock_documents": ["doc_type", "doc_id"],
    "document_lines": ["doc_type", "detail_id"],
    "batch_consumptions": ["consumption_id"],
    "audit_entries": ["log_id"],
}

# Arabic labels as typed in older extracts, mapped to the codes the tables use.
STATUS_LABELS = {"مسودة": "draft", "معتمدة": "approved", "ملغاة": "cancelled"}
DOC_TYPE_LABELS = {"شراء": "purchase", "صرف": "disbursement", "إعدام": "writeoff"}
REASON_LABELS = {"منتهي الصلاحية": "expired", "تالف": "damaged", "عجز جرد": "count_shortage", "أخرى": "other"}


def _label_to_code(col: str, labels: dict[str, str]):
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(mapping[F.col(col)], F.col(col)).alias(col)


def conform_labels(name: str, df: DataFrame) -> DataFrame:
    """Replace Arabic status, document type and reason labels by their codes."""
    cols = []
    for c in df.columns:
        if c == "status" and name == "stock_documents":
            cols.append(_label_to_code(c, STATUS_LABELS))
        elif c == "doc_type" and name in ("stock_documents", "document_lines", "batch_consumptions"):
            cols.append(_label_to_code(c, DOC_TYPE_LABELS))
        elif c == "reason" and name == "stock_documents":
            cols.append(_label_to_code(c, REASON_LABELS))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def path_missing(exc: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at the path, and for no other reason."""
    return exc.getCondition() == "PATH_NOT_FOUND"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema; a missing table is empty."""
    schema = SCHEMAS[name]
    try:
        df = spark.read.schema(schema).parquet(table_path(base, name))
    except AnalysisException as exc:
        if not path_missing(exc):
            raise
        return empty_table(spark, name)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def with_subtotal(lines: DataFrame) -> DataFrame:
    """Exact line subtotal: quantity times price, kept as a decimal."""
    return lines.withColumn("subtotal", (F.col("quantity") * F.col("price")).cast(AMOUNT))


class Warehouse:
    """The stock tables of one location, read lazily and once per instance.

    ``version`` is the number of the last committed run they include (0: none).
    ``posting_commands`` is reduced to one row per ``seq``: redelivered rows are
    exact copies, so keeping one of each is lossless.
    """

    def __init__(self, spark: SparkSession, base: str | None = None, tables: dict[str, DataFrame] | None = None, version: int = 0):
        self.spark = spark
        self.version = version
        self.base = base
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.base is None:
                df = empty_table(self.spark, name)
            else:
                df = read_table(self.spark, self.base, name)
            if name == "posting_commands":
                df = df.dropDuplicates(["seq"])
            self._tables[name] = df
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> "Warehouse":
        """A new warehouse with some tables swapped for new versions."""
        merged = dict(self._tables)
        merged.update(tables)
        return Warehouse(self.spark, self.base, merged, self.version)

    @property
    def lines(self) -> DataFrame:
        return with_subtotal(self.document_lines)

    @property
    def active_items(self) -> DataFrame:
        return self.stock_items.where(F.col("is_active"))


def warehouse(spark: SparkSession, source) -> Warehouse:
    """Accept a folder of tables or an existing warehouse."""
    if isinstance(source, Warehouse):
        return source
    return Warehouse(spark, str(source))
