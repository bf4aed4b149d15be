"""Running sums and ordered numbering that do not depend on one task per key.

A plain ``sum().over(partitionBy(key).orderBy(...))`` puts every row of a key
in one task. One hot item can hold a third of all rows, so these helpers
split each key into ordered buckets: rows are summed inside their bucket in
parallel, bucket totals (one row per bucket) are summed per key, and each
row adds the total of the buckets before its own. The bucket must be a
function of the ordering that never decreases along it, e.g. the day of a
timestamp ordering or ``position div size`` of a position ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_range(column: str, width: int = 1 << 16) -> Column:
    """Ordered buckets of an integer column, ``width`` values each."""
    return F.col(column) - F.pmod(F.col(column), F.lit(width))


def day_of(column: str) -> Column:
    """Ordered buckets of a date or time column by day; unknown ones come last."""
    return F.coalesce(F.to_date(column), F.lit("9999-12-31").cast("date"))


def prefix_sum(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    value: Column,
    out: str,
    bucket: Column | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same key up to this row."""
    return prefix_sums(df, keys, order, {out: value}, bucket, inclusive)


def prefix_sums(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    values: dict[str, Column],
    bucket: Column | None = None,
    inclusive: bool = True,
    largest: bool = False,
) -> DataFrame:
    """Add a running sum per entry of ``values``, over the rows of the same key up to this row.

    ``inclusive=False`` leaves out the row itself. With ``bucket`` given, the
    sums are computed in two levels as described in the module docstring.
    ``largest`` gives the largest value so far, 0 at least, instead of the sum.
    """
    end = Window.currentRow if inclusive else -1
    zero = F.lit(0)
    total, joined = (F.max, lambda a, b: F.greatest(a, b, zero)) if largest else (F.sum, lambda a, b: a + b)
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        return df.select("*", *[joined(F.coalesce(total(v).over(w), zero), zero).alias(out) for out, v in values.items()])

    df = df.select("*", bucket.alias("__bucket"), *[v.alias(f"__v_{out}") for out, v in values.items()])
    inner = Window.partitionBy(*keys, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = df.select("*", *[F.coalesce(total(f"__v_{out}").over(inner), zero).alias(f"__l_{out}") for out in values])
    totals = df.groupBy(*keys, "__bucket").agg(*[total(f"__v_{out}").alias(f"__t_{out}") for out in values])
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"__o_{k}") for k in [*keys, "__bucket"]],
        *[F.coalesce(total(f"__t_{out}").over(before), zero).alias(f"__off_{out}") for out in values],
    )
    cond = [local[k].eqNullSafe(offsets[f"__o_{k}"]) for k in [*keys, "__bucket"]]
    sums = [joined(F.col(f"__l_{out}"), F.col(f"__off_{out}")).alias(out) for out in values]
    kept = [c for c in df.columns if c not in values and c != "__bucket" and c not in {f"__v_{o}" for o in values}]
    return local.join(offsets, cond).select(*kept, *sums)


def dense_ordered_ids(
    df: DataFrame,
    order: list[str],
    start: Column | int,
    out: str,
    keys: list[str] | None = None,
    bucket_width: int = 1 << 16,
) -> DataFrame:
    """Number rows 1, 2, 3... in ``order`` (per ``keys``), plus ``start``.

    ``order`` must be unique per key and its first column an integer. Rows are
    grouped into value buckets ``order[0] div bucket_width``; each bucket
    numbers its own rows in parallel and adds the row count of the buckets
    before it (a table of one row per bucket). There is no global single-task
    window, and the numbers depend only on the ordering, never on the
    partitioning.
    """
    keys = list(keys or [])
    b = F.floor(F.col(order[0]) / F.lit(bucket_width)).cast("long")
    df = df.withColumn("__b", b)
    counts = df.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.select(*keys, "__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local = df.withColumn("__rn", F.row_number().over(Window.partitionBy(*keys, "__b").orderBy(*order)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        local.join(offs, [*keys, "__b"])
        .withColumn(out, (start_col + F.col("__off") + F.col("__rn")).cast("long"))
        .drop("__b", "__rn", "__off")
    )
