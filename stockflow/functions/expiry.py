"""Expiry arithmetic against a fixed instant.

An expiry date is taken as midnight UTC of that day and compared with the
``as_of`` instant; the difference is measured in microseconds, so the result
does not depend on the session time zone and is exact.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2027-01-15 12:00:00"
DEFAULT_WINDOW_DAYS = 30
MICROS_PER_DAY = 86_400_000_000


def as_of_instant(as_of=None) -> datetime:
    """Parse ``as_of`` (text, naive or aware datetime; naive means UTC)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.strip().replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def as_of_micros(as_of=None) -> int:
    inst = as_of_instant(as_of)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    delta = inst - epoch
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def as_of_timestamp(as_of=None) -> Column:
    """The instant as a timestamp literal."""
    return F.timestamp_micros(F.lit(as_of_micros(as_of)))


def utc_date(column: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / F.lit(MICROS_PER_DAY)).cast("int"))


def as_of_date(as_of=None) -> Column:
    return F.lit(as_of_instant(as_of).date())


def expiry_micros_left(expiry_col="expiry_date", as_of=None) -> Column:
    """Microseconds from ``as_of`` to midnight UTC of the expiry date (negative when past)."""
    return F.unix_date(F.col(expiry_col)).cast("long") * F.lit(MICROS_PER_DAY) - F.lit(as_of_micros(as_of))


def days_truncated(micros: Column) -> Column:
    """Whole days, truncated toward zero."""
    return (micros / F.lit(MICROS_PER_DAY)).cast("long")


def expiry_class(micros: Column, window_days: int = DEFAULT_WINDOW_DAYS) -> Column:
    return (
        F.when(micros < 0, F.lit("expired"))
        .when(micros <= F.lit(window_days * MICROS_PER_DAY), F.lit("expiring_soon"))
        .otherwise(F.lit("valid"))
    )
