"""Column expressions for typed text: trimming, digits, strict numbers and dates,
and the search normalisation that folds Arabic spelling variants.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII controls tab..carriage return, information
# separators, NEL, every space/line/paragraph separator, and the byte-order mark.
WHITE_SPACE = r"[\t-\r\x{1C}-\x{20}\x{85}\p{Z}\x{FEFF}]"

# Arabic-Indic digits (U+0660..U+0669) and extended Arabic-Indic digits
# (U+06F0..U+06F9), each mapped to the ASCII digit of the same value.
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
EXTENDED_ARABIC_INDIC_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
ASCII_DIGITS = "0123456789"

# Search folding: Arabic diacritics U+064B..U+0652 and tatweel U+0640 are deleted;
# alef with hamza above, hamza below and madda become bare alef; teh marbuta
# becomes heh; alef maksura becomes yeh.
ARABIC_MARKS = r"[\x{064B}-\x{0652}\x{0640}]"
ARABIC_FOLD_FROM = "أإآةى"
ARABIC_FOLD_TO = "اااهي"

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
UNSIGNED_INTEGER_PATTERN = r"^\+?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
UNSIGNED_DECIMAL_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utrim(col) -> Column:
    """Trim Unicode white space at both ends (Spark's trim only removes blanks)."""
    return F.regexp_replace(_c(col), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def ascii_digits(col) -> Column:
    return F.translate(_c(col), ARABIC_INDIC_DIGITS + EXTENDED_ARABIC_INDIC_DIGITS, ASCII_DIGITS * 2)


def clean_number_text(col) -> Column:
    """Trimmed text with Arabic-Indic digits turned into ASCII digits."""
    return ascii_digits(utrim(col))


def is_blank(col) -> Column:
    """NULL, empty, or only white space."""
    return F.coalesce(utrim(col) == F.lit(""), F.lit(True))


def parse_integer(text: Column, pattern: str = INTEGER_PATTERN) -> Column:
    """Strictly parsed 64-bit integer, NULL when the text does not match or overflows."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def parse_decimal(text: Column, pattern: str = DECIMAL_PATTERN) -> Column:
    """Strictly parsed money value (four decimals), NULL when malformed."""
    return F.when(text.rlike(pattern), text.try_cast("decimal(38,4)"))


def parse_date(text: Column) -> Column:
    """A valid yyyy-MM-dd calendar date, else NULL."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def search_norm(col) -> Column:
    """Normalised search text: NULL is empty, lower case, Arabic variants folded, trimmed."""
    s = F.lower(F.coalesce(_c(col), F.lit("")))
    s = F.regexp_replace(s, ARABIC_MARKS, "")
    s = F.translate(s, ARABIC_FOLD_FROM, ARABIC_FOLD_TO)
    return utrim(s)


def search_tokens(norm: Column) -> Column:
    """Words of a normalised text, split on runs of Unicode white space."""
    return F.filter(F.split(norm, f"{WHITE_SPACE}+"), lambda w: F.length(w) > 0)


def prefix_match(query_tokens: Column, name_tokens: Column) -> Column:
    """True when each query word is a prefix of a different name word, in order.

    A greedy left-to-right scan is exact for in-order matching: taking the
    earliest name word that a query word prefixes never blocks a later word.
    An empty query matches everything; the test is literal, not a pattern.
    """
    matched = F.aggregate(
        name_tokens,
        F.lit(0),
        lambda i, w: F.when(
            (i < F.size(query_tokens)) & w.startswith(F.get(query_tokens, i)), i + 1
        ).otherwise(i),
    )
    return matched >= F.size(query_tokens)
