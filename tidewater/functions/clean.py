"""Cleaning and casting of raw text values.

Raw feeds deliver every business value as text. These expressions turn text
into typed values and never fail: anything that does not parse becomes NULL,
and the validation rules decide what a NULL means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional point (or a
# leading point), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DIGITS_TEXT = r"^[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c) -> Column:
    """T: strip leading and trailing spaces (spaces only, not tabs)."""
    return F.trim(_col(c))


def blank_to_null(c) -> Column:
    """N: trimmed text with blank turned into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def upper_text(c) -> Column:
    """U: trimmed and upper-cased; blank stays blank."""
    return F.upper(F.trim(_col(c)))


def translate_key(c, source_prefix: str, canonical_prefix: str) -> Column:
    """Swap a source prefix for the canonical one.

    The value is trimmed and must start with ``source_prefix`` (case matters);
    otherwise, or when NULL or blank, the result is NULL.
    """
    value = F.trim(_col(c))
    rest = F.substring(value, len(source_prefix) + 1, 1 << 30)
    return (F.when(value.startswith(source_prefix),
                   F.concat(F.lit(canonical_prefix), rest))
            .otherwise(F.lit(None).cast("string")))


def trimmed_key(c) -> Column:
    """A key used as delivered apart from trimming; blank is NULL."""
    return blank_to_null(c)


def strict_date(c) -> Column:
    """A real calendar date written yyyy-MM-dd (after trimming), else NULL."""
    value = F.trim(_col(c))
    return (F.when(value.rlike(DATE_TEXT), value.try_cast("date"))
            .otherwise(F.lit(None).cast("date")))


def strict_timestamp(c) -> Column:
    """A real timestamp written yyyy-MM-dd HH:mm:ss (after trimming), else NULL."""
    value = F.trim(_col(c))
    parsed = F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")
    return F.when(value.rlike(TIMESTAMP_TEXT), parsed).otherwise(
        F.lit(None).cast("timestamp_ntz"))


def strict_int(c) -> Column:
    """Trimmed digits only, as int; overflow and anything else is NULL."""
    value = F.trim(_col(c))
    return F.when(value.rlike(DIGITS_TEXT), value.try_cast("int")).otherwise(
        F.lit(None).cast("int"))


def strict_bigint(c) -> Column:
    """Trimmed digits only, as bigint; overflow and anything else is NULL."""
    value = F.trim(_col(c))
    return F.when(value.rlike(DIGITS_TEXT), value.try_cast("bigint")).otherwise(
        F.lit(None).cast("bigint"))


def strict_decimal(c, precision: int, scale: int) -> Column:
    """A trimmed decimal number (exponent allowed) rounded half-up to the type.

    Values that do not fit the type, thousands separators, percent signs and
    words are NULL.
    """
    value = F.trim(_col(c))
    target = f"decimal({precision},{scale})"
    return F.when(value.rlike(DECIMAL_TEXT), value.try_cast(target)).otherwise(
        F.lit(None).cast(target))
