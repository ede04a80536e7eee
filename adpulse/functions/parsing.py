"""Strict parsing of delivered text.

Spark's casts are lenient in ways the warehouse must not be: ``try_cast``
trims spaces and accepts ``12.0`` as a decimal, and the ``yyyy-M-d`` date
pattern accepts three-digit months. Each parser below first checks the text
against a pattern and only then casts, so a value is either parsed exactly as
written or rejected (null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An integer written as an optional minus sign and digits only.
INTEGER_TEXT = r"^-?[0-9]+\z"
#: A plain decimal: optional minus, digits, and at most two decimal places.
DECIMAL2_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
#: A year-month-day date with or without zero padding.
YMD_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
#: A zero-padded ISO date.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c) -> Column:
    """32-bit integer, or null when the text is not exactly an integer or overflows."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def parse_decimal(c, precision: int, scale: int = 2) -> Column:
    """Decimal with at most ``scale`` places that fits ``decimal(precision, scale)``."""
    c = _col(c)
    pattern = DECIMAL2_TEXT if scale == 2 else rf"^-?[0-9]+(\.[0-9]{{1,{scale}}})?\z"
    return F.when(c.rlike(pattern), c.try_cast(f"decimal({precision},{scale})"))


def parse_ymd(c) -> Column:
    """Calendar date from ``yyyy-M-d`` text (padding optional), null if invalid."""
    c = _col(c)
    return F.when(c.rlike(YMD_TEXT), F.try_to_date(c, "yyyy-M-d"))


def parse_iso_date(c) -> Column:
    """Calendar date from zero-padded ``yyyy-MM-dd`` text, null otherwise."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def iso_text(date_col) -> Column:
    """A date written as zero-padded ``yyyy-MM-dd`` text."""
    return F.date_format(_col(date_col), "yyyy-MM-dd")


def is_blank(c) -> Column:
    """True when a value is null, empty or only whitespace."""
    c = _col(c)
    return c.isNull() | (F.length(F.trim(c)) == 0) | c.rlike(r"^\s*$")


def too_long(c, limit: int) -> Column:
    """True when text is longer than ``limit`` characters (not bytes)."""
    return F.coalesce(F.char_length(_col(c)) > F.lit(limit), F.lit(False))
