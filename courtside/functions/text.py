"""Text cleanup expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Whitespace characters removed from both ends of text values.
WHITESPACE = " \t\n\r\f\v"


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace of any kind (spaces, tabs, newlines)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c) -> Column:
    """Stripped text, or null when nothing is left."""
    s = strip_ws(c)
    return F.when(s != "", s)


def casefold(c) -> Column:
    """Case folding close to Unicode casefold: upper then lower maps sharp s to 'ss'."""
    return F.lower(F.upper(_col(c)))


# Roster sheet placeholders that mean "no value", compared case-insensitively.
# 'NA' on its own is deliberately not one of them.
PLACEHOLDERS = ["n/a", "n.a.", "n.a", "none", "null", "-", "--", "not available", "tbd", "tba", "nan"]


def clean_text(c) -> Column:
    """Stripped text; null when blank or a placeholder."""
    s = blank_to_null(c)
    return F.when(~F.lower(s).isin(PLACEHOLDERS), s)


def is_digits(c) -> Column:
    """True when the value is one or more ASCII digits and nothing else."""
    return _col(c).rlike(r"^[0-9]+\z")


def digits_to_long(c) -> Column:
    """Trimmed all-digit text as a bigint (leading zeros allowed); null otherwise.

    Values too large for a bigint give null rather than failing.
    """
    s = F.trim(_col(c))
    return F.when(is_digits(s), s.try_cast("bigint"))
