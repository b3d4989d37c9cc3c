"""Numeric text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.text import strip_ws

# A plain decimal number with optional sign and exponent; NaN, infinity and
# Java-only forms such as '12d' are not numbers here.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def numeric_text(c) -> Column:
    """Text holding a number (after stripping whitespace) as a double, else null."""
    s = strip_ws(F.col(c) if isinstance(c, str) else c)
    d = s.try_cast("double")
    return F.when(s.rlike(NUMERIC_TEXT) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
