"""Identifier normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.text import strip_ws

# Key shared by every stats row that carries no athlete id.
ZERO_UUID = "00000000-0000-0000-0000-000000000000"


def normalize_uuid(c) -> Column:
    """A UUID in canonical lower-case 8-4-4-4-12 form, or null when the text is not one.

    Accepts surrounding whitespace, any letter case, a ``urn:uuid:`` prefix,
    surrounding braces and missing hyphens.
    """
    s = F.lower(strip_ws(F.col(c) if isinstance(c, str) else c))
    s = F.regexp_replace(s, r"^urn:uuid:", "")
    s = F.regexp_replace(s, r"^\{(.*)\}\z", "$1")
    h = F.regexp_replace(s, "-", "")
    canon = F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
    return F.when(h.rlike(r"^[0-9a-f]{32}\z"), canon)
