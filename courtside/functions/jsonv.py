"""Reading JSON documents through Spark's variant type.

Vendor payloads are stored as JSON text. They are parsed once per row with
``try_parse_json`` (malformed text gives null, never an error) and fields are
read with ``try_variant_get``, which keeps the distinction between a missing
key (SQL null) and an explicit JSON null (a variant null).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.numbers import numeric_text

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(c) -> Column:
    """JSON text to a variant; null when the text is not valid JSON."""
    return F.try_parse_json(_col(c))


def jpath(*keys: str) -> str:
    """Variant path for nested object keys."""
    parts = []
    for k in keys:
        parts.append("." + k if _IDENT.match(k) else "['" + k.replace("'", "\\'") + "']")
    return "$" + "".join(parts)


def field(v, *keys: str) -> Column:
    """The value under the key path as a variant; SQL null when absent."""
    return F.try_variant_get(_col(v), jpath(*keys), "variant")


def json_type(value) -> Column:
    """JSON type name of a variant value: string, number, boolean, null, object or array."""
    t = F.schema_of_variant(_col(value))
    return (
        F.when(_col(value).isNull(), F.lit(None))
        .when(t == "VOID", "null")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def is_json_null(value) -> Column:
    return F.is_variant_null(_col(value))


def is_array(value) -> Column:
    """True for a variant array (cheap: no full schema walk)."""
    return F.try_variant_get(_col(value), "$", "array<variant>").isNotNull()


def is_object(value) -> Column:
    """True for a variant object."""
    return F.try_variant_get(_col(value), "$", "map<string,variant>").isNotNull()


def array_of(value) -> Column:
    """The variant as ``array<variant>``, or null when it is not an array."""
    return F.try_variant_get(_col(value), "$", "array<variant>")


def field_text(v, *keys: str) -> Column:
    """A string field as text; numbers and booleans rendered as text; null when absent or null."""
    return F.try_variant_get(_col(v), jpath(*keys), "string")


def field_number(v, *keys: str) -> Column:
    """A field as double only when it is a JSON number."""
    f = field(v, *keys)
    return F.when(json_type(f) == "number", F.try_variant_get(f, "$", "double"))


def field_numeric(v, *keys: str) -> Column:
    """A JSON number, or text holding a number, as a double; anything else null."""
    f = field(v, *keys)
    t = json_type(f)
    return (
        F.when(t == "number", F.try_variant_get(f, "$", "double"))
        .when(t == "string", numeric_text(F.try_variant_get(f, "$", "string")))
    )


def field_long(v, *keys: str) -> Column:
    """A JSON number as a bigint (fractions truncate toward zero); text gives null."""
    f = field(v, *keys)
    return F.when(json_type(f) == "number", F.try_variant_get(f, "$", "bigint"))


def field_bool_like(v, *keys: str) -> Column:
    """JSON true/false, or text 'true'/'false' in any case; else null."""
    f = field(v, *keys)
    t = json_type(f)
    s = F.lower(F.try_variant_get(f, "$", "string"))
    return (
        F.when(t == "boolean", F.try_variant_get(f, "$", "boolean"))
        .when((t == "string") & s.isin("true", "false"), s == "true")
    )
