"""Column expressions shared by every job.

All helpers build Spark ``Column`` objects from built-in functions, so they
run inside whole-stage codegen; none of them is a Python UDF.
"""

from courtside.functions.text import strip_ws, blank_to_null, casefold, clean_text, is_digits, digits_to_long
from courtside.functions.ids import ZERO_UUID, normalize_uuid
from courtside.functions.numbers import numeric_text, NUMERIC_TEXT
from courtside.functions.jsonv import (
    parse,
    jpath,
    field,
    field_text,
    field_number,
    field_numeric,
    field_long,
    field_bool_like,
    json_type,
    is_json_null,
    is_array,
    is_object,
    array_of,
)
from courtside.functions.time import epoch_day, epoch_day_any_sign, epoch_seconds_from_recorded, iso_instant, utc_date

__all__ = [
    "epoch_day_any_sign",
    "ZERO_UUID",
    "NUMERIC_TEXT",
    "strip_ws",
    "blank_to_null",
    "casefold",
    "clean_text",
    "is_digits",
    "digits_to_long",
    "normalize_uuid",
    "numeric_text",
    "parse",
    "jpath",
    "field",
    "field_text",
    "field_number",
    "field_numeric",
    "field_long",
    "field_bool_like",
    "json_type",
    "is_json_null",
    "is_array",
    "is_object",
    "array_of",
    "epoch_day",
    "epoch_seconds_from_recorded",
    "iso_instant",
    "utc_date",
]
