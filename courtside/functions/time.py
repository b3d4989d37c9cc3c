"""Epoch and ISO-8601 time expressions. Sessions run in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.text import strip_ws

# Latest epoch second Spark timestamps can hold comfortably (year 9999).
_MAX_EPOCH = 253402300799.0
# First second of year 1.
_MIN_EPOCH = -62135596800.0

ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?"
    r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in the (UTC) session time zone."""
    return F.to_date(_col(ts))


def epoch_timestamp(seconds) -> Column:
    """Epoch seconds as a timestamp when positive and finite, else null."""
    x = _col(seconds)
    return F.when((x > 0) & (x < _MAX_EPOCH) & ~F.isnan(x), F.timestamp_seconds(x))


def epoch_day(seconds) -> Column:
    """UTC date of epoch seconds when positive and finite, else null."""
    return F.to_date(epoch_timestamp(seconds))


def epoch_day_any_sign(seconds) -> Column:
    """UTC date of epoch seconds, those before 1970 included; null where no calendar date can hold them."""
    x = _col(seconds)
    return F.when((x >= _MIN_EPOCH) & (x < _MAX_EPOCH) & ~F.isnan(x), F.to_date(F.timestamp_seconds(x)))


def epoch_seconds_from_recorded(x) -> Column:
    """Barbell 'recorded'/'modified' values are seconds, or milliseconds when above 1e12."""
    c = _col(x)
    return F.when(c > F.lit(1e12), c / 1000.0).otherwise(c)


def iso_instant(text) -> Column:
    """An ISO-8601 date or date-time (offset honoured; none means UTC) as a timestamp, else null."""
    s = strip_ws(_col(text))
    return F.when(s.rlike(ISO_DATETIME), s.try_cast("timestamp"))
