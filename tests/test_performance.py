"""Wellness, the athlete timeline, its correlations and session completeness, against plain Python."""

import os
from statistics import mean

import pytest

from courtside.functions.time import epoch_day_any_sign


def spark_day(seconds):
    import datetime as dt

    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).date()


def test_days_before_1970(spark):
    rows = spark.createDataFrame([(0.0,), (-1.0,), (float("nan"),), (1e30,), (None,)], "x double")
    assert [str(r[0]) for r in rows.select(epoch_day_any_sign("x")).collect()] == ["1970-01-01", "1969-12-31", "None", "None", "None"]
