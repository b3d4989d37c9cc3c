"""Bodies beyond the size of one variant. Their content is made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.plans.sensor import samples_of
from courtside.sources.files import read_json_export
from courtside.sources.landed import explode_elements

FILLER = 10 << 20
PARTS = 15  # 150 MB together


def body_of(part, before="[", after="]"):
    """``part`` with a long text in place of ``~``, repeated as the elements of an array."""
    head, tail = part.split("~")
    element = F.concat(F.lit(head), F.repeat(F.col("id").cast("string"), FILLER), F.lit(tail))
    return F.concat(F.lit(before), F.repeat(F.concat(element, F.lit(",")), PARTS - 1), element, F.lit(after))


@pytest.mark.parametrize("before, after, rows", [("[", "]", PARTS), ('{"data":[', "]}", PARTS), ("[", "", 0)])
def test_every_element_of_a_large_body(spark, before, after, rows):
    bodies = spark.range(1).select(body_of('{"a":7,"t":"~"}', before, after).alias("body"))
    got = explode_elements(bodies).select("position", F.try_variant_get("element", "$.a", "int").alias("a")).collect()
    assert [tuple(r) for r in got] == [(i, 7) for i in range(rows)]


def test_every_sample_of_a_large_block(spark):
    block = '[{"stream_type":"gps","device_id":5,"data":['
    context = [F.lit(1).alias("response_id"), F.lit("a").alias("activity_id"), F.lit("b").alias("athlete_id"), F.lit(dt.datetime(2026, 1, 1)).alias("landed_at")]
    bodies = spark.range(1).select(*context, body_of('{"ts":1.5,"hr":true,"t":"~"}', block, "]},3]").alias("body"))
    got = samples_of(bodies).select("block", "sample", "stream_type", "device_id", "ts", "hr").collect()
    assert [tuple(r) for r in got] == [(0, i, "gps", "5", 1.5, None) for i in range(PARTS)]


def test_every_record_of_a_large_file(spark, tmp_path):
    path = str(tmp_path / "export")
    spark.range(1).select(body_of('{"a":7,"t":"~"}')).write.text(path)
    assert read_json_export(spark, path).select("position").count() == PARTS
