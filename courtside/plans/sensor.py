"""10 Hz sensor streams: samples, manifest, preview and downsampled series.

Sensor bodies are the largest landed files. Each body is parsed once and
exploded block by block and sample by sample inside its task; a body too large
for that is cut into its blocks and samples as text, which are parsed one by
one. The grouping jobs then aggregate with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import array_of, field, field_text, is_object, parse
from courtside.plans.read_models import _t
from courtside.sources.landed import LARGE_BODY, large_elements, raw_elements, responses

# Sample fields of a 10 Hz sensor record, read as doubles.
SAMPLE_FIELDS = ["ts", "cs", "lat", "long", "o", "v", "a", "hr", "pl", "mp", "sl", "x", "y"]
# Samples per second of the tracker's sensor streams.
SAMPLE_RATE_HZ = 10


def _num(s, k):
    d = F.try_variant_get(s, f"$.{k}", "double")
    truth = F.try_variant_get(s, f"$.{k}", "string").isin("true", "false")  # these would become 1 and 0
    return F.when(~F.isnan(d) & ~truth, d)


def samples_of(bodies: DataFrame) -> DataFrame:
    """One row per object sample of every block of every sensor body."""
    context = ["response_id", "activity_id", "athlete_id", "landed_at"]
    parsed = bodies.select(*context, "body", parse("body").alias("_v"))
    # Only large bodies keep their blocks as text: one block can hold nearly the whole body.
    texts = F.when(F.col("_v").isNull() & (F.octet_length("body") >= LARGE_BODY), raw_elements(F.col("body"), wrappers=()))
    whole = F.transform(array_of("_v"), lambda b: F.struct(b.alias("b"), F.lit(None).cast("string").alias("text")))
    cut = F.transform(texts, lambda t: F.struct(parse(t).alias("b"), t.alias("text")))
    blocks = parsed.select(*context, F.posexplode(F.coalesce(whole, cut)).alias("block", "_e")).select(
        *context, "block", F.col("_e.b").alias("_b"), F.col("_e.text").alias("_text")
    )
    blocks = blocks.where(is_object("_b") | (F.col("_b").isNull() & F.col("_text").startswith("{")))
    named = lambda k: F.coalesce(field_text("_b", k), F.when(F.col("_b").isNull(), F.get_json_object("_text", f"$.{k}")))
    samples = F.coalesce(array_of(field("_b", "data")), large_elements(F.col("_text"), F.col("_b")))
    s = blocks.select(
        "response_id",
        "activity_id",
        "athlete_id",
        "landed_at",
        F.col("block").cast("int").alias("block"),
        named("stream_type").alias("stream_type"),
        named("device_id").alias("device_id"),
        F.posexplode(samples).alias("sample", "_s"),
    ).where(is_object("_s"))
    return s.select(
        "response_id",
        "block",
        F.col("sample").cast("int").alias("sample"),
        "activity_id",
        "athlete_id",
        "stream_type",
        "device_id",
        *[_num(F.col("_s"), k).alias(k) for k in SAMPLE_FIELDS],
        "landed_at",
    )


def sensor_sample_rows(landed: DataFrame) -> DataFrame:
    return samples_of(responses(landed, "tracker", "sensor"))


def sensor_samples(spark: SparkSession, root: str) -> DataFrame:
    return sensor_sample_rows(_t(spark, root).landed_responses).drop("landed_at")


def manifest(samples: DataFrame) -> DataFrame:
    return samples.groupBy("activity_id", "athlete_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.array_sort(F.collect_set("stream_type")).alias("stream_types"),
        F.array_sort(F.collect_set("device_id")).alias("devices"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def sensor_manifest(spark: SparkSession, root: str) -> DataFrame:
    return manifest(sensor_sample_rows(_t(spark, root).landed_responses))


def preview(samples: DataFrame, n: int = 3) -> DataFrame:
    return samples.where(F.col("sample") < n).select(
        "response_id", "block", "sample", "activity_id", "athlete_id", "stream_type", "device_id", "ts", "v", "hr"
    )


def sensor_preview(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return preview(sensor_sample_rows(_t(spark, root).landed_responses), n)


def downsample(samples: DataFrame, seconds: int = 1) -> DataFrame:
    """Fixed windows of ``seconds`` per activity, athlete and stream."""
    s = samples.where(F.col("ts").isNotNull())
    start = F.timestamp_seconds(F.floor(F.col("ts") / seconds) * seconds)
    return s.groupBy("activity_id", "athlete_id", "stream_type", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("v").alias("mean_v"),
        F.max("v").alias("max_v"),
        F.avg("hr").alias("mean_hr"),
        F.avg("mp").alias("mean_mp"),
        F.sum(F.col("v") / SAMPLE_RATE_HZ).alias("distance"),
    )


def downsample_sensor(spark: SparkSession, root: str, seconds: int = 1) -> DataFrame:
    return downsample(sensor_sample_rows(_t(spark, root).landed_responses), seconds)


def second_windows(samples: DataFrame) -> DataFrame:
    """One-second event-time windows per activity and athlete."""
    s = samples.where(F.col("ts").isNotNull())
    start = F.timestamp_seconds(F.floor("ts"))
    return s.groupBy("activity_id", "athlete_id", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("v").alias("mean_v"),
        F.max("v").alias("max_v"),
        F.avg("hr").alias("mean_hr"),
        (F.max("pl") - F.min("pl")).alias("load"),
    )
