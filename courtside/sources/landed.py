"""Landed vendor responses.

The landing table holds one row per response file: its body text plus the
request context the body lacks (activity, athlete, tenant, wearable user,
page). A file may be listed more than once; rows sharing a ``response_id``
are copies, so every reader keeps one row per ``response_id``.

Bodies are parsed with ``try_parse_json`` so truncated or malformed files
yield no records instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import array_of, field, field_text, is_object, parse
from courtside.sources.tables import LANDING_TABLE, read_table

CONTEXT_COLUMNS = [
    "response_id",
    "vendor",
    "resource",
    "file_name",
    "landed_at",
    "activity_id",
    "athlete_id",
    "tenant_id",
    "whoop_user_id",
    "page_no",
    "window_start",
    "window_end",
]


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDING_TABLE)


def responses(landed: DataFrame, vendor: str, resources) -> DataFrame:
    """One row per distinct response of a vendor and resource(s).

    The vendor and resource filters reach the Parquet scan. Copies are rare,
    so bodies are not shuffled to remove them: the repeated ids are found from
    the id column alone (a small, partially aggregated shuffle), files whose id
    appears once pass straight through, and only the repeated files are
    deduplicated.
    """
    if isinstance(resources, str):
        resources = [resources]
    df = landed.where((F.col("vendor") == vendor) & F.col("resource").isin(list(resources)))
    repeated = df.groupBy("response_id").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1).select("response_id")
    once = df.join(repeated, "response_id", "left_anti")
    copies = df.join(repeated, "response_id", "left_semi").dropDuplicates(["response_id"])
    return once.unionByName(copies)


def unwrap_array(v: Column, wrappers=("data",)) -> Column:
    """A body that is a bare array, or an object wrapping one under the first present key."""
    candidates = [array_of(v)] + [array_of(field(v, k)) for k in wrappers]
    return F.coalesce(*candidates)


def raw_elements(body: Column, wrappers=("data",)) -> Column:
    """The elements of a body's array as their JSON text, exactly as written (numbers keep
    their form), in the same shape order as ``unwrap_array``."""
    candidates = [F.from_json(body, "array<string>")] + [
        F.from_json(F.get_json_object(body, f"$.{k}"), "array<string>") for k in wrappers
    ]
    return F.coalesce(*candidates)


# A variant holds 128 MiB and can be several times as large as its text. Bodies of at least
# this many bytes that give no variant may thus be sound.
LARGE_BODY = 16 << 20


def large_elements(body: Column, parsed: Column, wrappers=("data",)) -> Column:
    """The elements of a body's array for bodies too large for one variant, each parsed by itself.

    Null for all other bodies and for invalid JSON. Elements that are neither objects,
    numbers nor arrays come out as a JSON null.
    """
    each = F.transform(raw_elements(body, wrappers), lambda e: F.coalesce(parse(e), parse(F.lit("null"))))
    return F.when(parsed.isNull() & (F.octet_length(body) >= LARGE_BODY), each)


def explode_elements(df: DataFrame, body: str = "body", wrappers=("data",), keep_non_objects: bool = False) -> DataFrame:
    """One row per element of each response's array, with its 0-based ``position``.

    Adds ``element`` (variant), ``element_text`` (the element's JSON as written)
    and ``is_object``. Bodies of other shapes give no rows.
    """
    elements = F.coalesce(unwrap_array(F.col("_v"), wrappers), large_elements(F.col(body), F.col("_v"), wrappers))
    out = (
        df.withColumn("_v", parse(body))
        .withColumn("_raw", raw_elements(F.col(body), wrappers))
        .select("*", F.posexplode(elements).alias("position", "element"))
        .withColumn("element_text", F.try_element_at(F.col("_raw"), F.col("position") + 1))
        .drop("_v", "_raw", body)
        .withColumn("is_object", is_object("element"))
    )
    if not keep_non_objects:
        out = out.where("is_object")
    return out


def ndjson_lines(df: DataFrame, body: str = "body") -> DataFrame:
    """One row per non-blank line of each NDJSON body.

    ``line_no`` is the 0-based line index within the body; ``line`` is the text
    without surrounding whitespace; ``record`` is the parsed line (variant,
    null when the line is not valid JSON).
    """
    lines = df.select(
        "*", F.posexplode(F.split(F.col(body), "\n")).alias("line_no", "_line")
    ).drop(body)
    lines = lines.withColumn("line", F.regexp_replace("_line", r"^\s+|\s+$", "")).drop("_line")
    lines = lines.where(F.col("line") != "")
    return lines.withColumn("record", parse("line")).withColumn("is_object", is_object("record"))


def page_records(df: DataFrame, body: str = "body") -> DataFrame:
    """Wearable pages ``{records: [...], next_token | nextToken}`` to one row per record.

    Adds ``cursor`` (the page's next-page token, null on a final page),
    ``position`` and ``element``; keeps non-object elements flagged by ``is_object``.
    Pages with no record array still appear once with a null element, so the
    cursor of every page is known.
    """
    v = parse(body)
    paged = df.withColumn("_v", v).withColumn(
        "cursor",
        F.coalesce(field_text("_v", "next_token"), field_text("_v", "nextToken")),
    ).withColumn("parsed", F.col("_v").isNotNull())
    out = paged.select(
        "*", F.posexplode_outer(array_of(field("_v", "records"))).alias("position", "element")
    ).drop("_v", body)
    return out.withColumn("is_object", is_object("element"))
