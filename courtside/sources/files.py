"""Readers for exported and vendor files on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions import array_of, is_object, parse
from courtside.sources.landed import large_elements


def read_json_export(spark: SparkSession, path: str) -> DataFrame:
    """One row per element of each JSON-array file under ``path``, with file and position.

    Each file is read whole (an array is not splittable), parsed once, and
    exploded inside its task. Non-object elements and unparsable files give
    no rows. Columns: file, position, record (variant), record_text.
    """
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file"), "value")
    elements = F.coalesce(array_of("_v"), large_elements(F.col("value"), F.col("_v"), wrappers=()))
    parsed = files.withColumn("_v", parse("value")).select(
        "file",
        F.from_json("value", "array<string>").alias("_raw"),
        F.posexplode(elements).alias("position", "record"),
    )
    return parsed.where(is_object("record")).select(
        "file", "position", "record", F.try_element_at("_raw", F.col("position") + 1).alias("record_text")
    )


def read_ndjson(spark: SparkSession, path: str) -> DataFrame:
    """One row per non-blank line of newline-delimited JSON files, with file and line position.

    Lines are read with the splittable text source; the position orders lines
    within a file by the byte offset of their block and the row order inside
    it. Columns: file, block_start, line, record (variant, null when the line
    is not JSON), is_object.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.regexp_replace("value", r"^\s+|\s+$", "").alias("line"),
    )
    lines = lines.where(F.col("line") != "")
    return lines.withColumn("record", parse("line")).withColumn("is_object", is_object("record"))
