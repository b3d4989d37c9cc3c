"""Stored tables, one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "tracker_stats",
    "lift_sets",
    "athlete_profiles",
    "wearable_records",
)
REFERENCE_TABLES = ("wearable_links", "roster_cohort", "athlete_identity", "roster_sheet")
LANDING_TABLE = "landed_responses"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; columns are pruned and filters pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
