"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import written


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected links ``(a, b)``; the component is its smallest node.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours, then its smaller ones, to its smallest neighbour. The number of
    links never grows, paths shrink by half, and each step is a grouped minimum
    and a join, so no component has to fit in one task. Null ends and links of a
    node to itself add nothing.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = written(edges, "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(larger.filter("a <> b").distinct(), "links")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = edges.join(least, "a")
        edges = smaller.select("a", F.col("m").alias("b")).unionByName(smaller.select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = written(edges.filter("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select("b", "b").distinct().toDF("node", "component"))
