"""Spread rows over shards with a consistent-hash ring whose shards have bounded loads.

Every shard owns many points on a ring of cells. A row hashes to a cell and
belongs to the shard of the next point clockwise. A shard takes no more than its
capacity; rows beyond it continue clockwise to the next free place. Capacities
add up to the number of rows, so shards differ by one row at most, while only
the few rows above a shard's capacity leave the shard that their hash names.

The ring has a fixed number of cells. All decisions about overflow are made on
per-cell row counts with window functions; rows themselves are only numbered
within their own cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from courtside.session import configure, written
from courtside.sources.tables import read_table

CELLS = 1 << 16
POINTS_PER_SHARD = 256


def ring(spark: SparkSession, shards: int, points: int = POINTS_PER_SHARD) -> DataFrame:
    """``(cell, home)``: the shard of the first point at or after each cell, clockwise.

    A shard's points depend on its number alone, so one more shard only takes cells over.
    """
    owned = (
        spark.range(shards * points)
        .select((F.col("id") % shards).cast("int").alias("home"), F.expr(f"id div {shards}").alias("point"))
        .groupBy(F.pmod(F.xxhash64(F.lit("point"), "home", "point"), F.lit(CELLS)).alias("cell"))
        .agg(F.min("home").alias("owner"))
    )
    ahead = W.orderBy(F.desc("cell")).rowsBetween(W.unboundedPreceding, 0)
    whole = W.orderBy("cell").rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    return (
        spark.range(CELLS)
        .withColumnRenamed("id", "cell")
        .join(owned, "cell", "left")
        .select(
            "cell",
            F.coalesce(F.last("owner", ignorenulls=True).over(ahead), F.first("owner", ignorenulls=True).over(whole)).alias("home"),
        )
    )


def overflow_plan(counts: DataFrame, shards: int, points: int = POINTS_PER_SHARD) -> DataFrame:
    """What each cell keeps and passes on, from ``(cell, n)`` row counts.

    Per cell: ``home`` shard; ``keep`` rows that stay and ``keep_slot``, the shard
    slot of the first; ``passed``, the ring-wide number of its first overflowing
    row; ``free`` places its shard offers here to overflowing rows, ``free_slot``
    the slot of the first and ``place`` its ring-wide number. An overflowing row
    takes the place numbered like itself, counted from the point on the ring
    where no row is waiting.
    """
    all_cells = W.partitionBy()
    shard = W.partitionBy("home")
    shard_run = shard.orderBy("cell").rowsBetween(W.unboundedPreceding, 0)
    ring_run = W.orderBy("cell").rowsBetween(W.unboundedPreceding, 0)
    share = lambda upto, total, part: F.expr(f"coalesce(cast({part} as decimal(38,0)) * {upto} div {total}, 0L)")
    cells = (
        ring(counts.sparkSession, shards, points)
        .join(counts, "cell", "left")
        .withColumn("n", F.coalesce("n", F.lit(0)))
        .withColumn("total", F.sum("n").over(all_cells))
        .withColumn("load", F.sum("n").over(shard))
        .withColumn("shard_cells", F.count("*").over(shard))
        .withColumn("capacity", F.expr(f"total div {shards} + if(home < total % {shards}, 1, 0)"))
        .withColumn("kept", F.least("load", "capacity"))
        .withColumn("spare", F.col("capacity") - F.col("kept"))
        .withColumn("n_run", F.sum("n").over(shard_run))
        .withColumn("i_run", F.count("*").over(shard_run))
        .withColumn("n_before", F.col("n_run") - F.col("n"))
        .withColumn("i_before", F.col("i_run") - 1)
        .withColumn("keep_slot", share("n_before", "nullif(load, 0)", "kept"))
        .withColumn("keep", share("n_run", "nullif(load, 0)", "kept") - F.col("keep_slot"))
        .withColumn("free_before", share("i_before", "shard_cells", "spare"))
        .withColumn("free", share("i_run", "shard_cells", "spare") - F.col("free_before"))
        .withColumn("over", F.col("n") - F.col("keep"))
        .withColumn("over_run", F.sum("over").over(ring_run))
        .withColumn("free_run", F.sum("free").over(ring_run))
        .withColumn("start", F.least(F.lit(0), F.min(F.col("over_run") - F.col("free_run")).over(all_cells)))
        .withColumn("overflow", F.sum("over").over(all_cells))
    )
    return cells.select(
        "cell", "home", "keep", "keep_slot", "free", "overflow",
        (F.col("over_run") - F.col("over") - F.col("start")).alias("passed"),
        (F.col("kept") + F.col("free_before")).alias("free_slot"),
        (F.col("free_run") - F.col("free")).alias("place"),
    )


def assign_shards(rows: DataFrame, key: list[str], shards: int, points: int = POINTS_PER_SHARD) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within the shard).

    ``key`` names the columns that place a row on the ring; nulls are a value like
    any other. Rows equal in all key columns share a cell and are numbered in an
    arbitrary order. Existing columns named ``shard`` or ``slot`` are replaced.
    An empty table gives an empty result.
    """
    rows = rows.drop("shard", "slot")
    cols = [F.col(f"`{c}`") for c in rows.columns]
    place = F.xxhash64(F.lit("row"), *[F.col(f"`{c}`") for c in key])
    placed = rows.select(F.struct(*cols).alias("row"), place.alias("spot"), F.pmod(place, F.lit(CELLS)).alias("cell"))
    plan = written(overflow_plan(placed.groupBy("cell").agg(F.count("*").alias("n")), shards, points), "shard-plan")
    numbered = placed.withColumn("rank", F.row_number().over(W.partitionBy("cell").orderBy("spot")) - 1)
    # The plan has one row for each of the ring's fixed number of cells.
    sent = numbered.join(F.broadcast(plan), "cell").withColumn(
        "place", F.when(F.col("rank") >= F.col("keep"), (F.col("passed") + F.col("rank") - F.col("keep")) % F.col("overflow"))
    )
    stay = sent.filter("place is null").select("row", F.col("home").alias("shard"), (F.col("keep_slot") + F.col("rank")).alias("slot"))
    places = plan.filter("free > 0").select(
        F.col("home").alias("shard"), "free_slot", F.posexplode(F.expr("sequence(place, place + free - 1)")).alias("i", "place")
    )
    move = sent.filter("place is not null").select("row", "place").join(
        places.select("place", "shard", (F.col("free_slot") + F.col("i")).alias("slot")), "place"
    )
    return stay.unionByName(move.select("row", "shard", "slot")).select("row.*", "shard", F.col("slot").cast("long").alias("slot"))


def shard_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """The documents' shards: equal row counts, sizes in bytes and a checksum of each text for audits."""
    configure(spark)
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, ["doc_id", "text_crc32"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
