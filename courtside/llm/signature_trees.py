"""Join documents on the Jaccard similarity of their word n-grams, by signature trees.

A document is a set of n-grams and has a bitmap with a few bits for each of them. Similar
sets must share one of their rarest n-grams, so sets meet only there. Most links come from
comparing each set with one other that it meets.

Sets that meet the same other one most often, their lead, form a signature tree: a node holds the OR of its children's bitmaps and the
range of their sizes. Trees that meet are traversed together from their roots, and each with itself.
A pair of nodes goes no further when even the largest possible overlap of a set in one with a
set in the other is too small, or when the first links already connect all their sets. What
reaches the leaves is verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.components import components
from courtside.llm.near_duplicates import confirmed, meets, node_texts
from courtside.llm.rarity import bucket_counts, prefixes, rarest_first
from courtside.llm.words import set_hashes, shingles, text_runs, with_fields, words
from courtside.session import configure, written
from courtside.sources.tables import read_table

# Children of a tree node, as a power of two.
FAN_OUT_BITS = 4
# Bits of a bitmap for each n-gram, at least; at most twice as many.
BITS_PER_GRAM = 16
# What a node says of its sets: least and most n-grams, how many more n-grams than bits a set has at most, their first and last component, all bits.
_SUMMARY = ["least", "most", "spare", "low", "high", "bits"]


def _bitmap(grams: np.ndarray) -> bytes:
    """One bit for each n-gram, by the low bits of its hash, so that a bitmap folds into one half as long."""
    bits = np.zeros(max(64, BITS_PER_GRAM << (len(grams) - 1).bit_length()), bool)
    bits[(grams & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _gram_sets(docs: DataFrame, gram_words: int, similarity: float) -> DataFrame:
    """``(id, text_hash, size, node, spare, bits, rare)`` per row; the last two only where a task meets a set for the first time.

    ``node`` is the set's hash, null for texts without words. ``rare`` lists the rarest n-grams, by which similar
    sets must meet, and how many n-grams lie from each on.
    """

    def grams(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in text_runs(batch.column(0)):
            yield shingles(words(texts), gram_words)[0]

    counts = docs.sparkSession.sparkContext.broadcast(bucket_counts(docs.select("text"), grams))
    posting = pa.struct([("gram", pa.int64()), ("ahead", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for texts in text_runs(batch.column(2)):
                sets, first = rarest_first(*shingles(words(texts), gram_words), counts.value)
                sizes, node = np.diff(first), set_hashes(sets, first)
                new = np.array([n > 0 and not (h in seen or seen.add(h)) for n, h in zip(sizes.tolist(), node.tolist())], bool)
                values, begin, ahead = prefixes(sets, first, similarity)
                own = np.repeat(new, np.diff(begin))
                begin = np.concatenate([[0], np.cumsum(np.diff(begin) * new)])
                rare = pa.StructArray.from_arrays([pa.array(values[own].view(np.int64)), pa.array(ahead[own])], fields=list(posting))
                bits = [_bitmap(sets[a:b]) if n else None for a, b, n in zip(first[:-1].tolist(), first[1:].tolist(), new.tolist())]
                ones = [int.from_bytes(b).bit_count() if b else 0 for b in bits]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        batch.column(1).slice(texts.first, len(texts)),
                        pa.array(sizes, pa.int64()),
                        pa.array(node.view(np.int64), pa.int64(), mask=sizes == 0),
                        pa.array(sizes - ones, pa.int64()),
                        pa.array(bits, pa.binary()),
                        pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), rare),
                    ],
                    ["id", "text_hash", "size", "node", "spare", "bits", "rare"],
                )

    rows = docs.select("id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, with_fields(rows, ["id", "text_hash"], "size long, node long, spare long, bits binary, rare array<struct<gram: long, ahead: long>>"))


def _bit_rows(bits: pa.Array) -> np.ndarray:
    """Equally long bitmaps as one row of 64-bit numbers each."""
    return np.frombuffer(b"".join(bits.to_pylist()), np.uint64).reshape(len(bits), -1)


def _parents(nodes: DataFrame) -> DataFrame:
    """Each node of ``nodes(path, key, children)`` summed up as a child of the level above."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.bitwise_or.reduce(_bit_rows(one.values)).tobytes() for one in batch.column("bits")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bits, pa.binary())], batch.schema.names)

    ranges = [pick(f"children.{name}").alias(name) for name, pick in zip(_SUMMARY, (F.array_min, F.array_max, F.array_max, F.array_min, F.array_max))]
    flat = nodes.select("path", "key", *ranges, F.col("children.bits").alias("bits"))
    return flat.mapInArrow(run, with_fields(flat, flat.columns[:-1], "bits binary"))


def _root() -> list[F.Column]:
    """What the sets of one tree share: their lead, and the length of their bitmaps by their size."""
    return [F.col("lead"), F.length(F.bin(F.col("size") - 1)).alias("width")]


def _trees(sets: DataFrame) -> list[DataFrame]:
    """The levels ``(path, key, children)`` of the trees over ``sets(node, lead, component, size, spare, bits)``, from the roots down.

    Below its root, each level splits the sets of a tree by further bits of their hashes.
    """
    largest = sets.groupBy(*_root()).count().agg(F.max("count")).first()[0] or 1
    depth = max(1, ceil(log2(largest) / FAN_OUT_BITS))
    summary = [F.col(c).alias(name) for c, name in zip(("size", "size", "spare", "component", "component", "bits"), _SUMMARY)]
    below = sets.select(F.struct(*_root(), "node").alias("path"), F.col("node").alias("key"), *summary)
    levels = []
    for level in reversed(range(depth)):
        digits = F.col("path.node").bitwiseAND(F.lit((1 << FAN_OUT_BITS * level) - 1).cast("long"))
        parent = F.struct("path.lead", "path.width", digits.alias("node")).alias("path")
        grouped = below.groupBy(parent).agg(F.collect_list(F.struct("key", *_SUMMARY)).alias("children"))
        levels.append(written(grouped.select("path", F.xxhash64("path").alias("key"), "children"), "tree-level"))
        below = _parents(levels[-1])
    return levels[::-1]


def _possible(pairs: DataFrame, level: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` of children of the given pairs of nodes that can hold similar sets."""
    percent = round(similarity * 100)

    def sides(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        children = column.flatten()
        numbers = np.stack([children.field(name).to_numpy() for name in ("key", *_SUMMARY[:-1])])
        ends = np.cumsum(column.value_lengths().to_numpy()).tolist()
        for a, b in zip([0, *ends], ends):
            yield numbers[:, a:b], _bit_rows(children.field("bits").slice(a, b - a))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for itself, *both in zip(batch.column(0).to_pylist(), sides(batch.column(1)), sides(batch.column(2))):
                (x, bits_x), (y, bits_y) = sorted(both, key=lambda side: side[1].shape[1])
                key_x, least_x, most_x, spare, low_x, high_x = x[:, :, None]
                key_y, least_y, most_y, spare_y, low_y, high_y = y
                if bits_x.shape[1] < bits_y.shape[1]:  # fold the longer bitmaps; what they have to spare no longer holds
                    bits_y = np.bitwise_or.reduce(bits_y.reshape(len(bits_y), -1, bits_x.shape[1]), axis=1)
                else:
                    spare = np.minimum(spare, spare_y)
                common = np.stack([np.bitwise_count(row & bits_y).sum(axis=1, dtype=np.int64) for row in bits_x]) + spare
                common = np.minimum(common, np.minimum(most_x, most_y))
                keep = (100 + percent) * common >= percent * (least_x + least_y)
                keep &= np.minimum(low_x, low_y) < np.maximum(high_x, high_y)
                if itself:
                    keep &= key_x <= key_y
                i, j = np.nonzero(keep)
                found.append(np.stack([x[0, i], y[0, j]]))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))), ["a", "b"])

    x, y = (level.select(F.col("key").alias(end), F.col("children").alias(side)) for end, side in (("a", "x"), ("b", "y")))
    both = pairs.join(x, "a").join(y, "b").select((F.col("a") == F.col("b")).alias("itself"), "x", "y")
    return written(both.mapInArrow(run, "a long, b long"), "node-pairs")


def similar_groups(docs: DataFrame, gram_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``(id, n_grams, component_id)`` per row of ``docs(id, text)``: its number of word n-grams and the smallest id linked with it.

    Two texts are linked when their sets of ``gram_words`` consecutive words have at least this Jaccard similarity;
    links chain. Words are split at ASCII white space and compared without ASCII case. A text with fewer words has its
    whole word sequence as its one n-gram. Null texts and texts without words are linked with nothing. Rows that repeat
    an id are judged by their own text; a null id never names a group unless all its rows have none.
    """
    found = written(_gram_sets(docs, gram_words, similarity), "gram-sets")
    one = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).alias("one")
    nodes = written(found.filter("node is not null").groupBy("node").agg(one).select("node", "one.id", "one.text_hash"), "nodes")

    posted = found.filter("size(rare) > 0").select("node", "size", F.inline("rare"))
    post = F.min(F.struct("node", "size", "ahead")).alias("low")
    several = posted.groupBy("gram").agg(post, F.max("node").alias("high")).filter("low.node < high").select("gram", "low")
    shared = written(posted.join(several, "gram").dropDuplicates(["gram", "node"]), "shared-grams")

    # Each set against one other, of those that stand for an n-gram the one that it meets most often.
    fits = meets(F.col("size"), F.col("low.size"), F.least("ahead", "low.ahead"), similarity)
    often = shared.filter((F.col("node") != F.col("low.node")) & fits).groupBy("node", "low.node").count().toDF("a", "b", "times")
    leads = written(often.groupBy("a").agg(F.max_by("b", F.struct("times", "b")).alias("b")), "leads")
    texts = node_texts(docs, nodes, leads.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    links = confirmed(texts, leads, gram_words, similarity)

    # Then the trees of all sets that still meet one of another component.
    placed = shared.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("gram").agg(F.min("component").alias("first"), F.max("component").alias("last")).filter("first < last")
    met = placed.select("gram", "node", "size", "ahead", "component").join(mixed, "gram", "left_semi")
    times = shared.groupBy("node", F.col("low.node").alias("lead")).count()
    met = written(met.join(times.groupBy("node").agg(F.max_by("lead", F.struct("count", "lead")).alias("lead")), "node"), "met")
    bitmaps = found.filter("bits is not null").select("node", "spare", "bits").dropDuplicates(["node"])
    levels = _trees(written(met.select("node", "lead", "component", "size").distinct().join(bitmaps, "node"), "tree-sets"))
    parts = [F.min("component").alias("first"), F.max("component").alias("last"), F.min("size").alias("size"), F.max("ahead").alias("ahead")]
    top = F.xxhash64(F.struct("lead", "width", F.lit(0).cast("long").alias("node"))).alias("key")
    roots = met.groupBy("gram", *_root()).agg(*parts).select("gram", top, "first", "last", "size", "ahead")
    can_meet = meets(F.col("x.size"), F.col("y.size"), F.least("x.ahead", "y.ahead"), similarity)
    apart = F.least("x.first", "y.first") < F.greatest("x.last", "y.last")
    both = roots.alias("x").join(roots.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.key") <= F.col("y.key")) & apart & can_meet)
    pairs = written(both.select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct(), "node-pairs")
    for level in levels:
        pairs = _possible(pairs, level, similarity)
    texts = node_texts(docs, nodes, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    groups = components(links.unionByName(confirmed(texts, pairs, gram_words, similarity)))

    placed = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    named = placed.join(least, "component").select("node", "component_id")
    linked = found.filter("node is not null").join(named, "node").select("id", F.col("size").alias("n_grams"), "component_id")
    return linked.unionByName(found.filter("node is null").select("id", F.col("size").alias("n_grams"), F.col("id").alias("component_id")))


def document_links(spark: SparkSession, root: str, gram_words: int = 4, similarity: float = 0.85) -> DataFrame:
    """Groups of stored documents that are linked by the similarity of their four-word n-grams."""
    configure(spark)
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return similar_groups(docs, gram_words, similarity).select(F.col("id").alias("doc_id"), F.col("n_grams").alias("n_shingles"), "component_id")
