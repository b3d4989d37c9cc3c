"""Near-duplicate documents by MinHash signatures posted in an inverted index.

Each distinct shingle set gets a signature of ``COORDINATES`` minimum hashes. Sets
are posted under every coordinate-value pair, and two sets are compared only when
they agree on at least ``match_threshold`` coordinates. Such a pair must agree
on one of its ``COORDINATES - match_threshold + 1`` rarest pairs, so only these are
merged; common values are skipped. Links are confirmed on the full shingle sets.

Large groups of copies stay cheap. Equal sets are one node. Each set is first
compared with the most typical set that it shares a posting list with. After that,
only sets are compared that are not yet in the same component and share one of
their rarest shingles, as similar sets must.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from courtside.llm.components import components
from courtside.llm.rarity import bucket_counts, prefixes, rarest_first
from courtside.llm.words import list_array, set_hashes, shingles, sorted_sets, text_runs, words
from courtside.session import configure, small_side, written
from courtside.sources.tables import read_table

COORDINATES = 32
# Chance that a pair just at the similarity threshold agrees on fewer coordinates than required.
MISS = 1e-6
_SEEDS = np.random.default_rng(7).integers(0, 1 << 63, (2, COORDINATES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def match_threshold(similarity: float, coordinates: int = COORDINATES, miss: float = MISS) -> int:
    """Coordinates on which sets of this Jaccard similarity agree, but for a chance of ``miss``."""
    below = 0.0
    for k in range(coordinates + 1):
        below += comb(coordinates, k) * similarity**k * (1 - similarity) ** (coordinates - k)
        if below > miss:
            return max(k, 1)
    return coordinates


def _signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The minimum of each hash over each set, as 32-bit numbers; every set must have values."""
    out = np.empty((len(first) - 1, COORDINATES), np.uint32)
    for k, (flip, factor) in enumerate(_SEEDS.T):
        out[:, k] = np.minimum.reduceat((values ^ flip) * factor, first[:-1]) >> np.uint64(32)
    return out


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(id, text_hash, n_shingles, node, signature)`` for ``docs(id, text)``; ``node`` is the set's hash, null for texts without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column(2)):
                values, first = sorted_sets(*shingles(words(texts), shingle_words))
                sizes = np.diff(first)
                some = sizes > 0
                signed = np.zeros((0, COORDINATES), np.uint32)
                if some.any():
                    signed = _signatures(values, np.append(first[:-1][some], first[-1]))
                at = np.concatenate([[0], np.cumsum(some)]) * COORDINATES
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        batch.column(1).slice(texts.first, len(texts)),
                        pa.array(sizes, pa.int64()),
                        pa.array(set_hashes(values, first).view(np.int64), pa.int64(), mask=~some),
                        list_array(signed.reshape(-1).view(np.int32), at, pa.int32()),
                    ],
                    ["id", "text_hash", "n_shingles", "node", "signature"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    hashed = docs.select("id", F.xxhash64("text").alias("text_hash"), "text")
    return hashed.mapInArrow(run, f"id {kind}, text_hash long, n_shingles long, node long, signature array<int>")


def node_texts(docs: DataFrame, nodes: DataFrame, members: DataFrame) -> DataFrame:
    """``(node, text)`` for every ``node`` of ``members``, from the document that stands for it."""
    wanted = small_side(written(nodes.join(members, "node", "left_semi").select("node", "id", "text_hash"), "compared"))
    keyed = docs.select("id", "text", F.xxhash64("text").alias("text_hash"))
    same = keyed["id"].eqNullSafe(wanted["id"]) & (keyed["text_hash"] == wanted["text_hash"])
    return written(keyed.join(wanted, same).select("node", "text"), "compared-texts")


def _rare_shingles(texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """``(node, shingle, ahead)``: the rarest shingles of each text, by which similar ones must meet, and how many lie from each on."""

    def tokens(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in text_runs(batch.column(0)):
            yield shingles(words(part), shingle_words)[0]

    counts = texts.sparkSession.sparkContext.broadcast(bucket_counts(texts.select("text"), tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_runs(batch.column(1)):
                found = rarest_first(*shingles(words(part), shingle_words), counts.value)
                values, first, ahead = prefixes(*found, similarity)
                node = batch.column(0).slice(part.first, len(part)).to_numpy()
                columns = [np.repeat(node, np.diff(first)), values.view(np.int64), ahead]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "shingle", "ahead"])

    return texts.select("node", "text").mapInArrow(run, "node long, shingle long, ahead long")


def confirmed(texts: DataFrame, pairs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose full shingle sets reach the Jaccard similarity, from ``texts(node, text)``."""
    percent = round(similarity * 100)

    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        for texts in text_runs(column):
            values, first = sorted_sets(*shingles(words(texts), shingle_words))
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                yield values[a:b]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(sets(batch.column(2)), sets(batch.column(3))):
                small, large = (x, y) if len(x) <= len(y) else (y, x)
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                common = int((large[at] == small).sum())
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    both = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
    return written(both.select("a", "b", "x", "y").mapInArrow(run, "a long, b long"), "links")


def _posted(nodes: DataFrame, matches: int) -> DataFrame:
    """``(value, node, size, weight, marks)``: each set under its rarest coordinate-value pairs that other sets have too.

    ``weight`` counts the postings under all of a set's pairs. In a group of edited
    copies it is largest for the text that most of them come from.
    ``marks`` holds one byte per coordinate: sets that agree on a coordinate have the same mark.
    """
    listed = nodes.select("node", F.posexplode("signature").alias("coordinate", "value")).select(
        "node", F.shiftleft(F.col("coordinate").cast("long"), 32).bitwiseOR(F.col("value").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("value")
    )
    shared = listed.groupBy("value").agg(F.count("*").alias("posts")).filter("posts > 1")
    own = W.partitionBy("node")
    ranked = (
        listed.join(shared, "value")
        .withColumn("rank", F.row_number().over(own.orderBy("posts", "value")))
        .withColumn("alone", F.lit(COORDINATES) - F.count("*").over(own))
        .withColumn("weight", F.sum("posts").over(own))
        .filter(F.col("alone") + F.col("rank") <= COORDINATES - matches + 1)
    )
    marks = F.transform("signature", lambda v: v.bitwiseAND(F.lit(127)).cast("byte"))
    return ranked.select("node", "value", "weight").join(nodes.select("node", F.col("n_shingles").alias("size"), marks.alias("marks")), "node")


def _agree(matches: int, similarity: float) -> F.Column:
    """Whether two posted sets can be similar: by their sizes, and by the coordinates they agree on."""
    same = F.aggregate(F.zip_with("x.marks", "y.marks", lambda p, q: (p == q).cast("int")), F.lit(0), lambda s, v: s + v)
    percent = round(similarity * 100)
    return (100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size")) & (same >= matches)


def meets(m: F.Column, n: F.Column, ahead: F.Column, similarity: float) -> F.Column:
    """Whether sets of sizes ``m`` and ``n`` can be similar if the first token that they share has this many from it on."""
    percent = round(similarity * 100)
    return (100 + percent) * ahead >= percent * (m + n)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of word shingles have at least this Jaccard similarity.

    ``docs`` has ``id`` (a number) and ``text``. Returns one row per input row:
    ``id``, ``text_hash``, ``n_shingles`` (size of the set), ``component_id`` (smallest
    id reachable over links, the row's own included), ``kept`` (whether that is the
    row's own id) and ``first`` (whether its text is also the first under that id).
    Words are split at ASCII white space and compared without ASCII case. A text
    with fewer words than a shingle has its whole word sequence as its one shingle.
    Null texts and texts without words are linked with nothing and kept. Rows that
    repeat an id are judged by their own text; a null id never names a component
    unless all its members have none.
    """
    matches = match_threshold(similarity)
    found = written(shingle_sets(docs, shingle_words), "shingle-sets")
    distinct = found.filter("node is not null").groupBy("node")
    nodes = distinct.agg(F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("one"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
    nodes = written(nodes.select("node", "one.id", "one.text_hash", "n_shingles", "signature"), "nodes")
    posted = written(_posted(nodes, matches), "postings")

    # One comparison per set: with the heaviest similar-looking set among the heaviest ones of its posting lists.
    post = F.struct("weight", "node", "size", "marks")
    heaviest = posted.groupBy("value").agg(F.max(post).alias("y"))
    leads = (
        posted.select("value", post.alias("x"))
        .join(heaviest, "value")
        .filter(F.col("x.node") != F.col("y.node"))
        .filter(_agree(matches, similarity))
        .groupBy(F.col("x.node").alias("a"))
        .agg(F.max(F.struct("y.weight", "y.node")).alias("y"))
        .select("a", F.col("y.node").alias("b"))
    )
    leads = written(leads, "leads")
    texts = node_texts(docs, nodes, leads.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    links = confirmed(texts, leads, shingle_words, similarity)
    groups = components(links)

    # Then the sets that still look like one of another component, wherever they share a rare shingle.
    post = F.struct("node", "size", "marks", F.coalesce("component", "node").alias("component"))
    placed = posted.join(groups, "node", "left").select("value", post.alias("x"))
    split = placed.groupBy("value").agg(F.min("x.component").alias("low"), F.max("x.component").alias("high")).filter("low < high")
    lists = written(placed.join(split, "value", "left_semi"), "split-lists")
    x, y = lists.alias("p"), lists.select(F.col("value").alias("other"), F.col("x").alias("y")).alias("q")
    alike = (F.col("x.component") != F.col("y.component")) & _agree(matches, similarity)
    unsure = written(x.join(y, (F.col("value") == F.col("other")) & alike, "left_semi").select("x").dropDuplicates(["x"]), "unsure")
    texts = node_texts(docs, nodes, unsure.select("x.node"))
    rare = _rare_shingles(texts, shingle_words, similarity).join(unsure.withColumn("node", F.col("x.node")), "node").select("node", "shingle", "ahead", "x")
    rare = written(rare, "rare-shingles")
    # Most links of a large group are found by comparing each set with one other per shingle, and most of the others
    # between sets that agree on as many coordinates as similar ones do on average. The last round leaves nothing out.
    for least_matches in (None, round(similarity * COORDINATES), matches):
        own = F.struct("x.node", "x.size", "x.marks", F.coalesce("component", "node").alias("component"))
        current = rare.join(groups, "node", "left").select("shingle", "ahead", own.alias("x"))
        if least_matches is None:
            chosen = current.groupBy("shingle").agg(F.min_by("x", F.xxhash64("x.node")).alias("y"))
            looks = alike
        else:
            chosen = current.select("shingle", F.col("ahead").alias("ahead_y"), F.col("x").alias("y"))
            looks = (F.col("x.node") > F.col("y.node")) & meets(F.col("x.size"), F.col("y.size"), F.least("ahead", "ahead_y"), similarity)
            looks = looks & (F.col("x.component") != F.col("y.component")) & _agree(least_matches, similarity)
        pairs = current.alias("p").join(chosen.withColumnRenamed("shingle", "other").alias("q"), (F.col("shingle") == F.col("other")) & looks)
        pairs = written(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), "pairs")
        links = links.unionByName(confirmed(texts, pairs, shingle_words, similarity))
        groups = components(links)

    placed = nodes.select("node", "id", "text_hash").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.groupBy("component").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).alias("one"))
    named = placed.join(least, "component").select("node", F.col("one.id").alias("component_id"), F.col("one.text_hash").alias("first_hash"))
    linked = found.filter("node is not null").join(named, "node").select("id", "text_hash", "n_shingles", "component_id", "first_hash")
    alone = found.filter("node is null").select("id", "text_hash", "n_shingles", F.col("id").alias("component_id"), F.col("text_hash").alias("first_hash"))
    kept = F.col("id").eqNullSafe(F.col("component_id"))
    return linked.unionByName(alone).select("*", kept.alias("kept"), (kept & (F.col("text_hash") == F.col("first_hash"))).alias("first")).drop("first_hash")


def one_of_each(docs: DataFrame, id_column: str = "doc_id", shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the smallest id stays.

    Of rows that repeat that id, the one with the smallest text hash stays, and of
    rows equal in id and text any one. Rows without words all stay, but repeated ones.
    """
    groups = near_duplicates(docs.select(F.col(id_column).alias("id"), "text"), shingle_words, similarity)
    first = written(groups.filter("first").groupBy("id", "text_hash").agg(F.count("*").alias("rows")), "first-documents")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_column).alias("row_id"), F.xxhash64("text").alias("row_hash"))
    stay = rows.join(small_side(first), F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash")), "left_semi")
    if not first.filter("rows > 1").isEmpty():
        stay = stay.dropDuplicates(["row_id", "row_hash"])
    return stay.select("row.*")


def document_groups(spark: SparkSession, root: str, shingle_words: int = 2, similarity: float = 0.8) -> DataFrame:
    """Near-duplicate groups of the stored documents, on shingles of two words."""
    configure(spark)
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_duplicates(docs, shingle_words, similarity).select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")
