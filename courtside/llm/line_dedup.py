"""Remove lines that repeat earlier lines of the corpus, exactly or nearly.

A line is the set of its words. Sets are ordered by how rare their words are in the
corpus, and only the rarest ones are posted: by prefix, position and size filters,
similar lines must meet there. A few bits of all its words go with each posting and rule
out most other pairs. The rest is verified by exact Jaccard similarity, and the later
line of each similar pair goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.near_duplicates import confirmed, meets
from courtside.llm.rarity import bucket_counts, prefixes, rarest_first
from courtside.llm.words import Texts, list_array, set_hashes, shingles, text_runs, with_fields, words
from courtside.session import configure, small_side, written
from courtside.sources.tables import read_table

# A line is compared word by word, so that one changed word costs one token.
TOKEN_WORDS = 1
MOST_BROADCAST_LINES = 500_000
# Bits of a bitmap for each word, at least; at most twice as many.
BITS_PER_WORD = 4


def _line_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text and number of each line that has words, the hashes of its words, and where each line's begin."""
    breaks = np.flatnonzero(texts.data == 10) + 1
    bounds = np.unique(np.concatenate([texts.bounds, breaks]))
    found = words(texts, bounds=bounds)
    text = np.searchsorted(texts.bounds, bounds[:-1], side="right") - 1
    number = np.arange(len(text)) - np.searchsorted(bounds, texts.bounds)[text]
    some = np.diff(found.first) > 0
    return text[some], number[some], shingles(found, TOKEN_WORDS)[0], np.append(found.first[:-1][some], found.first[-1])


def _bitmaps(sets: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A bitmap for each set, of 64-bit numbers, and where each set's begin.

    Each word flips one bit. So two sets differ in at least as many words as bits, and
    bitmaps of large sets do not fill up.
    """
    sizes = np.diff(first)
    width = 1 << np.maximum(np.ceil(np.log2(np.maximum(BITS_PER_WORD * sizes, 1))).astype(np.int64) - 6, 0)
    begin = np.concatenate([[0], np.cumsum(width)])
    at = np.repeat(64 * begin[:-1], sizes) + (sets & np.repeat(64 * width - 1, sizes).astype(np.uint64)).astype(np.int64)
    flipped = np.bincount(at, minlength=64 * begin[-1]) & 1
    return np.packbits(flipped.astype(bool), bitorder="little").view(np.int64), begin


def _lines(docs: DataFrame, similarity: float) -> DataFrame:
    """``(id, text_hash, line, node, size, bits, map, rare)`` per line; the last two only where a task meets a set first.

    ``rare`` holds the ``(word, ahead)`` postings. ``map`` is the line's bitmap and ``bits`` the same folded into 64 bits.
    """

    def tokens(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in text_runs(batch.column(0)):
            yield _line_words(texts)[2]

    counts = docs.sparkSession.sparkContext.broadcast(bucket_counts(docs.select("text"), tokens))
    posting = pa.struct([("word", pa.int64()), ("ahead", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for texts in text_runs(batch.column(2)):
                text, number, *found = _line_words(texts)
                sets, first = rarest_first(*found, counts.value)
                node = set_hashes(sets, first)
                maps, map_begin = _bitmaps(sets, first)
                bits = np.bitwise_xor.reduceat(maps, map_begin[:-1]) if len(maps) else maps
                values, begin, ahead = prefixes(sets, first, similarity)
                new = np.array([not (h in seen or seen.add(h)) for h in node.tolist()], bool)
                maps = maps[np.repeat(new, np.diff(map_begin))]
                map_begin = np.concatenate([[0], np.cumsum(np.diff(map_begin) * new)])
                own = np.repeat(new, np.diff(begin))
                begin = np.concatenate([[0], np.cumsum(np.diff(begin) * new)]).astype(np.int32)
                rare = pa.StructArray.from_arrays([pa.array(values[own].view(np.int64)), pa.array(ahead[own].astype(np.int32))], fields=list(posting))
                at = pa.array(text + texts.first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(at),
                        batch.column(1).take(at),
                        pa.array(number.astype(np.int32)),
                        pa.array(node.view(np.int64)),
                        pa.array(np.diff(first).astype(np.int32)),
                        pa.array(bits),
                        list_array(maps, map_begin, pa.int64()),
                        pa.ListArray.from_arrays(pa.array(begin), rare),
                    ],
                    ["id", "text_hash", "line", "node", "size", "bits", "map", "rare"],
                )

    rows = docs.select("id", F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, with_fields(rows, ["id", "text_hash"], "line int, node long, size int, bits long, map array<long>, rare array<struct<word: long, ahead: int>>"))


def _differ_little(pairs: DataFrame, maps: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` of lines that can be similar by all bits of their ``maps(node, size, map)``."""
    percent = round(similarity * 100)
    both = pairs.join(maps.toDF("a", "m", "x"), "a").join(maps.toDF("b", "n", "y"), "b")
    # Of sets that can be similar, one has at most twice the other's bits. The longer map folds into the length of the shorter.
    half = F.least(F.size("x"), F.size("y"))

    def folded(column: str) -> F.Column:
        halves = F.zip_with(F.slice(column, 1, half), F.slice(column, half + 1, half), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(column) > half, halves).otherwise(F.col(column))

    differ = F.aggregate(F.zip_with(folded("x"), folded("y"), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, n: total + n)
    return both.filter((100 + percent) * differ <= (100 - percent) * (F.col("m") + F.col("n"))).select("a", "b")


def _alike(similarity: float) -> F.Column:
    """Whether two lines ``x`` and ``y`` that share a posted word can be similar, by sizes, the word's position and their bits."""
    percent = round(similarity * 100)
    size_x, size_y = F.col("x.size"), F.col("y.size")
    differ = F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits")))
    return meets(size_x, size_y, F.least("x.ahead", "y.ahead"), similarity) & ((100 + percent) * differ <= (100 - percent) * (size_x + size_y))


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(id, text_hash, lines)``: the numbers (from 0) of lines in ``docs(id, text)`` that repeat an earlier line.

    Lines come in the order of ``id`` (null last), text hash and line number. A line
    goes if its word set equals that of an earlier line or reaches the Jaccard
    similarity with one, whether or not that line stays. Lines without words always stay.
    Rows equal in id and text count as one document. Documents that lose nothing are not listed.
    """
    lines = written(_lines(docs, similarity), "lines")
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", "line")
    firsts = written(lines.groupBy("node").agg(F.min(place).alias("place")), "first-lines")
    posted = lines.filter("size(rare) > 0").select("id", "node", "size", "bits", F.inline("rare"))
    # None of these is null. Saying so here keeps joins from adding filters, with which they would not share a shuffle.
    posted = posted.filter(" and ".join(f"{c} is not null" for c in ("node", "size", "bits", "word", "ahead")))

    maps = lines.filter("size(map) > 0").select("node", "size", "map").dropDuplicates(["node"])

    def later(pairs: DataFrame, known: DataFrame | None = None) -> DataFrame:
        """``node`` of the later line in each pair ``(a, b)`` that is similar, but for lines ``known`` to go."""
        ends = _differ_little(pairs, maps, similarity).join(firsts.toDF("a", "place_a"), "a").join(firsts.toDF("b", "place_b"), "b")
        swap = F.col("place_a") < F.col("place_b")
        pairs = ends.select(F.when(swap, F.col("b")).otherwise(F.col("a")).alias("a"), F.when(swap, F.col("a")).otherwise(F.col("b")).alias("b"))
        pairs = written(pairs if known is None else pairs.join(known.toDF("a"), "a", "left_anti"), "pairs")
        return confirmed(_line_texts(docs, firsts, pairs), pairs, TOKEN_WORDS, similarity).select(F.col("a").alias("node")).distinct()

    # First every line against an early one for each of its words. Both sides read the same columns, and so the same shuffled postings.
    dealt = posted.repartition("word")
    earliest = dealt.groupBy("word").agg(F.min_by(F.struct("id", "node", "size", "bits", "ahead"), "id").alias("y"))
    not_earlier = F.coalesce(F.col("x.id") >= F.col("y.id"), F.lit(True))
    leads = dealt.alias("x").join(earliest, "word").filter(not_earlier & (F.col("x.node") != F.col("y.node")) & _alike(similarity))
    ends = [F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")]
    leads = written(leads.select(*ends).distinct(), "pairs")
    gone = written(later(leads), "later-lines")

    # Then all other pairs in which a line is left that may have to go.
    marked = posted.join(small_side(gone.withColumn("gone", F.lit(True))), "node", "left").select("word", "node", "size", "bits", "ahead", "gone")
    left = F.col("x.gone").isNull() | F.col("y.gone").isNull()
    rest = marked.alias("x").join(marked.alias("y"), (F.col("x.word") == F.col("y.word")) & (F.col("x.node") < F.col("y.node")) & left & _alike(similarity))
    rest = written(rest.select(*ends).distinct().join(leads, ["a", "b"], "left_anti"), "pairs")
    gone = gone.unionByName(later(rest, gone)).withColumn("similar", F.lit(True))

    fate = firsts.join(gone, "node", "left").select("node", F.col("place").alias("first_place"), "similar")
    again = lines.select("id", "text_hash", "line", "node").join(fate, "node").filter(F.col("similar").isNotNull() | (place != F.col("first_place")))
    return again.groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def _line_texts(docs: DataFrame, firsts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(node, text)`` of every line in the pairs, from its first occurrence."""
    members = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = written(firsts.join(members, "node", "left_semi").select("node", "place.id", "place.text_hash", "place.line"), "compared-lines")
    at = wanted.groupBy("id", "text_hash").agg(F.collect_list(F.struct("node", "line")).alias("wanted"))
    at = F.broadcast(at) if wanted.count() <= MOST_BROADCAST_LINES else at
    keyed = docs.select("id", "text", F.xxhash64("text").alias("text_hash"))
    same = keyed["id"].eqNullSafe(at["id"]) & (keyed["text_hash"] == at["text_hash"])
    split = keyed.join(at, same).select(F.split("text", "\n").alias("all_lines"), F.explode("wanted").alias("one"))
    return written(split.select("one.node", F.get("all_lines", F.col("one.line")).alias("text")), "compared-texts")


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", similarity: float = 0.8) -> DataFrame:
    """``docs`` with repeated lines cut out of ``text`` (see :func:`repeated_lines`); all other columns and rows stay as they are."""
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_column).alias("id"), F.xxhash64("text").alias("text_hash"))
    gone = repeated_lines(docs.select(F.col(id_column).alias("id"), "text"), similarity).toDF("gone_id", "gone_hash", "lines")
    joined = keyed.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("text_hash") == F.col("gone_hash")), "left")
    left = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    return joined.withColumn("row", F.col("row").withField("text", text)).select("row.*")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per stored document: its number of lines and the numbers of those that repeat earlier lines of the corpus."""
    configure(spark)
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    keyed = docs.select("id", F.xxhash64("text").alias("text_hash"), F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
    gone = repeated_lines(docs).toDF("gone_id", "gone_hash", "lines")
    joined = keyed.join(gone, F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("text_hash") == F.col("gone_hash")), "left")
    removed = F.coalesce("lines", F.array().cast("array<int>"))
    return joined.select(F.col("id").alias("doc_id"), "n_lines", F.size(removed).alias("n_removed"), removed.alias("removed_lines"))
