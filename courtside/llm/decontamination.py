"""Find benchmark items inside documents by SimHash fingerprints of word windows.

An item gets a fingerprint for each of its windows of ``WINDOW`` words, a document
for every ``WINDOW``-th one. Wherever an item of at least ``2 * WINDOW - 1`` words
stands in a document, one of the document's windows lies wholly inside it. Windows
match within ``RADIUS`` differing bits: fingerprints that close agree on one of
``RADIUS + 1`` blocks, so a join on blocks finds them all. The passage of the item's
length around each match is then compared with the item on weighted word shingles.
Shorter items are looked up word for word at every place of a document.

Everything is DataFrame expressions. The bits of a fingerprint are majority votes
of word hashes; votes for 15 bits are counted side by side in one number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import configure, small_side, written
from courtside.sources.tables import read_table

WINDOW = 7  # odd, so that a vote has no ties, and below 12, so that a count fits in 4 bits
RADIUS = 3
SHINGLE_WORDS = 5
_SPACE = " \t\n\x0b\f\r"
_LANES = 0x0111111111111111
_BLOCK_BITS = 15


def word_list(text: Column) -> Column:
    """Lower-cased words between ASCII white space; an empty list for null and blank texts."""
    inner = F.btrim(F.lower(text), F.lit(_SPACE))
    return F.when(F.length(inner) > 0, F.split(inner, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))


def _once(value: Column) -> Column:
    """``value`` as a column that is computed once per row.

    The plan would repeat a plain expression wherever it is used, inside loops over
    array elements too. What comes out of ``explode`` is never repeated.
    """
    return F.explode(F.array(value))


def fingerprint(window: Column) -> Column:
    """60-bit SimHash of an array of ``WINDOW`` word hashes."""
    bits = F.lit(0).cast("long")
    enough = (8 - (WINDOW // 2 + 1)) * _LANES
    for k in range(4):
        votes = F.lit(enough)
        for i in range(WINDOW):
            votes = votes + F.shiftrightunsigned(F.get(window, F.lit(i)), k).bitwiseAND(F.lit(_LANES))
        bits = bits.bitwiseOR(F.shiftleft(F.shiftright(votes, 3).bitwiseAND(F.lit(_LANES)), k))
    return bits


def _blocks(bits: Column) -> Column:
    """``(block, part)`` for each of the blocks that a fingerprint is cut into."""
    part = lambda b: F.shiftright(bits, b * _BLOCK_BITS).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))
    return F.inline(F.array(*[F.struct(F.lit(b).alias("block"), part(b).alias("part")) for b in range(RADIUS + 1)]))


def _hashes(words: Column) -> Column:
    """The hash of each word."""
    return F.transform(words, lambda w: F.xxhash64(w))


def _shingles(words: Column) -> Column:
    """Distinct hashes of all runs of ``SHINGLE_WORDS`` words."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1), lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS))))


def _weighted_items(items: DataFrame) -> DataFrame:
    """``(item_id, words, shingles, weights)``; a shingle weighs less the more items have it."""
    listed = items.select("item_id", _once(word_list(F.col("text"))).alias("words")).filter(F.size("words") >= 2 * WINDOW - 1).distinct()
    each = listed.select("item_id", "words", F.explode(_shingles(F.col("words"))).alias("shingle"))
    weight = each.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    pairs = each.join(weight, "shingle").groupBy("item_id", "words").agg(F.collect_list(F.struct("shingle", "weight")).alias("pairs"))
    return pairs.select("item_id", "words", F.col("pairs.shingle").alias("shingles"), F.col("pairs.weight").alias("weights"))


def _exact_places(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where ``docs(id, text_hash, h)``, with ``h`` the hashes of a text's words, hold items too short for the window search word for word."""
    short = items.select("item_id", word_list(F.col("text")).alias("words")).filter(F.size("words").between(1, 2 * WINDOW - 2))
    short = written(short.select("item_id", F.size("words").alias("n_words"), F.xxhash64(_hashes(F.col("words"))).alias("run")).distinct(), "short-items")
    lengths = [r.n_words for r in short.select("n_words").distinct().collect()]  # fewer than 2 * WINDOW - 1
    each = docs.filter(F.lit(bool(lengths))).select("*", F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>")).alias("n_words")).filter(F.size("h") >= F.col("n_words"))
    runs = F.transform(F.sequence(F.lit(0), F.size("h") - F.col("n_words")), lambda i: F.xxhash64(F.slice("h", i + 1, F.col("n_words"))))
    runs = each.select("id", "text_hash", "n_words", F.posexplode(runs).alias("start", "run"))
    return runs.join(small_side(short), ["n_words", "run"]).select("id", "text_hash", "item_id", "start", "n_words", F.lit(1.0).alias("similarity"))


def leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Passages of ``docs(id, text)`` that repeat an item of ``items(item_id, text)``.

    Returns ``(id, text_hash, item_id, start, n_words, similarity)``, one row per
    document text and item: the most similar passage, the first of equals, with
    ``start`` counted in words from 0. Similarity is the weight of the shared
    five-word shingles over that of all shingles of item and passage. Items with
    fewer than ``2 * WINDOW - 1`` words are found only where they stand word for word. Null
    and blank texts have no passages. Equal rows give one result.
    """
    listed, items = items, written(_weighted_items(items), "items")
    sought = items.select("item_id", F.size("words").alias("length"), _hashes(F.col("words")).alias("h"))
    sought = sought.select("item_id", "length", "h", F.explode(F.sequence(F.lit(0), F.col("length") - WINDOW)).alias("offset"))
    sought = sought.select("item_id", "length", "offset", fingerprint(F.slice("h", F.col("offset") + 1, WINDOW)).alias("item_bits"))
    sought = small_side(written(sought.select("*", _blocks(F.col("item_bits"))), "item-windows"))

    keyed = docs.select("id", F.xxhash64("text").alias("text_hash"), word_list(F.col("text")).alias("words"))
    hashed = keyed.select("id", "text_hash", _once(_hashes(F.col("words"))).alias("h"))
    tiles = hashed.filter(F.size("h") >= WINDOW).select("id", "text_hash", F.posexplode(F.transform(F.sequence(F.lit(0), F.size("h") - WINDOW, F.lit(WINDOW)), lambda i: F.slice("h", i + 1, WINDOW))).alias("tile", "window"))
    tiles = tiles.select("id", "text_hash", (F.col("tile") * WINDOW).alias("at"), fingerprint(F.col("window")).alias("bits"))
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits"))) <= RADIUS
    met = tiles.select("*", _blocks(F.col("bits"))).alias("d").join(sought.alias("i"), (F.col("d.block") == F.col("i.block")) & (F.col("d.part") == F.col("i.part")) & near)
    places = met.select("id", "text_hash", "item_id", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start")).distinct()
    places = written(places, "leak-candidates")

    wanted = small_side(written(places.select(F.col("id").alias("wanted_id"), F.col("text_hash").alias("wanted_hash")).distinct(), "leak-texts"))
    texts = docs.select("id", F.xxhash64("text").alias("text_hash"), "text").join(
        wanted, F.col("id").eqNullSafe(F.col("wanted_id")) & (F.col("text_hash") == F.col("wanted_hash")), "left_semi"
    )
    texts = texts.select(F.col("id").alias("text_id"), F.col("text_hash").alias("hash"), word_list(F.col("text")).alias("text_words"))
    found = (
        places.join(items, "item_id")
        .join(texts, F.col("id").eqNullSafe(F.col("text_id")) & (F.col("text_hash") == F.col("hash")))
        .select("id", "text_hash", "item_id", "start", "shingles", "weights", _once(F.slice("text_words", F.col("start") + 1, F.size("words"))).alias("passage"))
        .filter(F.size("passage") >= SHINGLE_WORDS)
        .select("*", _once(_shingles(F.col("passage"))).alias("own"))
    )
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, v: s + v)
    shared = total(F.zip_with("shingles", "weights", lambda s, w: F.when(F.array_contains("own", s), w).otherwise(0.0)))
    every = total(F.col("weights")) + F.size(F.array_except("own", "shingles"))
    scored = found.select("id", "text_hash", "item_id", "start", F.size("passage").alias("n_words"), (shared / every).alias("similarity"))
    scored = scored.filter(F.col("similarity") >= similarity).unionByName(_exact_places(hashed, listed))
    best = scored.groupBy("id", "text_hash", "item_id")
    return best.agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n_words")).alias("best")).select(
        "id", "text_hash", "item_id", (-F.col("best.back")).alias("start"), "best.n_words", "best.similarity"
    )


def without_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark item was found."""
    found = leaks(docs.select(F.col(id_column).alias("id"), "text"), items, similarity).select(F.col("id").alias("leak_id"), F.col("text_hash").alias("leak_hash"))
    found = small_side(written(found.distinct(), "leaking-texts"))
    same = docs[id_column].eqNullSafe(found["leak_id"]) & (F.xxhash64(docs["text"]) == found["leak_hash"])
    return docs.join(found, same, "left_anti")


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the stored documents, with their place and similarity."""
    configure(spark)
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return leaks(docs, read_table(spark, root, "benchmark")).drop("text_hash").withColumnRenamed("id", "doc_id")
