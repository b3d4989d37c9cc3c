"""Quality rules: repetition and length limits, and divergence from the usual text of a language.

Every text gets two histograms: its characters by class, and its words by the
common words of each language. Language references are the summed histograms of
all texts of that language which pass the basic limits. A text is dropped when the
Jensen-Shannon distance to the nearest reference is too large. Short texts have
noisy histograms, so each comparison needs a minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import Texts, Words, list_array, shingles, sorted_sets, text_runs, with_fields, words
from courtside.session import configure, written
from courtside.sources.tables import read_table

# The most common words of each language, most frequent first.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son ou aux".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero sus le ha me si".split(),
}
VOCABULARY = sorted({w for words_ in COMMON_WORDS.values() for w in words_})

# Character classes; every byte of a character but its first is in class 0.
CLASSES = ("continuation", "space", "lower", "upper", "digit", "symbol", "other", "letter beyond ASCII")
SYMBOLS = b"#*$%&|<>"
_CLASS = np.full(256, 6, np.uint8)
_CLASS[0x80:0xC0], _CLASS[0xC0:] = 0, 7
_CLASS[[32, 9, 10, 11, 12, 13]] = 1
_CLASS[ord("a") : ord("z") + 1], _CLASS[ord("A") : ord("Z") + 1], _CLASS[ord("0") : ord("9") + 1] = 2, 3, 4
_CLASS[list(SYMBOLS)] = 5
_NOT_NEWLINE = np.arange(256) != 10

WINDOW_WORDS = 8
FEATURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, classes array<long>, common array<long>"


def _vocabulary_index() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the common words, the word of each, and a filter on a hash's top bits."""
    joined = pa.array(VOCABULARY)
    hashes = np.concatenate([words(t, fold=False).hashes for t in text_runs(joined)])
    order = np.argsort(hashes)
    likely = np.zeros(1 << 16, bool)
    likely[hashes >> np.uint64(48)] = True
    return hashes[order], order, likely


def _repeated_words(found: Words) -> np.ndarray:
    """Words of each text inside windows of ``WINDOW_WORDS`` words that occur at least twice in it."""
    grams, first = shingles(found, WINDOW_WORDS)
    kinds = np.diff(sorted_sets(grams, first)[1])
    out = np.zeros(len(first) - 1, np.int64)
    for i in np.flatnonzero(kinds < np.diff(first)):
        own = grams[first[i] : first[i + 1]]
        ordered = np.sort(own)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        at = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own)
        steps = np.zeros(len(own) + WINDOW_WORDS, np.int64)
        steps[at] += 1
        steps[at + WINDOW_WORDS] -= 1
        out[i] = np.count_nonzero(np.cumsum(steps))
    return out


def _repeated_lines(texts: Texts, found: Words) -> np.ndarray:
    """Lines of each text that have a word and equal an earlier line."""
    lines = words(texts, _NOT_NEWLINE, fold=False)
    some = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    first = np.concatenate([[0], np.cumsum(some)])[lines.first]
    return np.diff(first) - np.diff(sorted_sets(lines.hashes[some], first)[1])


def text_features(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by its counts and histograms; a null text counts as empty."""
    rest = [c for c in docs.columns if c != "text"]
    schema = with_fields(docs, rest, FEATURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, order, likely = _vocabulary_index()
        for batch in batches:
            for texts in text_runs(batch.column(0)):
                found, n = words(texts, fold=False), len(texts)
                kind = _CLASS[texts.data]
                bounds = texts.bounds.tolist()
                classes = np.array([np.bincount(kind[a:b], minlength=len(CLASSES)) for a, b in zip(bounds, bounds[1:])])
                near = np.flatnonzero(likely[found.hashes >> np.uint64(48)])
                at = np.minimum(np.searchsorted(hashes, found.hashes[near]), len(hashes) - 1)
                hit = hashes[at] == found.hashes[near]
                row = np.searchsorted(found.first, near[hit], side="right") - 1
                common = np.bincount(row * len(hashes) + order[at[hit]], minlength=n * len(hashes))
                counts = [np.diff(found.first), classes[:, 2:].sum(1), classes[:, 5], _repeated_lines(texts, found), _repeated_words(found)]
                yield pa.RecordBatch.from_arrays(
                    [c.slice(texts.first, n) for c in batch.columns[1:]]
                    + [pa.array(c, pa.int64()) for c in counts]
                    + [list_array(classes[:, 1:].reshape(-1), np.arange(n + 1) * (len(CLASSES) - 1), pa.int64())]
                    + [list_array(common, np.arange(n + 1) * len(hashes), pa.int64())],
                    [*rest, *(f.split()[0] for f in FEATURES.split(", "))],
                )

    return docs.select("text", *[F.col(f"`{c}`") for c in rest]).mapInArrow(run, schema)


def base_failed() -> F.Column:
    """Too few words, or more than 30 % of them in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _histograms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Character classes, and common words with all other words last; one row per text."""
    n = batch.num_rows
    classes = batch.column("classes").flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
    common = batch.column("common").flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
    total = batch.column("n_words").to_numpy(zero_copy_only=False)
    return classes, np.concatenate([common, (total - common.sum(1))[:, None]], axis=1)


def references(features: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For each language with listed common words, the summed histograms of all its texts that pass the basic limits."""
    n_classes = len(CLASSES) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {name: np.zeros(n_classes + len(VOCABULARY) + 1, np.int64) for name in COMMON_WORDS}
        for batch in batches:
            lang = np.array(batch.column("lang").to_pylist(), object)
            both = np.concatenate(_histograms(batch), axis=1)
            for name in sums:
                sums[name] += both[lang == name].sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))], ["lang", "sums"])

    usual = features.filter(~base_failed()).filter(F.col("lang").isin(list(COMMON_WORDS))).select("lang", "n_words", "classes", "common")
    parts = usual.mapInArrow(run, "lang string, sums array<long>").select("lang", F.posexplode("sums").alias("i", "n"))
    out = {name: np.zeros(n_classes + len(VOCABULARY) + 1) for name in COMMON_WORDS}
    for row in parts.groupBy("lang", "i").agg(F.sum("n").alias("n")).filter("n > 0").collect():  # languages x histogram bins
        out[row["lang"]][row["i"]] = row["n"]
    return {name: (s[:n_classes], s[n_classes:]) for name, s in out.items() if s.any()}


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts to a reference; rows without counts are 0 away."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    q = np.broadcast_to(reference / reference.sum(), p.shape)
    m = (p + q) / 2
    part = lambda x: np.sum(x * np.log2(np.where(x > 0, x / np.where(m > 0, m, 1), 1)), axis=1)
    return np.where(counts.sum(1) > 0, np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1)), 0.0)


# Squared distance allowed to a long text, the allowance for noise that is divided by the
# number of words, and the number of words below which a histogram is not judged.
CLASS_LIMIT = (0.03, 3.0, 20)
WORD_LIMIT = (0.05, 5.0, 50)


def quality_rules(docs: DataFrame) -> DataFrame:
    """Judge ``docs(text, lang, ...)``; ``text`` is replaced by counts, distances and verdicts.

    ``base_failed`` marks texts beyond the basic limits. ``class_distance`` and
    ``word_distance`` are the distances to the nearest language reference. ``kept``
    is false for texts that fail the limits or diverge. Texts of a language without
    listed common words, and all texts where there are no references, are judged by
    the basic limits alone; a null ``lang`` is compared with every reference. Null
    and empty texts have no words and are dropped. Columns of ``docs`` that clash with
    a result are replaced.
    """
    made = {f.split()[0] for f in FEATURES.split(", ")} | {"base_failed", "class_distance", "word_distance", "kept"}
    features = written(text_features(docs.drop(*made)), "text-features")
    known = references(features)
    rest = [c for c in features.columns if c not in ("classes", "common")]
    schema = with_fields(features, rest, "class_distance double, word_distance double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = []
            for k, counts in enumerate(_histograms(batch)):
                each = [js_distance(counts, r[k]) for r in known.values()]
                distances.append(pa.array(np.min(each, axis=0) if each else np.zeros(batch.num_rows), pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), *distances], [*rest, "class_distance", "word_distance"])

    def diverges(column: str, limit: tuple[float, float, int]) -> F.Column:
        base, noise, least = limit
        return (F.col("n_words") >= least) & (F.pow(F.col(column), 2) > base + noise / F.col("n_words"))

    judged = features.mapInArrow(run, schema).withColumn("base_failed", base_failed())
    comparable = F.col("lang").isNull() | F.col("lang").isin(list(COMMON_WORDS))
    far = F.when(F.col("n_words") > 0, diverges("class_distance", CLASS_LIMIT) | diverges("word_distance", WORD_LIMIT)).otherwise(False)
    return judged.withColumn("kept", ~F.col("base_failed") & ~(comparable & far))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every stored document."""
    configure(spark)
    return quality_rules(read_table(spark, root, "documents").select("doc_id", "lang", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance"
    )
