"""Score text quality by how well it compresses with dictionaries of good and of bad text.

Two zstandard dictionaries are built from labelled texts. A text is cut into
pieces, so that a long one never learns from itself more than from the
dictionaries, and every piece is compressed with both. Good text comes out
smaller with the good dictionary. The size difference, divided by the sum of the
sizes, and the compressed size per byte are turned into a probability by a
logistic curve fitted on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import text_runs, with_fields
from courtside.session import configure, written
from courtside.sources.tables import read_table

PIECE_BYTES = 1024
DICTIONARY_BYTES = 256 << 10
LEVEL = 3
# The model is fitted on this many labelled texts of each class at most.
SAMPLE_TEXTS = 2000
# Of these texts, this many pieces of each class at most go into a dictionary.
SAMPLE_PIECES = 20_000


def _dictionary(pieces: list[bytes]) -> bytes:
    """A trained dictionary, or the plain pieces where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


@dataclass(frozen=True)
class Model:
    """The two dictionaries and the logistic curve over :func:`measures`."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...] = ()


def measures(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (without ``text``) with ``lean``, above 0 for text like the good, and ``density``, compressed size per byte.

    Both are null for null and empty texts.
    """
    rest = [c for c in docs.columns if c != "text"]
    schema = with_fields(docs, rest, "lean double, density double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = []
        for content in (model.good, model.bad):
            held = zstandard.ZstdCompressionDict(content)
            held.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(dict_data=held, write_content_size=False, write_dict_id=False))
        for batch in batches:
            out = np.full((batch.num_rows, 2), np.nan)
            for texts in text_runs(batch.column(0)):
                view, bounds = memoryview(np.ascontiguousarray(texts.data)), texts.bounds.tolist()
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    if a < b:
                        good, bad = (sum(len(p.compress(view[k : min(k + PIECE_BYTES, b)])) for k in range(a, b, PIECE_BYTES)) for p in packers)
                        out[texts.first + i] = (bad - good) / (bad + good), (bad + good) / (2 * (b - a))
            found = [pa.array(v, mask=np.isnan(v)) for v in out.T]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *found], [*rest, "lean", "density"])

    return docs.select("text", *[F.col(f"`{c}`") for c in rest]).mapInArrow(run, schema)


def _terms(lean: np.ndarray, density: np.ndarray) -> np.ndarray:
    thin = np.log(density)
    return np.stack([np.ones_like(lean), 10 * lean, thin, thin * thin], axis=1)


def _fit_curve(lean: np.ndarray, density: np.ndarray, label: np.ndarray, good_share: float) -> tuple[float, ...]:
    """Logistic weights by Newton's method; rows are weighted so that the classes have their share among all labels."""
    x, y = _terms(lean, density), label.astype(float)
    mass = np.where(y == 1, good_share / max(y.mean(), 1e-9), (1 - good_share) / max(1 - y.mean(), 1e-9))
    w, ridge = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (mass * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (mass * (y - p)) - ridge @ w)
    return tuple(w.tolist())


def fit(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Model | None:
    """Fit a model on ``docs(id, text)`` and ``labels(id, label)``, label 1 for good text and 0 for bad.

    Takes a pseudo-random sample of ``sample_texts`` labelled ids of each class at
    most; one half builds the dictionaries, the other fits the curve. Ids with
    contradicting labels are left out. Without usable texts of both classes there
    is no model (``None``).
    """
    once = labels.filter("id is not null and label in (0, 1)").groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
    once = once.filter("label = other").select("id", "label")
    totals = {r["label"]: r["n"] for r in once.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if set(totals) != {0, 1}:
        return None
    chosen = [once.filter(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(sample_texts) for k in (0, 1)]
    # The sample's size is a parameter, so it can be sent to every task.
    sample = docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").filter("length(text) > 0")
    sample = written(sample.select("id", "label", "text", F.pmod(F.xxhash64(F.lit("half"), "id"), F.lit(2)).alias("half")), "labelled-texts")
    pieces = sample.filter("half = 0").select(
        "id", "label", F.posexplode(F.expr(f"transform(sequence(0, (length(text) - 1) div {PIECE_BYTES}), i -> substring(text, int(i * {PIECE_BYTES} + 1), {PIECE_BYTES}))")).alias("at", "piece")
    )
    texts = [
        [r["piece"].encode() for r in pieces.filter(F.col("label") == k).orderBy(F.xxhash64("id", "at")).limit(SAMPLE_PIECES).select("piece").collect()]
        for k in (0, 1)
    ]
    if not all(texts):
        return None
    model = Model(_dictionary(texts[1]), _dictionary(texts[0]))
    seen = measures(sample.filter("half = 1").select("label", "text"), model).toPandas()
    if seen.empty:
        return model
    curve = _fit_curve(seen["lean"].to_numpy(), seen["density"].to_numpy(), seen["label"].to_numpy(), totals[1] / sum(totals.values()))
    return Model(model.good, model.bad, curve)


def with_score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` without ``text``, with ``score``: the probability that the text is good.

    Null and empty texts score 0. Without a fitted model all other texts score 0.5.
    Every byte of a text counts, whatever its length.
    """
    if model is None or not model.weights:
        score = F.when(F.length("text") > 0, 0.5).otherwise(0.0)
        return docs.drop("score").withColumn("score", score).drop("text")
    a, b, c, d = model.weights
    thin = F.log("density")
    curve = 1 / (1 + F.exp(-(a + b * 10 * F.col("lean") + c * thin + d * thin * thin)))
    return measures(docs.drop("score", "lean", "density"), model).withColumn("score", F.coalesce(curve, F.lit(0.0))).drop("lean", "density")


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` whose text scores at least ``threshold``, by a model fitted on the labels."""
    model = fit(docs.select(F.col("doc_id").alias("id"), "text"), learnable(labels))
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return with_score(rows, model).filter(F.col("score") >= threshold).select("row.*")


def learnable(labels: DataFrame) -> DataFrame:
    """``(id, label)`` of the labelled documents outside the held-out fifth."""
    return labels.filter(~_held_out()).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))


def _held_out() -> F.Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every stored document; a fifth of the labels is held out of the model for evaluation."""
    configure(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit(docs.withColumnRenamed("doc_id", "id"), learnable(read_table(spark, root, "labels")))
    return with_score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
