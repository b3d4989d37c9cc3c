"""Find licence notices in documents by matching word runs against templates.

Every run of ``GRAM`` words of a document votes for the templates that have it. The
vote's diagonal is its place in the document minus its place in the template, so a
notice that stands in a text piles its votes on one diagonal. Words put in or left out
shift the diagonal a little; neighbouring ones are merged. The span that they cover
is then verified: the template's word runs must stand in it in the template's order,
each near its place on the main diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from courtside.llm.words import ALPHANUMERIC, shingles, text_runs, with_fields, words
from courtside.session import configure
from courtside.sources.tables import read_table

GRAM = 2
# Diagonals at most this far apart belong to one occurrence of a notice.
SHIFT = 3

# Phrases that must stand word by word, and the label of each.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Usual notices by label. They may be found with small changes.
NOTICES = {
    "licensed under the apache license version 2 0": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted provided that": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "gnu lesser general public license": "lgpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "this is free and unencumbered software released into the public domain": "public-domain",
}


def templates(spark: SparkSession) -> DataFrame:
    """``(gram, template, label, exact, place, length)``: every word run of every template."""
    rows = []
    listed = [(text, label, True) for text, label in PHRASES.items()] + [(text, label, False) for text, label in NOTICES.items()]
    for k, (text, label, exact) in enumerate(listed):
        found = next(iter(text_runs(pa.array([text]))))
        grams, _ = shingles(words(found, ALPHANUMERIC), GRAM)
        rows += [(int(g), k, label, exact, place, len(grams) + GRAM - 1) for place, g in enumerate(grams.view(np.int64))]
    return spark.createDataFrame(rows, "gram long, template int, label string, exact boolean, place int, length int")


def word_runs(docs: DataFrame) -> DataFrame:
    """``(row, at, gram)``: the hash of every run of ``GRAM`` words in ``docs(row, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column(1), 1 << 20):
                found = words(texts, ALPHANUMERIC)
                grams, first = shingles(found, GRAM)
                many = np.diff(found.first) >= GRAM
                sizes = np.diff(first)
                own = np.repeat(many, sizes)
                at = np.arange(len(grams)) - np.repeat(first[:-1], sizes)
                row = batch.column(0).slice(texts.first, len(texts)).take(pa.array(np.repeat(np.arange(len(texts)), sizes)[own]))
                yield pa.RecordBatch.from_arrays([row, pa.array(at[own].astype(np.int32)), pa.array(grams[own].view(np.int64))], ["row", "at", "gram"])

    return docs.select("row", "text").mapInArrow(run, "row long, at int, gram long")


def spans(docs: DataFrame, least_match: float = 0.8) -> DataFrame:
    """``(row, label, exact, start, end, match)``: where templates stand in ``docs(row, text)``.

    ``match`` is the share of a template's word runs that stand in order near one
    diagonal. Phrases must match wholly on a single diagonal, other notices by at
    least ``least_match``; they may hold as many more words as that share allows to miss. ``start`` and ``end`` count words from 0, ``end`` excluded.
    Rows with the same ``row`` must have the same text and count once. Letter case A-Z, punctuation and white space don't
    matter. Null, empty and one-word texts have no spans.
    """
    # The templates are a constant of this module, so their size is fixed.
    votes = word_runs(docs).join(F.broadcast(templates(docs.sparkSession)), "gram").withColumn("diagonal", F.col("at") - F.col("place"))
    diagonals = votes.groupBy("row", "template", "label", "exact", "length", "diagonal").agg(F.collect_set("place").alias("places"))
    order = W.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -(1 << 30)).over(order) > SHIFT)
    merged = diagonals.withColumn("group", F.sum(apart.cast("int")).over(order))
    main = F.max_by("diagonal", F.struct(F.size("places"), -F.col("diagonal"))).over(W.partitionBy("row", "template", "group"))
    # One place in the document for each word run of the template: the one nearest to the main diagonal.
    span = ["row", "template", "label", "exact", "length", "group", "main"]
    shift = F.abs(F.col("diagonal") - F.col("main"))
    near = merged.withColumn("main", main).filter(shift <= F.ceil(F.col("length") * (1 / least_match - 1)))
    hits = near.select(*span, "diagonal", F.explode("places").alias("place")).groupBy(*span, "place").agg(
        F.min_by("diagonal", F.struct(shift, "diagonal")).alias("diagonal")
    )
    found = hits.groupBy(*span).agg(F.sort_array(F.collect_list(F.struct("place", (F.col("place") + F.col("diagonal")).alias("at")))).alias("hits"))
    in_order = F.filter("hits", lambda hit, i: (i == 0) | (hit["at"] > F.get("hits", i - 1)["at"]))
    match = F.size(in_order) / (F.col("length") - GRAM + 1)
    found = found.withColumn("match", match).filter((F.col("match") == 1) | (~F.col("exact") & (F.col("match") >= least_match)))
    return found.select("row", "label", "exact", F.greatest("main", F.lit(0)).alias("start"), (F.col("main") + F.col("length")).alias("end"), "match")


def word_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` replaced by ``n_words``."""
    rest = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.diff(words(t, ALPHANUMERIC).first) for t in text_runs(batch.column(0))]
            counts = pa.array(np.concatenate([np.zeros(0, np.int64), *counts]), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], counts], [*rest, "n_words"])

    return docs.select("text", *rest).mapInArrow(run, with_fields(docs, rest, "n_words long"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every stored document."""
    configure(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    keyed = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    found = spans(keyed.select("row", "text"))
    exact = F.col("exact")
    per_row = found.groupBy("row").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("match").alias("score"),
    )
    none = F.lit("")
    return word_counts(keyed).join(per_row, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", none).alias("base_labels"), F.coalesce("labels", none).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
