from courtside.llm.license_scan import GRAM, spans, word_counts

TEXTS = {
    1: "All rights reserved. Some text, ALL   RIGHTS\nreserved",
    2: "all rights were reserved; reserved rights all",
    3: "Released under the MIT License, cc-by",
    4: "Licensed under the well known Apache License, Version 2.0 of the",
    5: None,
    6: "",
    7: "reserved",
    8: "of the to the in the " * 2000,
}


def test_spans(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "row long, text string")
    found = {(r.row, r.label, r.exact, r.start) for r in spans(docs, 0.7).collect()}
    assert GRAM == 2
    assert found == {(1, "reserved", True, 0), (1, "reserved", True, 5), (3, "mit", False, 0), (3, "cc-by", True, 5), (4, "apache", False, 2)}


def test_word_pairs_out_of_order_are_no_notice(spark):
    """Made-up texts: every word pair of a notice, scattered or in reverse; then notices with a word more, less or changed."""
    notice = "this source code form is subject to the terms of the mozilla public license v 2 0".split()
    pairs = [" ".join(notice[i : i + 2]) for i in range(len(notice) - 1)]
    texts = ["mit license the mit under the released under", " ".join(reversed(pairs)), " x y ".join(pairs), " ".join(pairs)]
    texts += [" ".join(notice), " ".join([*notice[:6], "all", *notice[6:]]), " ".join(notice[:4] + notice[5:]), " ".join([*notice[:9], "rules", *notice[10:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    assert sorted((r.row, r.label) for r in spans(docs).collect()) == [(k, "mpl") for k in range(4, 8)]


def test_word_counts(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "row long, text string")
    counts = {r.row: r.n_words for r in word_counts(docs).collect()}
    assert [counts[k] for k in range(1, 9)] == [8, 7, 7, 12, 0, 0, 1, 12000]
    assert spans(docs.limit(0)).count() == 0
