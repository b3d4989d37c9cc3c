import random

from courtside.llm.compression_quality import fit, good_documents, with_score


def labelled(spark, n=240):
    """Made-up texts: good ones of plain words, bad ones with a symbol after each."""
    draw = random.Random(3)
    words = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(200)]
    rows = [(i, " ".join(draw.choice(words) + ("" if i % 3 else draw.choice(["###", "$$$"])) for _ in range(120)), int(i % 3 > 0)) for i in range(n)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "id long, text string")
    return docs, spark.createDataFrame([(i, y) for i, _, y in rows], "id long, label int"), {i: y for i, _, y in rows}


def test_held_out_texts_are_told_apart(spark):
    docs, labels, truth = labelled(spark)
    model = fit(docs, labels.filter("id < 160"))
    scores = {r.id: r.score for r in with_score(docs.filter("id >= 160"), model).collect()}
    assert min(s for i, s in scores.items() if truth[i]) > max(s for i, s in scores.items() if not truth[i])


def test_odd_texts_and_labels(spark, documents, no_documents):
    docs, labels, _ = labelled(spark, 60)
    odd_labels = labels.union(spark.createDataFrame([(None, 1), (1, 0), (2, None), (3, 7)], "id long, label int"))
    scored = with_score(documents, fit(docs, odd_labels)).collect()
    assert len(scored) == documents.count() and all(0 <= r.score <= 1 for r in scored)
    assert all(r.score == 0 for r in scored if r.doc_id in (100, 101))
    assert with_score(no_documents, None).count() == 0


def test_without_labels_nothing_but_empty_texts_is_rejected(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    kept = good_documents(documents, none)
    assert kept.columns == documents.columns
    assert kept.count() == documents.filter("length(text) > 0").count()
