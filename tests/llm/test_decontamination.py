import random

from courtside.llm.decontamination import leaks, without_leaks

draw = random.Random(9)
WORDS = ["".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(500)]


def passage(n):
    return " ".join(draw.choice(WORDS) for _ in range(n))


def test_items_are_found_at_every_offset_and_with_a_changed_end(spark):
    items = [(k, passage(n)) for k, n in enumerate((13, 15, 20, 31, 57))] + [(9, None), (10, "too short to tell")]
    docs = [(100 * k + shift, f"{passage(shift)}\n {text.upper()} \t{passage(40 - shift)}") for k, text in items[:5] for shift in range(14)]
    edited = items[4][1].rsplit(" ", 2)[0] + " other end"
    docs += [(900, edited), (901, items[4][1][: len(items[4][1]) // 2]), (902, None), (903, ""), (904, passage(300)), (905, "too short to tell")]
    found = leaks(spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.id, r.item_id) for r in found} == {(100 * k + s, k) for k in range(5) for s in range(14)} | {(900, 4), (905, 10)}
    assert all(r.start == r.id % 100 and r.similarity == 1 for r in found if r.id < 900)


def test_short_items_are_found_word_for_word(spark):
    twelve = passage(12)
    items = [(1, "Who won the cup?"), (2, twelve), (3, "Overtime")]
    docs = [(1, "He asked: who  WON\nthe cup? Who won the cup?"), (2, f"{passage(9)} {twelve} end"), (3, "overtime"), (4, "who won a cup?"), (5, twelve.rsplit(" ", 1)[0])]
    found = leaks(spark.createDataFrame(docs, "id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.id, r.item_id, r.start, r.n_words, r.similarity) for r in found} == {(1, 1, 2, 4, 1), (2, 2, 9, 12, 1), (3, 3, 0, 1, 1)}


def test_leaking_rows_go_and_clean_ones_stay(spark, documents, no_documents, texts):
    item = " ".join(texts[11][1].split()[:40])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = without_leaks(documents, benchmark)
    clean = [i for i, t in texts if item.lower() not in " ".join((t or "").lower().split())]
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} <= set(clean)
    assert kept.count() >= len(clean) - 6  # edited copies of the leaking text may go too
    assert without_leaks(no_documents, benchmark).count() == 0
    assert without_leaks(documents, benchmark.limit(0)).count() == documents.count()
