import random

from courtside.llm.periodic_runs import runs_of, word_runs
from tests.llm.plain import word_list


def plain_runs(words, least_words=6, least_repeats=4):
    """Every stretch whose period no neighbour continues, period by period."""
    found = {}
    for q in range(1, len(words) // least_repeats + 1):
        start = None
        for i in range(q, len(words) + 1):
            same = i < len(words) and words[i] == words[i - q]
            if same and start is None:
                start = i - q
            if not same and start is not None:
                if i - start >= max(least_words, least_repeats * q):
                    found.setdefault((start, i - start), q)  # the smallest period comes first
                start = None
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_plain_search():
    draw = random.Random(3)
    for _ in range(400):
        words = []
        while len(words) < draw.randint(1, 120):
            part = [draw.randint(0, draw.choice([1, 3, 30])) for _ in range(draw.randint(1, 6))]
            words += part * draw.choice([1, 1, 2, 5, 9])
        assert runs_of(words) == plain_runs(words)
        assert runs_of(words, 2, 2) == plain_runs(words, 2, 2)


def test_runs_of_texts(spark, texts):
    odd = [(200 + i, text) for i, text in enumerate(["la " * 50, "so so so so so", "a b\tc " * 9 + "a b x x x x x x", "x " * 20000 + "end", "Na na " * 6])]
    rows = texts + odd + odd[:1]
    got = word_runs(spark.createDataFrame(rows, "id long, text string")).collect()
    expected = []
    for i, text in rows:
        words = word_list(text)
        runs = plain_runs(words) if len(words) < 5000 else [(0, 20000, 1)] if "end" in words else [(0, 30000, 1000)]
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        expected.append((i, len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sorted(map(str, [(r.id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got])) == sorted(map(str, expected))


def test_empty_table(no_documents):
    assert word_runs(no_documents.selectExpr("doc_id as id", "text")).count() == 0
