import re
from collections import Counter

import numpy as np
import pytest

from courtside.llm.distribution_rules import js_distance, quality_rules
from tests.llm.plain import word_list


def counts(text):
    words = word_list(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            repeated.update(range(i, i + 8))
    lines = [line for line in (text or "").split("\n") if word_list(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_brute_force(spark, texts):
    rows = texts + [(200, "a | b # c\n\na | b # c\na | b # c"), (201, "x " * 30)]
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in rows], "doc_id long, text string, lang string, kept int")
    judged = quality_rules(docs).collect()
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judged]
    assert sorted(map(str, got)) == sorted(str((i, *counts(t))) for i, t in rows)
    for r in judged:
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_unlike_text_is_dropped_and_usual_text_stays(spark):
    words = "the cat and the dog went to a house in the town that was by the river for it is on the way".split()
    usual = [(i, " ".join(words[(i + k * 7) % len(words)] + ("" if k % 5 else f" w{i}x{k}") for k in range(150)), "en") for i in range(40)]
    odd = [(100, " ".join(f"QX{k}!!" for k in range(150)), "en"), (101, " ".join(f"QX{k}!!" for k in range(150)), "xx"), (102, None, None)]
    kept = {r.doc_id: r.kept for r in quality_rules(spark.createDataFrame(usual + odd, "doc_id long, text string, lang string")).collect()}
    assert all(kept[i] for i in range(40))
    assert (kept[100], kept[101], kept[102]) == (False, True, False)


def test_distance():
    a = np.array([[2, 2, 0], [0, 0, 5], [0, 0, 0]])
    assert js_distance(a, np.array([1.0, 1.0, 0.0])) == pytest.approx([0, 1, 0])


def test_empty_table(no_documents):
    assert quality_rules(no_documents).count() == 0
