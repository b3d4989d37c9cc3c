import pytest

from courtside.llm.components import components
from courtside.llm.near_duplicates import match_threshold, near_duplicates, one_of_each
from tests.llm.plain import shingle_set, similar


def expected(rows, size):
    sets = [shingle_set(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if similar(sets[i], sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, (i, _) in zip(group, rows):
        least[g] = min((x for x in (least.get(g), i) if x is not None), default=None)
    return [(i, len(s), least[g], i == least[g]) for (i, _), s, g in zip(rows, sets, group)]


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(documents, texts, size):
    got = near_duplicates(documents.selectExpr("doc_id as id", "text"), size).select("id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(texts, size)))


def test_one_row_of_each_group_stays(documents, texts):
    kept = one_of_each(documents)
    assert kept.columns == documents.columns
    rows = [tuple(r)[:2] for r in kept.collect()]
    sets = [shingle_set(t, 5) for _, t in rows]
    assert not any(similar(sets[i], sets[j]) for i in range(len(sets)) for j in range(i))
    groups = {c for _, n, c, _ in expected(texts, 5) if n}
    assert {i for (i, _), s in zip(rows, sets) if s} == groups


def test_empty_table(no_documents):
    assert one_of_each(no_documents).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(20)] + [(50, 40), (40, 60), (7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {40: 40, 50: 40, 60: 40}


def test_match_threshold_misses_hardly_any_pair():
    assert match_threshold(0.8) == 13
    assert match_threshold(0.9) > match_threshold(0.8)
