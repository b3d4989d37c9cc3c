import random

import numpy as np
import pytest

from courtside.llm.signature_trees import _bitmap, similar_groups
from tests.llm.plain import shingle_set, similar


def expected(rows, size, percent):
    sets = [shingle_set(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and similar(sets[i], sets[j], percent):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, (i, _) in zip(group, rows):
        least[g] = min((x for x in (least.get(g), i) if x is not None), default=None)
    return sorted(str((i, len(s), least[g])) for (i, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("size, percent", [(4, 85), (1, 60)])
def test_groups_equal_brute_force(documents, texts, size, percent):
    got = similar_groups(documents.selectExpr("doc_id as id", "text"), size, percent / 100).collect()
    assert sorted(str(tuple(r)) for r in got) == expected(texts, size, percent)


def test_many_edited_copies_of_one_text(spark):
    draw = random.Random(8)
    words = [f"w{draw.randrange(500)}" for _ in range(90)]
    rows = []
    for i in range(400):  # made-up copies with up to six changed words, so that many pairs are just below or above the limit
        copy = list(words)
        for _ in range(draw.randrange(7)):
            copy[draw.randrange(90)] = f"x{draw.randrange(40)}"
        rows.append((i, " ".join(copy[draw.randrange(4) :])))
    got = similar_groups(spark.createDataFrame(rows, "id long, text string"), 4, 0.85).collect()
    assert sorted(str(tuple(r)) for r in got) == expected(rows, 4, 85)


def test_empty_table(no_documents):
    assert similar_groups(no_documents.selectExpr("cast(doc_id as long) as id", "text")).count() == 0


def test_bitmaps_tell_copies_just_below_the_limit_apart():
    draw, unsure = np.random.default_rng(3), 0
    for _ in range(200):  # two sets of 250 share 225 n-grams, where similar ones share 230
        grams = draw.integers(0, 1 << 63, 275, dtype=np.uint64)
        x, y = (int.from_bytes(_bitmap(side)) for side in (grams[:250], grams[25:]))
        spare = 250 - max(x.bit_count(), y.bit_count())
        unsure += 185 * ((x & y).bit_count() + spare) >= 85 * 500
    assert unsure < 20
