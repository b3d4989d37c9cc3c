from collections import Counter

import pytest

from courtside.llm.sharding import assign_shards


@pytest.mark.parametrize("n, shards", [(0, 4), (3, 16), (1000, 16), (1001, 7)])
def test_shards_are_even_and_slots_gapless(spark, n, shards):
    rows = assign_shards(spark.range(n), ["id"], shards).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == n and len({r.id for r in rows}) == n
    assert n < shards or max(counts.values()) - min(counts[k] for k in range(shards)) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(k, i) for k in sorted(counts) for i in range(counts[k])]


def test_one_more_shard_moves_few_rows(spark):
    before, after = ({r.id: r.shard for r in assign_shards(spark.range(5000), ["id"], n).collect()} for n in (16, 17))
    assert sum(before[i] != after[i] for i in before) < 0.2 * len(before)


def test_repeated_and_null_keys_are_spread_evenly(spark):
    docs = spark.createDataFrame([(7, "x")] * 90 + [(None, None)] * 30, "doc_id long, shard string")
    rows = assign_shards(docs, ["doc_id"], 8).collect()
    assert set(Counter(r.shard for r in rows).values()) == {15}
