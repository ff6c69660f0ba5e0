"""Shards of nearly equal size, on rows made up for the test."""

import random

import pytest

from pricelens.llm import sharding


@pytest.mark.parametrize("range_rows", [500_000, 40])
def test_shards_are_even_and_slots_have_no_gaps(spark, monkeypatch, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    rng = random.Random(7)
    rows = [(k, rng.choice(["hot", str(k)]), rng.choice([1, 10, 100, 3000]), "clash", k) for k in range(1500)]
    rows += [(k, "tiny", 1, "clash", k) for k in range(5000, 5600)] + [(None, None, None, "clash", 1)] * 3 + [(7000, "x", -5, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, key string, size long, shard string, slot long").repartition(6)
    got = sharding.shard_records(table, shards=7).collect()
    assert sorted((r.doc_id or -1, r.key or "", r.size or 0) for r in got) == sorted((r[0] or -1, r[1] or "", r[2] or 0) for r in rows)
    held = {n: [r for r in got if r.shard == n] for n in range(7)}
    total = sum(max(r.size or 1, 1) for r in got)
    for own in held.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(max(r.size or 1, 1) for r in own) - total / 7) <= 3000
    keys = {}
    for r in got:
        keys.setdefault(r.key, set()).add(r.shard)
    assert sum(len(own) - 1 for own in keys.values()) <= 6
    again = {(r.doc_id, r.shard, r.slot) for r in sharding.shard_records(table.repartition(2), shards=7).collect() if r.doc_id}
    assert again == {(r.doc_id, r.shard, r.slot) for r in got if r.doc_id}


def test_few_and_no_records(spark):
    table = spark.createDataFrame([(1, "a", 5), (2, "a", 5)], "doc_id long, key string, size long")
    assert sorted((r.shard, r.slot) for r in sharding.shard_records(table, shards=2).collect()) == [(0, 0), (1, 0)]
    empty = sharding.shard_records(table.limit(0))
    assert empty.count() == 0 and {"shard", "slot"} < set(empty.columns)
