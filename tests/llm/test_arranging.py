"""Mixing, preference formatting and vector search, on rows made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricelens.llm.mixing import mix_sources, plan_period, shares
from pricelens.llm.neighbours import nearest
from pricelens.llm.preferences import format_preferences


@pytest.mark.parametrize("weights", [{"a": 1.0}, {"a": 5, "b": 3, "c": 1.7}, {str(k): 1 + k % 7 for k in range(60)}, {"a": 1e9, "b": 1}])
def test_no_source_is_a_whole_block_off_its_weight(weights):
    share = shares(weights)
    order, seen = plan_period(share), dict.fromkeys(share, 0)
    for slot, source in enumerate(order, 1):
        seen[source] += 1
        assert all(abs(seen[name] - slot * share[name] / len(order)) < 1 for name in share)
    assert seen == share


def test_mix_keeps_every_row_and_numbers_blocks(spark):
    rows = [(k, "big" if k % 3 else None, "x") for k in range(900)] + [(5, "big", "x"), (None, "small", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot string")
    mixed = mix_sources(docs, {"big": 3, None: 1, "small": 1}, block_size=4).collect()
    assert sorted((r.doc_id or -1, r.source or "") for r in mixed) == sorted((r[0] or -1, r[1] or "") for r in rows)
    for source, count in (("big", 601), (None, 300), ("small", 1)):
        assert sorted(r.block * 4 + r.place for r in mixed if r.source == source) == list(range(count))
    assert len({(r.slot, r.place) for r in mixed}) == len(rows)
    assert mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="small"):
        mix_sources(docs, {"big": 3, None: 1})


def test_repeated_sources_keep_their_weights_to_the_end(spark):
    counts, weights = {"a": 9001, "b": 700, None: 3}, {"a": 5, "b": 3, None: 1}
    docs = spark.createDataFrame([(k, source) for source, n in counts.items() for k in range(n)], "doc_id long, source string")
    mixed = sorted((r.slot, r.place, r.source or "", r.doc_id, r.weight) for r in mix_sources(docs, weights, block_size=4, repeat=True).collect())
    assert [row[:2] for row in mixed] == [(k // 4, k % 4) for k in range(len(mixed))]
    seen, uses = dict.fromkeys(("a", "b", ""), 0), {}
    share = {row[2]: row[4] for row in mixed}
    for at, (_, place, source, doc, _) in enumerate(mixed, 1):
        seen[source] += 1
        uses[source, doc] = uses.get((source, doc), 0) + 1
        assert place < 3 or all(abs(seen[name] - at * share[name]) < 4 for name in seen)
    assert len(uses) == sum(counts.values())
    for source in seen:
        times = {n for (name, _), n in uses.items() if name == source}
        assert max(times) - min(times) <= 1
    assert mix_sources(docs.limit(0), repeat=True).count() == 0


def test_the_order_of_the_mix_outlasts_several_files(spark, tmp_path):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.repeat(F.sha2(F.col("id").cast("string"), 256), F.when(F.col("id") < 400, 1).otherwise(90)).alias("text"))
    part = F.when(F.col("doc_id") < 200, 0).when(F.col("doc_id") < 400, 1).otherwise(2)
    docs.repartitionByRange(3, part).sortWithinPartitions("doc_id").write.option("maxRecordsPerFile", 150).parquet(f"{tmp_path}/mix")
    rows = corpus_pipeline.in_written_order(spark.read.parquet(f"{tmp_path}/mix")).collect()
    assert [(row.doc_id, row.position) for row in rows] == [(k, k) for k in range(600)]


def test_preferences_share_one_prompt(spark):
    schema = "conv_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "good"), (1, 2, "user", "ok"), (2, 0, "user", "same"), (3, 0, None, None), (3, 1, "assistant", "x"), (4, 0, "user", "alone")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "bad"), (1, 2, "user", "ok"), (2, 0, "user", "same"), (2, 0, "user", "same"), (3, 0, None, None)]
    rows = format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema), template="%s:%s").collect()
    assert {(r.conv_id, r.part, r.turn, r.text, r.learned) for r in rows} == {
        (1, "prompt", 0, "user:hi", False), (1, "chosen", 1, "assistant:good", True), (1, "rejected", 1, "assistant:bad", True),
        (1, "chosen", 2, "user:ok", False), (1, "rejected", 2, "user:ok", False), (2, "prompt", 0, "user:same", False),
        (3, "prompt", 0, ":", False), (3, "chosen", 1, "assistant:x", True), (4, "chosen", 0, "user:alone", False),
    }
    assert len(rows) == 9


def test_repeated_turns_keep_every_text(spark):
    schema = "conv_id long, turn long, role string, text string"
    # Turns made up for the test.
    chosen = [(1, 0, "user", "hi"), (1, 0, "user", "hello"), (1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 1, "assistant", "no")]
    rejected = [*chosen[:3], (1, 1, "assistant", "no"), (1, 1, "assistant", "never")]
    rows = format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema), template="%s:%s").collect()
    assert sorted((r.part, r.turn, r.nth, r.text) for r in rows) == [
        ("chosen", 1, 1, "assistant:no"), ("chosen", 1, 2, "assistant:yes"), ("prompt", 0, 1, "user:hello"), ("prompt", 0, 2, "user:hi"),
        ("rejected", 1, 1, "assistant:never"), ("rejected", 1, 2, "assistant:no"),
    ]
    empty = spark.createDataFrame([], schema)
    assert format_preferences(empty, empty).collect() == []


def test_nearest_vectors_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 24)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [1.0, 2.0]), (9005, [2.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest(table, table.where("vec_id % 50 = 0 or vec_id > 8999"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query in range(0, 3000, 50):
        others = [k for k in range(3000) if k != query]
        best = sorted(others, key=lambda k: (-round(exact[query, k], 9), k))[:10]
        hits += len({v for v, _ in found[query]} & set(best))
        assert all(abs(score - exact[query, v]) < 1e-9 for v, score in found[query])
    assert hits / 600 >= 0.9
    assert [v for v, _ in found[100]] == list(range(101, 111))
    assert found[9004] == [(9005, 4.0)] and not {9000, 9001, 9002, 9003} & set(found)
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_recall_on_the_embeddings_table(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = table.orderBy("vec_id").collect()
    matrix, ids = np.array([r.embedding for r in rows], float), np.array([r.vec_id for r in rows])
    found = nearest(table, table.where("vec_id % 20 = 0")).groupBy("query_id").agg(F.collect_set("vec_id").alias("ids")).collect()
    hits = 0
    for row in found:
        at = int(np.flatnonzero(ids == row.query_id)[0])
        score = matrix @ matrix[at]
        score[at] = -np.inf
        hits += len(set(row.ids) & set(ids[np.argsort(-score)[:20]].tolist()))
    assert hits / (20 * len(found)) >= 0.9
