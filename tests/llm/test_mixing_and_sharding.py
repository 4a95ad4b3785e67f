"""Source targets, training positions, transfers and shards against plain versions."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chainlens.llm import mixing, resharding


def shared(sizes, weights, epochs):
    """Share by weight again and again, stopping sources above their limit."""
    left, open_, out = float(sum(sizes)), set(range(len(sizes))), {}
    while open_:
        total = sum(weights[i] for i in open_)
        over = [i for i in open_ if left * weights[i] / total > epochs * sizes[i] + 1e-9]
        if not over:
            return out | {i: left * weights[i] / total for i in open_}
        for i in over:
            out[i] = float(epochs * sizes[i])
            open_.remove(i)
        left = float(sum(sizes)) - sum(out.values())
    return out


@pytest.mark.parametrize("sizes", [[10, 10, 10], [1, 100, 50, 3, 0, 7], [0, 0], [5], [2, 2, 900, 1, 1, 1, 40]])
def test_targets(spark, sizes):
    df = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "group string, total long")
    got = {r["group"]: r["target"] for r in mixing.source_targets(df).collect()}
    want = shared(sizes, [mixing.WEIGHTS[i % 3] for i in range(len(sizes))], 3)
    assert got == pytest.approx({f"s{i}": t for i, t in want.items()})


def test_positions(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, 5 + i % 11, i) for i in range(4000)] + [(None, "a", 5, 0), (None, "a", 5, 0), (5000, "b", None, 0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, n long, target long")
    mixed = mixing.curriculum(df, F.coalesce("n", F.lit(0)))
    assert mixed.count() == len(rows) and mixed.columns == ["doc_id", "source", "n", "source_size", "target", "positions"]
    for r in mixed.groupBy("source").agg(F.sum(F.coalesce("n", F.lit(0)) * F.size("positions")).alias("taken"), F.first("target").alias("target"), F.max(F.size("positions")).alias("most")).collect():
        assert abs(r["taken"] - r["target"]) < 40 and r["most"] <= 3
    ordered = [r["position"] for r in mixing.in_training_order(mixed).collect()]
    assert ordered == sorted(ordered) and 0 <= ordered[0] and ordered[-1] <= 1
    assert mixing.curriculum(df.limit(0), F.col("n")).count() == 0


def test_large_documents_do_not_push_a_source_off_its_target(spark):
    rows = [(s * 100 + i, f"s{s}", 3000 if i == s else 40 + 37 * i % 400) for s in range(12) for i in range(50)]
    mixed = mixing.curriculum(spark.createDataFrame(rows, "doc_id long, source string, n long"), F.col("n"))
    read = mixed.groupBy("source").agg(F.sum(F.col("n") * F.size("positions")).alias("taken"), F.first("target").alias("target"), F.max(F.size("positions")).alias("most"))
    assert all(abs(r["taken"] / r["target"] - 1) < 0.02 and r["most"] <= 3 for r in read.collect())


@pytest.mark.parametrize("schedule", [(1.0, 1.0), (0.0, 2.0), (2.0, 0.0), (0.5, 2.0, 0.0, 1.0)])
def test_time_is_the_inverse_of_the_integral(spark, schedule):
    n = len(schedule) - 1
    rows = spark.range(101).select((F.col("id") / 100).alias("share")).withColumn("t", mixing.time_of(F.col("share"), schedule)).collect()
    whole = sum((a + b) / 2 / n for a, b in zip(schedule, schedule[1:]))
    for r in rows:
        k = min(int(r["t"] * n), n - 1)
        x, slope = r["t"] - k / n, (schedule[k + 1] - schedule[k]) * n
        given = sum((a + b) / 2 / n for a, b in zip(schedule[:k], schedule[1 : k + 1])) + schedule[k] * x + slope * x * x / 2
        assert given / whole == pytest.approx(r["share"], abs=1e-6)


def test_transfers_move_the_fewest_bytes():
    for old in product(range(4), repeat=3):
        for new in product(range(4), repeat=3):
            if sum(old) == sum(new):
                flow = resharding.least_transfers(old, new)
                assert sum(b for i, j, b in flow if i != j) == sum(max(0, a - b) for a, b in zip(old, new))
                assert [sum(b for i, _, b in flow if i == k) for k in range(3)] == list(old)
                assert [sum(b for _, j, b in flow if j == k) for k in range(3)] == list(new)


def test_transfers_in_order_never_cross_and_move_bytes_least_far(spark, tmp_path, monkeypatch):
    for old in product(range(4), repeat=3):
        for new in product(range(4), repeat=3):
            if sum(old) == sum(new):
                flow = resharding.least_transfers(old, new, in_order=True)
                ahead = [abs(sum(old[:k]) - sum(new[:k])) for k in (1, 2)]  # what must pass from one shard to the next
                assert sum(b * abs(i - j) for i, j, b in flow) == sum(ahead)
                assert all(a[0] <= b[0] and a[1] <= b[1] for a, b in zip(flow, flow[1:]))
    asked, solve = [], resharding.least_transfers
    monkeypatch.setattr(resharding, "least_transfers", lambda *a: asked.append(solve(*a)) or solve(*a))
    spark.range(100).select(F.col("id").alias("doc_id"), F.lit("x").alias("text")).repartition(3).write.parquet(str(tmp_path / "docs"))
    dealt = corpus_pipeline.deal_to_shards(spark, spark.read.parquet(str(tmp_path / "docs")), "")
    assert dealt.select("shard").distinct().count() == len({j for _, j, _ in asked[0]}) == 24


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, "é" * (i % 50), i % 4) for i in range(3000)] + [(None, None, None)] * 2 + [(1, "x", 0)] * 3
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(7)
    out = resharding.reshard(df.withColumn("old", F.col("shard")), F.col("old"), 6)
    found = out.collect()
    assert len(found) == len(rows)
    by = {n: [r for r in found if r["shard"] == n] for n in range(6)}
    sizes = [sum(8 + len((r["text"] or "").encode()) for r in rs) for rs in by.values()]
    assert max(sizes) - min(sizes) < 800
    assert all(sorted(r["slot"] for r in rs) == list(range(len(rs))) for rs in by.values())
    assert resharding.reshard(df.limit(0), F.col("shard"), 6).count() == 0


@pytest.mark.parametrize("files", [1, 40])
def test_shards_keep_the_stored_order(spark, tmp_path, files, monkeypatch):
    monkeypatch.setattr(resharding, "BLOCK_ROWS", 64, raising=False)
    stored = str(tmp_path / "stored")
    texts = spark.range(6000).select((F.col("id") * 7919 % 6007).alias("doc_id"), F.expr("if(id % 50 = 0, null, repeat('é', int(id % 97)))").alias("text"), F.col("id").alias("n"))
    texts.repartitionByRange(files, "n").sortWithinPartitions("n").write.parquet(stored)
    out = corpus_pipeline.deal_to_shards(spark, spark.read.parquet(stored), "")
    found = sorted(out.collect(), key=lambda r: (r["shard"], r["slot"]))
    assert [r["n"] for r in found] == list(range(6000))
    by = {k: [r for r in found if r["shard"] == k] for k in range(24)}
    assert all([r["slot"] for r in rs] == list(range(len(rs))) for rs in by.values())
    sizes = [sum(8 + len((r["text"] or "").encode()) for r in rs) for rs in by.values()]
    assert max(sizes) - min(sizes) < 500
    texts.limit(0).write.parquet(f"{stored}-empty")
    assert corpus_pipeline.deal_to_shards(spark, spark.read.parquet(f"{stored}-empty"), "").count() == 0


def test_only_changed_shards_are_written(spark, tmp_path):
    df = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"), F.when(F.col("id") < 3000, F.col("id") % 3).otherwise(F.when(F.col("id") < 3500, 0).otherwise(3)).cast("int").alias("shard"))
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    df.write.partitionBy("shard").parquet(old)
    folders = resharding.rewrite_shards(old, new, spark.read.parquet(old), 4)
    assert {n: f.startswith(new) for n, f in folders.items()} == {0: True, 1: False, 2: False, 3: True}
    back = spark.read.parquet(*folders.values())
    assert back.select("doc_id").distinct().count() == 4000 and back.count() == 4000
