"""Inputs at the edges: long arrays, empty batches and months, odd service answers, outcomes and time bounds."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from chainlens.functions.columns import time_range
from chainlens.operators import contracts as C
from chainlens.operators import coverage as G
from chainlens.operators import rollups as R
from chainlens.plans.contracts import reject_stored
from chainlens.sources import commits, sinks
from chainlens.streaming import rollups as SR

WORD = 32


def word(n: int) -> bytes:
    return n.to_bytes(WORD, "big")


def test_metadata_text_at_any_offset(spark):
    text = "long name " * 2000
    body = text.encode()
    result = "0x" + (word(33) + b"\0" + word(len(body)) + body + b"\0" * 12).hex()
    df = spark.createDataFrame([("0xaa", "name", result)], "address string, function string, result string")
    assert C.enrich_token_metadata(df).first()["name"] == text


def test_only_strict_answers_are_verified(spark):
    good = json.dumps({"status": "1", "result": '[{"type": "event"}]'})
    bodies = [good, '{"status": "1", "result": [1]}', '{"status": 1, "result": "[1]"}', json.dumps({"status": "1", "result": "[1] x"}), good + " x", "{", None]
    df = spark.createDataFrame([(f"0x{i}", b, dt.datetime(2022, 1, 1)) for i, b in enumerate(bodies)], "address string, body string, fetched_at timestamp")
    got = {r["address"]: (r["verified"], r["abi"]) for r in C.register_contracts(df).collect()}
    assert got == {str(i): (i == 0, '[{"type": "event"}]' if i == 0 else "") for i in range(len(bodies))}


def test_text_bounds_keep_their_hours(spark):
    at = dt.datetime(2022, 1, 1, 3)
    df = spark.createDataFrame([(at, at.date())], "block_time timestamp, block_month date")
    assert df.where(time_range("block_time", "2021-12-01", "2022-01-01 05:00:00")).count() == 1
    assert df.where(time_range("block_time", "2021-12-01", "2022-01-01")).count() == 0


def test_batches_without_rows(spark, tmp_path):
    root, df = str(tmp_path), spark.range(3)
    commits.commit_block_batch(spark, {"full": df, "none": df.limit(0)}, root, "1")
    assert commits.read_committed(spark, root, "none").count() == 0
    assert commits.read_committed(spark, root, "full").count() == 3
    assert commits.read_committed(spark, root, "other") is None
    commits.commit_block_batch(spark, {"none": df}, root, "2")
    assert commits.read_committed(spark, root, "none").count() == 3


def test_rollup_stream_before_its_first_rows(spark, tmp_path, sf001):
    blocks = spark.read.parquet(os.path.join(sf001, "chain_blocks.parquet"))
    specs, root = SR.rollups_of("blocks"), str(tmp_path)
    SR.apply_batch(blocks.limit(0), 0, specs, root, compact_every=1)
    assert SR.read_rollup(spark, root, specs[0].name).count() == 0
    SR.apply_batch(blocks, 1, specs, root, compact_every=0)
    assert SR.read_rollup(spark, root, specs[0].name).count() == R.build_rollup(specs[0], blocks).count()


def test_streamed_batches_are_kept_without_values_that_no_rollup_reads(spark, tmp_path, sf001, monkeypatch):
    txs = spark.read.parquet(os.path.join(sf001, "chain_txs.parquet"))
    seen, build = [], R.build_rollup
    monkeypatch.setattr(R, "build_rollup", lambda spec, rows: seen.append(rows.columns) or build(spec, rows))
    SR.apply_batch(txs, 0, SR.rollups_of("transactions"), str(tmp_path))
    assert len(seen) == 4 and not any({"hash", "value", "nonce", "txn_index"} & set(columns) for columns in seen)


def test_rejecting_twice_cancels_once(spark, tmp_path, sf001):
    path = str(tmp_path / "txs")
    txs = spark.read.parquet(os.path.join(sf001, "chain_txs.parquet"))
    rejected = spark.read.parquet(os.path.join(sf001, "tx_rejections.parquet"))
    sinks.append_facts(txs, path, sinks.CHAIN_SORT_KEYS["transactions"])
    first = reject_stored(sinks.read_facts(spark, path), rejected, path).count()
    stored = sinks.read_facts(spark, path)
    assert first > 0 and stored.count() == txs.count() + first
    assert reject_stored(stored, rejected, path).count() == 0


def test_null_marker_as_text(spark, tmp_path):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(["\\N", "\\\\N", None, "", "N", "\\"])], "i int, t string")
    path = sinks.export_staging_csv(df, str(tmp_path / "csv"))
    assert sorted(sinks.load_staging_csv(spark, path, df.schema).collect()) == sorted(df.collect())


def test_nearest_right_value(spark):
    left, right = [5, 1, 9, 9, 3], [9, 4, 4, 1]
    got = G.next_at_or_after(spark.createDataFrame([(n,) for n in left], "n long"), spark.createDataFrame([(n,) for n in right], "n long")).collect()
    assert sorted((r["n"], r["next"]) for r in got) == sorted((n, min(x for x in right if x >= n)) for n in left)


def test_known_intervals_and_a_stray_number(spark):
    stored, far = [1, 2, 2, 3, 10, 70_000, 1 << 50], 20_000_000
    blocks = spark.createDataFrame([(n,) for n in stored], "number long")
    known = spark.createDataFrame([(4, 6), (5, 5), (5, 8), (9, 9), (100, 60_000), (60_001, 69_999), (200, 300), (200, 300), (100_000, far), (7, 5), (None, 3)], "low long, high long")
    runs = [(1, 10), (100, 70_000), (100_000, far), (1 << 50, 1 << 50)]
    gaps = [(a[1] + 1, b[0] - 1) for a, b in zip(runs, runs[1:])]
    assert sorted(tuple(r) for r in G.block_intervals(blocks, known).collect()) == runs
    assert sorted(tuple(r) for r in G.block_gaps(blocks, known).collect()) == gaps
    assert sorted(tuple(r) for r in G.block_intervals(blocks).collect()) == [(1, 3), (10, 10), (70_000, 70_000), (1 << 50, 1 << 50)]
    assert G.block_intervals(blocks.limit(0), known.limit(0)).count() == 0


def test_discovery_with_standard_contracts(spark):
    day = dt.datetime(2022, 1, 2)
    txs = spark.createDataFrame([("a", "transfer", False, day), ("b", "UNKNOWN", True, day), ("", "", False, day), ("k", "x", True, day)], "to_address string, method string, needs_abi boolean, block_time timestamp")
    logs = spark.createDataFrame([("b", "Own", True, day - dt.timedelta(days=1)), ("c", "Transfer", False, day)], "address string, event string, needs_abi boolean, block_time timestamp")
    known = spark.createDataFrame([("k",)], "address string")
    assert {tuple(r) for r in C.discover_contracts(txs, logs, known).collect()} == {("b", dt.date(2022, 1, 1))}
    assert {r[0] for r in C.discover_contracts(txs, logs, known, include_standard=True).collect()} == {"a", "b", "c"}
