"""Account jobs and upkeep of the stored chain, against plain computations over the same rows."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chainlens.operators import rollups as R
from chainlens.plans import accounts as PA
from chainlens.plans import upkeep as PU
from chainlens.plans._common import Tables
from chainlens.sources import commits, sinks
from chainlens.sources.complete import IncompleteBlocks, fetch_complete
from chainlens.sources.node import RawFetch
from oracle import assert_frames_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def digits(text):
    return None if text is None else text.lower().removeprefix("0x")


def test_ether_ledger(spark, folder):
    t = Tables(spark, folder)
    receipts = {digits(r["transaction_hash"]): r for r in t.raw_receipts.collect()}
    txs = {digits(x["hash"]): x for b in t.raw_blocks.collect() for x in b["transactions"]}
    want = defaultdict(lambda: [0, 0, 0])
    for h, x in txs.items():
        receipt, value = receipts.get(h), int(x["value"], 16)
        moved = value if receipt and receipt["status"] == "0x1" else 0
        want[digits(x["from_address"])][1] += moved
        want[digits(x["from_address"])][2] += int(receipt["gas_used"], 16) * int(x["gas_price"], 16) if receipt else 0
        if x["to_address"]:
            want[digits(x["to_address"])][0] += moved
    got = {r["account"]: [int(r[c]) for c in ("received", "sent", "fees", "net")] for r in PA.ether_ledger(spark, folder).collect()}
    assert got == {a: [r, s, f, r - s - f] for a, (r, s, f) in want.items()}


def test_nft_owners(spark, folder):
    t = Tables(spark, folder)
    times = {digits(b["hash"]): int(b["timestamp"], 16) for b in t.raw_blocks.collect()}
    logs = {}
    for r in t.raw_logs.collect():
        if not r["removed"] and len(r["topics"]) == 4 and digits(r["topics"][0]) == PA.A.TRANSFER_TOPIC and digits(r["block_hash"]) in times:
            logs[int(r["block_number"], 16), int(r["log_index"], 16)] = r
    want = {}
    for at in sorted(logs):
        r = logs[at]
        key = digits(r["address"]), digits(r["topics"][3])
        want[key] = digits(r["topics"][2])[-40:], times[digits(r["block_hash"])], want.get(key, (0, 0, 0))[2] + 1
    got = PA.nft_owners(spark, folder).withColumn("since", F.unix_timestamp("since")).collect()
    assert {(r["contract"], r["token_id"]): (r["owner"], r["since"], r["transfers"]) for r in got} == want


def test_trace_funds(spark, folder):
    live, sides = Counter(), {}
    for r in Tables(spark, folder).chain_logs.where("event = 'Transfer' and size(params) > 0").collect():
        at, by_seq = (r["block_number"], r["log_index"]), {p["seq"]: digits(p["value_string"]) for p in r["params"]}
        live[at] -= r["removed"]
        sides[at] = by_seq.get(0), by_seq.get(1)
    moves = [(at, *sides[at]) for at in sorted(sides) if live[at] > 0]
    zero = "0" * 40
    sent = Counter(s for _, s, _ in moves if s != zero)
    suspect = min(sent, key=lambda a: (-sent[a], a))
    reached = {suspect: (None, None, 0)}
    for at, sender, recipient in moves:
        if sender in reached and recipient not in reached and recipient != zero:
            reached[recipient] = at, sender, reached[sender][2] + 1
    del reached[suspect]
    got = PA.trace_funds(spark, folder).collect()
    assert {r["account"]: ((r["block_number"], r["log_index"]), r["source"], r["hops"]) for r in got} == reached


def test_correct_rollups_and_second_run(spark, folder):
    t = Tables(spark, folder)
    rejected, net, row = {tuple(r) for r in t.tx_rejections.select("to_address", "hash").collect()}, Counter(), {}
    for r in t.chain_txs.drop("params").collect():
        key = r["to_address"], r["block_time"], r["hash"]
        net[key] += r["status"]
        if r["status"] > 0:
            row[key] = r
    want = defaultdict(list)
    for (contract, at, h), n in net.items():
        if n > 0 and (contract, h) not in rejected:
            want[at.date(), contract].append(row[contract, at, h])
    got = {(r["tx_date"], r["contract"]): tuple(r)[2:] for r in PU.correct_rollups(spark, folder).collect()}
    assert got == {k: (len(v), max(r["block_number"] for r in v), max(r["gas_price"] for r in v), sum(r["gas"] for r in v)) for k, v in want.items()}
    path = tempfile.mkdtemp(prefix="run-")
    sinks.append_facts(t.chain_txs, f"{path}/transactions", sinks.CHAIN_SORT_KEYS["transactions"])
    assert PU.correct_stored_rollups(spark, path, t.tx_rejections)
    assert PU.correct_stored_rollups(spark, path, t.tx_rejections) == []


def test_live_transactions_are_found_once_for_all_rollups(spark, folder, tmp_path):
    txs, read = Tables(spark, folder).chain_txs, spark.sparkContext.accumulator(0)

    def seen(h: str) -> str:
        read.add(1)
        return h

    PU.store_live_rollups(txs.withColumn("hash", F.udf(seen)("hash")), str(tmp_path))
    assert len(PU.TRANSACTION_ROLLUPS) == 4 and read.value == txs.count()


def with_gaps(facts):
    """Every stored row, and once more with about a seventh of the values of each column missing."""
    gaps = {c: F.when(F.pmod(F.xxhash64("block_time", F.monotonically_increasing_id(), F.lit(c)), F.lit(7)) > 0, F.col(c)) for c in facts.columns}
    return facts.unionByName(facts.withColumns(gaps)).localCheckpoint()


def test_rollups_need_nothing_but_the_values_kept_for_them(spark, folder):
    t = Tables(spark, folder)
    facts = {"blocks": with_gaps(t.chain_blocks), "transactions": with_gaps(t.chain_txs), "logs": with_gaps(t.chain_logs)}
    for name, spec in R.ROLLUPS.items():
        kept = R.rollup_facts(spec.source, facts[spec.source])
        assert assert_frames_same(R.build_rollup(name, kept), R.build_rollup(name, facts[spec.source])) > 0


def test_live_transactions_are_shuffled_without_values_that_no_rollup_reads(spark, folder, tmp_path, monkeypatch):
    seen, build = [], R.build_rollup
    monkeypatch.setattr(R, "build_rollup", lambda name, live: seen.append((live.columns, live.where("method != 'transfer' and params is not null").count())) or build(name, live))
    PU.store_live_rollups(Tables(spark, folder).chain_txs, str(tmp_path))
    assert len(seen) == 4
    for columns, idle_arguments in seen:
        assert not {"hash", "value", "nonce", "txn_index"} & set(columns) and idle_arguments == 0


def faults(blocks, receipts, logs, numbers):
    """Why each number must be fetched again, from collected raw rows."""
    have, heard = {digits(r["transaction_hash"]) for r in receipts}, defaultdict(set)
    for r in logs:
        heard[digits(r["block_hash"])].add(int(r["log_index"], 16))
    found = defaultdict(set)
    for b in blocks:
        indexes = heard[digits(b["hash"])]
        lacks = any(digits(x["hash"]) not in have for x in b["transactions"])
        found[int(b["number"], 16)].add("receipts" if lacks else "logs" if indexes and len(indexes) <= max(indexes) else "")
    reasons = {n: next((r for r in ("receipts", "logs") if r in found[n]), None) if n in found else "block" for n in numbers}
    return {n: r for n, r in reasons.items() if r}


def test_refetch_blocks(spark, folder):
    t = Tables(spark, folder)
    blocks, stored = t.raw_blocks.collect(), {r[0] for r in t.chain_blocks.select("number").collect()}
    both = stored | {int(b["number"], 16) for b in blocks}
    want = faults(blocks, t.raw_receipts.collect(), t.raw_logs.collect(), set(range(min(both), max(both) + 1)) - stored)
    ranges = [tuple(r) for r in PU.refetch_blocks(spark, folder).collect()]
    assert {n: why for low, high, why in ranges for n in range(low, high + 1)} == want
    assert not any((high + 1, why) in {(a, w) for a, _, w in ranges} for _, high, why in ranges)


class Forgetful:
    """A made-up node that leaves out some blocks, receipts and logs the first times it is asked."""

    def __init__(self, spark, better_after):
        self.spark, self.left, self.asked = spark, better_after, []

    def fetch(self, spark, low, high, batch=40):
        self.asked.append((low, high))
        whole = self.left <= 0
        self.left -= 1
        numbers = [n for n in range(low, high + 1) if whole or n % 10 != 3]
        tx = "array<struct<hash:string>>"
        blocks = spark.createDataFrame([(f"0x{n:x}A", hex(n), [(f"0xf{n:x}",)]) for n in numbers], f"hash string, number string, transactions {tx}")
        receipts = spark.createDataFrame([(f"0xF{n:x}", f"0x{n:x}a") for n in numbers if whole or n % 10 != 5], "transaction_hash string, block_hash string")
        logs = spark.createDataFrame([(f"0x{n:x}a", hex(i)) for n in numbers for i in range(3) if whole or n % 10 != 7 or i != 1], "block_hash string, log_index string")
        return RawFetch(blocks, receipts, logs)


def test_fetch_asks_again_until_all_is_there(spark):
    node = Forgetful(spark, better_after=1)
    got = fetch_complete(spark, node, 100, 119)
    assert sorted(int(r["number"], 16) for r in got.blocks.collect()) == list(range(100, 120))
    assert got.receipts.count() == 20 and got.logs.count() == 60
    assert set(node.asked[1:]) == {(n, n) for n in (103, 105, 107, 113, 115, 117)}
    with pytest.raises(IncompleteBlocks, match="103-103"):
        fetch_complete(spark, Forgetful(spark, better_after=99), 100, 109)


def test_packing_keeps_every_row_and_earlier_readers(spark, folder):
    logs = Tables(spark, folder).chain_logs
    root = tempfile.mkdtemp(prefix="run-")
    days = F.to_date("block_time").cast("string")
    first = commits.commit_batches(spark, {"logs": logs.where("block_time < '2022-01-10'")}, root, days)
    assert len(first) > 30 and commits.commit_batches(spark, {"logs": logs}, root, days)
    assert commits.commit_batches(spark, {"logs": logs}, root, days) == []
    reader = commits.read_committed(spark, root, "logs")
    before = len(reader.inputFiles())
    with pytest.MonkeyPatch.context() as patch:  # a packing that dies before its log entry changes nothing
        patch.setattr(commits, "_log", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            commits.pack(spark, root, ["logs"])
    assert len(commits.read_committed(spark, root, "logs").inputFiles()) == before
    assert commits.pack(spark, root, ["logs"]) > 30
    packed = commits.read_committed(spark, root, "logs")
    want = Counter(map(repr, logs.select(*packed.columns).collect()))
    assert Counter(map(repr, packed.collect())) == want == Counter(map(repr, reader.collect()))
    assert len(packed.inputFiles()) < before / 3 and len(commits.retired_folders(spark, root)) > 30
    assert commits.pack(spark, root, ["logs"]) == 0
    assert all(os.path.isdir(f) for f in commits.retired_folders(spark, root))
    plan = packed.where("block_month = date'2021-12-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(block_month" in plan
