"""Writing jobs, maintained rollups and streams: SQL results, replays, restarts and reruns."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chainlens.operators import rollups as R
from chainlens.operators import views as V
from chainlens.plans import decoding as PD
from chainlens.plans import sinks as PS
from chainlens.plans import streaming as PT
from chainlens.plans._common import Tables
from chainlens.sources import raw as S
from chainlens.sources import commits, sinks
from chainlens.streaming import blocks as SB
from chainlens.streaming import rollups as SR
from oracle import assert_frames_same, duck, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    from table_folders import table_folder

    return table_folder(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="chainlens-test-")


def test_commit_replay_is_a_no_op_and_a_failed_batch_is_invisible(spark, sf001):
    tables = PS.typed_batch(Tables(spark, sf001))
    root = _scratch()
    assert commits.commit_block_batch(spark, tables, root, "b1")
    first = {n: commits.read_committed(spark, root, n).count() for n in tables}
    assert not commits.commit_block_batch(spark, tables, root, "b1")
    assert {n: commits.read_committed(spark, root, n).count() for n in tables} == first
    assert not commits.commit_block_batch(spark, tables, root, "b2", fail_before_commit=True)
    assert {n: commits.read_committed(spark, root, n).count() for n in tables} == first


def test_appending_twice_doubles_every_row(spark, sf001):
    t = Tables(spark, sf001)
    root = _scratch()
    for _ in range(2):
        sinks.write_chain_tables({"logs": t.chain_logs.drop("block_month")}, root)
    back = sinks.read_facts(spark, os.path.join(root, "logs"))
    assert back.count() == 2 * t.chain_logs.count()
    months = back.select("block_month", F.trunc(F.to_date("block_time"), "month").alias("m")).distinct().collect()
    assert all(r["block_month"] == r["m"] for r in months)


def test_staging_csv_round_trip_is_lossless(spark, odd):
    wide = V.wide_transactions(Tables(spark, odd).chain_txs)
    path = sinks.export_staging_csv(wide, os.path.join(_scratch(), "staging"))
    back = sinks.load_staging_csv(spark, path, wide.schema)
    assert sorted(map(repr, rows_of(back))) == sorted(map(repr, rows_of(wide)))


def test_confirmed_block_stream_resumes_without_repeats(spark):
    head_file = os.path.join(_scratch(), "head")

    def head():
        with open(head_file) as f:
            return int(f.read())

    class Transport:
        def head_function(self):
            return head

        def lowest(self):
            return 1

    seen = []
    ckpt = os.path.join(_scratch(), "ckpt")

    def run():
        numbers = SB.stream_confirmed_blocks(spark, Transport(), delay=12, start=None, batch=7)
        q = (
            numbers.writeStream.option("checkpointLocation", ckpt)
            .foreachBatch(lambda df, i: seen.extend(r[0] for r in df.collect()))
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()

    with open(head_file, "w") as f:
        f.write("1000")
    run()
    assert sorted(seen) == list(range(789, 989))  # the last 200 confirmed blocks
    with open(head_file, "w") as f:
        f.write("1030")
    run()
    assert sorted(seen) == list(range(789, 1019))


def test_a_long_range_of_block_numbers_comes_in_few_partitions():
    reader = SB._ConfirmedReader(lambda: 5_000_011, 0, 12, 1, 40)
    parts = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert len(parts) <= SB.MOST_PARTITIONS
    numbers = [n for p in parts for rows in reader.read(p) for n in (rows["number"][0].as_py(), rows["number"][-1].as_py(), rows.num_rows)]
    assert (numbers[0], numbers[-2], sum(numbers[2::3])) == (1, 4_999_999, 4_999_999)


def test_ingest_decodes_contracts_first_seen_in_the_batch(spark, sf001, odd):
    from chainlens.operators import contracts as C
    from chainlens.operators import ingest as I

    for root in (sf001, odd):
        t = Tables(spark, root)
        tables = I.ingest_block_range(PD.raw_batch(t), t.contract_versions)
        got = {r["table_name"]: r["row_count"] for r in I.batch_counts(
            {k: tables[k] for k in ("blocks", "transactions", "logs")}).collect()}
        want = {r[0]: r[1] for r in duck(root).sql(PS.COMMIT_BLOCK_BATCH_SQL).fetchall()}
        assert got == want
        known = C.latest_contracts(t.contract_versions).select("address")
        fresh = tables["contracts"].join(known, "address", "left_anti").where(F.col("abi") != "")
        if fresh.count():
            calls = tables["transactions"].join(
                fresh.select(F.col("address").alias("to_address")), "to_address", "left_semi"
            )
            named = calls.where(~F.col("method").isin("", "UNKNOWN")).count()
            assert calls.count() == 0 or named > 0


def test_ingest_moves_activity_dates_by_what_decodes(spark):
    import datetime as dt

    from chainlens.functions.keccak import selector, topic
    from chainlens.operators import ingest as I
    from chainlens.sources import node as N

    # Made-up contracts, one for each way that a call or log can decode, all with the same ABI.
    abi = '[{"type":"function","name":"own","inputs":[{"name":"n","type":"uint256"}]},{"type":"event","name":"Own","inputs":[{"name":"n","type":"uint256"}]}]'
    one, own, event = f"{1:064x}", selector("own(uint256)"), topic("Own(uint256)")
    calls = {
        "short": ("12", None), "unknown call": ("deadbeef" + one, "error"), "name only": (own, None), "cut": (own + one[:-2], "error"), "good": (own + one, "event"),
        "failed": (own + one, "event"), "standard cut": (selector("transfer(address,uint256)") + one, None), "standard": (selector("transfer(address,uint256)") + one + one, None),
    }
    logs = {
        "no topic": ([], "", None), "standard log": ([topic("Transfer(address,address,uint256)"), one, one], one, None), "unknown log": (["ab" * 32], one, "error"),
        "cut log": ([event], one[:-2], "error"), "good log": ([event], one, "event"), "removed log": ([event], one, "event"),
    }
    address = {name: f"{i + 1:040x}" for i, name in enumerate([*calls, *logs])}
    at = dt.datetime(2022, 1, 5, 7, tzinfo=dt.timezone.utc)
    txs = [(f"0x{i + 1:064x}", "0x5", hex(i), "0x" + "bb" * 20, "0x" + address[n], "0x" + data, "0x1", "0x1", "0x0", "0x0") for i, (n, (data, _)) in enumerate(calls.items())]
    blocks = spark.createDataFrame([("0xaa", "0x5", "0xa9", "0x" + "cc" * 20, "0x1", "0x1", "0x1", hex(int(at.timestamp())), txs)], N.RAW_BLOCK_SCHEMA)
    receipts = spark.createDataFrame([(t[0], "0xaa", "0x0" if t[4].endswith(address["failed"]) else "0x1", "0x1") for t in txs], N.RAW_RECEIPT_SCHEMA)
    heard = [("0xaa", "0x5", hex(i), "0x0", txs[0][0], "0x" + address[n], n == "removed log", ["0x" + t for t in topics], "0x" + data) for i, (n, (topics, data, _)) in enumerate(logs.items())]
    nothing = spark.createDataFrame([], "address string, body string, fetched_at timestamp"), spark.createDataFrame([], "address string, function string, result string")
    before, never, day = dt.date(2021, 1, 1), dt.date(1970, 1, 1), dt.date(2022, 1, 5)
    known = [(a, n, "", 0, 0.0, before, never, abi, 1) for n, a in address.items()]
    contracts = spark.createDataFrame(known, "address string, name string, symbol string, decimals int, total_supply double, last_event_date date, last_error_date date, abi string, version long")
    tables = I.ingest_block_range(I.RawBatch(blocks, receipts, spark.createDataFrame(heard, N.RAW_LOG_SCHEMA), *nothing), contracts)
    got = {r["name"]: (r["last_event_date"], r["last_error_date"]) for r in tables["contracts"].collect()}
    outcomes = {n: v[-1] for n, v in (calls | logs).items()}
    assert got == {n: (day, day if o == "error" else never) for n, o in outcomes.items() if o}
    assert tables["transactions"].count() == len(calls) - 1 and tables["logs"].count() == len(logs) - 1


def test_node_transport_fetches_each_range_once(spark):
    from chainlens.sources import node as N

    def factory():
        # A made-up node serving blocks 100..139, one transaction and one log each.
        class Client:
            def head(self):
                return 139

            def blocks(self, numbers):
                return [
                    {
                        "hash": f"0x{n:064x}", "number": hex(n), "parent_hash": f"0x{n - 1:064x}",
                        "miner": "0x" + "aa" * 20, "difficulty": "0x1", "gas_limit": "0x10", "gas_used": "0x8",
                        "timestamp": hex(1_638_000_000 + n),
                        "transactions": [{
                            "hash": f"0x{n + 10_000:064x}", "block_number": hex(n), "transaction_index": "0x0",
                            "from_address": "0x" + "bb" * 20, "to_address": "0x" + "cc" * 20, "input": "0x",
                            "gas_price": "0x1", "gas": "0x5208", "value": "0x0", "nonce": "0x0",
                        }],
                    }
                    for n in numbers if 100 <= n <= 139
                ]

            def receipts(self, numbers):
                return [
                    {"transaction_hash": f"0x{n + 10_000:064x}", "block_hash": f"0x{n:064x}", "status": "0x1",
                     "gas_used": "0x5208"}
                    for n in numbers if 100 <= n <= 139
                ]

            def logs(self, low, high):
                return [
                    {"block_hash": f"0x{n:064x}", "block_number": hex(n), "log_index": "0x0",
                     "transaction_index": "0x0", "transaction_hash": f"0x{n + 10_000:064x}",
                     "address": "0x" + "cc" * 20, "removed": False, "topics": [], "data": "0x"}
                    for n in range(max(low, 100), min(high, 139) + 1)
                ]

        return Client()

    transport = N.NodeTransport(factory, lowest=100)
    got = N.fetch_block_range(spark, 95, 139, transport, batch=7)
    blocks = S.read_blocks(got.blocks)
    assert sorted(r["number"] for r in blocks.collect()) == list(range(100, 140))
    assert got.receipts.count() == 40
    assert got.logs.count() == 40
    assert N.fetch_block_range(spark, 0, 139, transport).blocks.count() == 0
    assert transport.head_function()() == 139


class _Failing:
    """A transport that stops working after some ranges."""

    def __init__(self, inner, ranges):
        self.inner, self.left, self.asked = inner, ranges, []

    def fetch(self, spark, low, high, batch=40):
        if not self.left:
            raise ConnectionError("made up for the test")
        self.left -= 1
        self.asked.append((low, high))
        return self.inner.fetch(spark, low, high, batch)


def test_stream_ingest_commits_bounded_ranges_and_resumes(spark, sf001):
    from chainlens.operators import coverage as G
    from chainlens.operators import ingest as I
    from chainlens.operators import reports as Q
    from chainlens.streaming import ingest as SI

    t = Tables(spark, sf001)
    transport = PT.table_transport(t)
    low, high = transport.bounds()
    step = (high - low) // 4 + 1
    numbers = spark.range(low, high + 1).withColumnRenamed("id", "number")
    root = _scratch()

    def run(node):
        SI.ingest_batch(
            numbers, node, t.abi_responses, t.call_results, t.contract_versions, t.saved_progress, t.chain_blocks, root,
            base_version=10**6, blocks_per_commit=step,
        )
        return (
            {n: SI.committed(spark, root, n).count() for n in SI.CHAIN_TABLES},
            sorted(map(repr, SI.contract_versions(spark, root, t.contract_versions).collect())),
            sorted(map(repr, SI.current_progress(spark, root, t.saved_progress).collect())),
        )

    with pytest.raises(ConnectionError):
        run(_Failing(transport, 2))
    rest = _Failing(transport, 9)
    first = run(rest)
    assert [a for a, _ in rest.asked] == [low + 2 * step, low + 3 * step]
    assert run(_Failing(transport, 0)) == first
    assert first[0] == {r[0]: r[1] for r in duck(sf001).sql(PS.COMMIT_BLOCK_BATCH_SQL).fetchall()}

    # Reports read the streamed tables as they read those of one batch, and progress is that over all blocks.
    whole = I.ingest_block_range(PD.raw_batch(t), t.contract_versions)
    assert assert_frames_same(Q.monthly_events(SI.committed(spark, root, "logs")), Q.monthly_events(whole["logs"])) > 0
    blocks = t.chain_blocks.select(*I.BLOCK_COLUMNS).unionByName(SI.committed(spark, root, "blocks").select(*I.BLOCK_COLUMNS))
    assert assert_frames_same(SI.current_progress(spark, root, t.saved_progress), G.advance_progress(t.saved_progress, blocks)) > 0


def test_commits_follow_delivered_blocks_not_numbers(spark):
    from chainlens.sources.node import TableTransport
    from chainlens.streaming import ingest as SI

    blocks = spark.range(500).select(F.concat(F.lit("0x"), F.hex(F.col("id") * 100_000 + 7)).alias("number"))
    high = 499 * 100_000 + 7
    assert SI.commit_ranges(TableTransport(blocks, None, None), 7, high, 500) == [(7, high)]
    for per_commit, most in ((200, 3), (10, SI.COMMITS_PER_BATCH)):
        ranges = SI.commit_ranges(TableTransport(blocks, None, None), 7, high, per_commit)
        assert 1 < len(ranges) <= most
        assert ranges[0][0] == 7 and ranges[-1][1] == high and all(a[1] + 1 == b[0] for a, b in zip(ranges, ranges[1:]))
    done = {f"blocks-{a}-{b}" for a, b in ranges[:2]} | {SI.STORED}
    assert SI.next_block(done, 7) == ranges[2][0] and SI.next_block(done, 8) == 8


def test_ingest_reads_the_batch_once_for_its_signatures(spark, sf001):
    from chainlens.operators import ingest as I

    raw, read = PD.raw_batch(Tables(spark, sf001)), spark.sparkContext.accumulator(0)

    def seen(h: str) -> str:
        read.add(1)
        return h

    raw.logs = raw.logs.withColumn("address", F.udf(seen)("address"))
    I.ingest_block_range(raw, Tables(spark, sf001).contract_versions)
    assert read.value <= 3 * raw.logs.count()  # for the signatures twice, as addresses are first tested for null, and once to decode


def test_stream_ingest_starts_progress_where_none_is_saved(spark, sf001):
    from chainlens.streaming import ingest as SI

    t = Tables(spark, sf001)
    transport = PT.table_transport(t)
    low, _ = transport.bounds()
    root = _scratch()
    numbers = spark.range(low, low + 5).withColumnRenamed("id", "number")
    none = t.saved_progress.limit(0)
    SI.ingest_batch(
        numbers, transport, t.abi_responses, t.call_results, t.contract_versions, none, t.chain_blocks.limit(0), root
    )
    saved = SI.current_progress(spark, root, none).collect()
    stored = {r[0] for r in SI.committed(spark, root, "blocks").select("number").collect()}
    assert len(saved) == 1 and saved[0]["process_id"] == 1
    assert set(range(saved[0]["low_block"], saved[0]["hi_block"] + 1)) <= stored


def test_empty_stored_chain(spark, sf001):
    from chainlens.plans import contracts as PC
    from chainlens.plans import tokens as PK

    t = Tables(spark, sf001)
    path = _scratch()
    stored = sinks.write_chain_tables({"blocks": t.chain_blocks.limit(0), "transactions": t.chain_txs.limit(0), "logs": t.chain_logs.limit(0)}, path)
    txs = sinks.read_facts(spark, stored["transactions"])
    assert txs.count() == 0 and PC.reject_stored(txs, t.tx_rejections, stored["transactions"]).count() == 0
    PK.append_new_blocks(spark, path, PD.raw_batch(t), t.contract_versions)
    assert sinks.read_facts(spark, stored["blocks"]).count() == S.read_blocks(t.raw_blocks).count()


def test_token_accounts_are_ranked_by_raw_totals(spark):
    import datetime as dt

    from chainlens.operators.tokens import token_top_accounts

    params = "array<struct<name:string,seq:int,value_string:string,value_double:double>>"
    rows = [
        ("t", "Transfer", -1, [("from", 0, a, 0.0), ("to", 1, "0xc", 0.0), ("value", 2, "", v)], dt.datetime(2021, 12, 2), dt.date(2021, 12, 1))
        for a, v in (("0xa", 1.2e6), ("0xb", 1.9e6))
    ]
    logs = spark.createDataFrame(rows, f"address string, event string, removed int, params {params}, block_time timestamp, block_month date")
    got = {r["account"]: r["sent_amount"] for r in token_top_accounts(logs, "t", dt.date(2021, 12, 1), 6, k=1).collect()}
    assert got == {"b": 1.0, "c": 0.0}


def test_backfill_takes_older_blocks_below_the_stored_chain(spark, sf001):
    from chainlens.functions.columns import hex_to_long

    t = Tables(spark, sf001)
    lowest = t.chain_blocks.agg(F.min("number")).first()[0]
    # Hide the first 50 stored numbers, so delivered blocks lie below the chain.
    chain = t.chain_blocks.where(F.col("number") >= lowest + 50)
    start = lowest + 50
    delivered = sorted(r[0] for r in t.raw_blocks.select(hex_to_long("number")).distinct().collect())
    for older in (0, 5, 30):
        got = PD.backfill_selection(chain, t.raw_blocks, older)
        below = sorted(r[0] for r in got.where(F.col("number") < start).collect())
        assert below == [n for n in delivered if start - older <= n < start]


def test_streams_keep_all_nine_rollups(spark, odd):
    t = Tables(spark, odd)
    sources = {
        "blocks": t.chain_blocks,
        "transactions": _exact_amounts(t.chain_txs),
        "logs": _exact_amounts(t.chain_logs),
    }
    out = _scratch()
    for source, facts in sources.items():
        feed = os.path.join(_scratch(), source)
        facts.repartition(3).write.parquet(feed)  # three files, so three micro-batches
        stream = SR.read_fact_stream(spark, feed, facts.schema, max_files=1)
        SR.stream_rollups(stream, source, out, os.path.join(_scratch(), "ckpt"), available_now=True).awaitTermination()
    for name, spec in R.ROLLUPS.items():
        assert assert_frames_same(SR.read_rollup(spark, out, name), R.build_rollup(spec, sources[spec.source])) > 0


def _exact_amounts(df):
    # Amounts below 2^40 keep the sums exact in any order of micro-batches.
    return df.where(F.forall("params", lambda p: F.abs(p["value_double"]) < F.lit(2.0**40)))
