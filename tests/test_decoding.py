"""Hashing, the argument codec and the decoding rules, on small rows built here.

The ABI vectors are the worked examples of the public Solidity ABI specification.
"""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F
from chainlens.functions.keccak import keccak256, keccak_with_padding, selector, topic
from chainlens.operators import decode as D
from chainlens.sources import raw as S
from chainlens.sources.node import RAW_BLOCK_SCHEMA, RAW_LOG_SCHEMA


def test_keccak_known_digests():
    assert keccak256(b"").hex() == "c5d2460186f7233c927e7db2dcc703c0e500b653ca82273b7bfad8045d85a470"
    assert selector("transfer(address,uint256)") == "a9059cbb"
    assert selector("baz(uint32,bool)") == "cdcd77c0"
    assert selector("sam(bytes,bool,uint256[])") == "a5643bf2"
    assert topic("Transfer(address,address,uint256)") == (
        "ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
    )


def test_keccak_permutation_matches_sha3_with_its_padding():
    import hashlib

    rnd = random.Random(7)
    for n in (0, 1, 135, 136, 137, 300):
        data = bytes(rnd.randrange(256) for _ in range(n))
        assert keccak_with_padding(data, 0x06) == hashlib.sha3_256(data).digest()


def _word(v: int) -> str:
    return f"{v:064x}"


# ---------------------------------------------------------------- the decoding rules on Spark rows

_TOKEN = "11" * 20
_OTHER = "22" * 20
_OWN_ABI = json.dumps(
    [
        {"type": "function", "name": "setLimit", "inputs": [{"name": "limit", "type": "uint256"}]},
        {
            "type": "event",
            "name": "LimitSet",
            "inputs": [{"name": "by", "type": "address", "indexed": True}, {"name": "limit", "type": "uint256"}],
        },
    ]
)


def _tx(i: int, to, data: str) -> dict:
    return {
        "hash": f"0x{i:064x}", "block_number": "0x10", "transaction_index": hex(i), "from_address": "0x" + "33" * 20,
        "to_address": to, "input": data, "gas_price": "0x1", "gas": "0x5208", "value": "0x0", "nonce": "0x0",
    }


@pytest.fixture(scope="module")
def contracts(spark):
    # A made-up contract with its own ABI, and a contract whose ABI is blank.
    rows = [(_OTHER, "Limits", "", 0, 0.0, None, None, _OWN_ABI, 1), (_TOKEN, "Tok", "TOK", 6, 0.0, None, None, "", 1)]
    schema = (
        "address string, name string, symbol string, decimals int, total_supply double, "
        "last_event_date date, last_error_date date, abi string, version long"
    )
    return spark.createDataFrame(rows, schema)


def test_call_decoding_rules(spark, contracts):
    sel_transfer = selector("transfer(address,uint256)")
    sel_limit = selector("setLimit(uint256)")
    txs = [
        _tx(1, "0x" + _TOKEN, "0x12"),  # under 4 bytes
        _tx(2, None, "0x" + sel_limit + _word(5)),  # contract creation
        _tx(3, "0x" + _OTHER, "0xdeadbeef" + _word(1)),  # unknown selector
        _tx(4, "0x" + _OTHER, "0x" + sel_limit),  # exactly 4 bytes
        _tx(5, "0x" + _TOKEN, "0x" + sel_transfer + "00"),  # standard, truncated payload
        _tx(6, "0x" + _OTHER, "0x" + sel_limit + "00" * 5),  # own ABI, truncated payload
        _tx(7, "0x" + _TOKEN, "0x" + sel_transfer + "00" * 12 + "ab" * 20 + _word(7)),  # standard
        _tx(8, "0x" + _OTHER.upper(), "0x" + sel_limit + _word(9)),  # own ABI, upper-case address
    ]
    block = {
        "hash": "0x" + "aa" * 32, "number": "0x10", "parent_hash": "0x" + "bb" * 32, "miner": "0x" + "cc" * 20,
        "difficulty": "0x1", "gas_limit": "0x1", "gas_used": "0x1", "timestamp": "0x61a00000", "transactions": txs,
    }
    raw = spark.createDataFrame([block], RAW_BLOCK_SCHEMA)
    out = D.decode_transactions(S.read_transactions(raw), D.signature_catalog(contracts))
    got = {int(r["hash"], 16): r for r in out.collect()}
    want = {
        1: ("", 0, None), 2: ("", 0, None), 3: ("UNKNOWN", 0, "error"), 4: ("setLimit", 0, None),
        5: ("UNKNOWN", 0, None), 6: ("UNKNOWN", 0, "error"), 7: ("transfer", 2, None), 8: ("setLimit", 1, "event"),
    }
    assert {k: (r["method"], len(r["params"]), r["outcome"]) for k, r in got.items()} == want
    assert got[7]["params"][1]["value_double"] == 7.0
    assert got[8]["params"][0]["value_double"] == 9.0


def test_log_decoding_rules(spark, contracts):
    t_transfer = topic("Transfer(address,address,uint256)")
    t_limit = topic("LimitSet(address,uint256)")
    addr_word = "00" * 12 + "ab" * 20

    def log(i, address, topics, data):
        return {
            "block_hash": "0x" + "aa" * 32, "block_number": "0x10", "log_index": hex(i), "transaction_index": "0x0",
            "transaction_hash": "0x" + "dd" * 32, "address": "0x" + address, "removed": False,
            "topics": ["0x" + t for t in topics], "data": "0x" + data,
        }

    logs = [
        log(1, _TOKEN, [], ""),  # no topics
        log(2, _TOKEN, [t_transfer, addr_word, addr_word], _word(5)),  # standard layout
        log(3, _OTHER, ["ee" * 32], ""),  # unknown topic
        log(4, _OTHER, [t_limit, addr_word], "00"),  # own ABI, does not decode
        log(5, _OTHER, [t_limit, addr_word], _word(3)),  # own ABI
    ]
    raw = spark.createDataFrame(logs, RAW_LOG_SCHEMA)
    out = D.decode_logs(S.type_logs(raw), D.signature_catalog(contracts))
    got = {r["log_index"]: (r["event"], len(r["params"]), r["outcome"]) for r in out.collect()}
    assert got == {
        1: ("", 0, None), 2: ("Transfer", 3, None), 3: ("UNKNOWN", 0, "error"),
        4: ("LimitSet", 0, "error"), 5: ("LimitSet", 2, "event"),
    }


def test_signature_catalog_keeps_latest_abi_and_standard_rows(spark, contracts):
    older = contracts.where(F.col("address") == _OTHER).withColumn("version", F.lit(0).cast("long")).withColumn(
        "abi", F.lit(json.dumps([{"type": "function", "name": "old", "inputs": []}]))
    )
    cat = D.signature_catalog(contracts.unionByName(older)).collect()
    own = sorted((r["kind"], r["name"], r["selector"]) for r in cat if r["address"] == _OTHER)
    assert own == sorted(
        [("function", "setLimit", selector("setLimit(uint256)")), ("event", "LimitSet", topic("LimitSet(address,uint256)"))]
    )
    std = [r for r in cat if r["address"] == ""]
    assert len(std) == 42
    assert {r["selector"] for r in std if r["name"] == "transfer"} == {"a9059cbb"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_of_touched_contracts_decodes_like_the_full_catalog(spark, folder):
    from chainlens.operators.contracts import latest_contracts
    from chainlens.plans._common import Tables
    from table_folders import table_folder

    t = Tables(spark, table_folder(folder))
    current = latest_contracts(t.contract_versions)
    txs, logs = S.read_transactions(t.raw_blocks), S.type_logs(t.raw_logs)
    full = D.signature_catalog(current, latest=False)
    narrow = D.touched_catalog(current, txs, logs)
    cols = ["hash", "method", "params", "outcome"]
    assert sorted(map(repr, D.decode_transactions(txs, narrow).select(*cols).collect())) == sorted(
        map(repr, D.decode_transactions(txs, full).select(*cols).collect())
    )
    cols = ["block_hash", "log_index", "removed", "event", "params", "outcome"]
    assert sorted(map(repr, D.decode_logs(logs, narrow).select(*cols).collect())) == sorted(
        map(repr, D.decode_logs(logs, full).select(*cols).collect())
    )
