"""Facts decoded again after a late verification, against decoding everything twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainlens.operators import contracts as C
from chainlens.operators import decode as D
from chainlens.plans import decoding as PD
from chainlens.plans._common import Tables
from chainlens.sources import raw as S
from oracle import assert_frames_same
from table_folders import table_folder


def test_redecoded_facts_equal_decoding_all_twice(spark):
    root = table_folder("sf0.01")
    t = Tables(spark, root)
    txs = S.successful_transactions(S.read_transactions(t.raw_blocks), t.raw_receipts)
    logs = S.live_logs(S.read_logs(t.raw_logs, t.raw_blocks))
    old, new = (D.signature_catalog(C.register_contracts(t.abi_responses, first=f), latest=False) for f in (True, False))
    calls = [D.decode_transactions(txs, c).select("hash", "to_address", "method", "params") for c in (old, new)]
    events = [D.decode_logs(logs, c).select(F.concat_ws("-", "block_number", "log_index").alias("k"), "address", "event", "params") for c in (old, new)]
    want = None
    for fact, (before, after) in (("transaction", calls), ("log", events)):
        key, address, name, _ = before.columns
        open_ = before.where(F.col(name) == "UNKNOWN").select(key)
        rows = after.where(F.col(name) != "UNKNOWN").join(open_, key, "left_semi")
        rows = rows.select(F.lit(fact).alias("fact"), F.col(key).alias("row_key"), F.col(address).alias("address"), F.col(name).alias("name"), "params")
        want = rows if want is None else want.unionByName(rows)
    assert assert_frames_same(PD.redecode_verified_contracts(spark, root), want) > 0
