"""The token registry, balances and first progress against SQL; a history extended by new blocks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainlens.operators import coverage as G
from chainlens.operators import tokens as J
from chainlens.plans import coverage as PG
from chainlens.plans import tokens as PT
from chainlens.plans._common import Tables
from chainlens.plans.decoding import raw_batch
from chainlens.sources import sinks
from oracle import assert_frames_same, assert_same, duck
from table_folders import table_folder


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", [(PG, "start_progress"), (PT, "token_balances"), (PT, "token_registry")])
def test_job_matches_sql(spark, folder, module, name):
    root = table_folder(folder)
    assert_same(getattr(module, name)(spark, root), duck(root), getattr(module, name.upper() + "_SQL"))


def test_no_blocks_start_no_progress(spark):
    schema = "hash string, number long, status int, block_time timestamp"
    assert G.start_progress(spark.createDataFrame([], schema)).count() == 0


def test_extending_a_history_twice_adds_nothing_more(spark, tmp_path):
    t, stored = Tables(spark, table_folder("sf0.001")), str(tmp_path)
    old = {"blocks": t.chain_blocks, "transactions": t.chain_txs, "logs": t.chain_logs}
    sinks.write_chain_tables(old, stored)
    PT.append_new_blocks(spark, stored, raw_batch(t), t.contract_versions)
    once = {name: sinks.read_facts(spark, f"{stored}/{name}").count() for name in old}
    assert all(once[name] > df.count() for name, df in old.items())
    PT.append_new_blocks(spark, stored, raw_batch(t), t.contract_versions)
    assert once == {name: sinks.read_facts(spark, f"{stored}/{name}").count() for name in old}
    registry = J.token_registry(t.raw_blocks, t.raw_logs, t.call_results, t.contract_versions)
    logs = sinks.read_facts(spark, f"{stored}/logs").join(registry, "address").where("event = 'Transfer' and removed <> 1")
    amount = F.expr("coalesce(filter(params, p -> p.seq = 2)[0].value_double, 0) / pow(10, decimals)")
    plain = logs.groupBy("symbol", F.to_date("block_time").alias("evt_date")).agg(F.count("*").alias("transfers"), F.sum(amount).alias("amount"))
    assert_frames_same(PT.extend_chain_history(spark, table_folder("sf0.001")), plain)
