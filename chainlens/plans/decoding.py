"""Named decoding and ingest jobs over raw node output and the contract dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.columns import hex_digits, hex_to_long
from chainlens.operators import contracts as C
from chainlens.operators import coverage as G
from chainlens.operators import decode as D
from chainlens.operators import ingest as I
from chainlens.plans._common import Tables
from chainlens.plans.coverage import BLOCK_GAPS_SQL
from chainlens.plans.raw import hex_number_sql, hex_text_sql
from chainlens.session import checkpoint_root, work_folder
from chainlens.sources import raw as S
from chainlens.sources import commits, sinks

CATALOG_OUTPUT = ["address", "kind", "selector", "name", "signature"]


def known_abis(contract_versions: DataFrame, abi_responses: DataFrame) -> DataFrame:
    """(address, abi) of every known contract: the dimension's ABI, else a verified lookup response."""
    current = C.latest_contracts(contract_versions).select("address", "abi")
    looked_up = C.register_contracts(abi_responses).where("verified").select(
        "address", F.col("abi").alias("looked_up")
    )
    both = current.join(looked_up, "address", "full_outer")
    abi = F.when(F.coalesce(F.col("abi"), F.lit("")) != "", F.col("abi")).otherwise(
        F.coalesce(F.col("looked_up"), F.lit(""))
    )
    return both.select("address", abi.alias("abi"))


def signature_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every method and event of the current ABIs plus the standard signatures, hashed."""
    return D.signature_catalog(Tables(spark, root).contract_versions).select(*CATALOG_OUTPUT)


def decode_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every raw transaction with its decoded method and arguments."""
    t = Tables(spark, root)
    txs = S.read_transactions(t.raw_blocks)
    catalog = D.touched_catalog(known_abis(t.contract_versions, t.abi_responses), txs=txs)
    out = D.decode_transactions(txs, catalog)
    return out.select(
        "hash", "block_number", "txn_index", "from_address", "to_address", "selector", "method", "params",
        "outcome", "block_time",
    )


def decode_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every raw log with its decoded event and arguments."""
    t = Tables(spark, root)
    logs = S.type_logs(t.raw_logs)
    catalog = D.touched_catalog(known_abis(t.contract_versions, t.abi_responses), logs=logs)
    out = D.decode_logs(logs, catalog)
    return out.select(
        "block_number", "log_index", "removed", "txn_hash", "address", "topic0", "event", "params", "outcome",
    )


def redecode_verified_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Calls and events that stayed UNKNOWN until their contract's source was verified, decoded again.

    Only facts of contracts verified later are decoded a second time. The corrected
    transactions and logs and the new ABIs are written as new versions of their tables.
    """
    t = Tables(spark, root)
    checkpoint_root(spark)
    out = work_folder(spark, "redecoded")
    old, new = C.register_contracts(t.abi_responses, first=True), C.register_contracts(t.abi_responses).checkpoint()
    late = new.where("verified").join(old.where("verified"), ["address", "abi"], "left_anti").checkpoint()
    sinks.replace_table(new, f"{out}/abis")
    log_key = F.concat_ws("-", "block_number", "log_index")
    facts = (
        ("transaction", S.successful_transactions(S.read_transactions(t.raw_blocks), t.raw_receipts), F.col("hash"), "to_address", "method", D.decode_transactions, "txs"),
        ("log", S.live_logs(S.read_logs(t.raw_logs, t.raw_blocks)), log_key, "address", "event", D.decode_logs, "logs"),
    )
    found = []
    for fact, rows, key, address, name, decode, side in facts:
        rows = rows.withColumn("row_key", key).checkpoint()
        before = decode(rows, D.touched_catalog(old, **{side: rows})).checkpoint()
        unknown = before.where(F.col(name) == "UNKNOWN").join(late.select(F.col("address").alias(address)), address, "left_semi")
        again = rows.join(unknown.select("row_key"), "row_key", "left_semi")
        after = decode(again, D.touched_catalog(late, **{side: again})).where(F.col(name) != "UNKNOWN").checkpoint()
        sinks.replace_table(before.join(after.select("row_key"), "row_key", "left_anti").unionByName(after).drop("row_key"), f"{out}/{fact}s")
        found.append(after.select(F.lit(fact).alias("fact"), "row_key", F.col(address).alias("address"), F.col(name).alias("name"), "params"))
    return found[0].unionByName(found[1])


def discover_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Addresses met in the raw data that need their own ABI and are not in the dimension."""
    t = Tables(spark, root)
    raw_txs = S.read_transactions(t.raw_blocks)
    raw_logs = S.read_logs(t.raw_logs, t.raw_blocks)
    catalog = D.touched_catalog(C.latest_contracts(t.contract_versions), raw_txs, raw_logs)
    txs = D.decode_transactions(raw_txs, catalog)
    logs = D.decode_logs(raw_logs, catalog)
    return C.discover_contracts(txs, logs, t.contract_versions)


def raw_batch(t: Tables) -> I.RawBatch:
    return I.RawBatch(t.raw_blocks, t.raw_receipts, t.raw_logs, t.abi_responses, t.call_results)


def ingest_block_range(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every raw block; returns the row count of each produced table."""
    t = Tables(spark, root)
    tables = I.ingest_block_range(raw_batch(t), t.contract_versions)
    return I.batch_counts(tables)


# Older blocks below the lowest stored one that a backfill also takes.
BACKFILL_OLDER = 0


def backfill_selection(chain_blocks: DataFrame, raw_blocks: DataFrame, older: int = 0) -> DataFrame:
    """Raw block numbers inside interior gaps of the stored chain, or the ``older`` ones below it."""
    gaps = G.block_gaps(chain_blocks)
    raw = raw_blocks.select(hex_to_long("number").alias("n"), hex_digits("hash").alias("hash"))
    per_number = raw.groupBy("n").agg(F.min("hash").alias("hash"))
    ends = gaps.select(F.col("high").alias("n"), F.col("low").alias("gap_low"))
    found = G.next_at_or_after(per_number, ends, ["gap_low"])
    inside = found.where(F.col("gap_low").isNotNull() & (F.col("gap_low") <= F.col("n")))
    picked = inside.select(F.col("n").alias("number"), "hash")
    if older > 0:
        lowest = chain_blocks.agg(F.min("number")).first()[0]
        if lowest is not None:
            below = per_number.where((F.col("n") < F.lit(lowest)) & (F.col("n") >= F.lit(lowest - older)))
            picked = picked.unionByName(below.select(F.col("n").alias("number"), "hash"))
    return picked


def backfill_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Ingest only blocks missing from the stored chain, commit them as one batch, advance progress."""
    t = Tables(spark, root)
    checkpoint_root(spark)
    raw_blocks, chain_blocks = t.raw_blocks, t.chain_blocks
    picked = backfill_selection(chain_blocks, raw_blocks, BACKFILL_OLDER).checkpoint()
    numbers = picked.select(F.col("number").alias("__n"))
    raw_picked = raw_blocks.join(numbers, hex_to_long(raw_blocks["number"]) == F.col("__n"), "left_semi")
    batch = raw_batch(t)
    batch.blocks = raw_picked
    tables = I.ingest_block_range(batch, t.contract_versions)
    root_out = work_folder(spark, "backfill")
    span = picked.agg(F.min("number"), F.max("number"), F.count(F.lit(1))).first()
    batch_id = f"backfill-{span[0]}-{span[1]}-{span[2]}"
    commits.commit_block_batch(
        spark, {k: v for k, v in tables.items() if k != "contracts"}, root_out, batch_id
    )
    stored = commits.read_committed(spark, root_out, "blocks")
    all_blocks = chain_blocks.select(*I.BLOCK_COLUMNS)
    if stored is not None:
        all_blocks = all_blocks.unionByName(stored.select(*I.BLOCK_COLUMNS))
    sinks.replace_table(G.advance_progress(t.saved_progress, all_blocks), f"{root_out}/progress")
    return picked


# Raw block numbers inside interior gaps of the stored chain (no older blocks).
BACKFILL_BLOCKS_SQL = f"""
WITH gaps AS ({BLOCK_GAPS_SQL}),
raw AS (SELECT {hex_number_sql('number')}::BIGINT AS number, min({hex_text_sql('hash')}) AS hash
        FROM raw_blocks GROUP BY 1)
SELECT number, hash FROM raw
WHERE EXISTS (SELECT 1 FROM gaps WHERE raw.number BETWEEN gaps.low AND gaps.high)
"""
