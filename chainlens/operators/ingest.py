"""Batch ingest: raw node output of a block range to the stored tables.

The steps, all DataFrame jobs:

1. Type the raw blocks, transactions and logs of the range.
2. Decode against the current contract dimension (standard signatures first).
3. Addresses that need their own ABI and are not in the dimension are new
   contracts: their ABI comes from the lookup responses and their token metadata
   from the call results.
4. Only the calls and logs of new contracts are decoded again, with their ABIs,
   so a contract first seen in a batch is decoded in that same batch.
5. Decoding outcomes move the contracts' activity dates forward.
6. Failed transactions (receipt status not exactly ``0x1``) and removed or
   repeated logs are dropped, after decoding, so they still count as activity.

Addresses with no lookup response at all stay pending: they get no contract row
and are looked up again in a later batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import hex_to_long, month_start, utc_date
from chainlens.operators import contracts as C
from chainlens.operators import decode as D
from chainlens.operators.contracts import NEVER
from chainlens.session import checkpoint_root
from chainlens.sources import raw as S

TX_COLUMNS = [
    "hash", "block_number", "txn_index", "status", "from_address", "to_address", "method", "params",
    "gas_price", "gas", "value", "nonce", "block_time", "block_month",
]
LOG_COLUMNS = [
    "block_number", "log_index", "removed", "txn_index", "txn_hash", "address", "event", "params",
    "block_time", "block_month",
]
BLOCK_COLUMNS = S.BLOCK_COLUMNS + ["block_month"]


@dataclass
class RawBatch:
    """Raw inputs of one ingest batch."""

    blocks: DataFrame
    receipts: DataFrame
    logs: DataFrame
    abi_responses: DataFrame
    call_results: DataFrame


def in_range(raw_blocks: DataFrame, low: int | None, high: int | None) -> DataFrame:
    """Raw blocks with a number in the closed range; a missing bound is open."""
    n = hex_to_long("number")
    rows = raw_blocks
    if low is not None:
        rows = rows.where(n >= F.lit(low))
    if high is not None:
        rows = rows.where(n <= F.lit(high))
    return rows


def new_contracts(txs: DataFrame, logs: DataFrame, current: DataFrame, raw: RawBatch) -> DataFrame:
    """Contract rows for addresses first met in this batch that have a lookup response."""
    found = C.discover_contracts(txs, logs, current)
    registered = C.register_contracts(raw.abi_responses, found)
    meta = C.enrich_token_metadata(raw.call_results).join(found.select("address"), "address", "left_semi")
    rows = found.join(registered, "address", "inner").join(meta, "address", "left")
    return rows.select(
        "address",
        F.col("name"),
        F.col("symbol"),
        F.coalesce("decimals", F.lit(0)).alias("decimals"),
        F.coalesce("total_supply", F.lit(0.0)).alias("total_supply"),
        F.col("first_seen").alias("last_event_date"),
        F.when(F.col("verified"), F.lit(NEVER)).otherwise(F.col("first_seen")).alias("last_error_date"),
        F.col("abi"),
    )


def ingest_block_range(
    raw: RawBatch, contract_versions: DataFrame, low: int | None = None, high: int | None = None
) -> dict[str, DataFrame]:
    """The whole batch pipeline; returns ``blocks``, ``transactions``, ``logs``, ``contracts``.

    ``contracts`` holds the rows to upsert: new contracts and current ones whose
    activity dates moved.
    """
    raw_blocks = in_range(raw.blocks, low, high)
    blocks = S.read_blocks(raw_blocks).withColumn("block_month", month_start("block_time"))
    txs = S.read_transactions(raw_blocks)
    logs = S.read_logs(raw.logs, raw_blocks)
    current = C.latest_contracts(contract_versions)

    # The decoded batch is read several times below; a reliable checkpoint in the
    # shared folder both cuts the plan and survives the loss of an executor.
    checkpoint_root(raw_blocks.sparkSession)
    # Only the ABIs of contracts this batch calls or hears from are exploded and
    # hashed, so the cost follows the batch, not the size of the dimension.
    # Both are small and kept: finding the contracts reads the whole batch, and each decoding looks up signatures several times.
    catalog = D.signature_catalog(D.touched_contracts(current, txs, logs).checkpoint(), latest=False).checkpoint()
    first_txs = D.decode_transactions(txs, catalog).checkpoint()
    first_logs = D.decode_logs(logs, catalog).checkpoint()

    fresh = new_contracts(first_txs, first_logs, current, raw).checkpoint()
    fresh_catalog = D.signature_catalog(fresh, latest=False).checkpoint()
    fresh_keys = fresh.select("address")
    # The decoded rows kept their payloads, so nothing raw is read again.
    called = first_txs.join(fresh_keys.withColumnRenamed("address", "to_address"), "to_address", "left_semi")
    again_txs = D.decode_transactions(called.select(*txs.columns), fresh_catalog)
    again_logs = D.decode_logs(first_logs.join(fresh_keys, "address", "left_semi").select(*logs.columns), fresh_catalog)
    dec_txs = first_txs.join(
        fresh_keys.withColumnRenamed("address", "to_address"), "to_address", "left_anti"
    ).unionByName(again_txs)
    dec_logs = first_logs.join(fresh_keys, "address", "left_anti").unionByName(again_logs)

    # The decoder's own outcomes: standard and bare calls have none, undecodable known events are errors.
    outcomes = (
        dec_txs.select(F.col("to_address").alias("address"), "outcome", utc_date("block_time").alias("day"))
        .unionByName(dec_logs.select("address", "outcome", utc_date("block_time").alias("day")))
        .where(F.col("outcome").isNotNull())
    )
    touched = outcomes.select("address").distinct().unionByName(fresh_keys).distinct()
    dimension = current.select(*C.CONTRACT_COLUMNS[:-1]).unionByName(fresh.select(*C.CONTRACT_COLUMNS[:-1]))
    dimension = dimension.withColumn("version", F.lit(0).cast("long"))
    updated = C.update_contract_activity(dimension, outcomes).join(touched, "address", "left_semi")

    stored_txs = (
        S.successful_transactions(dec_txs, raw.receipts)
        .withColumn("status", F.lit(1))
        .withColumn("block_month", month_start("block_time"))
        .select(*TX_COLUMNS)
    )
    stored_logs = (
        S.live_logs(dec_logs)
        .withColumn("removed", F.lit(-1))
        .withColumn("block_month", month_start("block_time"))
        .select(*LOG_COLUMNS)
    )
    return {
        "blocks": blocks.select(*BLOCK_COLUMNS),
        "transactions": stored_txs,
        "logs": stored_logs,
        "contracts": updated.select(*C.CONTRACT_COLUMNS[:-1]),
    }


def batch_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: (table_name, row_count)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
