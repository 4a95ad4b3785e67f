"""Named jobs over tokens: the registry of tokens, account balances, and a history kept up to date.

Each ``*_SQL`` constant states the same result in plain SQL over tables registered
under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.columns import hex_to_long
from chainlens.operators import contracts as C
from chainlens.operators import ingest as I
from chainlens.operators import tokens as J
from chainlens.plans._common import Tables
from chainlens.plans.contracts import ENRICH_TOKEN_METADATA_SQL
from chainlens.plans.decoding import raw_batch
from chainlens.plans.raw import hex_text_sql
from chainlens.session import checkpoint_root, work_folder
from chainlens.sources import sinks

REGISTRY_COLUMNS = ["address", "name", "symbol", "decimals", "total_supply", "is_new"]
# What names a row of each stored table.
_ROW_KEYS = {"transactions": ["hash"], "logs": ["block_number", "log_index"], "blocks": ["hash"]}


def token_balances(spark: SparkSession, root: str) -> DataFrame:
    """Balance of every account and token over all stored transfer events."""
    return J.token_balances(Tables(spark, root).chain_logs)


def add_tokens(versions: DataFrame, registry: DataFrame) -> DataFrame:
    """The current contracts with the registry's new tokens, which have no ABI yet."""
    never = F.lit("1970-01-01").cast("date")
    new = registry.where("is_new").select(
        "address", "name", "symbol", "decimals", "total_supply", F.col("last_seen").alias("last_event_date"),
        never.alias("last_error_date"), F.lit("").alias("abi"),
    )
    return C.upsert_contracts(versions, new)


def token_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every token with a symbol; new ones are added to a new version of the contract table."""
    t = Tables(spark, root)
    checkpoint_root(spark)
    registry = J.token_registry(t.raw_blocks, t.raw_logs, t.call_results, t.contract_versions).checkpoint()
    sinks.replace_table(add_tokens(t.contract_versions, registry), work_folder(spark, "contracts"))
    return registry.select(*REGISTRY_COLUMNS)


def append_new_blocks(spark: SparkSession, stored: str, batch: I.RawBatch, contracts: DataFrame) -> DataFrame:
    """Ingest the delivered blocks whose numbers are not stored into the month-partitioned tables at ``stored``.

    Returns the contracts that changed. Blocks are written last, and rows stored already are left
    out, so a run repeated after a failure completes the tables and a further one adds nothing.
    """
    known = sinks.read_facts(spark, f"{stored}/blocks").select(F.col("number").alias("known"))
    fresh = batch.blocks.join(known, hex_to_long(batch.blocks["number"]) == F.col("known"), "left_anti")
    tables = I.ingest_block_range(I.RawBatch(fresh, batch.receipts, batch.logs, batch.abi_responses, batch.call_results), contracts)
    changed = tables["contracts"].checkpoint()
    for name, keys in _ROW_KEYS.items():
        there = sinks.read_facts(spark, f"{stored}/{name}").select(*keys)
        rows = tables[name].join(there, keys, "left_anti").checkpoint()
        if not rows.isEmpty():
            sinks.append_facts(rows, f"{stored}/{name}", sinks.CHAIN_SORT_KEYS[name])
    return changed


def extend_chain_history(spark: SparkSession, root: str) -> DataFrame:
    """Token transfers per symbol and day over the stored history and the newly delivered blocks.

    The folder's own tables are only read: they are stored once more by month, and new
    blocks, transactions and logs go there, as new contracts and tokens go to the contract table.
    """
    t = Tables(spark, root)
    checkpoint_root(spark)
    stored = work_folder(spark, "history")
    sinks.write_chain_tables({"blocks": t.chain_blocks, "transactions": t.chain_txs, "logs": t.chain_logs}, stored)
    registry = J.token_registry(t.raw_blocks, t.raw_logs, t.call_results, t.contract_versions).checkpoint()
    changed = append_new_blocks(spark, stored, raw_batch(t), t.contract_versions)
    versions = C.upsert_contracts(add_tokens(t.contract_versions, registry), changed)
    sinks.replace_table(versions, f"{stored}/contracts")
    return J.transfers_by_symbol(sinks.read_facts(spark, f"{stored}/logs"), registry)


TOKEN_BALANCES_SQL = """
WITH rows AS (
  SELECT block_number, log_index, removed, address AS contract,
         lower(list_filter(params, lambda p: p.seq = 0)[1].value_string) AS sender,
         lower(list_filter(params, lambda p: p.seq = 1)[1].value_string) AS recipient,
         list_filter(params, lambda p: p.seq = 2)[1] AS third
  FROM chain_logs WHERE event = 'Transfer'),
once AS (
  SELECT min((contract, sender, recipient, third.value_double)) AS t FROM rows WHERE third.name = 'value'
  GROUP BY block_number, log_index HAVING count(*) FILTER (removed = -1) > count(*) FILTER (removed = 1)),
moved AS (
  SELECT t[1] AS contract, t[3] AS account, t[4] AS received, 0.0::DOUBLE AS sent FROM once
  UNION ALL SELECT t[1], t[2], 0.0::DOUBLE, t[4] FROM once)
SELECT contract, regexp_replace(account, '^0x', '') AS account, sum(received) AS received, sum(sent) AS sent,
       sum(received) - sum(sent) AS balance
FROM moved GROUP BY ALL
"""

TOKEN_REGISTRY_SQL = f"""
WITH latest AS (
  SELECT address, arg_max((name, symbol, decimals, total_supply), version) AS c FROM contract_versions GROUP BY address),
sent AS (SELECT unnest(transactions) AS tx FROM raw_blocks),
met AS (
  SELECT {hex_text_sql('tx.to_address')} AS address FROM sent WHERE length(tx.input) >= 10
  UNION
  SELECT {hex_text_sql('address')} FROM raw_logs
  WHERE len(topics) > 0 AND {hex_text_sql('block_hash')} IN (SELECT {hex_text_sql('hash')} FROM raw_blocks)),
metadata AS ({ENRICH_TOKEN_METADATA_SQL})
SELECT address, c[1] AS name, c[2] AS symbol, c[3] AS decimals, c[4] AS total_supply, false AS is_new FROM latest WHERE c[2] != ''
UNION ALL
SELECT address, name, symbol, decimals, total_supply, true FROM metadata
WHERE symbol != '' AND address IN (SELECT address FROM met WHERE address IS NOT NULL)
  AND address NOT IN (SELECT address FROM contract_versions WHERE address IS NOT NULL)
"""
