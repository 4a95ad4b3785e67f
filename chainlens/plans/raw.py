"""Named jobs over raw node output: typed readers and the transfer report from raw data.

Each ``*_SQL`` constant states the same result in plain SQL over tables registered
under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.columns import utc_date, word_to_double
from chainlens.operators.tokens import symbol_day_totals
from chainlens.plans._common import Tables
from chainlens.sources import raw as S

# 4-byte selector of transfer(address,uint256).
TRANSFER_SELECTOR = "a9059cbb"


def read_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Typed block headers, one per hash."""
    return S.read_blocks(Tables(spark, root).raw_blocks).select(*S.BLOCK_COLUMNS)


def read_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed transactions, one per hash."""
    return S.read_transactions(Tables(spark, root).raw_blocks).drop("input")


def read_logs(spark: SparkSession, root: str) -> DataFrame:
    """Typed logs of delivered blocks."""
    logs = S.read_logs(Tables(spark, root).raw_logs, Tables(spark, root).raw_blocks)
    return logs.drop("topics", "data", "block_hash")


def successful_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose receipt reports success."""
    t = Tables(spark, root)
    txs = S.successful_transactions(S.read_transactions(t.raw_blocks), t.raw_receipts)
    return txs.select("hash", "block_number", "from_address", "to_address")


def live_logs(spark: SparkSession, root: str) -> DataFrame:
    """Surviving logs: delivered, not removed, one per block and index."""
    t = Tables(spark, root)
    logs = S.live_logs(S.read_logs(t.raw_logs, t.raw_blocks))
    return logs.select("block_number", "log_index", "txn_index", "txn_hash", "address", "topic0")


def transfer_calls_from_raw(raw_blocks: DataFrame, raw_receipts: DataFrame) -> DataFrame:
    """Successful ``transfer(address,uint256)`` calls with their raw amount, one per hash."""
    is_transfer = (
        (F.col("selector") == TRANSFER_SELECTOR) & (F.col("input_len") >= 68) & (F.col("to_address") != "")
    )
    calls = S.read_transactions(raw_blocks, where=is_transfer)
    ok = S.successful_transactions(calls, raw_receipts)
    return ok.select(
        "hash", "to_address", "block_time", word_to_double(F.substring("input", 9, 1 << 30), 1).alias("amount")
    )


def top_token_transfers_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """Successful token transfer calls per symbol and day, straight from raw node data.

    Calls are totalled per (contract, day) before they meet the contract dimension.
    """
    t = Tables(spark, root)
    calls = transfer_calls_from_raw(t.raw_blocks, t.raw_receipts)
    daily = calls.groupBy(F.col("to_address").alias("address"), utc_date("block_time").alias("tx_date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("raw")
    )
    return symbol_day_totals(daily, t.contract_versions)


# ---------------------------------------------------------------- plain-SQL statements

_H = "CASE WHEN lower({c}) LIKE '0x%' THEN substr(lower({c}), 3) ELSE lower({c}) END"


def _hexnum(c: str) -> str:
    return f"CAST(('0x' || coalesce(nullif(ltrim({_H.format(c=c)}, '0'), ''), '0')) AS UBIGINT)"


def hex_number_sql(c: str) -> str:
    """SQL for a ``0x`` hex quantity column as an unsigned number."""
    return _hexnum(c)


def hex_text_sql(c: str) -> str:
    """SQL for ``0x`` hex text without its prefix, lower-cased."""
    return _H.format(c=c)


_TXS = f"""(SELECT DISTINCT ON (hash) * FROM (
  SELECT {_H.format(c='t.hash')} AS hash, {_hexnum('t.block_number')}::BIGINT AS block_number,
         {_H.format(c='t.from_address')} AS from_address,
         coalesce({_H.format(c='t.to_address')}, '') AS to_address,
         {_H.format(c='t.input')} AS input, to_timestamp({_hexnum('b.timestamp')}::BIGINT) AS block_time
  FROM (SELECT timestamp, unnest(transactions) AS t FROM raw_blocks) b))"""

_WORD = "substr(input, {start}, 64)"


def _word_double(start: int) -> str:
    parts = [f"CAST(('0x' || substr(input, {start + 16 * i}, 16)) AS UBIGINT)::DOUBLE * pow(2, {64 * (3 - i)})" for i in range(4)]
    return "(" + " + ".join(parts) + ")"


SUCCESSFUL_TRANSACTIONS_SQL = f"""
SELECT hash, block_number, from_address, to_address FROM {_TXS}
WHERE hash IN (SELECT {_H.format(c='transaction_hash')} FROM raw_receipts WHERE status = '0x1')
"""

READ_BLOCKS_SQL = f"""
SELECT DISTINCT ON (hash) {_H.format(c='hash')} AS hash, {_hexnum('number')}::BIGINT AS number,
       {_H.format(c='parent_hash')} AS parent_hash, {_H.format(c='miner')} AS miner,
       CAST({_hexnum('difficulty')} AS DOUBLE) AS difficulty, {_hexnum('gas_limit')}::BIGINT AS gas_limit,
       {_hexnum('gas_used')}::BIGINT AS gas_used, 1 AS status,
       to_timestamp({_hexnum('timestamp')}::BIGINT) AS block_time
FROM raw_blocks
"""

LIVE_LOGS_SQL = f"""
SELECT DISTINCT ON (block_number, log_index) * FROM (
  SELECT {_hexnum('l.block_number')}::BIGINT AS block_number, {_hexnum('l.log_index')}::BIGINT AS log_index,
         {_hexnum('l.transaction_index')}::BIGINT AS txn_index, {_H.format(c='l.transaction_hash')} AS txn_hash,
         {_H.format(c='l.address')} AS address,
         coalesce({_H.format(c='l.topics[1]')}, '') AS topic0
  FROM raw_logs l
  WHERE NOT l.removed AND {_H.format(c='l.block_hash')} IN (SELECT {_H.format(c='hash')} FROM raw_blocks))
"""

TOP_TOKEN_TRANSFERS_FROM_RAW_SQL = f"""
WITH calls AS (
  SELECT * FROM {_TXS}
  WHERE to_address != '' AND substr(input, 1, 8) = 'a9059cbb' AND length(input) >= 136
    AND hash IN (SELECT {_H.format(c='transaction_hash')} FROM raw_receipts WHERE status = '0x1')),
tokens AS (SELECT address, symbol, decimals FROM contract_versions c
           WHERE version = (SELECT max(version) FROM contract_versions d WHERE d.address = c.address)
             AND symbol IS NOT NULL AND symbol != '')
SELECT k.symbol, CAST(timezone('UTC', c.block_time) AS DATE) AS tx_date, count(*)::BIGINT AS transfers,
       sum({_word_double(73)} / pow(10, k.decimals)) AS amount
FROM calls c JOIN tokens k ON c.to_address = k.address
GROUP BY 1, 2 ORDER BY transfers DESC, symbol, tx_date
"""
