"""Named report jobs over the stored chain tables, with their standard parameters.

Each ``*_SQL`` constant states the same result in plain SQL over tables registered
under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import reports as Q
from chainlens.operators import tokens as J
from chainlens.plans._common import (
    REPORT_DAY,
    REPORT_MONTH,
    SERIES_END,
    SERIES_START,
    SINCE,
    TOKEN_DECIMALS,
    TOP_K,
    Tables,
)


def block_count(spark: SparkSession, root: str) -> DataFrame:
    """Block rows on 2021-12-07."""
    return Q.block_count(Tables(spark, root).chain_blocks, REPORT_DAY)


def monthly_block_stats(spark: SparkSession, root: str) -> DataFrame:
    """Blocks, average difficulty and gas used per month."""
    return Q.monthly_block_stats(Tables(spark, root).chain_blocks)


def daily_miner_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks per miner and day."""
    return Q.daily_miner_blocks(Tables(spark, root).chain_blocks)


def monthly_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Signed transaction count and gas per month."""
    return Q.monthly_transactions(Tables(spark, root).chain_txs)


def daily_contract_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Signed transactions by recipient and day in December 2021."""
    return Q.daily_contract_transactions(Tables(spark, root).chain_txs, REPORT_MONTH)


def daily_token_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfer calls by contract and day in December 2021."""
    return Q.daily_token_transfers(Tables(spark, root).chain_txs, REPORT_MONTH)


def monthly_token_senders(spark: SparkSession, root: str) -> DataFrame:
    """Transfer calls by contract and sender in December 2021."""
    return Q.monthly_token_senders(Tables(spark, root).chain_txs, REPORT_MONTH)


def monthly_token_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Transfer calls by contract and recipient argument in December 2021."""
    return Q.monthly_token_recipients(Tables(spark, root).chain_txs, REPORT_MONTH)


def monthly_events(spark: SparkSession, root: str) -> DataFrame:
    """Live logs per month."""
    return Q.monthly_events(Tables(spark, root).chain_logs)


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live logs by contract, event and day in December 2021."""
    return Q.daily_event_counts(Tables(spark, root).chain_logs, REPORT_MONTH)


def daily_transfer_events(spark: SparkSession, root: str) -> DataFrame:
    """Transfer logs by contract and day in December 2021."""
    return Q.daily_transfer_events(Tables(spark, root).chain_logs, REPORT_MONTH)


def monthly_event_senders(spark: SparkSession, root: str) -> DataFrame:
    """Transfer logs by contract and sender in December 2021."""
    return Q.monthly_event_senders(Tables(spark, root).chain_logs, REPORT_MONTH)


def monthly_event_recipients(spark: SparkSession, root: str) -> DataFrame:
    """Transfer logs by contract and recipient in December 2021."""
    return Q.monthly_event_recipients(Tables(spark, root).chain_logs, REPORT_MONTH)


def token_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily Transfer volume of the busiest token, in whole units of 6 decimals."""
    logs = Tables(spark, root).chain_logs
    return Q.token_daily_volume(logs, Q.busiest_transfer_token(logs), TOKEN_DECIMALS)


def rejected_transactions_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Unmatched cancellations per day."""
    return Q.rejected_transactions_by_day(Tables(spark, root).chain_txs)


def contracts_by_last_event(spark: SparkSession, root: str) -> DataFrame:
    """Current contracts per last event date."""
    return Q.contracts_by_last_event(Tables(spark, root).contract_versions)


def method_call_counts(spark: SparkSession, root: str) -> DataFrame:
    """Signed calls by contract, method and day since 2022-01-01."""
    return Q.method_call_counts(Tables(spark, root).chain_txs, SINCE)


def miner_block_series(spark: SparkSession, root: str) -> DataFrame:
    """Daily blocks per miner through December 2021, for a chart."""
    return Q.miner_block_series(Tables(spark, root).chain_blocks, SERIES_START, SERIES_END)


def token_transfer_details(spark: SparkSession, root: str) -> DataFrame:
    """Every transfer call to a token with a symbol, scaled."""
    t = Tables(spark, root)
    return J.token_transfer_details(t.chain_txs, t.contract_versions)


def top_daily_token_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfer calls per symbol and day, largest count first."""
    t = Tables(spark, root)
    return J.top_daily_token_transfers(t.chain_txs, t.contract_versions)


def token_transfers_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 (contract, day) transfer-call groups of December 2021, labelled."""
    t = Tables(spark, root)
    return J.token_transfers_by_symbol(t.chain_txs, t.contract_versions, REPORT_MONTH, TOP_K)


def transfer_events_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 (contract, day) Transfer-log groups of December 2021, labelled."""
    t = Tables(spark, root)
    return J.transfer_events_by_symbol(t.chain_logs, t.contract_versions, REPORT_MONTH, TOP_K)


def top_transfer_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 senders and recipients of transfer calls in December 2021."""
    return J.top_transfer_accounts(Tables(spark, root).chain_txs, REPORT_MONTH, TOP_K)


def top_event_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Top 25 senders and recipients of Transfer logs in December 2021."""
    return J.top_event_accounts(Tables(spark, root).chain_logs, REPORT_MONTH, TOP_K)


def token_top_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The busiest token's top 25 senders and recipients by amount in December 2021."""
    logs = Tables(spark, root).chain_logs
    return J.token_top_accounts(
        logs, Q.busiest_transfer_token(logs), REPORT_MONTH, TOKEN_DECIMALS, TOP_K
    )


# ---------------------------------------------------------------- plain-SQL statements

_DAY = "CAST(timezone('UTC', block_time) AS DATE)"
_MONTH = "CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE)"
_DEC = "block_time >= TIMESTAMPTZ '2021-12-01 00:00:00+00' AND block_time < TIMESTAMPTZ '2022-01-01 00:00:00+00'"
_NUM = "coalesce(list_filter(params, lambda p: p.seq = {i})[1].value_double, 0)"
_STR = "coalesce(list_filter(params, lambda p: p.seq = {i})[1].value_string, '')"
_LIVE_TRANSFER = "removed != 1 AND event = 'Transfer'"
_LATEST = """(SELECT * FROM contract_versions c
              WHERE version = (SELECT max(version) FROM contract_versions d WHERE d.address = c.address))"""
_TOKENS = f"(SELECT address, symbol, decimals FROM {_LATEST} WHERE symbol IS NOT NULL AND symbol != '')"
_BUSIEST = f"""(SELECT address FROM chain_logs WHERE {_LIVE_TRANSFER}
               GROUP BY address ORDER BY count(*) DESC, address LIMIT 1)"""


def _acct(expr: str) -> str:
    return f"(CASE WHEN lower({expr}) LIKE '0x%' THEN substr(lower({expr}), 3) ELSE lower({expr}) END)"


BLOCK_COUNT_SQL = f"SELECT count(*)::BIGINT AS blocks FROM chain_blocks WHERE {_DAY} = DATE '2021-12-07'"

MONTHLY_BLOCK_STATS_SQL = f"""
SELECT {_MONTH} AS block_month, count(*)::BIGINT AS blocks, avg(difficulty) AS difficulty,
       sum(gas_used)::BIGINT AS gas_used
FROM chain_blocks GROUP BY 1
"""

DAILY_MINER_BLOCKS_SQL = f"""
SELECT lower(miner) AS miner, {_DAY} AS block_date,
       CAST(date_trunc('month', {_DAY}) AS DATE) AS block_month, count(*)::BIGINT AS blocks
FROM chain_blocks GROUP BY 1, 2
"""

MONTHLY_TRANSACTIONS_SQL = f"""
SELECT {_MONTH} AS tx_month, sum(status)::BIGINT AS tx_count, sum(status * gas)::BIGINT AS total_gas
FROM chain_txs GROUP BY 1
"""

DAILY_CONTRACT_TRANSACTIONS_SQL = f"""
SELECT to_address AS contract, {_DAY} AS tx_date, sum(status)::BIGINT AS tx_count
FROM chain_txs WHERE {_DEC} GROUP BY 1, 2
"""

DAILY_TOKEN_TRANSFERS_SQL = f"""
SELECT to_address AS contract, {_DAY} AS tx_date, sum(status)::BIGINT AS tx_count,
       sum(status * {_NUM.format(i=1)}) AS tx_amount
FROM chain_txs WHERE {_DEC} AND method = 'transfer' AND to_address != '' GROUP BY 1, 2
"""

MONTHLY_TOKEN_SENDERS_SQL = f"""
SELECT to_address AS contract, from_address AS sender, sum(status)::BIGINT AS tx_count,
       sum(status * {_NUM.format(i=1)}) AS tx_amount
FROM chain_txs WHERE {_DEC} AND method = 'transfer' GROUP BY 1, 2
"""

MONTHLY_TOKEN_RECIPIENTS_SQL = f"""
SELECT to_address AS contract, substr({_STR.format(i=0)}, 3) AS recipient,
       sum(status)::BIGINT AS tx_count, sum(status * {_NUM.format(i=1)}) AS tx_amount
FROM chain_txs WHERE {_DEC} AND method = 'transfer' GROUP BY 1, 2
"""

MONTHLY_EVENTS_SQL = f"""
SELECT {_MONTH} AS evt_month, count(*)::BIGINT AS evt_count FROM chain_logs WHERE removed != 1 GROUP BY 1
"""

DAILY_EVENT_COUNTS_SQL = f"""
SELECT address AS contract, event, {_DAY} AS evt_date, count(*)::BIGINT AS evt_count
FROM chain_logs WHERE {_DEC} AND removed != 1 GROUP BY 1, 2, 3
"""

DAILY_TRANSFER_EVENTS_SQL = f"""
SELECT address AS contract, {_DAY} AS evt_date, count(*)::BIGINT AS evt_count,
       sum({_NUM.format(i=2)}) AS evt_amount
FROM chain_logs WHERE {_DEC} AND {_LIVE_TRANSFER} AND address != '' GROUP BY 1, 2
"""

MONTHLY_EVENT_SENDERS_SQL = f"""
SELECT address AS contract, substr({_STR.format(i=0)}, 3) AS sender, count(*)::BIGINT AS evt_count,
       sum({_NUM.format(i=2)}) AS evt_amount
FROM chain_logs WHERE {_DEC} AND {_LIVE_TRANSFER} GROUP BY 1, 2
"""

MONTHLY_EVENT_RECIPIENTS_SQL = f"""
SELECT address AS contract, substr({_STR.format(i=1)}, 3) AS recipient, count(*)::BIGINT AS evt_count,
       sum({_NUM.format(i=2)}) AS evt_amount
FROM chain_logs WHERE {_DEC} AND {_LIVE_TRANSFER} GROUP BY 1, 2
"""

TOKEN_DAILY_VOLUME_SQL = f"""
SELECT {_DAY} AS evt_date, count(*)::BIGINT AS evt_count,
       trunc(sum({_NUM.format(i=2)} / pow(10, 6))) AS amount
FROM chain_logs WHERE {_LIVE_TRANSFER} AND address = {_BUSIEST} GROUP BY 1
"""

REJECTED_TRANSACTIONS_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', block_time) AS DATE) AS day, count(*)::BIGINT AS rejected
FROM (SELECT to_address, block_time, hash FROM chain_txs GROUP BY 1, 2, 3 HAVING sum(status) < 0)
GROUP BY 1 ORDER BY 1
"""

CONTRACTS_BY_LAST_EVENT_SQL = f"""
SELECT last_event_date, count(*)::BIGINT AS contracts FROM {_LATEST} GROUP BY 1 ORDER BY 1 DESC
"""

METHOD_CALL_COUNTS_SQL = f"""
SELECT to_address AS contract, method, {_DAY} AS tx_date, sum(status)::BIGINT AS calls
FROM chain_txs
WHERE block_time >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND to_address != ''
  AND method NOT IN ('', 'UNKNOWN')
GROUP BY 1, 2, 3 ORDER BY calls DESC, contract, method, tx_date
"""

MINER_BLOCK_SERIES_SQL = f"""
SELECT {_DAY} AS block_date, lower(miner) AS miner, count(*)::BIGINT AS blocks
FROM chain_blocks WHERE {_DAY} BETWEEN DATE '2021-12-01' AND DATE '2021-12-31'
GROUP BY 1, 2 ORDER BY block_date, blocks DESC, miner
"""

TOKEN_TRANSFER_DETAILS_SQL = f"""
SELECT t.hash, t.from_address, t.to_address, {_STR.format(i=0)} AS recipient,
       {_NUM.format(i=1)} / pow(10, c.decimals) AS amount, t.block_time, c.symbol, c.decimals
FROM chain_txs t JOIN {_TOKENS} c ON t.to_address = c.address WHERE t.method = 'transfer'
"""

TOP_DAILY_TOKEN_TRANSFERS_SQL = f"""
SELECT c.symbol, {_DAY} AS tx_date, count(*)::BIGINT AS transfers,
       sum({_NUM.format(i=1)} / pow(10, c.decimals)) AS amount
FROM chain_txs t JOIN {_TOKENS} c ON t.to_address = c.address WHERE t.method = 'transfer'
GROUP BY 1, 2 ORDER BY transfers DESC, symbol, tx_date
"""

TOKEN_TRANSFERS_BY_SYMBOL_SQL = f"""
SELECT g.contract, g.tx_date, g.tx_count, g.tx_amount / pow(10, c.decimals) AS amount, c.symbol
FROM (SELECT to_address AS contract, {_DAY} AS tx_date, sum(status)::BIGINT AS tx_count,
             sum(status * {_NUM.format(i=1)}) AS tx_amount
      FROM chain_txs WHERE {_DEC} AND method = 'transfer' AND to_address != ''
      GROUP BY 1, 2 ORDER BY tx_count DESC, contract, tx_date LIMIT 25) g
JOIN {_TOKENS} c ON g.contract = c.address
"""

TRANSFER_EVENTS_BY_SYMBOL_SQL = f"""
SELECT g.contract, g.evt_date, g.evt_count, g.evt_amount / pow(10, c.decimals) AS amount, c.symbol
FROM (SELECT address AS contract, {_DAY} AS evt_date, count(*)::BIGINT AS evt_count,
             sum({_NUM.format(i=2)}) AS evt_amount
      FROM chain_logs WHERE {_DEC} AND {_LIVE_TRANSFER} AND address != ''
      GROUP BY 1, 2 ORDER BY evt_count DESC, contract, evt_date LIMIT 25) g
JOIN {_TOKENS} c ON g.contract = c.address
"""

TOP_TRANSFER_ACCOUNTS_SQL = f"""
WITH rows AS (SELECT * FROM chain_txs WHERE {_DEC} AND method = 'transfer'),
s AS (SELECT {_acct('from_address')} AS account, sum(status)::BIGINT AS sent FROM rows
      GROUP BY 1 ORDER BY sent DESC, account LIMIT 25),
r AS (SELECT {_acct(f"substr({_STR.format(i=0)}, 3)")} AS account, sum(status)::BIGINT AS received
      FROM rows GROUP BY 1 ORDER BY received DESC, account LIMIT 25)
SELECT coalesce(s.account, r.account) AS account, coalesce(s.sent, 0)::BIGINT AS sent,
       coalesce(r.received, 0)::BIGINT AS received
FROM s FULL OUTER JOIN r ON s.account = r.account
"""

TOP_EVENT_ACCOUNTS_SQL = f"""
WITH rows AS (SELECT * FROM chain_logs WHERE {_DEC} AND {_LIVE_TRANSFER}),
s AS (SELECT * FROM (SELECT {_acct(_STR.format(i=0))} AS account, count(*)::BIGINT AS sent FROM rows
      GROUP BY 1 ORDER BY sent DESC, account LIMIT 25) WHERE account != repeat('0', 40)),
r AS (SELECT * FROM (SELECT {_acct(_STR.format(i=1))} AS account, count(*)::BIGINT AS received FROM rows
      GROUP BY 1 ORDER BY received DESC, account LIMIT 25) WHERE account != repeat('0', 40))
SELECT coalesce(s.account, r.account) AS account, coalesce(s.sent, 0)::BIGINT AS sent,
       coalesce(r.received, 0)::BIGINT AS received
FROM s FULL OUTER JOIN r ON s.account = r.account
"""

TOKEN_TOP_ACCOUNTS_SQL = f"""
WITH rows AS (SELECT {_acct(_STR.format(i=0))} AS sender, {_acct(_STR.format(i=1))} AS recipient,
                     {_NUM.format(i=2)} AS units
              FROM chain_logs WHERE {_DEC} AND {_LIVE_TRANSFER} AND address = {_BUSIEST}),
s AS (SELECT sender AS account, count(*)::BIGINT AS sent_count, trunc(sum(units) / pow(10, 6)) AS sent_amount
      FROM rows GROUP BY 1 ORDER BY sum(units) DESC, account LIMIT 25),
r AS (SELECT recipient AS account, count(*)::BIGINT AS received_count, trunc(sum(units) / pow(10, 6)) AS received_amount
      FROM rows GROUP BY 1 ORDER BY sum(units) DESC, account LIMIT 25)
SELECT coalesce(s.account, r.account) AS account,
       coalesce(s.sent_count, 0)::BIGINT AS sent_count, coalesce(s.sent_amount, 0)::DOUBLE AS sent_amount,
       coalesce(r.received_count, 0)::BIGINT AS received_count,
       coalesce(r.received_amount, 0)::DOUBLE AS received_amount
FROM s FULL OUTER JOIN r ON s.account = r.account
"""
