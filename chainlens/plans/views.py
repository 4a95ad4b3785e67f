"""Named flat-view and warehouse-form jobs over the stored tables.

Each ``*_SQL`` constant states the same result in plain SQL over tables registered
under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import views as V
from chainlens.plans._common import REJECT_END, REJECT_START, Tables

# Arities of the standard named views: calls with three arguments, logs with two.
TX_VIEW_ARITY = 3
LOG_VIEW_ARITY = 2


def tx_view(spark: SparkSession, root: str) -> DataFrame:
    """Transaction envelopes with calendar columns."""
    return V.tx_view(Tables(spark, root).chain_txs)


def tx_view_n(spark: SparkSession, root: str) -> DataFrame:
    """Decoded calls with exactly three arguments, spread into columns."""
    return V.tx_view_n(Tables(spark, root).chain_txs, TX_VIEW_ARITY)


def tx_params_view(spark: SparkSession, root: str) -> DataFrame:
    """One row per meaningful call argument."""
    return V.tx_params_view(Tables(spark, root).chain_txs)


def log_view(spark: SparkSession, root: str) -> DataFrame:
    """Log envelopes with calendar columns."""
    return V.log_view(Tables(spark, root).chain_logs)


def log_view_n(spark: SparkSession, root: str) -> DataFrame:
    """Decoded logs with exactly two arguments, spread into columns."""
    return V.log_view_n(Tables(spark, root).chain_logs, LOG_VIEW_ARITY)


def log_params_view(spark: SparkSession, root: str) -> DataFrame:
    """One row per meaningful log argument."""
    return V.log_params_view(Tables(spark, root).chain_logs)


def block_view(spark: SparkSession, root: str) -> DataFrame:
    """Block headers with calendar columns."""
    return V.block_view(Tables(spark, root).chain_blocks)


def contract_view(spark: SparkSession, root: str) -> DataFrame:
    """Every contract version with the month and year of its last event."""
    return V.contract_view(Tables(spark, root).contract_versions)


def wide_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Live transactions in the warehouse layout."""
    return V.wide_transactions(Tables(spark, root).chain_txs)


def wide_logs(spark: SparkSession, root: str) -> DataFrame:
    """Live logs in the warehouse layout."""
    return V.wide_logs(Tables(spark, root).chain_logs)


def wide_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Current contracts in the warehouse layout."""
    return V.wide_contracts(Tables(spark, root).contract_versions)


def wide_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Current blocks in the warehouse layout."""
    return V.wide_blocks(Tables(spark, root).chain_blocks)


def transactions_between(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of December 2021: the candidates for rejection."""
    return V.transactions_between(Tables(spark, root).chain_txs, REJECT_START, REJECT_END)


# ---------------------------------------------------------------- plain-SQL statements

_DAY = "CAST(timezone('UTC', block_time) AS DATE)"
_CAL = f"""{_DAY} AS block_date,
       CAST(date_trunc('month', timezone('UTC', block_time)) AS DATE) AS block_month,
       CAST(year(timezone('UTC', block_time)) AS INTEGER) AS block_year"""


def _cut(expr: str, width: int) -> str:
    """Longest prefix of ``expr`` of at most ``width`` bytes of UTF-8."""
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL WHEN strlen({expr}) <= {width} THEN {expr} "
        f"ELSE left({expr}, (SELECT max(i) FROM range(0, length({expr}) + 1) r(i) "
        f"WHERE strlen(left({expr}, i::BIGINT)) <= {width})::BIGINT) END)"
    )


def _spread_sql(n: int) -> str:
    cols = []
    for i in range(1, n + 1):
        p = f"list_filter(params, lambda q: q.seq = {i - 1})[1]"
        cols.append(f"{p}.name AS key_{i}, {p}.value_string AS value_{i}, {p}.value_double AS amount_{i}")
    return ",\n       ".join(cols)


def _slots_sql() -> str:
    cols = []
    for i in range(1, 6):
        p = f"list_filter(params, lambda q: q.seq = {i - 1})[1]"
        s = f"{p}.value_string"
        text = f"(CASE WHEN strlen({s}) = 42 AND {s} LIKE '0x%' THEN lower(substr({s}, 3)) ELSE {_cut(s, 4096)} END)"
        cols.append(
            f"{_cut(p + '.name', 256)} AS arg_{i}, {text} AS s_value_{i}, "
            f"coalesce({p}.value_double, 0) AS f_value_{i}"
        )
    return ",\n       ".join(cols)


_LATEST = """(SELECT * FROM contract_versions c
              WHERE version = (SELECT max(version) FROM contract_versions d WHERE d.address = c.address))"""

TX_VIEW_SQL = f"""
SELECT hash, block_number, txn_index, status, from_address AS sender, to_address AS contract, method,
       gas_price, gas, value, nonce, block_time, {_CAL}
FROM chain_txs
"""

TX_VIEW_N_SQL = f"""
SELECT hash, status, from_address AS sender, to_address AS contract, method, block_time,
       {_DAY} AS block_date, {_spread_sql(TX_VIEW_ARITY)}
FROM chain_txs WHERE len(params) = {TX_VIEW_ARITY} AND method NOT IN ('', 'UNKNOWN')
"""

TX_PARAMS_VIEW_SQL = """
SELECT hash, status, sender, contract, method, block_time, p.name AS param_name, p.seq AS param_seq,
       p.value_string, p.value_double
FROM (SELECT hash, status, from_address AS sender, to_address AS contract, method, block_time,
             unnest(params) AS p FROM chain_txs)
WHERE p.value_string != '' OR p.value_double > 0
"""

LOG_VIEW_SQL = f"""
SELECT block_number, log_index, removed, txn_index, txn_hash, address AS contract, event, block_time, {_CAL}
FROM chain_logs
"""

LOG_VIEW_N_SQL = f"""
SELECT block_number, log_index, removed, address AS contract, event, block_time,
       {_DAY} AS block_date, {_spread_sql(LOG_VIEW_ARITY)}
FROM chain_logs WHERE len(params) = {LOG_VIEW_ARITY} AND event != ''
"""

LOG_PARAMS_VIEW_SQL = """
SELECT block_number, log_index, removed, contract, event, block_time, p.name AS param_name,
       p.seq AS param_seq, p.value_string, p.value_double
FROM (SELECT block_number, log_index, removed, address AS contract, event, block_time,
             unnest(params) AS p FROM chain_logs WHERE event != 'UNKNOWN')
WHERE p.value_string != '' OR p.value_double > 0
"""

BLOCK_VIEW_SQL = f"""
SELECT number AS block_number, hash, parent_hash, miner, difficulty, gas_limit, gas_used, status,
       block_time, {_CAL}
FROM chain_blocks
"""

CONTRACT_VIEW_SQL = """
SELECT address, name, symbol, decimals, total_supply, last_event_date, last_error_date, version,
       CAST(date_trunc('month', last_event_date) AS DATE) AS event_month,
       CAST(year(last_event_date) AS INTEGER) AS event_year
FROM contract_versions
"""

WIDE_TRANSACTIONS_SQL = f"""
SELECT hash, block_number, txn_index, from_address, to_address, gas_price, gas, value, nonce,
       block_time, method, CAST(len(params) AS INTEGER) AS args_len,
       {_slots_sql()}
FROM chain_txs WHERE status = 1
"""

WIDE_LOGS_SQL = f"""
SELECT block_number, log_index, txn_index, txn_hash, address, block_time, event,
       CAST(len(params) AS INTEGER) AS args_len,
       {_slots_sql()}
FROM chain_logs WHERE removed = -1
"""

WIDE_CONTRACTS_SQL = f"""
SELECT address, {_cut("coalesce(name, '')", 256)} AS name, {_cut("coalesce(symbol, '')", 256)} AS symbol,
       decimals, total_supply, last_event_date, last_error_date,
       CASE WHEN strlen(abi) > 31744 THEN '' ELSE abi END AS abi
FROM {_LATEST}
"""

WIDE_BLOCKS_SQL = """
SELECT hash, any_value(number) AS number, any_value(parent_hash) AS parent_hash, any_value(miner) AS miner,
       any_value(difficulty) AS difficulty, any_value(gas_limit) AS gas_limit,
       any_value(gas_used) AS gas_used, any_value(block_time) AS block_time
FROM chain_blocks GROUP BY hash HAVING sum(status) > 0
"""

TRANSACTIONS_BETWEEN_SQL = """
SELECT to_address, block_time, hash, block_number, status FROM chain_txs
WHERE block_time >= TIMESTAMPTZ '2021-12-01 00:00:00+00' AND block_time < TIMESTAMPTZ '2022-01-01 00:00:00+00'
"""
