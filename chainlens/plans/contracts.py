"""Named jobs over the contract dimension and the signed transaction table.

Each ``*_SQL`` constant states the same result in plain SQL over tables registered
under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import contracts as C
from chainlens.operators import corrections as R
from chainlens.plans._common import LOOKUP_SYMBOL, RECENT_AS_OF, RECENT_DAYS, Tables
from chainlens.session import work_folder
from chainlens.sources import sinks

REJECTION_COLUMNS = [
    "hash", "to_address", "block_number", "txn_index", "status", "from_address", "method", "gas", "block_time",
]
COLLAPSED_COLUMNS = [
    "to_address", "block_time", "hash", "status", "block_number", "from_address", "method", "gas",
]


def upsert_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The current dimension (latest version per address), written as its new version."""
    current = C.upsert_contracts(Tables(spark, root).contract_versions)
    path = work_folder(spark, "contracts")
    sinks.replace_table(current, path)
    return sinks.read_current(spark, path)


def recent_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contracts active in the 30 days before 2022-01-31."""
    rows = C.recent_contracts(Tables(spark, root).contract_versions, RECENT_AS_OF, RECENT_DAYS)
    return rows.select("address", "symbol", "abi", "last_event_date")


def lookup_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contracts whose current symbol is USDQ."""
    rows = C.lookup_contracts(Tables(spark, root).contract_versions, symbol=LOOKUP_SYMBOL)
    return rows.select("address", "name", "symbol", "decimals", "version")


def token_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Current contracts with a usable symbol."""
    return C.token_contracts(Tables(spark, root).contract_versions)


def register_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The ABI of each address from the lookup service's responses."""
    return C.register_contracts(Tables(spark, root).abi_responses)


def enrich_token_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Token name, symbol, decimals and supply from metadata call results."""
    return C.enrich_token_metadata(Tables(spark, root).call_results)


def update_contract_activity(spark: SparkSession, root: str) -> DataFrame:
    """Last event and error dates moved forward by the stored decoding outcomes."""
    t = Tables(spark, root)
    outcomes = C.decoding_outcomes(t.chain_txs, t.chain_logs)
    rows = C.update_contract_activity(t.contract_versions, outcomes)
    return rows.select("address", "last_event_date", "last_error_date")


def reject_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation rows for the listed rejections, appended to the stored transactions.

    The folder's own table is only read: it is stored once more, and the cancellations go there.
    """
    t = Tables(spark, root)
    path = work_folder(spark, "transactions")
    sinks.append_facts(t.chain_txs, path, sinks.CHAIN_SORT_KEYS["transactions"])
    return reject_stored(sinks.read_facts(spark, path), t.tx_rejections, path).select(*REJECTION_COLUMNS)


def reject_stored(stored: DataFrame, rejected: DataFrame, path: str) -> DataFrame:
    """Append cancellation rows to the transactions stored at ``path``; a second run finds nothing to cancel."""
    rows = R.reject_transactions(stored, rejected).checkpoint()
    sinks.append_facts(rows, path, sinks.CHAIN_SORT_KEYS["transactions"])
    return rows


def collapse_signed(spark: SparkSession, root: str) -> DataFrame:
    """Current state of the signed transactions table."""
    rows = R.collapse_transactions(Tables(spark, root).chain_txs.select(*COLLAPSED_COLUMNS))
    return rows.select(*COLLAPSED_COLUMNS)


# ---------------------------------------------------------------- plain-SQL statements

_LATEST = """(SELECT * FROM contract_versions c
              WHERE version = (SELECT max(version) FROM contract_versions d WHERE d.address = c.address))"""

UPSERT_CONTRACTS_SQL = f"""
SELECT address, name, symbol, decimals, total_supply, last_event_date, last_error_date, abi, version
FROM {_LATEST}
"""

RECENT_CONTRACTS_SQL = f"""
SELECT address, symbol, abi, last_event_date FROM {_LATEST}
WHERE last_event_date > DATE '2022-01-31' - INTERVAL 30 DAY
"""

LOOKUP_CONTRACTS_SQL = f"""
SELECT address, name, symbol, decimals, version FROM {_LATEST} WHERE symbol = 'USDQ'
"""

TOKEN_CONTRACTS_SQL = f"""
SELECT address, symbol, decimals FROM {_LATEST} WHERE symbol IS NOT NULL AND symbol != ''
"""

REGISTER_CONTRACTS_SQL = """
WITH b AS (
  SELECT CASE WHEN lower(address) LIKE '0x%' THEN substr(lower(address), 3) ELSE lower(address) END AS address,
         fetched_at,
         CASE WHEN json_valid(body) AND json_extract_string(body, '$.status') = '1'
                   AND json_type(body, '$.result') = 'VARCHAR'
              THEN json_extract_string(body, '$.result') END AS result
  FROM abi_responses),
r AS (
  SELECT address, fetched_at,
         coalesce(CASE WHEN json_valid(result) THEN json_type(result) = 'ARRAY' END, false) AS verified,
         result
  FROM b)
SELECT address,
       arg_max(CASE WHEN verified THEN result ELSE '' END, (fetched_at, verified)) AS abi,
       arg_max(verified, (fetched_at, verified)) AS verified
FROM r GROUP BY address
"""

UPDATE_CONTRACT_ACTIVITY_SQL = f"""
WITH o AS (
  SELECT to_address AS address, method = 'UNKNOWN' AS err, CAST(timezone('UTC', block_time) AS DATE) AS day
  FROM chain_txs WHERE method != ''
  UNION ALL
  SELECT address, event = 'UNKNOWN', CAST(timezone('UTC', block_time) AS DATE) FROM chain_logs WHERE event != ''),
a AS (SELECT address, max(day) AS ev, max(CASE WHEN err THEN day END) AS er FROM o GROUP BY address)
SELECT c.address, greatest(c.last_event_date, coalesce(a.ev, c.last_event_date)) AS last_event_date,
       greatest(c.last_error_date, coalesce(a.er, c.last_error_date)) AS last_error_date
FROM {_LATEST} c LEFT JOIN a ON a.address = c.address
"""

REJECT_TRANSACTIONS_SQL = """
WITH k AS (SELECT DISTINCT to_address, hash FROM tx_rejections),
t AS (SELECT t.* FROM chain_txs t JOIN k USING (to_address, hash))
SELECT hash, to_address, arg_max(block_number, status) AS block_number, arg_max(txn_index, status) AS txn_index,
       -1 AS status, arg_max(from_address, status) AS from_address, arg_max(method, status) AS method,
       arg_max(gas, status) AS gas, arg_max(block_time, status) AS block_time
FROM t GROUP BY hash, to_address HAVING sum(status) > 0
"""

COLLAPSE_SIGNED_SQL = """
SELECT to_address, block_time, hash, CASE WHEN sum(status) > 0 THEN 1 ELSE -1 END AS status,
       CASE WHEN sum(status) > 0 THEN arg_max(block_number, status) ELSE arg_min(block_number, status) END AS block_number,
       CASE WHEN sum(status) > 0 THEN arg_max(from_address, status) ELSE arg_min(from_address, status) END AS from_address,
       CASE WHEN sum(status) > 0 THEN arg_max(method, status) ELSE arg_min(method, status) END AS method,
       CASE WHEN sum(status) > 0 THEN arg_max(gas, status) ELSE arg_min(gas, status) END AS gas
FROM chain_txs GROUP BY to_address, block_time, hash HAVING sum(status) != 0
"""

_ABI_STRING = """(CASE WHEN {r} IS NULL THEN '' ELSE coalesce(try(decode(unhex(substr(substr({r}, 3),
    129, 2 * CAST(('0x' || ltrim(substr(substr({r}, 3), 65, 64), '0')) AS BIGINT))))), '') END)"""

ENRICH_TOKEN_METADATA_SQL = """
WITH r AS (
  SELECT CASE WHEN lower(address) LIKE '0x%' THEN substr(lower(address), 3) ELSE lower(address) END AS address,
         function, lower(result) AS result FROM call_results)
SELECT address,
       coalesce(max(CASE WHEN function = 'name' THEN {name} END), '') AS name,
       coalesce(max(CASE WHEN function = 'symbol' THEN {symbol} END), '') AS symbol,
       CAST(coalesce(max(CASE WHEN function = 'decimals' AND result IS NOT NULL
                              THEN CAST(('0x' || coalesce(nullif(ltrim(substr(result, 3), '0'), ''), '0')) AS BIGINT) END), 0) AS INTEGER) AS decimals,
       coalesce(max(CASE WHEN function = 'totalSupply' AND result IS NOT NULL
                         THEN CAST(('0x' || coalesce(nullif(ltrim(substr(result, 3), '0'), ''), '0')) AS UHUGEINT)::DOUBLE END), 0) AS total_supply
FROM r GROUP BY address
""".format(name=_ABI_STRING.format(r="result"), symbol=_ABI_STRING.format(r="result"))

