"""Flat views of the stored tables, and their warehouse (wide) forms.

Every view is a projection, sometimes with a filter: Spark prunes the columns it
does not read down to the Parquet scan, including unused fields of ``params``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import cut_utf8, month_start, params_by_seq, time_range, utc_date
from chainlens.operators.contracts import latest_contracts
from chainlens.operators.corrections import collapse_signed

# Widths of the warehouse columns, in bytes of UTF-8.
WIDE_NAME_BYTES = 256
WIDE_STRING_BYTES = 4096
WIDE_ABI_BYTES = 31744
WIDE_PAYLOAD_BYTES = 16_384
WIDE_SLOTS = 5


def calendar(time_col: str = "block_time") -> list[Column]:
    """``block_date``, ``block_month`` and ``block_year`` of a UTC timestamp."""
    return [
        utc_date(time_col).alias("block_date"),
        month_start(time_col).alias("block_month"),
        F.year(time_col).alias("block_year"),
    ]


def tx_view(txs: DataFrame) -> DataFrame:
    """The transaction envelope without arguments; sender and contract renamed."""
    return txs.select(
        "hash",
        "block_number",
        "txn_index",
        "status",
        F.col("from_address").alias("sender"),
        F.col("to_address").alias("contract"),
        "method",
        "gas_price",
        "gas",
        "value",
        "nonce",
        "block_time",
        *calendar(),
    )


def _spread(n: int) -> list[Column]:
    """``key_i``, ``value_i``, ``amount_i`` for the first n arguments in seq order."""
    ordered = params_by_seq("params")
    cols = []
    for i in range(1, n + 1):
        p = F.element_at(ordered, i)
        cols += [
            p["name"].alias(f"key_{i}"),
            p["value_string"].alias(f"value_{i}"),
            p["value_double"].alias(f"amount_{i}"),
        ]
    return cols


def tx_view_n(txs: DataFrame, n: int) -> DataFrame:
    """Decoded calls with exactly n arguments, spread into numbered columns (n = 1..7)."""
    if not 1 <= n <= 7:
        raise ValueError("n must be between 1 and 7")
    rows = txs.where((F.size("params") == n) & ~F.col("method").isin("", "UNKNOWN"))
    return rows.select(
        "hash",
        "status",
        F.col("from_address").alias("sender"),
        F.col("to_address").alias("contract"),
        "method",
        "block_time",
        utc_date("block_time").alias("block_date"),
        *_spread(n),
    )


def _params_rows(df: DataFrame, envelope: list[Column]) -> DataFrame:
    exploded = df.select(*envelope, F.inline("params"))
    kept = exploded.where((F.col("value_string") != "") | (F.col("value_double") > 0))
    return kept.withColumnRenamed("name", "param_name").withColumnRenamed("seq", "param_seq")


def tx_params_view(txs: DataFrame) -> DataFrame:
    """One row per argument of a call with a non-empty string or a positive number."""
    rows = _params_rows(
        txs,
        [
            F.col("hash"),
            F.col("status"),
            F.col("from_address").alias("sender"),
            F.col("to_address").alias("contract"),
            F.col("method"),
            F.col("block_time"),
        ],
    )
    return rows.select(
        "hash", "status", "sender", "contract", "method", "block_time",
        "param_name", "param_seq", "value_string", "value_double",
    )


def log_view(logs: DataFrame) -> DataFrame:
    """The log envelope without arguments; address renamed contract."""
    return logs.select(
        "block_number",
        "log_index",
        "removed",
        "txn_index",
        "txn_hash",
        F.col("address").alias("contract"),
        "event",
        "block_time",
        *calendar(),
    )


def log_view_n(logs: DataFrame, n: int) -> DataFrame:
    """Decoded logs with exactly n arguments and a non-empty event (n = 1..5)."""
    if not 1 <= n <= 5:
        raise ValueError("n must be between 1 and 5")
    rows = logs.where((F.size("params") == n) & (F.col("event") != ""))
    return rows.select(
        "block_number",
        "log_index",
        "removed",
        F.col("address").alias("contract"),
        "event",
        "block_time",
        utc_date("block_time").alias("block_date"),
        *_spread(n),
    )


def log_params_view(logs: DataFrame) -> DataFrame:
    """As ``tx_params_view`` for logs whose event is not ``UNKNOWN``."""
    rows = _params_rows(
        logs.where(F.col("event") != "UNKNOWN"),
        [
            F.col("block_number"),
            F.col("log_index"),
            F.col("removed"),
            F.col("address").alias("contract"),
            F.col("event"),
            F.col("block_time"),
        ],
    )
    return rows.select(
        "block_number", "log_index", "removed", "contract", "event", "block_time",
        "param_name", "param_seq", "value_string", "value_double",
    )


def block_view(blocks: DataFrame) -> DataFrame:
    """Block headers with ``block_number`` and calendar columns."""
    return blocks.select(
        F.col("number").alias("block_number"),
        "hash",
        "parent_hash",
        "miner",
        "difficulty",
        "gas_limit",
        "gas_used",
        "status",
        "block_time",
        *calendar(),
    )


def contract_view(contracts: DataFrame) -> DataFrame:
    """Contract rows (every version) with the month and year of the last event."""
    return contracts.select(
        "address",
        "name",
        "symbol",
        "decimals",
        "total_supply",
        "last_event_date",
        "last_error_date",
        "version",
        F.trunc("last_event_date", "month").alias("event_month"),
        F.year("last_event_date").alias("event_year"),
    )


def transactions_between(txs: DataFrame, start, end) -> DataFrame:
    """Recipient, time, hash, block and status in ``[start, end)``: rejection candidates."""
    return txs.where(time_range("block_time", start, end)).select(
        "to_address", "block_time", "hash", "block_number", "status"
    )


# ---------------------------------------------------------------- warehouse forms


def _wide_text(c: Column) -> Column:
    """A slot string: a 42-byte ``0x`` address loses its prefix and is lower-cased."""
    is_addr = (F.octet_length(c) == 42) & c.startswith("0x")
    return F.when(is_addr, F.lower(F.substring(c, 3, 40))).otherwise(cut_utf8(c, WIDE_STRING_BYTES))


def _slots() -> list[Column]:
    ordered = params_by_seq("params")
    cols = []
    for i in range(1, WIDE_SLOTS + 1):
        p = F.try_element_at(ordered, F.lit(i))
        cols += [
            cut_utf8(p["name"], WIDE_NAME_BYTES).alias(f"arg_{i}"),
            _wide_text(p["value_string"]).alias(f"s_value_{i}"),
            F.coalesce(p["value_double"], F.lit(0.0)).alias(f"f_value_{i}"),
        ]
    return cols


def payload_to_keep(payload: Column | str) -> Column:
    """Raw hex of a call or log whose arguments the slots don't hold whole, so that it can be decoded later; else ``''``.

    That is where nothing was decoded or more arguments than there are slots. Payloads over 16,384 bytes are left out.
    """
    whole = F.size("params").between(1, WIDE_SLOTS)
    hexed = F.coalesce(payload if isinstance(payload, Column) else F.col(payload), F.lit(""))
    return F.when(whole | (F.length(hexed) > 2 * WIDE_PAYLOAD_BYTES), F.lit("")).otherwise(hexed)


def wide_transactions(txs: DataFrame, *more: Column) -> DataFrame:
    """Live transactions in the warehouse layout: 28 columns with five argument slots, and ``more`` after the time."""
    return txs.where(F.col("status") == 1).select(
        "hash",
        "block_number",
        "txn_index",
        "from_address",
        "to_address",
        "gas_price",
        "gas",
        "value",
        "nonce",
        "block_time",
        *more,
        "method",
        F.size("params").cast("int").alias("args_len"),
        *_slots(),
    )


def wide_logs(logs: DataFrame, *more: Column) -> DataFrame:
    """Live logs in the warehouse layout: 22 columns with five argument slots, and ``more`` after the time."""
    return logs.where(F.col("removed") == -1).select(
        "block_number",
        "log_index",
        "txn_index",
        "txn_hash",
        "address",
        "block_time",
        *more,
        "event",
        F.size("params").cast("int").alias("args_len"),
        *_slots(),
    )


def wide_contracts(contracts: DataFrame) -> DataFrame:
    """Current contracts in the warehouse layout: cut names and symbols, no oversized ABI."""
    current = latest_contracts(contracts)
    return current.select(
        "address",
        cut_utf8(F.coalesce("name", F.lit("")), WIDE_NAME_BYTES).alias("name"),
        cut_utf8(F.coalesce("symbol", F.lit("")), WIDE_NAME_BYTES).alias("symbol"),
        "decimals",
        "total_supply",
        "last_event_date",
        "last_error_date",
        F.when(F.octet_length("abi") > WIDE_ABI_BYTES, F.lit("")).otherwise(F.col("abi")).alias("abi"),
    )


def wide_blocks(blocks: DataFrame) -> DataFrame:
    """Current blocks in the warehouse layout: eight header columns, after cancellations."""
    current = collapse_signed(blocks, ["hash"], "status")
    return current.where(F.col("status") == 1).select(
        "hash", "number", "parent_hash", "miner", "difficulty", "gas_limit", "gas_used", "block_time"
    )
