"""Typed readers of raw node output (JSON-RPC shapes with ``0x`` hex strings).

All parsing is JVM-side column expressions: hex quantities become longs or exact
nearest doubles, addresses and hashes lose ``0x`` and are lower-cased, and Unix
seconds become UTC timestamps. Repeated deliveries are removed by key with one
shuffle each; the raw payloads are kept (as lower-case hex digits) for decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import hex_byte_length, hex_digits, hex_to_double, hex_to_long

BLOCK_COLUMNS = [
    "hash", "number", "parent_hash", "miner", "difficulty", "gas_limit", "gas_used", "status", "block_time",
]


def read_blocks(raw_blocks: DataFrame, low: int | None = None, high: int | None = None, hashes=None) -> DataFrame:
    """Typed block headers, one per block hash, optionally in a closed number range."""
    typed = raw_blocks.select(
        hex_digits("hash").alias("hash"),
        hex_to_long("number").alias("number"),
        hex_digits("parent_hash").alias("parent_hash"),
        hex_digits("miner").alias("miner"),
        hex_to_double("difficulty").alias("difficulty"),
        hex_to_long("gas_limit").alias("gas_limit"),
        hex_to_long("gas_used").alias("gas_used"),
        F.lit(1).alias("status"),
        F.timestamp_seconds(hex_to_long("timestamp")).alias("block_time"),
    )
    if low is not None:
        typed = typed.where(F.col("number") >= F.lit(low))
    if high is not None:
        typed = typed.where(F.col("number") <= F.lit(high))
    if hashes is not None:
        if isinstance(hashes, DataFrame):
            typed = typed.join(hashes.select(hex_digits(hashes.columns[0]).alias("hash")), "hash", "left_semi")
        else:
            typed = typed.where(F.col("hash").isin([h.lower().removeprefix("0x") for h in hashes]))
    return typed.dropDuplicates(["hash"])


def block_stamps(raw_blocks: DataFrame) -> DataFrame:
    """Delivered blocks as (block_hash, block_time), one row per hash."""
    return raw_blocks.select(
        hex_digits("hash").alias("block_hash"),
        F.timestamp_seconds(hex_to_long("timestamp")).alias("block_time"),
    ).dropDuplicates(["block_hash"])


def read_transactions(raw_blocks: DataFrame, where=None) -> DataFrame:
    """One typed row per transaction hash across all delivered blocks.

    Besides the envelope it keeps ``input`` (the payload as lower-case hex digits),
    ``input_len`` in bytes and the 4-byte ``selector`` (``''`` under 4 bytes).
    ``where`` filters the typed rows before repeated deliveries are removed, so a
    selective filter shrinks the shuffle (delivered copies are identical).
    """
    txs = raw_blocks.select(
        F.timestamp_seconds(hex_to_long("timestamp")).alias("block_time"),
        F.explode("transactions").alias("t"),
    )
    inp = hex_digits("t.input")
    typed = txs.select(
        hex_digits("t.hash").alias("hash"),
        hex_to_long("t.block_number").alias("block_number"),
        hex_to_long("t.transaction_index").alias("txn_index"),
        hex_digits("t.from_address").alias("from_address"),
        F.coalesce(hex_digits("t.to_address"), F.lit("")).alias("to_address"),
        hex_to_long("t.gas_price").alias("gas_price"),
        hex_to_long("t.gas").alias("gas"),
        hex_to_double("t.value").alias("value"),
        hex_to_long("t.nonce").alias("nonce"),
        hex_byte_length("t.input").alias("input_len"),
        F.when(F.length(inp) >= 8, F.substring(inp, 1, 8)).otherwise(F.lit("")).alias("selector"),
        "block_time",
        inp.alias("input"),
    )
    if where is not None:
        typed = typed.where(where)
    return typed.dropDuplicates(["hash"])


def successful_transactions(txs: DataFrame, raw_receipts: DataFrame) -> DataFrame:
    """Transactions with some receipt whose status is exactly ``0x1``; one row per hash.

    A missing receipt, a null status or ``0x0`` is a failure.
    """
    ok = raw_receipts.where(F.col("status") == "0x1").select(hex_digits("transaction_hash").alias("hash"))
    return txs.join(ok, "hash", "left_semi")


def type_logs(raw_logs: DataFrame) -> DataFrame:
    """Typed raw logs, every row kept, with ``topics`` and ``data`` as lower-case hex digits."""
    topics = F.transform("topics", lambda t: hex_digits(t))
    return raw_logs.select(
        hex_digits("block_hash").alias("block_hash"),
        hex_to_long("block_number").alias("block_number"),
        hex_to_long("log_index").alias("log_index"),
        F.col("removed"),
        hex_to_long("transaction_index").alias("txn_index"),
        hex_digits("transaction_hash").alias("txn_hash"),
        hex_digits("address").alias("address"),
        F.size("topics").cast("int").alias("topic_count"),
        F.coalesce(F.try_element_at(topics, F.lit(1)), F.lit("")).alias("topic0"),
        hex_byte_length("data").alias("data_len"),
        topics.alias("topics"),
        hex_digits("data").alias("data"),
    )


def read_logs(raw_logs: DataFrame, raw_blocks: DataFrame) -> DataFrame:
    """Typed logs of delivered blocks, stamped with the block's time; repeats kept.

    Besides the contract columns it keeps ``topics`` and ``data`` for decoding. A
    block delivered twice does not multiply its logs.
    """
    joined = type_logs(raw_logs).join(block_stamps(raw_blocks), "block_hash", "inner")
    return joined.select(
        "block_number", "log_index", "removed", "txn_index", "txn_hash", "address",
        "topic_count", "topic0", "data_len", "block_time", "topics", "data", "block_hash",
    )


def live_logs(logs: DataFrame) -> DataFrame:
    """Logs that survive: not removed, one per (block_number, log_index)."""
    return logs.where(~F.col("removed")).dropDuplicates(["block_number", "log_index"])
