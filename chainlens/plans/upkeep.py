"""Named jobs that keep the stored chain whole, small and correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.columns import hex_to_long, utc_date
from chainlens.operators import completeness
from chainlens.operators import coverage as G
from chainlens.operators import rollups as R
from chainlens.operators.corrections import collapse_transactions, reject_transactions
from chainlens.plans._common import Tables
from chainlens.session import checkpoint_root, work_folder
from chainlens.sources import commits, sinks

LOG_COLUMNS = ["block_number", "log_index", "removed", "txn_index", "txn_hash", "address", "event", "params", "block_time", "block_month"]
#: Rollups that count transactions and so suffer from rejected ones.
TRANSACTION_ROLLUPS = [name for name, spec in R.ROLLUPS.items() if spec.source == "transactions"]


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored logs that came as one committed batch a day, packed into few files for each month, as a reader finds them."""
    logs, path = Tables(spark, root).chain_logs, work_folder(spark, "packed")
    commits.commit_batches(spark, {"logs": logs}, path, utc_date("block_time").cast("string"))
    commits.pack(spark, path, ["logs"])
    return commits.read_committed(spark, path, "logs").select(*LOG_COLUMNS)


def refetch_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of blocks that must be fetched again, and why: ``(low_block, hi_block, reason)``.

    Stored blocks count as whole. ``sources.complete.fetch_complete`` asks a node for such ranges until they are.
    """
    t = Tables(spark, root)
    checkpoint_root(spark)
    stored, delivered = t.chain_blocks.select("number"), t.raw_blocks.select(hex_to_long("number").alias("number"))
    bounds = stored.union(delivered).agg(F.min("number").alias("low"), F.max("number").alias("high"))
    expected = completeness.numbers_between(bounds).join(stored, F.col("n") == F.col("number"), "left_anti")
    return completeness.incomplete_ranges(t.raw_blocks, t.raw_receipts, t.raw_logs, expected)


def correct_stored_rollups(spark: SparkSession, path: str, rejected: DataFrame) -> list:
    """Cancel rejected transactions stored at ``path/transactions`` and rebuild the months of the rollups that they touch.

    Returns those months. Rollups hold live transactions only, each once, so that a cancelled one leaves no trace
    in maxima either. A second run finds nothing to cancel and changes nothing.
    """
    stored, keys = sinks.read_facts(spark, f"{path}/transactions"), sinks.CHAIN_SORT_KEYS["transactions"]
    cancelled = reject_transactions(stored, rejected, in_full=True).checkpoint()
    months = [r[0] for r in cancelled.select("block_month").distinct().collect()]
    if months:
        sinks.append_facts(cancelled, f"{path}/transactions", keys)
        store_live_rollups(sinks.read_facts(spark, f"{path}/transactions").where(F.col("block_month").isin(months)), path, months)
    return sorted(months)


def store_live_rollups(txs: DataFrame, path: str, months: list | None = None) -> None:
    """Write the transaction rollups of live transactions, replacing the months that ``txs`` or ``months`` have."""
    facts = R.rollup_facts("transactions", txs, "hash")
    live = collapse_transactions(facts).where("status > 0").drop("hash").persist()  # shuffled once for all rollups
    for name in TRANSACTION_ROLLUPS:
        sinks.write_rollup_months(R.build_rollup(name, live), f"{path}/{name}", R.rollup_month(name), replace=True, months=months)
    live.unpersist()


def correct_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals of transactions by contract after rejected transactions were cancelled.

    The folder's own tables are only read: transactions and rollups are stored once more and corrected there.
    """
    t, path = Tables(spark, root), work_folder(spark, "corrected")
    checkpoint_root(spark)
    sinks.append_facts(t.chain_txs, f"{path}/transactions", sinks.CHAIN_SORT_KEYS["transactions"])
    store_live_rollups(sinks.read_facts(spark, f"{path}/transactions"), path)
    correct_stored_rollups(spark, path, t.tx_rejections)
    spec = R.ROLLUPS["daily_transactions_by_contract"]
    return sinks.read_rollup_months(spark, f"{path}/{spec.name}").select(*spec.columns)
