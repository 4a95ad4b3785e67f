"""Named jobs over accounts: ether totals, token owners and traced funds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import accounts as A
from chainlens.plans._common import Tables

TRACED_COLUMNS = "account string, block_number long, log_index long, source string, hops int"


def ether_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Exact wei that every account received, sent and paid in fees over the delivered blocks."""
    t = Tables(spark, root)
    return A.ether_ledger(t.raw_blocks, t.raw_receipts)


def nft_owners(spark: SparkSession, root: str) -> DataFrame:
    """Current owner of every non-fungible token seen in the delivered blocks."""
    t = Tables(spark, root)
    return A.nft_owners(t.raw_blocks, t.raw_logs)


def trace_funds(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that tokens of the busiest sender may have reached, when and through whom."""
    moves = A.token_moves(Tables(spark, root).chain_logs)
    suspect = A.busiest_sender(moves)
    return spark.createDataFrame([], TRACED_COLUMNS) if suspect is None else A.trace_funds(moves, suspect)
