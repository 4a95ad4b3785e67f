"""Named writing jobs: stored tables, batch commits and staging CSV round trips.

Every job writes under a fresh folder of the session's shared work root
(``spark.checkpoint.dir``) and returns what it reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import ingest as I
from chainlens.operators import views as V
from chainlens.plans._common import Tables
from chainlens.plans.raw import LIVE_LOGS_SQL, READ_BLOCKS_SQL, SUCCESSFUL_TRANSACTIONS_SQL
from chainlens.session import work_folder
from chainlens.sources import raw as S
from chainlens.sources import commits, sinks

STORED_TX_COLUMNS = [
    "hash", "block_number", "txn_index", "status", "from_address", "to_address", "method", "params",
    "gas_price", "gas", "value", "nonce", "block_time", "block_month",
]


def write_chain_tables(spark: SparkSession, root: str) -> DataFrame:
    """Append blocks, transactions and logs partitioned by month; read the transactions back."""
    t = Tables(spark, root)
    out = work_folder(spark, "chain")
    paths = sinks.write_chain_tables(
        {
            "blocks": t.chain_blocks.drop("block_month"),
            "transactions": t.chain_txs.drop("block_month"),
            "logs": t.chain_logs.drop("block_month"),
        },
        out,
    )
    return sinks.read_facts(spark, paths["transactions"]).select(*STORED_TX_COLUMNS)


def typed_batch(t: Tables) -> dict[str, DataFrame]:
    """Typed blocks, successful transactions and live logs of the raw data, undecoded."""
    blocks = S.read_blocks(t.raw_blocks)
    txs = S.successful_transactions(S.read_transactions(t.raw_blocks), t.raw_receipts).drop("input")
    logs = S.live_logs(S.read_logs(t.raw_logs, t.raw_blocks)).drop("topics", "data", "block_hash")
    return {"blocks": blocks, "transactions": txs, "logs": logs}


def commit_block_batch(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw batch into three tables all or nothing; count the committed rows."""
    t = Tables(spark, root)
    out = work_folder(spark, "batches")
    commits.commit_block_batch(spark, typed_batch(t), out, batch_id="raw-batch")
    return I.batch_counts({name: commits.read_committed(spark, out, name) for name in ("blocks", "transactions", "logs")})


def export_staging_csv(spark: SparkSession, root: str) -> DataFrame:
    """Live transactions in the warehouse layout as headerless staging CSV; returns its lines."""
    wide = V.wide_transactions(Tables(spark, root).chain_txs)
    path = sinks.export_staging_csv(wide, work_folder(spark, "staging"))
    return spark.read.text(path).withColumnRenamed("value", "line")


def load_staging_csv(spark: SparkSession, root: str) -> DataFrame:
    """Staging CSV of live transactions loaded back into the warehouse layout."""
    wide = V.wide_transactions(Tables(spark, root).chain_txs)
    path = sinks.export_staging_csv(wide, work_folder(spark, "staging"))
    return sinks.load_staging_csv(spark, path, wide.schema)


# The stored transactions read back: every row of the input, unchanged.
WRITE_CHAIN_TABLES_SQL = f"SELECT {', '.join(STORED_TX_COLUMNS)} FROM chain_txs"

# Rows a single committed load of the raw batch makes visible, per table.
COMMIT_BLOCK_BATCH_SQL = f"""
SELECT 'blocks' AS table_name, count(*)::BIGINT AS row_count FROM ({READ_BLOCKS_SQL})
UNION ALL SELECT 'transactions', count(*)::BIGINT FROM ({SUCCESSFUL_TRANSACTIONS_SQL})
UNION ALL SELECT 'logs', count(*)::BIGINT FROM ({LIVE_LOGS_SQL})
"""
