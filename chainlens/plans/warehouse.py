"""Loading raw blocks into the flat tables of a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.columns import cut_utf8, hex_to_long
from chainlens.operators import contracts as C
from chainlens.operators import decode as D
from chainlens.operators import ingest as I
from chainlens.operators import views as V
from chainlens.plans._common import Tables
from chainlens.plans.decoding import known_abis, raw_batch
from chainlens.session import checkpoint_root, work_folder
from chainlens.sources import commits, sinks
from chainlens.sources import raw as S


def warehouse_tables(batch: I.RawBatch, contracts: DataFrame) -> dict[str, DataFrame]:
    """Raw blocks in the flat layout: ``blocks``, ``transactions``, ``logs`` and new ``contracts``.

    Calls keep their payload as ``input`` and logs theirs as ``data`` where the five slots don't hold all arguments.
    """
    checkpoint_root(batch.blocks.sparkSession)
    txs, logs = S.read_transactions(batch.blocks), S.read_logs(batch.logs, batch.blocks)
    catalog = D.touched_catalog(known_abis(contracts, batch.abi_responses), txs, logs)
    txs, logs = D.decode_transactions(txs, catalog).checkpoint(), D.decode_logs(logs, catalog).checkpoint()
    done = S.successful_transactions(txs, batch.receipts).withColumn("status", F.lit(1)).withColumn("method", cut_utf8("method", V.WIDE_NAME_BYTES))
    live = S.live_logs(logs).withColumn("removed", F.lit(-1)).withColumn("event", cut_utf8("event", V.WIDE_NAME_BYTES))
    new = I.new_contracts(txs, logs, C.latest_contracts(contracts), batch).withColumn("version", F.lit(0).cast("long"))
    return {
        "blocks": V.wide_blocks(S.read_blocks(batch.blocks)),
        "transactions": V.wide_transactions(done, V.payload_to_keep("input").alias("input")),
        "logs": V.wide_logs(live, V.payload_to_keep("data").alias("data")),
        "contracts": V.wide_contracts(new),
    }


def load_tables(spark: SparkSession, tables: dict[str, DataFrame], staging: str, warehouse: str, batch_id: str) -> bool:
    """Stage tables as CSV files and load them from there, all or nothing; False if the batch was loaded before."""
    if batch_id in commits.read_state(spark, warehouse).batches:
        return False
    staged = {name: sinks.load_staging_csv(spark, sinks.export_staging_csv(df, f"{staging}/{name}"), df.schema) for name, df in tables.items()}
    return commits.commit_block_batch(spark, staged, warehouse, batch_id)


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse's transactions after all delivered blocks were loaded into an empty one."""
    t, warehouse = Tables(spark, root), work_folder(spark, "warehouse")
    tables = warehouse_tables(raw_batch(t), t.contract_versions)
    low, high = t.raw_blocks.agg(F.min(hex_to_long("number")), F.max(hex_to_long("number"))).first()
    load_tables(spark, tables, work_folder(spark, "staging"), warehouse, f"blocks-{low}-{high}")
    return commits.read_committed(spark, warehouse, "transactions").select(*tables["transactions"].columns)
