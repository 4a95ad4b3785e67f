"""Named streaming and fetch jobs: each runs its stream to the end of the input, then reads the result.

Every job writes under fresh folders of the session's shared work root
(``spark.checkpoint.dir``), including its streaming checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.columns import hex_digits, hex_to_long
from chainlens.operators import ingest as I
from chainlens.plans._common import Tables
from chainlens.plans.raw import hex_number_sql, hex_text_sql
from chainlens.plans.rollups import DAILY_TOKEN_EVENTS_BY_CONTRACT_SQL
from chainlens.session import checkpoint_root, work_folder
from chainlens.sources import node as N
from chainlens.sources.tables import table_path
from chainlens.streaming import blocks as SB
from chainlens.streaming import ingest as SI
from chainlens.streaming import rollups as SR

# Confirmation lag of the named block stream, and its first block (0: every confirmed block).
CONFIRM_DELAY = 12
STREAM_START = 0
_FACT_TABLES = {"blocks": "chain_blocks", "transactions": "chain_txs", "logs": "chain_logs"}


def table_transport(t: Tables) -> N.TableTransport:
    return N.TableTransport(t.raw_blocks, t.raw_receipts, t.raw_logs)


def fetch_block_range(spark: SparkSession, root: str) -> DataFrame:
    """Fetch every delivered block's range from the replayed node; count the rows per table."""
    t = Tables(spark, root)
    transport = table_transport(t)
    low, high = transport.bounds()
    got = N.fetch_block_range(spark, low, high, transport)
    return I.batch_counts({"blocks": got.blocks, "receipts": got.receipts, "logs": got.logs})


def stream_confirmed_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Stream the confirmed blocks of the raw deliveries; return (number, hash) per block number."""
    t = Tables(spark, root)
    checkpoint_root(spark)
    transport = table_transport(t)
    out = work_folder(spark, "confirmed")
    numbers = SB.stream_confirmed_blocks(spark, transport, delay=CONFIRM_DELAY, start=STREAM_START)

    def each(batch: DataFrame, batch_id: int) -> None:
        span = batch.agg(F.min("number"), F.max("number")).first()
        if span[0] is None:
            return
        raw = transport.fetch(spark, span[0], span[1]).blocks
        rows = raw.select(hex_to_long("number").alias("number"), hex_digits("hash").alias("hash"))
        one = rows.groupBy("number").agg(F.min("hash").alias("hash"))
        (
            one.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.partitionBy("batch_id")
            .option("partitionOverwriteMode", "dynamic")
            .mode("overwrite")
            .parquet(out)
        )

    query = (
        numbers.writeStream.option("checkpointLocation", work_folder(spark, "confirmed-checkpoint"))
        .foreachBatch(each)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out).select("number", "hash")


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the confirmed raw blocks as a stream; count the committed rows per table."""
    t = Tables(spark, root)
    checkpoint_root(spark)
    transport = table_transport(t)
    out = work_folder(spark, "ingest")
    numbers = SB.stream_confirmed_blocks(spark, transport, delay=CONFIRM_DELAY, start=STREAM_START)
    query = SI.stream_ingest(
        numbers,
        transport,
        t.abi_responses,
        t.call_results,
        t.contract_versions,
        t.saved_progress,
        t.chain_blocks,
        out,
        work_folder(spark, "ingest-checkpoint"),
        available_now=True,
    )
    query.awaitTermination()
    return I.batch_counts({name: SI.committed(spark, out, name) for name in SI.CHAIN_TABLES})


def stream_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Keep all nine rollups current from the fact tables read as streams; return the daily Transfer rollup."""
    t = Tables(spark, root)
    out = work_folder(spark, "rollups")
    queries = []
    for source, table in _FACT_TABLES.items():
        facts = SR.read_fact_stream(spark, table_path(root, table), getattr(t, table).schema)
        queries.append(
            SR.stream_rollups(
                facts, source, out, work_folder(spark, f"rollups-{source}-checkpoint"), available_now=True
            )
        )
    for q in queries:
        q.awaitTermination()
    return SR.read_rollup(spark, out, "daily_token_events_by_contract")



# Plain-SQL statements of the same results.

_RAW_NUMBERS = f"""(SELECT {hex_number_sql('number')}::BIGINT AS number, {hex_text_sql('hash')} AS hash
                   FROM raw_blocks)"""

FETCH_BLOCK_RANGE_SQL = f"""
SELECT 'blocks' AS table_name, count(*)::BIGINT AS row_count FROM raw_blocks
UNION ALL
SELECT 'receipts', count(*)::BIGINT FROM raw_receipts
WHERE {hex_text_sql('block_hash')} IN (SELECT {hex_text_sql('hash')} FROM raw_blocks)
UNION ALL
SELECT 'logs', count(*)::BIGINT FROM raw_logs
WHERE {hex_number_sql('block_number')} BETWEEN (SELECT min(number) FROM {_RAW_NUMBERS})
                                       AND (SELECT max(number) FROM {_RAW_NUMBERS})
"""

STREAM_CONFIRMED_BLOCKS_SQL = f"""
SELECT number, min(hash) AS hash FROM {_RAW_NUMBERS}
WHERE number <= (SELECT max(number) FROM {_RAW_NUMBERS}) - {CONFIRM_DELAY}
GROUP BY number
"""

STREAM_ROLLUPS_SQL = DAILY_TOKEN_EVENTS_BY_CONTRACT_SQL
