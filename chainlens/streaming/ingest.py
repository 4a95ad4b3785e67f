"""Continuous ingest: each confirmed micro-batch of blocks decoded, committed and recorded.

A micro-batch of the confirmed-block stream (``streaming.blocks``) can be the whole
chain, so it is cut into ranges of bounded size. A long backlog gets larger ranges, as each
commit takes some time whatever it holds. For each range:

1. fetch its blocks, receipts and logs through the transport,
2. run the batch ingest (type, register new contracts, decode, filter),
3. commit blocks, transactions, logs, changed contracts and the runs of stored blocks
   under the range, all or nothing.

A repeated micro-batch goes on after the ranges that are committed, so together with
the streaming checkpoint a restarted query neither loses nor repeats a block. The tables are
stored by month in the layout that the reports read, and packed when they lie in many folders.
The saved progress grows along the committed runs: stored blocks are read once, at the first start.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainlens.operators import contracts as C
from chainlens.operators import coverage as G
from chainlens.operators import ingest as I
from chainlens.session import checkpoint_root
from chainlens.sources import commits, sinks
from chainlens.sources.complete import fetch_complete

BATCHES = "batches"
PROGRESS = "progress"
# Runs of stored blocks, and the id under which those of the chain before the stream are kept.
RUNS = "runs"
STORED = "stored"
# Blocks that one commit holds. A backlog of more than so many commits is cut into that many, if none passes the most blocks.
BLOCKS_PER_COMMIT = 1000
COMMITS_PER_BATCH = 4
MOST_BLOCKS_PER_COMMIT = 200_000
# Folders in use from which the tables are packed.
MOST_FOLDERS = 2000
CHAIN_TABLES = ("blocks", "transactions", "logs")


def contract_versions(spark, root: str, initial: DataFrame) -> DataFrame:
    """Every stored contract version: the initial dimension plus the rows streamed batches added."""
    rows = initial.select(*C.CONTRACT_COLUMNS)
    added = committed(spark, root, "contracts")
    return rows if added is None else rows.unionByName(added.select(*C.CONTRACT_COLUMNS))


def current_contracts(spark, root: str, initial: DataFrame) -> DataFrame:
    """The current contract dimension: the latest version per address."""
    return C.latest_contracts(contract_versions(spark, root, initial))


def current_progress(spark, root: str, initial: DataFrame) -> DataFrame:
    """The saved progress as last written under ``root``, else ``initial``."""
    if sinks.current_version(spark, os.path.join(root, PROGRESS)) is None:
        return initial
    return sinks.read_current(spark, os.path.join(root, PROGRESS))


def committed(spark, root: str, name: str) -> DataFrame | None:
    """Rows of one table from every committed range, in the layout that the reports read."""
    return commits.read_committed(spark, os.path.join(root, BATCHES), name)


def next_block(batches: set[str], low: int) -> int:
    """The first number from ``low`` on that no committed range of ``batches`` holds."""
    ends = {int(b.split("-")[1]): int(b.split("-")[2]) for b in batches if b.startswith("blocks-")}
    while low in ends:
        low = ends[low] + 1
    return low


def commit_ranges(transport, low: int, high: int, blocks_per_commit: int) -> list[tuple[int, int]]:
    """Neighbouring closed ranges from ``low`` to ``high``, one for each commit.

    A transport that serves only some of the numbers counts and splits what it has, so that numbers without a block cost nothing.
    """
    counts = getattr(transport, "count", None)
    blocks = counts(low, high) if counts else high - low + 1
    size = max(blocks_per_commit, min(-(-blocks // COMMITS_PER_BATCH), MOST_BLOCKS_PER_COMMIT))
    if counts:
        ends = transport.split(low, high, max(1, -(-blocks // size)))
    else:
        ends = [*range(low + size - 1, high, size), high]
    return list(zip([low, *[n + 1 for n in ends[:-1]]], ends))


def ingest_range(low: int, high: int, transport, lookups: tuple[DataFrame, DataFrame], contracts: DataFrame, spark, root: str, base_version: int, tries: int) -> None:
    """Fetch, decode and commit one range of blocks.

    Its changed contracts and the runs of its blocks are part of the commit. Contract versions rise with the
    block number, so a range that is decoded again after a failure gets the same ones.
    """
    batch_id, path = f"blocks-{low}-{high}", os.path.join(root, BATCHES)
    raw = fetch_complete(spark, transport, low, high, tries) if tries else transport.fetch(spark, low, high)
    # Every later step reads the fetched rows; kept, each block is asked for once.
    fetched = [df.checkpoint() for df in (raw.blocks, raw.receipts, raw.logs)]
    tables = I.ingest_block_range(I.RawBatch(*fetched, *lookups), current_contracts(spark, root, contracts))
    changed = tables["contracts"].dropDuplicates(["address"]).withColumn("version", F.lit(base_version + high + 1).cast("long"))
    commits.commit_block_batch(spark, {k: tables[k] for k in CHAIN_TABLES} | {"contracts": changed, RUNS: G.timed_runs(tables["blocks"])}, path, batch_id)


def ingest_batch(
    numbers: DataFrame,
    transport,
    abi_responses: DataFrame,
    call_results: DataFrame,
    contracts: DataFrame,
    progress: DataFrame,
    stored_blocks: DataFrame,
    root: str,
    base_version: int = 0,
    blocks_per_commit: int = BLOCKS_PER_COMMIT,
    tries: int = 0,
) -> None:
    """Ingest one micro-batch of confirmed block numbers in ranges of ``blocks_per_commit`` or more, then record the progress.

    A micro-batch repeated after a failure goes on with the first block that is not committed.
    """
    spark, path = numbers.sparkSession, os.path.join(root, BATCHES)
    span = numbers.agg(F.min("number"), F.max("number")).first()
    if span[0] is None:
        return
    checkpoint_root(spark)
    done = commits.read_state(spark, path).batches
    if STORED not in done:
        commits.commit_block_batch(spark, {RUNS: G.timed_runs(stored_blocks)}, path, STORED)
    first = next_block(done, span[0])
    for low, high in commit_ranges(transport, first, span[1], blocks_per_commit) if first <= span[1] else []:
        ingest_range(low, high, transport, (abi_responses, call_results), contracts, spark, root, base_version, tries)
    if len(commits.read_state(spark, path).live) > MOST_FOLDERS:
        commits.pack(spark, path, [*CHAIN_TABLES, "contracts", RUNS])
    runs = G.merge_timed_runs(committed(spark, root, RUNS)).checkpoint()
    saved = current_progress(spark, root, progress)
    saved = G.first_progress(runs) if saved.isEmpty() else G.grow_progress(saved, runs)
    sinks.replace_table(saved, os.path.join(root, PROGRESS))


def stream_ingest(
    numbers: DataFrame,
    transport,
    abi_responses: DataFrame,
    call_results: DataFrame,
    contracts: DataFrame,
    progress: DataFrame,
    stored_blocks: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    blocks_per_commit: int = BLOCKS_PER_COMMIT,
    tries: int = 0,
) -> StreamingQuery:
    """Start ingesting a stream of confirmed block numbers into the tables under ``root``.

    ``contracts`` is the stored contract dimension (all versions); streamed batches
    add versions above its largest one. With ``tries``, blocks that the node delivers incompletely are
    asked for that often, and the query fails if one stays incomplete.
    """
    base_version = contracts.agg(F.max("version")).first()[0] or 0

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(
            batch,
            transport,
            abi_responses,
            call_results,
            contracts,
            progress,
            stored_blocks,
            root,
            base_version,
            blocks_per_commit,
            tries,
        )

    writer = numbers.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
