"""Named chain-coverage jobs: runs, gaps, progress ranges and neighbouring blocks.

Each ``*_SQL`` constant states the same result in plain SQL over tables registered
under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators import coverage as G
from chainlens.plans._common import Tables
from chainlens.session import work_folder
from chainlens.sources import sinks

# The ingest process whose saved range bounds the backfill checks.
TRANSACTION_PROCESS = 1


def block_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive stored block numbers."""
    return G.block_intervals(Tables(spark, root).chain_blocks)


def block_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing block ranges between neighbouring runs."""
    return G.block_gaps(Tables(spark, root).chain_blocks)


def saved_range(progress: DataFrame, process_id: int) -> tuple[int, int]:
    """``(low_block, hi_block)`` saved for one process; ``(0, 0)`` when there is none."""
    row = progress.where(F.col("process_id") == process_id).select("low_block", "hi_block").first()
    return (row[0] or 0, row[1] or 0) if row else (0, 0)


def blocks_outside_progress(spark: SparkSession, root: str) -> DataFrame:
    """Stored block numbers outside the transaction process's saved range."""
    t = Tables(spark, root)
    low, high = saved_range(t.saved_progress, TRANSACTION_PROCESS)
    return G.blocks_outside_progress(t.chain_blocks, low, high)


def advance_progress(spark: SparkSession, root: str) -> DataFrame:
    """Saved ranges grown to the runs containing their ends, written as the new progress."""
    t = Tables(spark, root)
    grown = G.advance_progress(t.saved_progress, t.chain_blocks)
    path = work_folder(spark, "progress")
    sinks.replace_table(grown, path)
    return sinks.read_current(spark, path)


def start_progress(spark: SparkSession, root: str) -> DataFrame:
    """The first progress record over the stored blocks, written as the progress that later runs advance."""
    path = work_folder(spark, "progress")
    sinks.replace_table(G.start_progress(Tables(spark, root).chain_blocks), path)
    return sinks.read_current(spark, path)


def progress_probes(progress: DataFrame) -> DataFrame:
    """Every saved range end, plus 0 (which asks for the highest block)."""
    ends = progress.select(F.col("hi_block").alias("probe")).unionByName(
        progress.select(F.col("low_block").alias("probe"))
    )
    return ends.unionByName(progress.sparkSession.range(1).select(F.lit(0).cast("long").alias("probe")))


def adjacent_blocks(spark: SparkSession, root: str) -> DataFrame:
    """The next live block after each saved range end; probe 0 gives the highest."""
    t = Tables(spark, root)
    return G.adjacent_blocks(t.chain_blocks, progress_probes(t.saved_progress), later=True)


# ---------------------------------------------------------------- plain-SQL statements

_RUNS = """runs AS (
  SELECT min(n) AS low, max(n) AS high
  FROM (SELECT n, n - row_number() OVER (ORDER BY n) AS grp
        FROM (SELECT DISTINCT number AS n FROM chain_blocks))
  GROUP BY grp)"""

BLOCK_INTERVALS_SQL = f"WITH {_RUNS} SELECT low, high FROM runs"

BLOCK_GAPS_SQL = f"""
WITH {_RUNS}
SELECT high + 1 AS low, next_low - 1 AS high
FROM (SELECT high, lead(low) OVER (ORDER BY low) AS next_low FROM runs)
WHERE next_low IS NOT NULL
"""

BLOCKS_OUTSIDE_PROGRESS_SQL = """
WITH p AS (SELECT coalesce(max(low_block), 0) AS lo, coalesce(max(hi_block), 0) AS hi
           FROM saved_progress WHERE process_id = 1)
SELECT DISTINCT number FROM chain_blocks, p
WHERE (p.hi != 0 AND number > p.hi) OR (p.lo != 0 AND number < p.lo) OR (p.hi = 0 AND p.lo = 0)
"""

ADJACENT_BLOCKS_SQL = """
WITH h AS (SELECT number, hash, any_value(block_time) AS t FROM chain_blocks
           GROUP BY number, hash HAVING sum(status) > 0),
live AS (SELECT number, min(hash) AS hash, arg_min(t, hash) AS block_time FROM h GROUP BY number),
probes AS (SELECT DISTINCT p FROM (SELECT hi_block AS p FROM saved_progress
                                   UNION ALL SELECT low_block FROM saved_progress UNION ALL SELECT 0)),
m AS (SELECT p, CASE WHEN p = 0 THEN (SELECT max(number) FROM live)
                     ELSE (SELECT min(number) FROM live WHERE number > p) END AS number FROM probes)
SELECT m.p AS probe, m.number, live.hash, live.block_time FROM m JOIN live USING (number)
"""

ADVANCE_PROGRESS_SQL = f"""
WITH {_RUNS},
h AS (SELECT number, hash, sum(status) AS net, any_value(block_time) AS t FROM chain_blocks GROUP BY number, hash),
times AS (SELECT number, arg_max(t, (net, hash)) AS t FROM h GROUP BY number),
g AS (SELECT p.*,
        greatest(p.hi_block, coalesce((SELECT high FROM runs WHERE low <= p.hi_block AND p.hi_block <= high), p.hi_block)) AS nh,
        least(p.low_block, coalesce((SELECT low FROM runs WHERE low <= p.low_block AND p.low_block <= high), p.low_block)) AS nl
      FROM saved_progress p)
SELECT process_id, nh AS hi_block, nl AS low_block,
       CASE WHEN nh != hi_block THEN coalesce((SELECT t FROM times WHERE number = nh), hi_block_time) ELSE hi_block_time END AS hi_block_time,
       CASE WHEN nl != low_block THEN coalesce((SELECT t FROM times WHERE number = nl), low_block_time) ELSE low_block_time END AS low_block_time
FROM g
"""

START_PROGRESS_SQL = f"""
WITH {_RUNS},
h AS (SELECT number, hash, sum(status) AS net, any_value(block_time) AS t FROM chain_blocks GROUP BY number, hash),
times AS (SELECT number, arg_max(t, (net, hash)) AS t FROM h GROUP BY number),
longest AS (SELECT low, high FROM runs ORDER BY high - low DESC, low LIMIT 1)
SELECT 1::INTEGER AS process_id, high AS hi_block, low AS low_block,
       (SELECT t FROM times WHERE number = high) AS hi_block_time, (SELECT t FROM times WHERE number = low) AS low_block_time
FROM longest
"""
