"""Fetch a range of blocks until all of it has arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.columns import hex_digits, hex_to_long
from chainlens.operators.completeness import incomplete_ranges
from chainlens.session import checkpoint_root
from chainlens.sources.node import RawFetch

TRIES = 3


class IncompleteBlocks(RuntimeError):
    """A node did not deliver some blocks whole, however often it was asked."""


def fetch_complete(spark: SparkSession, transport, low: int, high: int, tries: int = TRIES) -> RawFetch:
    """All blocks of the closed range with all their receipts and logs.

    Only runs of blocks that came incomplete are asked for again, ``tries`` times in all; what came of them
    before is dropped. Raises ``IncompleteBlocks`` if a block stays incomplete, so nothing of the range is used.
    """
    checkpoint_root(spark)
    expected = spark.range(low, high + 1).withColumnRenamed("id", "n")
    got = _kept(transport.fetch(spark, low, high))
    for left in reversed(range(tries)):
        bad = incomplete_ranges(got.blocks, got.receipts, got.logs, expected).checkpoint()
        ranges = [(r["low_block"], r["hi_block"], r["reason"]) for r in bad.collect()]
        if not ranges:
            return got
        if left:
            again = [transport.fetch(spark, a, b) for a, b, _ in ranges]
            got = _kept(RawFetch(*[_replace(old, [getattr(x, what) for x in again], bad, got.blocks, what) for what, old in vars(got).items()]))
    shown = ", ".join(f"{a}-{b} ({why})" for a, b, why in sorted(ranges)[:5])
    raise IncompleteBlocks(f"{len(ranges)} ranges stay incomplete after {tries} tries: {shown}")


def _kept(raw: RawFetch) -> RawFetch:
    return RawFetch(*[df.checkpoint() for df in (raw.blocks, raw.receipts, raw.logs)])


def _replace(old: DataFrame, new: list[DataFrame], bad: DataFrame, blocks: DataFrame, what: str) -> DataFrame:
    """``old`` without the rows of the bad ranges, and the newly fetched rows."""
    numbered = blocks.select(hex_digits("hash").alias("bad_hash"), hex_to_long("number").alias("bad_number"))
    within = (F.col("bad_number") >= F.col("low_block")) & (F.col("bad_number") <= F.col("hi_block"))
    hashes = numbered.join(F.broadcast(bad), within, "left_semi").select("bad_hash")  # a few ranges of one fetch
    kept = old.join(hashes, hex_digits(old["hash" if what == "blocks" else "block_hash"]) == F.col("bad_hash"), "left_anti")
    for df in new:
        kept = kept.unionByName(df)
    return kept
