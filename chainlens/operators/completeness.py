"""Which blocks a node delivered not at all, or without all their receipts or logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.functions.columns import hex_digits, hex_to_long
from chainlens.operators.coverage import block_intervals

#: Numbers that one row of the expected range stands for until it is exploded.
STEP = 10_000
REASONS = ("block", "receipts", "logs")


def numbers_between(bounds: DataFrame) -> DataFrame:
    """All numbers ``n`` of the one closed range ``(low, high)``, spread over many tasks; none if a bound is null."""
    starts = bounds.where("low <= high").select("high", F.explode(F.sequence("low", "high", F.lit(STEP).cast("long"))).alias("start"))
    return starts.repartition("start").select(F.explode(F.sequence("start", F.least(F.col("start") + STEP - 1, "high"))).alias("n"))


def incomplete_hashes(blocks: DataFrame, receipts: DataFrame, logs: DataFrame) -> DataFrame:
    """``(n, missing)`` for every delivered block hash: 0 nothing, 1 a receipt, 2 a log.

    A receipt of any status will do. Log indexes must run from 0 without a hole, removed logs included.
    """
    hashes = blocks.select(hex_to_long("number").alias("n"), hex_digits("hash").alias("hash"))
    sent = blocks.select(hex_digits("hash").alias("hash"), F.explode("transactions.hash").alias("tx")).select("hash", hex_digits("tx").alias("tx"))
    without = sent.join(receipts.select(hex_digits("transaction_hash").alias("tx")), "tx", "left_anti").select("hash").distinct()
    index = hex_to_long("log_index")
    heard = logs.select(hex_digits("block_hash").alias("hash"), index.alias("i")).distinct()
    holes = heard.groupBy("hash").agg(F.count("i").alias("logs"), F.max("i").alias("last")).where(F.col("logs") <= F.col("last")).select("hash")
    faults = without.select("hash", F.lit(1).alias("missing")).unionByName(holes.select("hash", F.lit(2).alias("missing")))
    return hashes.distinct().join(faults.groupBy("hash").agg(F.min("missing").alias("missing")), "hash", "left").select("n", F.coalesce("missing", F.lit(0)).alias("missing"))


def incomplete_ranges(blocks: DataFrame, receipts: DataFrame, logs: DataFrame, expected: DataFrame) -> DataFrame:
    """Runs ``(low_block, hi_block, reason)`` of consecutive ``expected`` numbers ``n`` that must be fetched again.

    ``reason`` is ``block`` where none was delivered, else ``receipts`` or ``logs``; the first that fits. A number
    that came with several hashes is as incomplete as the worst of them.
    """
    worst = incomplete_hashes(blocks, receipts, logs).groupBy("n").agg(F.min(F.when(F.col("missing") > 0, F.col("missing"))).alias("missing"), F.lit(True).alias("there"))
    found = expected.select("n").distinct().join(worst, "n", "left")
    reason = F.when(F.col("there").isNull(), REASONS[0]).when(F.col("missing") == 1, REASONS[1]).when(F.col("missing") == 2, REASONS[2])
    bad = found.select("n", reason.alias("reason")).where("reason is not null").checkpoint()
    runs = [block_intervals(bad.where(F.col("reason") == why).select(F.col("n").alias("number"))).select(F.col("low").alias("low_block"), F.col("high").alias("hi_block"), F.lit(why).alias("reason")) for why in REASONS]
    return runs[0].union(runs[1]).union(runs[2])
