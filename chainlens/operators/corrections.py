"""Corrections of signed tables: cancellation rows and collapsing.

The fact tables are append-only. A live row carries sign +1 and a cancellation -1
(logs use ``removed``, where -1 is live and +1 marks the log removed). The current
state is the net sign per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collapse_signed(df: DataFrame, keys: list[str], sign: str = "status") -> DataFrame:
    """Current state of a signed table: opposite signs on one key cancel.

    Per key, the signs are added up. A net of 0 gives no row; otherwise one row stays
    with sign +1 or -1 after the net, and the other columns of a row with that sign.
    The aggregate runs partially before the shuffle, so repeated rows of a hot key are
    folded map-side.
    """
    others = [c for c in df.columns if c not in keys and c != sign]
    s = F.col(sign)
    row = F.struct(*others) if others else F.lit(None)
    grouped = df.groupBy(*keys).agg(
        F.sum(s).alias("__net"),
        F.any_value(F.when(s > 0, row), True).alias("__pos"),
        F.any_value(F.when(s < 0, row), True).alias("__neg"),
    )
    kept = grouped.where(F.col("__net") != 0)
    pick = F.when(F.col("__net") > 0, F.col("__pos")).otherwise(F.col("__neg"))
    out = kept.select(
        *keys,
        F.when(F.col("__net") > 0, F.lit(1)).otherwise(F.lit(-1)).cast(df.schema[sign].dataType).alias(sign),
        *([pick[c].alias(c) for c in others] if others else []),
    )
    return out.select(*df.columns)


def collapse_transactions(txs: DataFrame) -> DataFrame:
    """Current transactions: key (to_address, block_time, hash), sign ``status``."""
    return collapse_signed(txs, ["to_address", "block_time", "hash"], "status")


def collapse_blocks(blocks: DataFrame) -> DataFrame:
    """Current blocks: key (number, hash), sign ``status``."""
    return collapse_signed(blocks, ["number", "hash"], "status")


def collapse_logs(logs: DataFrame) -> DataFrame:
    """Current logs: key (address, block_number, log_index), sign ``removed`` (+1 removes).

    The sign is flipped so that a live log counts +1, collapsed, and flipped back.
    """
    flipped = logs.withColumn("removed", -F.col("removed"))
    out = collapse_signed(flipped, ["address", "block_number", "log_index"], "removed")
    return out.withColumn("removed", -F.col("removed"))


def reject_transactions(txs: DataFrame, rejected: DataFrame, in_full: bool = False) -> DataFrame:
    """A ``status = -1`` copy of each rejected transaction that is still live.

    With ``in_full`` as many copies as bring its net status to 0, if it was stored repeatedly.

    A key is (to_address, hash); a listed key (repeats count once) is cancelled only
    when its net status is above 0, so rejecting twice cancels once. Keys that are not
    stored give nothing. Append the result to the transactions table.
    """
    keys = rejected.select("to_address", "hash").distinct()
    candidates = txs.join(keys, ["to_address", "hash"], "left_semi")
    others = [c for c in txs.columns if c not in ("to_address", "hash", "status")]
    live = candidates.groupBy("to_address", "hash").agg(
        F.sum("status").alias("__net"),
        F.any_value(F.when(F.col("status") > 0, F.struct(*others)), True).alias("__row"),
    )
    live = live.where(F.col("__net") > 0)
    if in_full:
        live = live.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), "__net")))
    out = live.select(
        "to_address",
        "hash",
        F.lit(-1).cast(txs.schema["status"].dataType).alias("status"),
        *[F.col("__row")[c].alias(c) for c in others],
    )
    return out.select(*txs.columns)
