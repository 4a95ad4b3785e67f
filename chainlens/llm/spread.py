"""Places of rows in the running total of their group, without sorting the group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Blocks into which the rows of a group fall by hash.
BLOCKS = 4096
#: Rows up to which a table of blocks or offsets is broadcast; beyond it is joined.
BROADCAST_ROWS = 200_000


def sized_broadcast(table: DataFrame, rows: int) -> DataFrame:
    """A broadcast hint only for a table counted to be small."""
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def with_place(df: DataFrame, group: Column, size: Column, order: Column, part: Column | None = None, blocks: int = BLOCKS) -> tuple[DataFrame, DataFrame]:
    """The input packed as ``row`` with ``group``, ``size``, ``order`` and ``place``; and ``(group, total)``.

    ``place`` is where the middle of the row lies in the running total of sizes of its
    group, when the group is in the order of ``order``, an evenly spread 64-bit hash;
    ``total`` is the size of a whole group. The running total is exact at the
    borders of ``blocks`` equal ranges of the hash. Inside a range the rows are spaced
    evenly. So only one sum for each group and range is shuffled, a group of any size
    needs no task of its own, and the place depends on nothing but the data. With ``part``,
    a size that counts some rows only, ``part_place`` is the place in its running total.
    """
    measures = ["size"] if part is None else ["size", "part"]
    width = (1 << 63) // blocks
    positive = order.bitwiseAND(F.lit((1 << 63) - 1))
    rows = df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), group.alias("group"), size.alias("size"), positive.alias("order"), *([] if part is None else [part.alias("part")]))
    rows = rows.withColumn("block", F.expr(f"order div {width}"))
    sums = rows.groupBy("group", "block").agg(*[F.sum(m).alias(f"block_{m}") for m in measures], F.count(F.lit(1)).alias("block_rows"))
    before = W.partitionBy("group").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    sums = sums.select(
        F.col("group").alias("of"), F.col("block").alias("at"), "block_rows", *[f"block_{m}" for m in measures],
        *[F.coalesce(F.sum(f"block_{m}").over(before), F.lit(0)).alias(f"{m}_before") for m in measures],
        F.sum("block_size").over(W.partitionBy("group")).alias("total"),
    ).checkpoint()
    step = F.expr(f"floor((order % {width}) / {float(width)} * block_rows)")
    places = [(F.col(f"{m}_before") + F.col(f"block_{m}") * (step + 0.5) / F.col("block_rows")).alias(name) for m, name in zip(measures, ("place", "part_place"))]
    joined = rows.join(sized_broadcast(sums, sums.count()), rows["group"].eqNullSafe(F.col("of")) & (rows["block"] == F.col("at")))
    return joined.select("row", "group", "size", "order", *places), sums.select(F.col("of").alias("group"), "total").distinct()
