"""Move documents between shards so that sizes fit new capacities and few bytes move."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from chainlens.llm.spread import sized_broadcast, with_place
from chainlens.llm.text import replacing

#: Bytes that a stored row takes besides its text.
ROW_BYTES = 8
#: Bytes of text that one task sorts when it numbers the rows of a shard.
PIECE_BYTES = 64 << 20
#: Neighbouring rows of a file whose sizes one task adds up.
BLOCK_ROWS = 4096


def least_transfers(sizes: Sequence[float], capacities: Sequence[float], in_order: bool = False) -> list[tuple[int, int, float]]:
    """Transfers ``(old shard, new shard, bytes)`` of a flow of minimum cost.

    Bytes flow from old shards, which hold ``sizes``, to new ones, which take exactly
    ``capacities``; both have the same sum. Bytes that stay under their shard number
    cost nothing, others one each. With these two costs the cheapest augmenting paths
    are found in order: first all free ones, each shard to itself, then paths of cost
    one from shards with bytes left to shards with room left. No path of lower cost
    remains after the first step and none has to be undone in the second, as each of
    its paths costs the least that a moved byte can. At most one transfer for each old
    and each new shard comes out, besides the free ones.

    With ``in_order`` the shards lie on a line and a byte costs more the further it moves along it.
    Then the cheapest flow is the one whose transfers never cross, so the bytes keep their order.
    """
    left, room, flow = list(sizes), list(capacities), []
    for i in range(0 if in_order else min(len(left), len(room))):
        if (kept := min(left[i], room[i])) > 0:
            flow.append((i, i, kept))
            left[i] -= kept
            room[i] -= kept
    i = j = 0
    while i < len(left) and j < len(room):
        if (moved := min(left[i], room[j])) > 1e-6:
            flow.append((i, j, moved))
        left[i] -= moved
        room[j] -= moved
        i, j = (i + 1, j) if left[i] <= 1e-6 else (i, j + 1)
    return flow


def settle(sizes: Sequence[float], shards: int, tolerance: float) -> list[float]:
    """Capacities for ``shards`` shards: even, but a shard already within ``tolerance`` of even keeps its size."""
    total = float(sum(sizes))
    even = total / shards
    near = {i for i in range(min(shards, len(sizes))) if abs(sizes[i] - even) <= tolerance * even}
    rest = total - sum(sizes[i] for i in near)
    others = shards - len(near)
    if near and (not others or abs(rest / others - even) > 2 * tolerance * even):
        near, rest, others = set(), total, shards
        if len(sizes) == shards and all(abs(s - even) <= tolerance * even for s in sizes):
            return [float(s) for s in sizes]
    return [float(sizes[i]) if i in near else rest / others for i in range(shards)]


def transfer_ranges(sizes: Sequence[float], capacities: Sequence[float], in_order: bool = False) -> list[list]:
    """The transfers of ``least_transfers`` as ranges ``[old shard, start, stop, new shard]`` of the bytes of each old shard."""
    cuts, start = [], dict.fromkeys(range(len(sizes)), 0.0)
    for i, j, moved in least_transfers(sizes, capacities, in_order):
        cuts.append([i, start[i], start[i] + moved, j])
        start[i] += moved
    for cut in {c[0]: c for c in cuts}.values():  # the last range of a shard takes what rounding leaves
        cut[2] = float("inf")
    return cuts


def reshard(docs: DataFrame, held: Column, shards: int, doc_id: str = "doc_id", text: str = "text", tolerance: float = 0.0) -> DataFrame:
    """Add ``shard``, 0 to ``shards`` - 1 of near equal bytes, and ``slot``, gapless from 0 in each.

    ``held`` is the number of the shard that holds the row now; null counts as shard 0.
    A row is as large as the UTF-8 bytes of its text (null: none) plus eight. Only the
    sizes of the old shards reach the driver. A transfer is a range of the running
    total of its shard in the order of a hash of id and text, so repeated rows stay
    together and a rerun gives the same shards; each end of a range is exact up to one
    row or a 4096th of the old shard. An empty table gives an empty one.
    """
    docs = replacing(docs.withColumn("_held", F.coalesce(held, F.lit(0)).cast("int")), "shard", "slot")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES
    placed, totals = with_place(docs, F.col("_held"), size, F.xxhash64(doc_id, text))
    found = {r["group"]: r["total"] for r in totals.collect()}
    sizes = [float(found.get(i, 0)) for i in range(max(found, default=0) + 1)]
    cuts = transfer_ranges(sizes, settle(sizes, shards, tolerance))
    session = docs.sparkSession
    ranges = session.createDataFrame([tuple(c) for c in cuts], "source int, start double, stop double, shard int")
    within = (placed["group"] == ranges["source"]) & (placed["place"] >= ranges["start"]) & (placed["place"] < ranges["stop"])
    pieces = max(1, round(sum(sizes) / shards / PIECE_BYTES))
    moved = placed.join(sized_broadcast(ranges, len(cuts)), within).select("row", "order", "shard", (F.col("order") % pieces).alias("piece"))
    before = W.partitionBy("shard").orderBy("piece").rowsBetween(W.unboundedPreceding, -1)
    counts = moved.groupBy("shard", "piece").count()
    offsets = counts.select(F.col("shard").alias("s"), F.col("piece").alias("p"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    rank = F.row_number().over(W.partitionBy("shard", "piece").orderBy("order"))
    numbered = moved.withColumn("rank", rank).join(sized_broadcast(offsets, shards * pieces), (F.col("shard") == F.col("s")) & (F.col("piece") == F.col("p")))
    return numbered.select("row.*", "shard", (F.col("offset") + F.col("rank") - 1).cast("long").alias("slot")).drop("_held")


def file_numbers(docs: DataFrame) -> DataFrame:
    """Add ``held``: the number of the file that each row of a freshly read table comes from, by name."""
    named = replacing(docs, "held").withColumn("_file", F.input_file_name())
    names = sorted(r[0] for r in named.select("_file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(names)), "held int, _name string")
    return named.join(sized_broadcast(numbers, len(names)), F.col("_file") == F.col("_name")).drop("_file", "_name")


def shard_in_order(docs: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """Add ``shard`` and ``slot`` so that shard after shard, slot by slot, gives the order in which a table is stored.

    ``docs`` is a table of Parquet files as read, all rows included; its order is that of the
    file names, shorter ones first, and of the rows in each file. The files are the old shards, and
    bytes flow from them to the new ones by the cheapest transfers that keep the order. So every shard is one range of that
    order, of near equal bytes, each end exact up to one row; slots are gapless from 0. Only
    narrow rows are shuffled, and one row for each file and shard reaches the driver.
    An empty table gives an empty one.
    """
    kept = replacing(docs, "shard", "slot").columns
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in kept]).alias("row"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    size = (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")
    sizes = docs.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"), size.alias("size")).withColumn("block", F.expr(f"at div {BLOCK_ROWS}"))
    blocks = sizes.groupBy("file", "block").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).checkpoint()
    totals = {r["file"]: r for r in blocks.groupBy("file").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).collect()}
    files, first_row, row = sorted(totals, key=lambda name: (len(name), name)), [], 0
    for name in files:
        first_row.append(row)
        row += totals[name]["rows"]
    held_bytes = [float(totals[name]["bytes"]) for name in files]
    flow = [(files[i], first_row[i], start, stop, shard) for i, start, stop, shard in transfer_ranges(held_bytes, settle(held_bytes, shards, 0.0), in_order=True)]
    session = docs.sparkSession
    transfers = session.createDataFrame(flow, "source string, first_row long, first_byte double, end_byte double, shard int")
    before = F.coalesce(F.sum("bytes").over(W.partitionBy("file").orderBy("block").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    begun = blocks.select("file", "block", before.alias("before"))
    until = F.sum("size").over(W.partitionBy("file", "block").orderBy("at").rowsBetween(W.unboundedPreceding, 0))
    placed = sizes.withColumn("until", until).join(begun, ["file", "block"])
    middle = F.col("before") + F.col("until") - F.col("size") / 2
    taken = (F.col("file") == F.col("source")) & (middle >= F.col("first_byte")) & (middle < F.col("end_byte"))
    cuts = placed.join(sized_broadcast(transfers, len(flow)), taken).groupBy("shard").agg(F.min(F.col("first_row") + F.col("at")).alias("first")).orderBy("first").collect()
    ranges, k = [], 0
    for name, start in zip(files, first_row):
        stop = start + totals[name]["rows"]
        while k + 1 < len(cuts) and cuts[k + 1]["first"] <= start:
            k += 1
        for i in range(k, len(cuts)):
            if cuts[i]["first"] >= stop:
                break
            end = cuts[i + 1]["first"] if i + 1 < len(cuts) else row
            ranges.append((name, max(cuts[i]["first"], start) - start, min(end, stop) - start, cuts[i]["shard"], start - cuts[i]["first"]))
    held = session.createDataFrame(ranges, "of string, start long, stop long, shard int, ahead long")
    within = (F.col("file") == F.col("of")) & (F.col("at") >= F.col("start")) & (F.col("at") < F.col("stop"))
    return rows.join(sized_broadcast(held, len(ranges)), within).select("row.*", "shard", (F.col("at") + F.col("ahead")).alias("slot"))


def rewrite_shards(stored: str, target: str, docs: DataFrame, shards: int, tolerance: float = 0.02) -> dict[int, str]:
    """Reshard a table stored as ``stored/shard=N`` folders and write only the shards that change.

    ``docs`` is that table as read. Shards that gain or lose rows are written to
    ``target/shard=N``; the others stay where they are, and nothing is deleted. Returns
    the folder of every shard that has rows.
    """
    placed = reshard(replacing(docs.withColumn("_from", F.col("shard")), "shard"), F.col("_from"), shards, tolerance=tolerance)
    pairs = placed.select("_from", "shard").distinct().collect()
    changed = {n for r in pairs if r["_from"] != r["shard"] for n in (r["_from"], r["shard"])}
    if changed:
        placed.where(F.col("shard").isin(sorted(changed))).drop("_from").write.partitionBy("shard").parquet(target)
    return {n: f"{target if n in changed else stored}/shard={n}" for n in sorted({r["shard"] for r in pairs})}
