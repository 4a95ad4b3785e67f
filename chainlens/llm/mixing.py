"""Order documents of several sources for training so that their weights follow a curriculum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from chainlens.llm.spread import sized_broadcast, with_place
from chainlens.llm.text import replacing

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: For each weight, how it changes over the training: its factor at evenly spaced times.
#: The mean of a schedule is taken as 1, so the weights above are what the whole run gives.
SCHEDULES = ((1.25, 1.0, 0.75), (1.0, 1.0), (0.5, 1.0, 1.5))
#: Times that a document may be repeated at most.
EPOCHS = 3
#: A document is large if it holds more than this part of its source's tokens; a source has at most 500.
LARGE = 1 / 500


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, epochs: int = EPOCHS) -> DataFrame:
    """``(group, total)`` with ``nth``, the place of the source's weight, and ``target``.

    The sources share the sum of all totals by weight. Where that passes ``epochs``
    times a source's total, the source stops there and the others share the rest by
    weight, until none is above. That level is found in one pass: in the order of
    limit over weight, a source is stopped if the share of what those before it leave
    is above its limit. One row for each source; null names come last.
    """
    every = W.partitionBy(F.lit(0))
    ranked = totals.withColumn("nth", (F.row_number().over(every.orderBy(F.col("group").asc_nulls_last())) - 1) % len(weights))
    weighed = ranked.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[F.col("nth")]).withColumn("limit", F.col("total") * float(epochs))
    order = every.orderBy(F.col("limit") / F.col("weight"), F.col("group").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    left = F.sum("total").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.select("*", F.row_number().over(order).alias("rank"), (left / shared).alias("level")).withColumn("stopped", F.col("level") * F.col("weight") > F.col("limit"))
    level = F.min(F.when(~F.col("stopped"), F.struct("rank", "level"))).over(every)["level"]
    return levels.select("group", "total", "nth", F.when(F.col("stopped"), F.col("limit")).otherwise(F.col("weight") * level).alias("target"))


def last_readings(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``full``, ``rest``, ``chosen`` and ``quota``: how each source comes near its target.

    All documents of a source are read ``full`` times; ``rest`` tokens remain. ``chosen`` names by
    their ``order`` the large documents of ``sizes(group, size, order)`` read once more. They are gone
    through from the largest down, and one is taken if that brings the tokens taken nearer to
    the same share of those seen, so each makes up for what larger ones left over. The
    small documents then give ``quota`` tokens.
    """
    full = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("total"), F.lit(0))), F.lit(0))
    targets = targets.withColumn("full", full).withColumn("rest", F.col("target") - F.col("full") * F.col("total"))
    limits = targets.select(F.col("group").alias("of"), "total")
    large = sizes.join(sized_broadcast(limits, limits.count()), F.col("group").eqNullSafe(F.col("of"))).where(F.col("size") > LARGE * F.col("total"))
    listed = large.groupBy("of", "order").agg(F.sum("size").cast("double").alias("size")).groupBy("of").agg(F.sort_array(F.collect_list(F.struct("size", "order")), asc=False).alias("large"))
    none = F.struct(F.lit(0.0).alias("seen"), F.lit(0.0).alias("taken"), F.array().cast("array<bigint>").alias("chosen"))

    def next_(done: Column, x: Column) -> Column:
        seen = done["seen"] + x["size"]
        take = done["taken"] + x["size"] / 2 <= seen * F.col("rest") / F.col("total")
        return F.struct(
            seen.alias("seen"), (done["taken"] + F.when(take, x["size"]).otherwise(0.0)).alias("taken"),
            F.when(take, F.array_append(done["chosen"], x["order"])).otherwise(done["chosen"]).alias("chosen"),
        )

    joined = targets.join(listed, F.col("group").eqNullSafe(F.col("of")), "left").drop("of")
    done = joined.withColumn("done", F.aggregate(F.coalesce("large", F.array().cast("array<struct<size:double,order:bigint>>")), none, next_))
    return done.select(*targets.columns, F.col("done.chosen").alias("chosen"), F.greatest(F.col("rest") - F.col("done.taken"), F.lit(0.0)).alias("quota"))


def time_of(share: Column, schedule: Sequence[float]) -> Column:
    """When, from 0 to 1, a source has given ``share`` of its tokens.

    The schedule is linear between its points. Its integral is a parabola in each
    section, solved here for the time.
    """
    n = len(schedule) - 1
    areas = [(a + b) / 2 / n for a, b in zip(schedule, schedule[1:])]
    found, need = F.lit(1.0), share * sum(areas)
    for i in reversed(range(n)):
        begun, first, slope = sum(areas[:i]), schedule[i], (schedule[i + 1] - schedule[i]) * n
        rest = F.greatest(need - begun, F.lit(0.0))
        root = F.sqrt(F.greatest(F.lit(first**2) + 2 * slope * rest, F.lit(0.0)))
        inside = i / n + F.when(rest > 0, 2 * rest / (first + root)).otherwise(0.0)
        found = F.when(need < begun + areas[i], inside).otherwise(found)
    return found


def curriculum(
    docs: DataFrame, size: Column, source: str = "source", doc_id: str = "doc_id",
    weights: Sequence[float] = WEIGHTS, schedules: Sequence[Sequence[float]] = SCHEDULES, epochs: int = EPOCHS,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``positions``, the times at which a document is trained on.

    ``size`` is the number of tokens of a document, and the weight of a source is met in
    tokens. A source is read in the order of a hash, again and again, until its target is
    met; the last time only some documents are read, chosen by ``last_readings``.
    ``positions`` (0 to 1, ascending) has a time for each reading, found from the tokens read
    before it and the source's schedule. So a document appears at most ``epochs`` times, or not
    at all if its source has more than its share. Documents without tokens follow their
    neighbours. Null sources form one source. The same rows give the same times. An
    empty table gives an empty one.
    """
    docs = replacing(docs.withColumn("_size", size), "source_size", "target", "positions")
    every = [c for c in docs.columns if c != "_size"]
    order = F.xxhash64(doc_id, source, "_size")
    sizes = docs.select(F.col(source).alias("group"), F.col("_size").alias("size"), order.alias("order")).checkpoint()
    totals = sizes.groupBy("group").agg(F.sum("size").alias("total"))
    plan = last_readings(sizes, source_targets(totals, weights, epochs).checkpoint()).checkpoint()
    rows = plan.agg(F.sum(1 + F.size("chosen"))).first()[0] or 0
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in every]).alias("doc"), F.col(source).alias("of"), "_size", order.alias("hash"))
    planned = packed.join(sized_broadcast(plan, rows), F.col("of").eqNullSafe(F.col("group")))
    large = F.col("_size") > LARGE * F.col("total")
    known = planned.select("doc", "of", "_size", "hash", "total", "target", "nth", "full", "rest", "quota", large.alias("large"), F.array_contains("chosen", F.col("hash")).alias("chosen"))
    placed, _ = with_place(known, F.col("of"), F.col("_size"), F.col("hash"), F.when(F.col("large"), 0).otherwise(F.col("_size")))
    placed = placed.select("row.*", "place", "part_place")
    again = F.when(F.col("large"), F.when(F.col("chosen"), F.col("place") / F.col("total"))).when(F.col("part_place") < F.col("quota"), F.col("part_place") / F.col("quota"))
    times = []
    for n in range(epochs):
        read = F.when(F.col("full") > n, F.col("place") + n * F.col("total")).when(F.col("full") == n, n * F.col("total") + again * F.col("rest"))
        time = F.lit(None).cast("double")
        for k, schedule in enumerate(schedules):
            time = F.when(F.col("nth") % len(schedules) == k, time_of(read / F.col("target"), schedule)).otherwise(time)
        times.append(F.when(read.isNotNull(), time))
    return placed.select("doc.*", F.col("total").alias("source_size"), "target", F.array_compact(F.array(*times)).alias("positions"))


def in_training_order(mixed: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row for each time in ``positions``, range-partitioned and sorted by it as ``position``."""
    return replacing(mixed, "position").withColumn("position", F.explode("positions")).drop("positions").orderBy("position", doc_id)
