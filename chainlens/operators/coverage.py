"""Chain coverage: runs of stored blocks, gaps, progress ranges and neighbouring blocks.

All of these reduce to one distributed primitive, ``next_at_or_after``: for each
number on the left, the smallest number on the right that is not below it (an as-of
join). Both sides are cut into ranges of 65,536 block numbers; a window sorted within
each range answers most rows, and the rest take the first right-hand value of a later
range from a table with one row for each range in use. The ranges are the same
whatever the lowest and highest number, so a stray number only adds a range of its own.

Runs are found from their ends: ``n`` starts a run when ``n - 1`` is not stored and
ends one when ``n + 1`` is not stored (one aggregation). Starts and ends alternate,
so each start pairs with the next end, and each gap runs from one end + 1 to the
next start - 1. Known intervals are merged with the runs by their ends alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.session import checkpoint_root

# Numbers that share all but their last 16 bits are sorted together.
RANGE_BITS = 16


def next_at_or_after(left: DataFrame, right: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """For each row of ``left`` (column ``n``), the smallest ``right.n`` that is >= it.

    Returns the left columns plus ``next`` (null when there is none) and each
    ``payload`` column of ``right`` taken from the matched row.
    """
    payload = payload or []
    match = F.struct(F.col("n").alias("v"), *[F.col(f"__p_{p}").alias(p) for p in payload])

    lside = left.select("*", F.lit(0).alias("__side"))
    rside = right.select("n", *[F.col(p).alias(f"__p_{p}") for p in payload], F.lit(1).alias("__side"))
    tagged = lside.unionByName(rside, allowMissingColumns=True).withColumn("__b", F.shiftright("n", RANGE_BITS))
    right_match = F.when(F.col("__side") == 1, match)

    # From the highest value down, right rows before left rows of the same value, so the
    # frame up to a left row holds every right value at or after it within its range,
    # and the minimum is carried from row to row.
    w = (
        Window.partitionBy("__b")
        .orderBy(F.col("n").desc(), F.col("__side").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = tagged.withColumn("__m", F.min(right_match).over(w)).where(F.col("__side") == 0)

    # One row for each range in use: the first right-hand value of any later range.
    firsts = tagged.groupBy("__b").agg(F.min(right_match).alias("__first"))
    later = Window.orderBy(F.col("__b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    fallback = firsts.select("__b", F.min("__first").over(later).alias("__later"))
    joined = found.join(fallback, "__b", "left")
    m = F.coalesce(F.col("__m"), F.col("__later"))
    return joined.select(
        *left.columns, m["v"].alias("next"), *[m[p].alias(p) for p in payload]
    )


def stored_numbers(blocks: DataFrame) -> DataFrame:
    """Stored block numbers (any row, sign or hash) as column ``n``; repeats kept."""
    return blocks.select(F.col("number").alias("n"))


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """Closed ranges ``(low, high)`` merged where they overlap or touch; rows with ``low`` above ``high`` are empty.

    Each range counts one from its low and one less after its high. A merged range starts
    where the running count leaves 0 and ends before it is 0 again. The count is summed
    within ranges of numbers first, so that no task sees every end.
    """
    checkpoint_root(intervals.sparkSession)
    filled = intervals.where(F.col("low") <= F.col("high"))
    steps = filled.select(F.col("low").alias("n"), F.lit(1).alias("step")).unionByName(
        filled.select((F.col("high") + 1).alias("n"), F.lit(-1).alias("step"))
    )
    steps = steps.groupBy("n").agg(F.sum("step").alias("step")).where(F.col("step") != 0)
    steps = steps.withColumn("part", F.shiftright("n", RANGE_BITS))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = steps.groupBy("part").agg(F.sum("step").alias("sum"))
    open_before = sums.select("part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("open"))
    within = Window.partitionBy("part").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = steps.withColumn("count", F.sum("step").over(within)).join(open_before, "part")
    count = F.col("open") + F.col("count")
    ends = counted.select("n", "step", count.alias("count")).where((F.col("count") == 0) | (F.col("count") == F.col("step")))
    ends = ends.checkpoint()  # two rows per merged range, read twice below
    starts, stops = ends.where(F.col("count") != 0).select("n"), ends.where(F.col("count") == 0).select((F.col("n") - 1).alias("n"))
    return next_at_or_after(starts, stops).select(F.col("n").alias("low"), F.col("next").alias("high"))


def _starts_and_ends(nums: DataFrame) -> tuple[DataFrame, DataFrame]:
    """First and last numbers of every run, from one aggregation over the numbers.

    Each number also marks its successor (as having a stored predecessor) and its
    predecessor (as having a stored successor); one ``groupBy`` then finds the
    numbers without one or the other. The result holds one or two rows per run, so
    it is checkpointed to the shared folder and the as-of joins that follow read
    it instead of recomputing the aggregation.
    """
    checkpoint_root(nums.sparkSession)
    tagged = (
        nums.select("n", F.lit(0).alias("k"))
        .unionByName(nums.select((F.col("n") + 1).alias("n"), F.lit(1).alias("k")))
        .unionByName(nums.select((F.col("n") - 1).alias("n"), F.lit(2).alias("k")))
    )
    marks = tagged.groupBy("n").agg(
        F.max((F.col("k") == 0).cast("int")).alias("stored"),
        F.max((F.col("k") == 1).cast("int")).alias("after_stored"),
        F.max((F.col("k") == 2).cast("int")).alias("before_stored"),
    )
    bounds = (
        marks.where((F.col("stored") == 1) & ((F.col("after_stored") == 0) | (F.col("before_stored") == 0)))
        .select("n", (F.col("after_stored") == 0).alias("is_start"), (F.col("before_stored") == 0).alias("is_end"))
        .checkpoint()
    )
    return bounds.where("is_start").select("n"), bounds.where("is_end").select("n")


def block_intervals(blocks: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Maximal runs of consecutive stored block numbers, as closed ``(low, high)`` ranges.

    ``known`` intervals are merged in with set semantics.
    """
    starts, ends = _starts_and_ends(stored_numbers(blocks))
    runs = next_at_or_after(starts, ends).select(F.col("n").alias("low"), F.col("next").alias("high"))
    return runs if known is None else merge_intervals(runs.unionByName(known.select("low", "high")))


def block_gaps(blocks: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Missing closed ranges between neighbouring runs; nothing before the first or after the last."""
    if known is not None:
        return gaps_of_intervals(block_intervals(blocks, known))
    starts, ends = _starts_and_ends(stored_numbers(blocks))
    gap_lows = ends.select((F.col("n") + 1).alias("n"))
    gap_highs = starts.select((F.col("n") - 1).alias("n"))
    return (
        next_at_or_after(gap_lows, gap_highs)
        .where(F.col("next").isNotNull())
        .select(F.col("n").alias("low"), F.col("next").alias("high"))
    )


def gaps_of_intervals(intervals: DataFrame) -> DataFrame:
    """Gaps between neighbouring runs given as ``(low, high)`` rows."""
    gap_lows = intervals.select((F.col("high") + 1).alias("n"))
    gap_highs = intervals.select((F.col("low") - 1).alias("n"))
    return (
        next_at_or_after(gap_lows, gap_highs)
        .where(F.col("next").isNotNull())
        .select(F.col("n").alias("low"), F.col("next").alias("high"))
    )


def blocks_outside_progress(blocks: DataFrame, low: int, high: int) -> DataFrame:
    """Distinct stored numbers above ``high`` or below ``low``; a bound of 0 is ignored."""
    nums = blocks.select(F.col("number")).distinct()
    conds = []
    if high:
        conds.append(F.col("number") > F.lit(high))
    if low:
        conds.append(F.col("number") < F.lit(low))
    if not conds:
        return nums
    cond = conds[0] if len(conds) == 1 else conds[0] | conds[1]
    return nums.where(cond)


def block_times(blocks: DataFrame) -> DataFrame:
    """Per stored number: its hash and time, from the live hash when there are several."""
    per_hash = blocks.groupBy("number", "hash").agg(
        F.sum("status").alias("net"), F.any_value("block_time").alias("block_time")
    )
    best = F.max_by(F.struct("hash", "block_time"), F.struct("net", "hash"))
    return per_hash.groupBy(F.col("number").alias("n")).agg(best.alias("b")).select(
        "n", F.col("b.hash").alias("hash"), F.col("b.block_time").alias("block_time")
    )


def timed_runs(blocks: DataFrame) -> DataFrame:
    """Runs of consecutive stored blocks ``(low, high)`` with the times of their first and last block."""
    checkpoint_root(blocks.sparkSession)
    runs = block_intervals(blocks).checkpoint()
    ends = runs.select(F.explode(F.array("low", "high")).alias("n")).distinct()
    times = block_times(blocks.join(ends, F.col("number") == F.col("n"), "left_semi"))
    low, high = (times.select(F.col("n").alias(end), F.col("block_time").alias(f"{end}_time")) for end in ("low", "high"))
    return runs.join(low, "low", "left").join(high, "high", "left").select("low", "high", "low_time", "high_time")


def merge_timed_runs(runs: DataFrame) -> DataFrame:
    """Runs of ``timed_runs`` merged where they overlap or touch; each end keeps its time.

    So what is stored can be followed from the runs of each new batch, without reading stored blocks again.
    """
    low, high = (runs.groupBy(end).agg(F.max(f"{end}_time").alias(f"{end}_time")) for end in ("low", "high"))
    return merge_intervals(runs).join(low, "low", "left").join(high, "high", "left").select("low", "high", "low_time", "high_time")


def grow_progress(progress: DataFrame, runs: DataFrame) -> DataFrame:
    """Grow each saved range to the runs that contain its ends, given merged ``runs`` with the times of their ends.

    ``hi_block`` becomes the high of the run that contains it and ``low_block`` the low of the run that contains it,
    never across a gap; an end that lies in no run stays. A moved end takes the time of its new block, others keep theirs.
    """
    points = progress.select("process_id", F.explode(F.array("hi_block", "low_block")).alias("n")).distinct()
    ends = runs.select(F.col("high").alias("n"), "low", "low_time", "high_time")
    found = next_at_or_after(points, ends, ["low", "low_time", "high_time"]).where(F.col("low") <= F.col("n"))
    hi = found.select("process_id", F.col("n").alias("hi_block"), F.col("next").alias("new_hi"), F.col("high_time").alias("t_hi"))
    lo = found.select("process_id", F.col("n").alias("low_block"), F.col("low").alias("new_lo"), F.col("low_time").alias("t_lo"))
    joined = progress.join(hi, ["process_id", "hi_block"], "left").join(lo, ["process_id", "low_block"], "left")
    moved_hi, moved_lo = F.col("new_hi") > F.col("hi_block"), F.col("new_lo") < F.col("low_block")
    return joined.select(
        "process_id",
        F.coalesce("new_hi", "hi_block").alias("hi_block"),
        F.coalesce("new_lo", "low_block").alias("low_block"),
        F.coalesce(F.when(moved_hi, F.col("t_hi")), "hi_block_time").alias("hi_block_time"),
        F.coalesce(F.when(moved_lo, F.col("t_lo")), "low_block_time").alias("low_block_time"),
    )


def advance_progress(progress: DataFrame, blocks: DataFrame) -> DataFrame:
    """Grow each saved range to the run of stored blocks containing its ends; see ``grow_progress``."""
    return grow_progress(progress, timed_runs(blocks))


def first_progress(runs: DataFrame, process_id: int = 1) -> DataFrame:
    """The first saved range of a deployment without progress: the longest run, of equally long ones the lowest."""
    longest = runs.orderBy((F.col("high") - F.col("low")).desc(), "low").limit(1)
    return longest.select(
        F.lit(process_id).cast("int").alias("process_id"),
        F.col("high").alias("hi_block"),
        F.col("low").alias("low_block"),
        F.col("high_time").alias("hi_block_time"),
        F.col("low_time").alias("low_block_time"),
    )


def start_progress(blocks: DataFrame, process_id: int = 1) -> DataFrame:
    """The first saved range over stored blocks; without any there is no row."""
    return first_progress(timed_runs(blocks), process_id)


def live_block_numbers(blocks: DataFrame) -> DataFrame:
    """Numbers with a live hash (net status above 0), with that hash and its time."""
    per_hash = blocks.groupBy("number", "hash").agg(
        F.sum("status").alias("net"), F.any_value("block_time").alias("block_time")
    )
    live = per_hash.where(F.col("net") > 0)
    best = F.min_by(F.struct("hash", "block_time"), F.col("hash"))
    return live.groupBy(F.col("number").alias("n")).agg(best.alias("b")).select(
        "n", F.col("b.hash").alias("hash"), F.col("b.block_time").alias("block_time")
    )


def adjacent_blocks(blocks: DataFrame, probes: DataFrame, later: bool = True) -> DataFrame:
    """For each probe, the nearest live block strictly after it (``later``) or before it.

    Probe 0 gives the highest live block when ``later``, else the lowest. No match
    gives no row; repeated probes give one row.
    """
    live = live_block_numbers(blocks)
    p = probes.select(F.col(probes.columns[0]).cast("long").alias("probe")).distinct()
    sign = 1 if later else -1
    left = p.where(F.col("probe") != 0).select("probe", (F.lit(sign) * F.col("probe") + 1).alias("n"))
    right = live.select((F.lit(sign) * F.col("n")).alias("n"), "hash", "block_time")
    near = next_at_or_after(left, right, ["hash", "block_time"]).where(F.col("next").isNotNull())
    near = near.select(
        "probe", (F.lit(sign) * F.col("next")).alias("number"), "hash", "block_time"
    )
    pick = F.max_by if later else F.min_by
    edge = live.agg(pick(F.struct("n", "hash", "block_time"), F.col("n")).alias("e")).select(
        F.lit(0).cast("long").alias("probe"), "e"
    )
    zero = p.where(F.col("probe") == 0).join(edge, "probe", "inner")
    zero = zero.where(F.col("e").isNotNull()).select(
        "probe", F.col("e.n").alias("number"), F.col("e.hash").alias("hash"), F.col("e.block_time").alias("block_time")
    )
    return near.unionByName(zero)
