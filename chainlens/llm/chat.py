"""Turn reply trees into conversations in a chat template with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"


def escape(text: Column) -> Column:
    """Text in which no control string can begin: each ``<|`` gets a backslash inside, one more if it has some."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def chain(messages: DataFrame, tree: str, turn: str, role: str = "role", text: str = "text") -> DataFrame:
    """A plain conversation as a reply tree: each row answers the one before it.

    Rows of the same turn follow each other by role and text; repeated rows all count.
    """
    n = F.row_number().over(W.partitionBy(tree).orderBy(turn, role, text))
    return messages.select(F.col(tree).alias("tree"), n.cast("long").alias("id"), F.col(role).alias("role"), F.col(text).alias("text")).withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1))


def best_paths(nodes: DataFrame, branches: int) -> DataFrame:
    """``(tree, leaf, id, up)``: the messages on the paths to the best leaves, ``up`` steps above the leaf.

    Self-joins double the distance that each message sees upwards, adding the scores on
    the way; after as many joins as the binary length of the deepest path every leaf
    knows the mean score of its path. The best ``branches`` leaves of each tree, ties
    by id, then collect the messages above them through the same distances. Messages
    whose parents form a loop reach no root and stand on no path.
    """
    known = nodes.select(F.col("tree").alias("t"), F.col("id").alias("known"))
    linked = nodes.join(known, F.col("tree").eqNullSafe(F.col("t")) & (F.col("parent") == F.col("known")), "left")
    seen = linked.select("tree", "id", F.col("known").alias("above"), F.coalesce("score", F.lit(0.0)).alias("sum"), F.lit(1).cast("long").alias("length")).checkpoint()
    leaves = seen.join(seen.select(F.col("tree").alias("t"), F.col("above").alias("a")), F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("a")), "left_anti").select("tree", "id")
    most, steps, ended, open_ = seen.count(), [], seen.where("above is null"), seen.where("above is not null")
    while 2 ** len(steps) <= most and not open_.isEmpty():
        steps.append(open_.select("tree", "id", "above"))
        far = ended.union(open_).select(F.col("tree").alias("t"), F.col("id").alias("i"), F.col("above").alias("next"), F.col("sum").alias("more"), F.col("length").alias("longer"))
        joined = open_.join(far, F.col("tree").eqNullSafe(F.col("t")) & (F.col("above") == F.col("i")))
        seen = joined.select("tree", "id", F.col("next").alias("above"), (F.col("sum") + F.col("more")).alias("sum"), (F.col("length") + F.col("longer")).alias("length")).checkpoint()
        ended, open_ = ended.union(seen.where("above is null")), seen.where("above is not null")
    ends = leaves.join(ended.withColumnsRenamed({"tree": "t", "id": "i"}), F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("i")))
    rank = F.row_number().over(W.partitionBy("tree").orderBy(F.desc(F.col("sum") / F.col("length")), "id"))
    path = ends.withColumn("rank", rank).where(F.col("rank") <= branches).select("tree", F.col("id").alias("leaf"), "id", F.lit(0).cast("long").alias("up"), "length").checkpoint()
    for k in reversed(range(len(steps))):
        jump = steps[k].withColumnsRenamed({"tree": "t", "id": "i"})
        further = path.where(F.col("up") + 2**k < F.col("length")).join(jump, F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("i")))
        path = path.union(further.select("tree", "leaf", F.col("above").alias("id"), F.col("up") + 2**k, "length")).checkpoint()
    return path


def format_trees(messages: DataFrame, branches: int = 1, learned: str = "assistant") -> DataFrame:
    """One row ``(tree, leaf, pieces, formatted)`` for each of the best ``branches`` paths of a tree.

    ``messages`` has ``tree, id, parent, role, text`` and may have ``score``; an id is
    unique in its tree, and a message without a known parent is a root. Null roles
    and texts are empty. ``formatted`` is the concatenation of ``pieces(text, loss)``, where
    ``loss`` marks exactly the texts of the role ``learned``. Control strings inside
    texts are escaped, and ``read_turns`` gives the turns back. An empty table gives an empty one.
    """
    score = F.col("score").cast("double") if "score" in messages.columns else F.lit(None).cast("double")
    messages = messages.withColumn("score", score)
    path = best_paths(messages.select("tree", "id", "parent", "score"), branches)
    said = messages.select(F.col("tree").alias("t"), F.col("id").alias("i"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = path.join(said, F.col("tree").eqNullSafe(F.col("t")) & (F.col("id") == F.col("i")))
    turns = turns.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "role", "text"))).alias("turns"))

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n"))
        parts = ((head, F.lit(False)), (escape(turn["text"]), turn["role"] == learned), (F.lit(END), F.lit(False)))
        return F.array(*[F.struct(t.alias("text"), loss.alias("loss")) for t, loss in parts])

    out = turns.select("tree", "leaf", F.flatten(F.transform("turns", pieces)).alias("pieces"))
    return out.withColumn("formatted", F.array_join(F.col("pieces")["text"], ""))


def read_turns(formatted: Column) -> Column:
    """The turns ``(role, text)`` of a formatted conversation."""
    ended = F.split(formatted, r"<\|im_end\|>\n")

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = unescape(F.replace(F.substring(head, len(START) + 1, 1 << 30), F.lit(BREAK), F.lit("\n")))
        return F.struct(role.alias("role"), unescape(F.substr(piece, F.length(head) + 2)).alias("text"))

    return F.transform(F.slice(ended, 1, F.size(ended) - 1), turn)


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, without escapes."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
