"""Conversations that begin alike, as a trie of their turns in balanced parentheses.

Conversations are sorted by their turns and cut into shards. A shard writes its trie as
parentheses, one pair for each node, and reads the measures of a subtree off at the place where
its pair closes. Only nodes on the path to a shard's first or last conversation, its spines,
can go on in other shards; they are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.spread import sized_broadcast
from chainlens.llm.text import word_count
from chainlens.session import ship_package

#: Turns that a shard holds on average.
SHARD_TURNS = 500_000
#: Parentheses whose least excess is kept as one number.
BLOCK = 64
#: Ids in a row when those of one node come from several shards.
IDS = 1024
_HIGH = np.iinfo(np.int64).max

_PARTS = "key binary, outer_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, words long, ends_sha256 string, ids array<long>"


class Parentheses:
    """Nodes of a tree in preorder, ``+1`` where one opens and ``-1`` where it closes, with the least excess of blocks."""

    def __init__(self, step: np.ndarray) -> None:
        self.opens = np.flatnonzero(step > 0)
        self.excess = np.cumsum(step)
        self.blocks = np.full((-(-len(step) // BLOCK), BLOCK), _HIGH)
        self.blocks.ravel()[: len(step)] = self.excess
        self.least = [self.blocks.min(axis=1)]
        while len(self.least[-1]) > 1:
            last = self.least[-1]
            self.least.append(np.append(last, [_HIGH] * (len(last) % 2)).reshape(-1, 2).min(axis=1))

    def closes(self) -> np.ndarray:
        """For each node the place where it closes: the next one with less excess than where it opens."""
        out = np.empty(len(self.opens), np.int64)
        for a in range(0, len(out), 1 << 15):
            at = self.opens[a : a + (1 << 15)]
            low, block = self.excess[at] - 1, at // BLOCK
            found = self._in_block(block, low, at % BLOCK)
            far = found < 0
            block = self._next_block(block[far], low[far])
            found[far] = self._in_block(block, low[far], np.full(len(block), -1))
            out[a : a + len(at)] = found
        return out

    def _in_block(self, block: np.ndarray, low: np.ndarray, after: np.ndarray) -> np.ndarray:
        fits = (self.blocks[block] <= low[:, None]) & (np.arange(BLOCK) > after[:, None])
        return np.where(fits.any(axis=1), block * BLOCK + fits.argmax(axis=1), -1)

    def _next_block(self, block: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The first later block that comes as low: up the tree of minima to a neighbour on the right that does, then down."""
        part, top = block.copy(), np.full(len(block), -1)
        for level, least in enumerate(self.least):
            right = np.minimum(part + 1, len(least) - 1)
            turn = (top < 0) & (part % 2 == 0) & (right > part) & (least[right] <= low)
            part[turn] += 1
            top[turn] = level
            part[top < 0] //= 2
        for level in range(len(self.least) - 1, 0, -1):
            down = top >= level
            left = 2 * part[down]
            part[down] = left + (self.least[level - 1][left] > low[down])
        return part


def shard_nodes(ids: np.ndarray, paths: list[np.ndarray], words: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    """Nodes of a shard's conversations, given in the order of path and id; rows with ``key`` are parts of spines.

    A path has two numbers for each turn. A conversation shares the nodes of those first turns
    that it has in common with the one before, closes the rest and opens its own.
    """
    n, length = len(ids), np.array([len(p) // 2 for p in paths])
    turns, start = np.concatenate(paths).reshape(-1, 2), np.cumsum(length) - length
    conv = np.repeat(np.arange(n), length)
    at = np.arange(len(turns)) - start[conv]
    before = np.maximum(conv - 1, 0)
    known = (conv > 0) & (at < length[before])
    known &= (turns[np.where(known, start[before] + at, 0)] == turns).all(axis=1)
    shared = length.copy()
    np.minimum.at(shared, conv[~known], at[~known])
    closed, opened = np.append(0, length[:-1]) - shared, length - shared
    closed[0] = 0
    moves = np.column_stack((closed, opened))
    tree = Parentheses(np.concatenate(([1], np.repeat(np.tile((-1, 1), n), moves.ravel()), np.full(length[-1] + 1, -1))))
    close = tree.closes()

    # A conversation stands behind the parentheses it opens: its node is the last one opened there.
    stands = 1 + np.cumsum(moves.sum(axis=1))
    end = np.searchsorted(tree.opens, stands) - 1
    new = at >= shared[conv]
    first, depth = np.append(0, conv[new]), np.append(0, at[new] + 1)
    own_words = np.append(0, np.concatenate(words)[new])
    last = np.searchsorted(stands, close, "right")
    outer, path = np.full(len(close), -1), [0] * (int(depth.max()) + 2)
    for node, d in enumerate(depth.tolist()):
        path[d + 1] = node
        outer[node] = path[d] if d else -1

    # Sums over subtrees leave spines out: what those add is known after the merge.
    spine = np.zeros(len(close), bool)
    keys: dict[int, bytes] = {0: b""}
    spine[0] = True
    for c in (0, n - 1):
        node, up = int(end[c]), []
        while node > 0:
            up.append(node)
            node = int(outer[node])
        for d, node in enumerate(reversed(up)):
            spine[node] = True
            keys[node] = hashlib.blake2b(keys[int(outer[node])] + turns[start[c] + d].tobytes(), digest_size=16).digest()
    members, until = last - first, np.searchsorted(tree.opens, close)
    leaves = np.append(0, np.cumsum((close == tree.opens + 1) & ~spine))
    saved = np.append(0, np.cumsum(np.where(spine, 0, (members - 1) * own_words)))
    least = np.minimum.reduceat(np.append(ids, _HIGH), np.column_stack((first, last)).ravel())[::2]
    ended, began = np.bincount(end, minlength=len(close)), np.searchsorted(end, np.arange(len(close)))
    nodes, nothing = np.arange(len(close)), hashlib.sha256().hexdigest()
    hashes = [nothing if not k else hashlib.sha256(",".join(map(str, ids[b : b + k].tolist())).encode()).hexdigest() for k, b in zip(np.where(spine, 0, ended).tolist(), began.tolist())]
    inner = ~spine & (outer >= 0)
    under_spine = spine[outer] & (outer >= 0)
    yield pd.DataFrame({
        "key": [keys.get(i) for i in nodes.tolist()], "outer_key": [keys[o] if u else None for o, u in zip(outer.tolist(), under_spine.tolist())],
        "conv_id": least, "depth": depth, "parent_conv_id": pd.array(least[outer], "Int64"), "n_convs": members,
        "n_children": np.bincount(outer[inner], minlength=len(close)), "n_leaves": leaves[until] - leaves[nodes], "saved_tokens": saved[until] - saved[nodes],
        "words": own_words, "ends_sha256": hashes, "ids": None,
    })
    for node in np.flatnonzero(spine & (ended > 0)).tolist():
        own = ids[began[node] : began[node] + ended[node]]
        cut = np.split(own, range(IDS, len(own), IDS))
        yield pd.DataFrame({c.split()[0]: None for c in _PARTS.split(", ")}, index=range(len(cut))).assign(key=keys[node], conv_id=[int(c[0]) for c in cut], ids=cut)


def add_up_spines(spines: pd.DataFrame) -> pd.DataFrame:
    """Whole measures of merged spine nodes, from the deepest up.

    The sums of a node already hold all that is below it and on no spine. Each spine node adds its own
    leaf and savings to them, and hands on what spine nodes have added so far.
    """
    rows = {r["key"]: r | {"leaves": 0, "saved": 0} for r in spines.sort_values("depth", ascending=False).to_dict("records")}
    for r in rows.values():
        r["leaves"] += r["n_children"] == 0
        r["saved"] += (r["n_convs"] - 1) * r["words"]
        r["n_leaves"] += r["leaves"]
        r["saved_tokens"] += r["saved"]
        above = rows.get(r["outer_key"])
        r["parent_conv_id"] = above["conv_id"] if above else None
        if above:
            above["n_children"] += 1
            above["leaves"] += r["leaves"]
            above["saved"] += r["saved"]
    out = pd.DataFrame(rows.values())
    return out.assign(parent_conv_id=out["parent_conv_id"].astype("Int64"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each different sequence of first turns, the empty one included.

    ``conv_id`` is the smallest of the ``n_convs`` conversations that begin so, ``depth`` the number of turns,
    ``parent_conv_id`` the ``conv_id`` of the sequence without its last turn. ``n_children`` longer sequences follow
    directly, ``n_leaves`` are followed by none (itself included). ``saved_tokens`` are the words that need not be
    read again if every sequence below is read once. ``ends_sha256`` is a digest of the ids of the conversations that end
    there, ascending and joined by commas.

    Turns are ordered by ``turn``, null first, those of the same one by a hash; repeated rows all count. Null
    roles and texts are empty. ``conversations`` may name more conversations, which count even without
    turns. An empty table gives an empty one. Turns are told apart by 128-bit hashes, so texts are never
    shuffled; a conversation's hashes must fit into a row, 24 bytes for each turn.
    """
    ship_package(turns.sparkSession)
    said, what = F.coalesce(text, F.lit("")), F.coalesce(role, F.lit(""))
    turn_ = F.struct(F.col(turn).alias("at"), F.xxhash64(what, said).alias("a"), F.xxhash64(F.lit(1), said, what).alias("b"), word_count(F.col(text)).alias("words"))
    rows = turns.select(F.col(conv_id).cast("long").alias("conv"), turn_.alias("turn"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col(conv_id).cast("long"), F.lit(None).cast(rows.schema["turn"].dataType)))
    listed = rows.groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = listed.select("conv", F.flatten(F.transform("turns", lambda t: F.array(t["a"], t["b"]))).alias("path"), F.col("turns.words").alias("words")).checkpoint()
    shards = 1 + (paths.agg(F.sum(F.size("words"))).first()[0] or 0) // SHARD_TURNS
    sorted_ = paths.repartitionByRange(shards, "path", "conv").sortWithinPartitions("path", "conv")

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            shard = pd.concat(parts)
            yield from shard_nodes(shard["conv"].to_numpy(), shard["path"].tolist(), shard["words"].tolist())

    def hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, hashlib.sha256()
        for b in batches:
            for k, ids in zip(b["key"], b["ids"]):
                if k != key:
                    if key is not None:
                        yield pd.DataFrame({"ended": [key], "ends_sha256": [digest.hexdigest()]})
                    key, digest = k, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ids.tolist())).encode())
        if key is not None:
            yield pd.DataFrame({"ended": [key], "ends_sha256": [digest.hexdigest()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if parts:
            yield add_up_spines(pd.concat(parts))[columns]

    nodes = sorted_.mapInPandas(build, _PARTS).checkpoint()
    ids = nodes.where("ids is not null").select("key", "conv_id", "ids")
    ends = ids.repartition("key").sortWithinPartitions("key", "conv_id").mapInPandas(hash_ids, "ended binary, ends_sha256 string")
    same = [F.first(c).alias(c) for c in ("outer_key", "depth", "words")]
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("key is not null and ids is null").groupBy("key").agg(*same, *sums, F.min("conv_id").alias("conv_id"), F.first("parent_conv_id").alias("parent_conv_id"))
    columns = merged.columns
    spines = merged.repartition(1).mapInPandas(merge, merged.schema).checkpoint()
    size = spines.count()
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    none = F.lit(hashlib.sha256().hexdigest())
    whole = spines.join(ends, F.col("key") == F.col("ended"), "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none))
    above = spines.select(F.col("key").alias("above"), F.col("conv_id").alias("above_id"))
    inner = nodes.where("key is null").join(sized_broadcast(above, size), F.col("outer_key") == F.col("above"), "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("above_id", "parent_conv_id"))
    return whole.select(*names).union(inner.select(*names))
