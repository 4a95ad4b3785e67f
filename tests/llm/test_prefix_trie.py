"""The trie of conversations against one built plainly. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from chainlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(conversations):
    """``conversations``: id to list of turns."""
    nodes = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in nodes)]
        ends = sorted(c for c in members if len(conversations[c]) == len(path))
        saved = sum((len(nodes[p]) - 1) * len((p[-1][1] or "").split()) for p in below if p)
        rows.append((
            min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), sum(len(p) == len(path) + 1 for p in below),
            len(leaves), saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [10, 40, 500_000])
def test_trie_equals_a_plain_one(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(3)
    conversations = {i: [(rng.choice("ua"), rng.choice(["x", "y z", "", "x"])) for _ in range(rng.choice([0, 1, 2, 3, 4, 9]))] for i in range(60)}
    conversations |= {100 + i: [("u", "hello there")] * 2 for i in range(40)}
    rows = [(c, t, *said) for c, turns in conversations.items() for t, said in enumerate(turns)]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain(conversations)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, 0, "u", "a  b"), (2, 5, "", ""), (2, 6, "u", "a  b"), (2, 6, "u", "a  b")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in prefix_trie.prefix_trie(df).collect()), key=str)
    assert got == plain({1: [("", ""), ("u", "a  b")], 2: [("", ""), ("u", "a  b"), ("u", "a  b")]})
    assert prefix_trie.prefix_trie(df.limit(0)).count() == 0


def test_closing_parentheses():
    rng = random.Random(1)
    for n in (1, 2, 70, 5000):
        step, open_ = [], 0
        for left in range(n, 0, -1):
            while open_ and rng.random() < 0.48:
                step.append(-1)
                open_ -= 1
            step.append(1)
            open_ += 1
        step += [-1] * open_
        stack, close = [], {}
        for i, s in enumerate(step):
            if s > 0:
                stack.append(i)
            else:
                close[stack.pop()] = i
        assert prefix_trie.Parentheses(np.array(step)).closes().tolist() == [close[k] for k in sorted(close)]
