"""Fingerprints, links and components against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from chainlens.llm import embedding, simhash
from chainlens.llm.components import components


def parts(nodes, linked):
    """The smallest member of the part of each node, by walking all pairs."""
    found = {}
    for n in sorted(nodes):
        stack = [n] if n not in found else []
        while stack:
            x = stack.pop()
            if x not in found:
                found[x] = n
                stack += [y for y in nodes if y not in found and linked(x, y)]
    return found


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] + [(5, 5), (None, 1)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    near = {frozenset(p) for p in links}
    want = parts({x for a, b in links if a != b and a is not None for x in (a, b)}, lambda x, y: frozenset((x, y)) in near)
    assert got.keys() == want.keys()
    assert len({(got[n], want[n]) for n in want}) == len(set(want.values())) == len(set(got.values()))


def plain_fingerprint(text, k=3):
    words = (text or "").encode().lower().split()
    h = [xxhash.xxh64_intdigest(b" ".join(words[i : i + k]), 42) for i in range(max(1, len(words) - k + 1))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_near_duplicate_documents(spark):
    rng = random.Random(1)
    base = [str(rng.random()) for _ in range(300)]
    texts = [" ".join(base[:n] + [str(i)] + base[n:]) for i, n in enumerate(rng.choices(range(300), k=60))]
    texts += [None, "", "One", "one\tTWO", " one two ", "É é", texts[0], texts[0].upper(), "a b c " * 40_000]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(0, texts[0], 0)], "doc_id long, text string, fingerprint int")
    got = {r["id"]: r for r in simhash.near_duplicates(df).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == prints
    want = parts(prints.keys(), lambda x, y: (prints[x] ^ prints[y]).bit_count() <= 3)
    assert {i: r["component_id"] for i, r in got.items()} == want
    kept = simhash.keep_one(df)
    assert kept.columns == df.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))
    assert simhash.keep_one(df.limit(0)).count() == 0


def test_missing_and_repeated_ids_do_not_merge_groups(spark):
    rng = random.Random(3)
    texts = [" ".join(str(rng.random()) for _ in range(40)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, texts[4]), (9, texts[4]), (7, texts[5]), (None, None), (None, "")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {(r["doc_id"], r["text"] or "") for r in kept}
    assert len(kept) == 7 and got == {(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[4]), (7, texts[5]), (None, "")}


def test_near_vectors(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 24))
    x = np.concatenate((rng.normal(size=(200, 24)), centres[rng.integers(0, 30, 150)] + 0.2 * rng.normal(size=(150, 24)), centres[0] + 0.15 * rng.normal(size=(120, 24))))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate((x, x[:1], x[:1])))]
    rows += [(1000, None, 0), (1001, [0.0] * 24, 0), (1002, [float("nan")] * 24, 0), (1003, [None, 1.0], 0), (1004, [3.0, 4.0], 0), (1005, [6.0, 8.0], 0), (1006, [], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, kept int")
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if i < 1000 or i in (1004, 1005)}
    true = {i: {j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9} for i in unit}
    for block in (4096, 40):  # the second splits large buckets
        monkeypatch.setattr(embedding, "BLOCK", block)
        got = {r["vec_id"]: r for r in embedding.near_vectors(df).collect()}
        assert len(got) == len(rows)
        assert all(got[i]["n_links"] <= len(true[i]) for i in unit) and all(got[i]["n_links"] == 0 and got[i]["kept"] for i in got if i not in unit)
        assert sum(got[i]["n_links"] for i in unit) >= 0.95 * sum(map(len, true.values()))
        assert got[len(x)]["component_id"] == got[0]["component_id"] == 0 and got[1005]["component_id"] == 1004
    assert embedding.near_vectors(df.limit(0)).count() == 0
