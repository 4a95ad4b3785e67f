"""Hard negatives against a search through all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain(rows, anchors):
    """``rows``: id to (label, whole numbers)."""
    out = []
    for a in anchors:
        label, x = rows[a]
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, y) in rows.items() if len(y) == len(x) and i != a)
        for ps, p, _ in [s for s in scored if s[2] == label][: hn.POSITIVES]:
            fit = [(i, -s) for s, i, other in scored if other != label and 30 * -ps <= 100 * -s <= 90 * -ps][: hn.NEGATIVES]
            out += [(a, p, k + 1, i, -ps, s) for k, (i, s) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("tree_rows,anchors,size", [(100, 10, 1.0), (8192, 4096, 1.0), (300, 4096, 1e6)])
def test_equals_a_search_through_all_rows(spark, monkeypatch, tree_rows, anchors, size):
    monkeypatch.setattr(hn, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hn, "ANCHORS", anchors)
    rng = np.random.default_rng(2)
    x = (rng.normal(0, 0.2, (700, 6)) * size).astype(np.float32)
    x[100:260] = x[100]  # many equal vectors: ties go by id
    labels = rng.integers(0, 3, 700)
    rows = [(i, x[i].tolist(), int(labels[i]), "clash") for i in range(700)]
    odd = [(900, None, 1, None), (1000, [float("nan")] * 6, 1, None), (1100, [0.1, 0.2], 1, None), (1200, [], 1, None), (1300, [0.1] * 6, None, None), (None, [0.1] * 6, 1, None), (0, x[0].tolist(), int(labels[0]), None)]
    df = spark.createDataFrame(rows + odd, SCHEMA)
    got = sorted(tuple(r) for r in hn.hard_negatives(df, F.col("vec_id") % 25 == 0).collect())
    whole = {i: (int(labels[i]), [int(np.floor(float(v) * 256)) for v in x[i]]) for i in range(700)} | {1100: (1, [25, 51])}
    assert got == plain(whole, [i for i in whole if i % 25 == 0]) and len(got) > 100


def test_empty(spark):
    df = spark.createDataFrame([(1, [0.5], 1, "")], SCHEMA)
    assert hn.hard_negatives(df.limit(0), F.lit(True)).count() == hn.hard_negatives(df, F.lit(True)).count() == 0
