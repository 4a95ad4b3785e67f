"""Near-duplicate embeddings: cross-polytope hashing, then exact cosines inside buckets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.components import label_nodes
from chainlens.llm.runs import by_key, whole_runs
from chainlens.llm.text import replacing
from chainlens.session import ship_package

COSINE = 0.9
#: Hash tables, and hashes that together name a bucket of a table.
TABLES = 8
HASHES = 2
#: Buckets of a table that hold a vector: its own and the next likely ones.
PROBES = 3
#: Rows of a bucket that one task compares with as many others; larger buckets are split.
BLOCK = 4096


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotation of the rows: three times random signs, then a fast Hadamard transform."""
    for s in signs:
        x = x * s
        width = 1
        while width < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, width)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(len(x), -1)
            width *= 2
        x = x / np.sqrt(x.shape[1])
    return x


def bucket_codes(x: np.ndarray, tables: int = TABLES, hashes: int = HASHES, probes: int = PROBES) -> np.ndarray:
    """Buckets of unit vectors, ``(rows, tables, probes)``.

    A hash is the signed axis nearest to the rotated vector. A bucket takes ``hashes`` of
    them; the further probes replace one hash by its second nearest axis, those first
    whose two axes are nearly as near.
    """
    width = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    rng, rows = np.random.default_rng(5), np.arange(len(x))
    out = np.empty((len(x), tables, probes), np.int64)
    for t in range(tables):
        best, second, gap = (np.empty((hashes, len(x)), kind) for kind in (np.int64, np.int64, float))
        for h in range(hashes):
            turned = rotate(x, rng.choice((-1.0, 1.0), (3, width)))
            size = np.abs(turned)
            top = np.argpartition(size, -2, axis=1)[:, -2:]
            swap = size[rows, top[:, 0]] > size[rows, top[:, 1]]
            first, next_ = np.where(swap, top[:, 0], top[:, 1]), np.where(swap, top[:, 1], top[:, 0])
            best[h], second[h] = (2 * a + (turned[rows, a] < 0) for a in (first, next_))
            gap[h] = size[rows, first] - size[rows, next_]
        place = (2 * width) ** np.arange(hashes, dtype=np.int64)
        own = place @ best
        out[:, t, 0] = own
        order = np.argsort(gap, axis=0, kind="stable")
        for p in range(1, probes):
            h = order[(p - 1) % hashes]
            out[:, t, p] = own + place[h] * (second[h, rows] - best[h, rows])
    return out + np.arange(tables)[None, :, None] * np.int64(2 * width) ** hashes


def _stars(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest that the links ``i, j`` reach."""
    label = np.arange(n)
    while (apart := label[i] != label[j]).any():
        a, b = label[i[apart]], label[j[apart]]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (next_ := label[label]).tobytes() != label.tobytes():
            label = next_
    return label


def _compare(x: np.ndarray, codes: np.ndarray, side: np.ndarray, bucket: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a bucket with at least this cosine that share no earlier bucket."""
    found_i, found_j = [], []
    for a in range(0, len(x), 512):
        near = x[a : a + 512] @ x[a:].T >= cosine
        i, j = np.nonzero(near)
        keep = i < j
        i, j = i[keep] + a, j[keep] + a
        keep = (side[i] != side[j]) | (side[i] == 2)
        i, j = i[keep], j[keep]
        for b in range(0, len(i), 1 << 16):
            p, q = i[b : b + (1 << 16)], j[b : b + (1 << 16)]
            shared = np.where((codes[p][:, :, :, None] == codes[q][:, :, None, :]).any(axis=3), codes[p], np.iinfo(np.int64).max)
            first = shared.reshape(len(p), -1).min(axis=1) == bucket
            found_i.append(p[first])
            found_j.append(q[first])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found_i]), np.concatenate([none, *found_j])


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = COSINE, tables: int = TABLES, hashes: int = HASHES, probes: int = PROBES) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to every vector.

    Two vectors link if they share a bucket and their cosine in double precision is at least
    ``cosine``; ``n_links`` counts the other vectors linked, ``component_id`` is the smallest id
    reachable, ``kept`` marks the vector of that id. Null and zero vectors and those with null or
    non-finite components link with nothing, vectors of different lengths not with
    each other. An empty table gives an empty one.

    Equal vectors are compared once and counted by their number. A bucket's pairs stay
    inside its task, which returns counts and a few links that connect the same vectors.
    A pair counts only in the first bucket that it shares. Buckets of more than ``BLOCK`` vectors
    are dealt out as pairs of blocks.
    """
    ship_package(vectors.sparkSession)
    rows = replacing(vectors, "n_links", "component_id", "kept")
    value = F.col(embedding).cast("array<double>")
    bad = F.exists(value, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = value.isNotNull() & ~bad & F.exists(value, lambda v: v != 0)
    packed = rows.select(F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row"), F.col(vec_id).alias("id"), F.when(F.coalesce(usable, F.lit(False)), F.xxhash64(value)).alias("node"), value.alias("x"))
    usable_rows = packed.where("node is not null")
    nodes = usable_rows.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"), F.first("x").alias("x")).checkpoint()

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["x"].map(len)):
                x = np.stack(part["x"].to_numpy())
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                codes = bucket_codes(x, tables, hashes, probes)
                yield pd.DataFrame({"node": part["node"].to_numpy(), "copies": part["copies"].to_numpy(), "x": list(x), "codes": list(codes.reshape(len(x), -1))})

    coded = nodes.select("node", "copies", "x").mapInPandas(deal, "node long, copies long, x array<double>, codes array<long>")
    dealt = coded.select("*", F.explode(F.array_distinct("codes")).alias("bucket"), F.size("x").alias("width"))
    large = dealt.groupBy(F.col("width").alias("w"), F.col("bucket").alias("b")).count().where(F.col("count") > BLOCK)
    blocks = large.select("w", "b", F.ceil(F.col("count") / BLOCK).alias("blocks")).checkpoint()
    split = dealt.join(blocks, (F.col("width") == F.col("w")) & (F.col("bucket") == F.col("b")), "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("node", F.lit("block")), F.col("blocks"))
    split = split.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    key = F.xxhash64("width", "bucket", F.least("own", "other"), F.greatest("own", "other"))
    split = split.select(key.alias("key"), side.alias("side"), "bucket", "node", "copies", "x", "codes")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, runs in whole_runs(batches, "key"):
            for start, stop in runs:
                run = frame.iloc[start:stop]
                codes = np.stack(run["codes"].to_numpy()).reshape(len(run), tables, probes)
                i, j = _compare(np.stack(run["x"].to_numpy()), codes, run["side"].to_numpy(), run["bucket"].iloc[0], cosine)
                if len(i):
                    node, copies = run["node"].to_numpy(), run["copies"].to_numpy()
                    n = np.bincount(i, copies[j], len(run)) + np.bincount(j, copies[i], len(run))
                    used = np.flatnonzero(n)
                    yield pd.DataFrame({"a": node[used], "b": node[_stars(i, j, len(run))[used]], "n": n[used].astype(np.int64)})

    found = by_key(split, "key").mapInPandas(compare, "a long, b long, n long").checkpoint()
    counts = found.groupBy(F.col("a").alias("counted")).agg(F.sum("n").alias("n"))
    labels = label_nodes(nodes.select("node", "least"), found, "least").withColumnRenamed("node", "labelled")
    known = nodes.select(F.col("node").alias("known"), "copies").join(labels, F.col("known") == F.col("labelled")).join(counts, F.col("known") == F.col("counted"), "left").select("known", "label", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"))
    out = packed.drop("x").join(known, F.col("node") == F.col("known"), "left").select("row", "id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("label")).alias("component_id"))
    return out.select("row.*", "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
