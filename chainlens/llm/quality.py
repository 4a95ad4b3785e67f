"""Quality of documents, scored by a factorisation machine over words, structure and metadata."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.text import as_bytes, chunks, hash_words
from chainlens.session import ship_package

#: Buckets that words are hashed into, and length of the vectors whose products are the interactions.
BUCKETS = 1 << 16
RANK = 8
#: Labelled documents that a model is fitted on at most.
MOST_LABELLED = 8000
#: Score from which a document counts as good.
GOOD = 0.7

_KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"#$%&*@^~=+<>_\\/{}[]`", b"|", b" \t", b"\n", bytes(range(128, 256)))
_KIND = np.zeros((256, len(_KINDS)))
for _i, _bytes in enumerate(_KINDS):
    _KIND[list(_bytes), _i] = 1.0


@dataclass
class Features:
    """Sparse words of each document (``value[k]`` at ``bucket[k]``, documents of ``counts`` entries) and its dense statistics."""

    counts: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    dense: np.ndarray


def features(texts: Sequence[bytes], metadata: np.ndarray) -> Features:
    """Words in their case, weighed by the logarithm of their number to length 1, and statistics.

    Statistics are the shares of nine kinds of bytes, of different words, of words equal to
    the one before, the logarithm of the number of words, their mean length, and
    the logarithms of the metadata, whose missing values count as 0.
    """
    counts, buckets, values, dense = [], [], [], []
    for a, b in chunks(texts):
        part = texts[a:b]
        hashes, n = hash_words(part)
        of = np.repeat(np.arange(len(part)), n)
        keys, seen = np.unique(of * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
        doc, weight = keys // BUCKETS, np.log1p(seen)
        norm = np.sqrt(np.bincount(doc, weight**2, len(part)))
        distinct = np.bincount(doc, minlength=len(part))
        same = np.bincount(of[1:][(hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])], minlength=len(part))
        sizes = np.array([max(1, len(t)) for t in part], float)
        kinds = np.stack([np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in part]) @ _KIND
        words = np.maximum(n, 1)
        counts.append(distinct)
        buckets.append(keys % BUCKETS)
        values.append(weight / norm[doc])
        dense.append(np.column_stack((kinds / sizes[:, None], distinct / words, same / words, np.log1p(n), sizes / words / 10)))
    known = np.log1p(np.maximum(np.nan_to_num(np.asarray(metadata, float)), 0))
    none = np.zeros(0, np.int64)
    stats = np.concatenate(dense) if dense else np.zeros((0, len(_KINDS) + 4))
    return Features(np.concatenate([none, *counts]), np.concatenate([none, *buckets]), np.concatenate([none.astype(float), *values]), np.column_stack((stats, known)))


@dataclass
class Machine:
    """A factorisation machine. Words and statistics are its features alike; each has a weight and a vector."""

    bias: float
    weight: np.ndarray
    vector: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def expand(self, f: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, feature and value of every entry; statistics follow the words, standardised and cut at 4."""
        n, d = f.dense.shape
        scaled = np.clip((f.dense - self.mean) / self.spread, -4, 4) / np.sqrt(d)
        doc = np.concatenate((np.repeat(np.arange(n), f.counts), np.repeat(np.arange(n), d)))
        return doc, np.concatenate((f.bucket, np.tile(BUCKETS + np.arange(d), n))), np.concatenate((f.value, scaled.ravel()))

    def raw(self, doc: np.ndarray, feature: np.ndarray, x: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and the sums of the vectors of each document.

        All pairs of a document's features interact by the product of their vectors. Their sum
        is half the square of the summed vectors less the summed squares: linear in the entries.
        """
        vectors = self.vector[feature] * x[:, None]
        total = np.column_stack([np.bincount(doc, v, n) for v in vectors.T])
        squares = np.bincount(doc, (vectors**2).sum(axis=1), n)
        return self.bias + np.bincount(doc, self.weight[feature] * x, n) + ((total**2).sum(axis=1) - squares) / 2, total

    def score(self, f: Features) -> np.ndarray:
        n = len(f.dense)
        return 1 / (1 + np.exp(-np.clip(self.raw(*self.expand(f), n)[0], -30, 30)))


def fit(f: Features, label: np.ndarray, steps: int = 800, rate: float = 0.1, decay: float = 1e-4, batch: int = 64) -> Machine:
    """Fit by AdaGrad on the logistic loss in about ``steps`` steps of ``batch`` documents. Without labels every score is one half; with one label only, near it."""
    n, d = f.dense.shape
    rng = np.random.default_rng(3)
    size = BUCKETS + d
    mean, spread = (f.dense.mean(axis=0), f.dense.std(axis=0) + 1e-3) if n else (np.zeros(d), np.ones(d))
    share = (label.sum() + 0.5) / (n + 1)
    m = Machine(float(np.log(share / (1 - share))), np.zeros(size), rng.normal(0, 0.05, (size, RANK)), mean, spread)
    ends = np.concatenate(([0], np.cumsum(f.counts)))
    seen_w, seen_v, seen_b = np.full(size, 1e-2), np.full((size, RANK), 1e-2), 1e-2
    for _ in range(-(-steps // max(1, n // batch)) if n else 0):
        for rows in np.array_split(rng.permutation(n), max(1, n // batch)):
            at = np.concatenate([np.arange(ends[r], ends[r + 1]) for r in rows])
            own, feature, x = m.expand(Features(f.counts[rows], f.bucket[at], f.value[at], f.dense[rows]))
            raw, total = m.raw(own, feature, x, len(rows))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[rows]) / len(rows)
            used, place = np.unique(feature, return_inverse=True)
            step = error[own] * x
            grad_w = np.bincount(place, step, len(used)) + decay * m.weight[used]
            pull = step[:, None] * (total[own] - m.vector[feature] * x[:, None])
            grad_v = np.column_stack([np.bincount(place, p, len(used)) for p in pull.T]) + decay * m.vector[used]
            seen_w[used] += grad_w**2
            seen_v[used] += grad_v**2
            seen_b += error.sum() ** 2
            m.weight[used] -= rate * grad_w / np.sqrt(seen_w[used])
            m.vector[used] -= rate * grad_v / np.sqrt(seen_v[used])
            m.bias -= rate * error.sum() / np.sqrt(seen_b)
    return m


def train(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality", metadata: str = "n_chars", most: int = MOST_LABELLED) -> Machine:
    """Fit a machine on at most ``most`` labelled documents, those of the lowest hashes of their ids.

    Words and statistics are taken on the executors; only they and the labels come to the driver.
    Rows without id or label are left out.
    """
    ship_package(docs.sparkSession)
    usable = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("labelled"), F.col(label).cast("double").alias("label"))
    known = docs.select(F.col(doc_id).alias("labelled")).distinct()
    chosen = usable.join(known, "labelled", "left_semi").dropDuplicates(["labelled"]).orderBy(F.xxhash64("labelled"), "labelled").limit(most)
    rows = docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("labelled")).select("labelled", "label", F.col(text).alias("text"), F.col(metadata).cast("double").alias("metadata"))

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            f = features(as_bytes(b["text"]), b["metadata"].to_numpy())
            cut = np.cumsum(f.counts)[:-1]
            yield pd.DataFrame({"id": b["labelled"], "label": b["label"], "bucket": np.split(f.bucket.astype(np.int32), cut), "value": np.split(f.value.astype(np.float32), cut), "dense": list(f.dense)})

    taken = rows.mapInPandas(take, "id long, label double, bucket array<int>, value array<float>, dense array<double>")
    got = taken.repartition(1).sortWithinPartitions("id", "label").toArrow()
    if not len(got):
        return fit(features([], np.zeros(0)), np.zeros(0))
    bucket, value, dense = (got[c].combine_chunks() for c in ("bucket", "value", "dense"))
    f = Features(bucket.value_lengths().to_numpy(), bucket.flatten().to_numpy(), value.flatten().to_numpy(), dense.flatten().to_numpy().reshape(len(got), -1))
    return fit(f, got["label"].to_numpy())


def quality(machine: Machine, text: Column, metadata: Column) -> Column:
    """The score of a text, 0 to 1, higher for better; null counts as empty."""

    def of(texts: pd.Series, known: pd.Series) -> pd.Series:
        # A part of about a megabyte at a time, as the vectors of all its words take many times its size.
        part, metadata = as_bytes(texts), known.to_numpy()
        scores = [machine.score(features(part[a:b], metadata[a:b])) for a, b in chunks(part)]
        return pd.Series(np.concatenate([np.zeros(0), *scores]), dtype="float64")

    return F.pandas_udf(of, "double")(text, metadata.cast("double"))
