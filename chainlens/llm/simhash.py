"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlens.llm.components import label_nodes
from chainlens.llm.runs import by_key, whole_runs
from chainlens.llm.text import as_bytes
from chainlens.session import ship_package

SEED = 42
SHINGLE = 3
DISTANCE = 3
_PLACES = (np.arange(8) * 256).astype(np.int64)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """64 bits, each set if it is in more than half of the hashes of the text's shingles.

    A-Z count as lower case; words end at ASCII white space. A text of fewer words is
    one shingle, and a text without words has the fingerprint 0. The result is signed.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), stops[len(words) - n :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    seen = np.bincount((hashes.astype("<u8").view(np.uint8).reshape(n, 8) + _PLACES).ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ _BITS).ravel() * 2 > n
    return int(np.packbits(ones, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = SHINGLE) -> Column:
    """The fingerprint of each text as a long; null counts as empty."""

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in as_bytes(texts)], dtype="int64")

    return F.pandas_udf(of, "long")(text)


def _forest(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links of at most ``distance`` bits that join whatever can be joined, one less than there are values in each part.

    From each value found, all values not yet found within reach are taken at once, so a
    dense group is used up after a few steps.
    """
    left = values
    while len(left) > 1:
        found, left = [left[0]], left[1:]
        while found and len(left):
            x = found.pop()
            near = np.bitwise_count((left ^ x).view(np.uint64)) <= distance
            if near.any():
                new = left[near]
                yield from ((int(x), int(y)) for y in new)
                found.extend(new)
                left = left[~near]


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``node`` just as all pairs within ``distance`` would.

    The 64 bits fall into ``distance`` + 2 blocks. Two fingerprints within reach agree in
    at least two whole blocks, so each is dealt out once for every pair of blocks, and only
    those that agree there are compared, bit by bit. Two blocks make buckets of about 26
    bits, which stay small for billions of documents.
    """
    ship_package(prints.sparkSession)
    edges = np.linspace(0, 64, distance + 3).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    signed = [int(np.uint64(x | y).astype(np.int64)) for x, y in combinations(masks, 2)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("node").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, runs in whole_runs(batches, "key"):
            nodes = rows["node"].to_numpy()
            found = [pair for start, stop in runs for pair in _forest(nodes[start:stop], distance)]
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])

    return by_key(prints.select("node", F.explode(keys).alias("key")), "key").mapInPandas(link, "a long, b long")


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle: int, distance: int) -> DataFrame:
    """``(id, text_hash, node, component, label)``: each document's fingerprint, a fingerprint that names its component, and the smallest id there."""
    ship_package(docs.sparkSession)
    marked = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), fingerprints(F.col(text), shingle).alias("node")).checkpoint()
    nodes = marked.groupBy("node").agg(F.min("id").alias("least")).checkpoint()
    return marked.join(label_nodes(nodes, fingerprint_links(nodes, distance), "least"), "node")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``(id, text_hash, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest id that links of at most ``distance`` differing bits
    reach, the document's own included. Null ids come last: they name a component only
    if it has no other. Documents of equal fingerprints are compared once. An
    empty table gives an empty one.
    """
    found = _grouped(docs, doc_id, text, shingle, distance)
    return found.select("id", "text_hash", F.col("node").alias("fingerprint"), F.col("label").alias("component_id"))


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One document of each group of near-duplicates, that of the smallest id, with all its columns.

    Null ids come last. Of rows that repeat that id, one of the smallest text hash stays. Groups
    are told apart by their fingerprints, so missing or repeated ids do not merge them.
    """
    found = _grouped(docs, doc_id, text, shingle, distance)
    first = found.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("kept")).select(F.col("kept.id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))
    same = rows["id"].eqNullSafe(first["kept_id"]) & (rows["text_hash"] == first["kept_hash"])
    return rows.join(first, same, "left_semi").dropDuplicates(["id", "text_hash"]).select("row.*")
