"""Find benchmark passages in training documents, even where words were replaced."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.text import as_bytes, chunks, hash_words
from chainlens.session import ship_package

#: Patterns of neighbouring words; only those at a 1 are hashed, so the others may differ.
SEEDS = ("11111", "111101", "110111", "1101011", "10110011")
#: Patterns for items of few words only, with the words that those have at most: one may differ in five or six, none in fewer.
SHORT_SEEDS = {"1111": 6, "11101": 6, "11011": 6, "10111": 6, "111": 3, "11": 2, "1": 1}
#: Words up to which an item is so common that it only counts as a whole document.
COMMON_WORDS = 2
#: Share of an item's words that must stand in the document, in place.
OVERLAP = 0.8
#: Bytes of benchmark text that one pass over the documents looks for.
PASS_BYTES = 32 << 20

_IGNORED = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def passage_words(texts: pd.Series) -> list[bytes]:
    """Texts in lower case (A-Z) without ASCII punctuation, so that neither hides a passage."""
    return [t.translate(None, _IGNORED) for t in as_bytes(texts, lower=True)]


def seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """A hash of the selected words at each place where the seed fits."""
    n = max(0, len(words) - len(seed) + 1)
    h = np.zeros(n, np.uint64)
    for i in (i for i, c in enumerate(seed) if c == "1"):
        h = (h ^ words[i : i + n]) * np.uint64(0x9FB21C651E98DF25)
        h ^= h >> np.uint64(29)
    return h


@dataclass
class Passages:
    """The seeds of benchmark items in order of their hash, with item and place, and the items' words."""

    item: list[int]
    words: np.ndarray
    start: np.ndarray
    seeds: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    filters: list[np.ndarray]


def index_passages(items: pd.DataFrame) -> Passages:
    """Index ``items(item, text)``. Where an item repeats itself, the first and last place of a seed stand for all."""
    words, n = hash_words(passage_words(items["text"])) if len(items) else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    start = np.concatenate(([0], np.cumsum(n)))
    seeds, filters = [], []
    for seed in (*SEEDS, *SHORT_SEEDS):
        most = SHORT_SEEDS.get(seed, len(words))
        found = [seed_hashes(words[a:b], seed) if b - a <= most else np.zeros(0, np.uint64) for a, b in zip(start, start[1:])]
        places = [np.union1d(np.unique(f, return_index=True)[1], len(f) - 1 - np.unique(f[::-1], return_index=True)[1]).astype(np.int64) for f in found]
        h = np.concatenate([np.zeros(0, np.uint64), *[f[p] for f, p in zip(found, places)]])
        of = np.repeat(np.arange(len(found)), [len(p) for p in places])
        at = np.concatenate([np.zeros(0, np.int64), *places])
        order = np.argsort(h, kind="stable")
        seeds.append((h[order], of[order], at[order]))
        bits = np.zeros(1 << max(16, (16 * len(h)).bit_length()), bool)
        bits[h & np.uint64(len(bits) - 1)] = True
        filters.append(bits)
    return Passages(items["item"].tolist(), words, start, seeds, filters)


def find_passages(p: Passages, words: np.ndarray, n: np.ndarray, overlap: float = OVERLAP) -> list[tuple[int, int, int, float]]:
    """``(document, item, first word, share of the item's words found)`` in documents of ``n`` words each.

    Each seed hit lays the item over the document there. Hits of one item that are shifted
    against each other by a fifth of the item at most, as after a lost word, are taken together.
    """
    ends = np.cumsum(n)
    laid: set[tuple[int, int, int]] = set()
    for seed, (hashes, of, at), bits in zip((*SEEDS, *SHORT_SEEDS), p.seeds, p.filters):
        if not len(hashes):
            continue
        h = seed_hashes(words, seed)
        maybe = np.flatnonzero(bits[h & np.uint64(len(bits) - 1)])
        low, high = np.searchsorted(hashes, h[maybe]), np.searchsorted(hashes, h[maybe], "right")
        times = high - low
        place = np.repeat(maybe, times)
        k = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        doc = np.searchsorted(ends, place, "right")
        inside = place + len(seed) <= ends[doc] if len(place) else np.zeros(0, bool)
        laid.update(zip(doc[inside].tolist(), of[k[inside]].tolist(), (place - at[k])[inside].tolist()))
    found, group = [], []

    def close() -> None:
        doc, item, first = group[0]
        own = p.words[p.start[item] : p.start[item + 1]]
        begun, ended = ends[doc] - n[doc], ends[doc]
        same = np.zeros(len(own), bool)
        for _, _, at in group:
            a, b = max(at, begun), min(at + len(own), ended)
            same[a - at : b - at] |= words[a:b] == own[a - at : b - at]
        if same.mean() >= overlap and (len(own) > COMMON_WORDS or n[doc] == len(own)):
            found.append((doc, p.item[item], max(0, int(first - begun)), float(same.mean())))
        group.clear()

    for hit in sorted(laid):
        if group and (hit[:2] != group[0][:2] or hit[2] - group[0][2] > (p.start[hit[1] + 1] - p.start[hit[1]]) / 5):
            close()
        group.append(hit)
    if group:
        close()
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", overlap: float = OVERLAP) -> DataFrame:
    """``(id, text_hash, item_id, first_word, overlap)`` for each benchmark item found in a document.

    An item is found where at least ``overlap`` of its words stand in the document in the same
    places, whatever the case and ASCII punctuation; one of one or two words only where it is the whole document. The benchmark is read in parts of
    about ``PASS_BYTES``; each part goes to every task, and one pass over the documents looks for
    it. Null texts hold nothing. Empty tables give an empty one.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text")).where("text is not null and item is not null")
    parts = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES))
    rows = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    out = None
    for k in range(parts):
        sent = spark.sparkContext.broadcast(index_passages(items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k).toPandas()))

        def look(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            for b in batches:
                part = passage_words(b["text"])
                for i, j in chunks(part):
                    if found := find_passages(sent.value, *hash_words(part[i:j]), overlap):
                        doc, item, first, share = zip(*found)
                        at = b.iloc[[i + d for d in doc]]
                        yield pd.DataFrame({"id": at["id"].array, "text_hash": at["text_hash"].array, "item_id": item, "first_word": first, "overlap": share})

        hits = rows.mapInPandas(look, "id long, text_hash long, item_id long, first_word long, overlap double")
        out = hits if out is None else out.union(hits)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", overlap: float = OVERLAP) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    found = contaminated(docs, benchmark, doc_id, text, overlap=overlap).select(F.col("id").alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct()
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"))
    return rows.join(found, rows["id"].eqNullSafe(found["bad_id"]) & (rows["text_hash"] == found["bad_hash"]), "left_anti").select("row.*")
