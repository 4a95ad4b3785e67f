"""Words of a text, as Spark columns and as vectorised hashes inside Arrow batches."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a run of anything but the six ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it was."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def replacing(df: DataFrame, *names: str) -> DataFrame:
    """The input without columns that the caller is about to add under these names."""
    added = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in added])


def as_bytes(texts: Sequence[str | None], lower: bool = False) -> list[bytes]:
    """UTF-8 of each text, null as empty; ``lower`` changes A-Z only."""
    raw = [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]
    return [b.lower() for b in raw] if lower else raw


def chunks(texts: Sequence[bytes], size: int = _CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``size`` bytes; a longer text stands alone."""
    start = total = 0
    for i, t in enumerate(texts):
        if total and total + len(t) > size:
            yield start, i
            start, total = i, 0
        total += len(t) + 1
    if start < len(texts):
        yield start, len(texts)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[_SPACE] = 0
_KEPT: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; kept for texts of the usual length."""
    inverse = pow(_BASE, -1, 1 << 64)
    if n > 2 * _CHUNK:
        return _powers(_BASE, n), _powers(inverse, n)
    if not _KEPT:
        _KEPT.update(up=_powers(_BASE, 2 * _CHUNK), down=_powers(inverse, 2 * _CHUNK))
    return _KEPT["up"][:n], _KEPT["down"][:n]


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts in order, and the number of words of each."""
    hashes, counts, _ = hash_words_and_endings(texts)
    return hashes, counts


def hash_words_and_endings(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``hash_words``, with the last two bytes of every word as one number.

    The hash of a word is a polynomial of its bytes modulo 2**64, taken for all words
    at once as differences of one running sum, then mixed. Equal words have equal
    hashes; among a billion different words about 0.03 collisions are expected.
    """
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = _SPACE[joined]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space)).view(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    up, down = _tables(len(joined))
    running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[joined] * up, dtype=np.uint64)))
    h = (running[ends] - running[starts]) * down[starts]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    until = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.concatenate(([0], np.searchsorted(starts, until))))
    endings = joined[np.maximum(ends - 2, starts)].astype(np.int64) * 256 + joined[ends - 1]
    return h, counts, endings
