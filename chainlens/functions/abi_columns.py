"""Arguments of many calls or logs of one signature at once, read as a matrix of 32-byte words.

Only single-word types are read here; ``functions.abi`` decodes everything else, and every
row that this module does not accept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainlens.functions.abi import WORD, Input

PARAMS = pa.list_(pa.struct([("name", pa.string()), ("seq", pa.int32()), ("value_string", pa.string()), ("value_double", pa.float64())]))
_ONE_WORD = frozenset(("uint", "int", "bool", "address", "fixed_bytes"))


def word_places(inputs: tuple[Input, ...], log: bool) -> list[tuple[str, int, int]] | None:
    """``(kind, size, word)`` of each argument, or None if one takes more than its own word.

    In a log the words of indexed arguments, its topics, come first; a type that does not fit
    into a topic is there as a hash of 32 bytes.
    """
    places, topic, plain = [], 0, sum(i.indexed for i in inputs) if log else 0
    for i in inputs:
        if log and i.indexed:
            kind, size = (i.type.kind, i.type.size) if i.type.kind in _ONE_WORD else ("fixed_bytes", WORD)
            places.append((kind, size, topic))
            topic += 1
        elif i.type.kind in _ONE_WORD:
            places.append((i.type.kind, i.type.size, plain))
            plain += 1
        else:
            return None
    return places


def to_doubles(words: np.ndarray) -> np.ndarray:
    """Big-endian numbers, one in each row of bytes, as their nearest doubles.

    The eight bytes from the first that is not 0 hold at least 57 bits. A lower bit, if any is set, goes
    into the last of them, so that the conversion rounds as that of the whole number would.
    """
    first = np.minimum((words != 0).argmax(axis=1), WORD - 8)
    at = first[:, None] + np.arange(8)
    head = np.take_along_axis(words, at, axis=1).astype(np.uint8).copy().view(">u8").ravel().astype(np.uint64)
    lower = ((words != 0) & (np.arange(WORD) >= first[:, None] + 8)).any(axis=1)
    return np.ldexp((head | lower.astype(np.uint64)).astype(np.float64), 8 * (WORD - 8 - first))


def read_words(inputs: tuple[Input, ...], places: list[tuple[str, int, int]], text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """``params`` of each row of hex ``text``, as many words as there are arguments, and whether they may be used.

    Negative numbers, values outside their type and text that is no hex are left to the decoder of single rows.
    """
    n, k = len(text), len(places)
    try:
        raw = bytes.fromhex("".join(text.to_pylist()))
    except ValueError:
        raw = b""
    if len(raw) != n * k * WORD:
        return pa.nulls(n, PARAMS), np.zeros(n, bool)
    words, good = np.frombuffer(raw, np.uint8).reshape(n, k, WORD), np.ones(n, bool)
    lower, blank, zero = pc.utf8_lower(text), pa.array([""] * n, pa.string()), np.zeros(n)
    texts, doubles = [], []
    for kind, size, at in places:
        w, start = words[:, at], 2 * WORD * at
        if kind in ("address", "fixed_bytes"):
            a, b = (24, 64) if kind == "address" else (0, 2 * size)
            texts.append(pc.binary_join_element_wise("0x", pc.utf8_slice_codeunits(lower, start + a, start + b), ""))
            doubles.append(zero)
            continue
        width = 1 if kind == "bool" else size // 8
        good &= (w[:, : WORD - width] == 0).all(axis=1)
        if kind != "uint":
            good &= w[:, WORD - width] <= (1 if kind == "bool" else 127)
        texts.append(blank)
        doubles.append(to_doubles(w))
    by_row = (np.arange(n)[:, None] + n * np.arange(k)).ravel()
    values = [
        pa.array(np.tile(np.array([i.name for i in inputs], object), n), pa.string()), pa.array(np.tile(np.arange(k, dtype=np.int32), n)),
        pa.concat_arrays([t.cast(pa.string()) for t in texts]).take(pa.array(by_row)), pa.array(np.concatenate(doubles)[by_row]),
    ]
    rows = pa.StructArray.from_arrays(values, fields=list(PARAMS.value_type))
    return pa.ListArray.from_arrays(pa.array(np.arange(0, n * k + 1, k), pa.int32()), rows).cast(PARAMS), good
