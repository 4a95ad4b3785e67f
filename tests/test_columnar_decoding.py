"""Arguments read as columns equal those that the decoder of single rows gives, on random payloads."""

from __future__ import annotations

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from chainlens.operators import decode as D

TYPES = ["uint256", "uint8", "int256", "int64", "bool", "address", "bytes32", "bytes4", "string", "uint256[]", "function"]


def word(rng, kind):
    wild = rng.random() < 0.1
    bits = 256 if wild else {"uint8": 8, "int64": 63, "bool": 1, "address": 160}.get(kind, rng.choice([3, 60, 64, 90, 200, 256]))
    return f"{rng.getrandbits(bits):064x}"


def entry(rng):
    inputs = [{"name": f"a{i}", "type": rng.choice(TYPES[: rng.choice([8, 11])]), "indexed": rng.random() < 0.4} for i in range(rng.randint(0, 5))]
    return json.dumps(inputs), inputs


def cells(rows, kinds):
    return [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]


@pytest.mark.parametrize("seed", range(4))
def test_calls(seed):
    rng = random.Random(seed)
    entries, rows = [entry(rng) for _ in range(12)], []
    for _ in range(3000):
        text, inputs = rng.choice(entries)
        payload = "".join(word(rng, i["type"]) for i in inputs)
        payload = rng.choice([payload] * 12 + [payload[:-2], payload + "00", payload + "zz", payload.replace("0", " ", 2), None])
        std, own = rng.choice([(("s", text), (None, None)), ((None, None), ("o", text)), ((None, None), (None, None)), (("s", text), ("o", rng.choice(entries)[0]))])
        rows.append((rng.choice([None, 0, 4] + [4 + len(payload or "") // 2] * 9), rng.random() < 0.05, payload, *std, *own))
    text = pa.string()
    got = D._decode_calls.func(*cells(rows, [pa.int32(), pa.bool_(), text, text, text, text, text])).to_pylist()
    assert [(r["name"], r["params"], r["outcome"]) for r in got] == [D.decode_call_row(*r) for r in rows]


@pytest.mark.parametrize("seed", range(4))
def test_logs(seed):
    rng = random.Random(seed)
    entries, rows = [entry(rng) for _ in range(12)], []
    for n in range(3000):
        text, inputs = rng.choice(entries)
        topics = ["ab" * 32] + [word(rng, i["type"]) for i in inputs if i["indexed"]]
        data = "".join(word(rng, i["type"]) for i in inputs if not i["indexed"])
        topics, data = rng.choice([(topics, data)] * 12 + [(topics[:-1], data), ([*topics, topics[0]], data), (topics, data[2:]), (topics, None), (topics, data + "0g")])
        if seed == 3 and n == 7:
            topics = [t[2:] for t in topics]
        std, own = rng.choice([(("s", text), (None, None)), ((None, None), ("o", text)), ((None, None), (None, None)), (("s", rng.choice(entries)[0]), ("o", text))])
        known = std[0] or own[0]
        rows.append((len(topics), topics if known else None, data if known else None, *std, *own))
    text = pa.string()
    got = D._decode_logs.func(*cells(rows, [pa.int32(), pa.list_(text), text, text, text, text, text])).to_pylist()
    assert [(r["name"], r["params"], r["outcome"]) for r in got] == [D.decode_log_row(*r) for r in rows]
