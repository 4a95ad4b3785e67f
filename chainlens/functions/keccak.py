"""Keccak-256 with the original padding, as Ethereum uses for selectors and topics.

Spark ships SHA-1 and SHA-2 only, and ``hashlib.sha3_256`` pads with ``0x06``
instead of ``0x01``, which gives different digests. The permutation below follows
the Keccak reference description; its round constants and rotation offsets are
generated from their defining rules (an LFSR and the (x, y) walk) rather than
written out. It runs on distinct ABI signatures only, never per transaction.
"""

from __future__ import annotations

_MASK = (1 << 64) - 1
_RATE = 136  # bytes absorbed per block for a 256-bit digest


def _round_constants() -> list[int]:
    """The 24 iota constants from the LFSR x^8 + x^6 + x^5 + x^4 + 1."""
    state = 1
    out = []
    for _ in range(24):
        rc = 0
        for j in range(7):
            if state & 1:
                rc |= 1 << ((1 << j) - 1)
            state = ((state << 1) ^ 0x171) if state & 0x80 else (state << 1)
        out.append(rc)
    return out


def _rotations() -> list[list[int]]:
    """Rho offsets: lane (x, y) visited at step t rotates by (t + 1)(t + 2) / 2."""
    rot = [[0] * 5 for _ in range(5)]
    x, y = 1, 0
    for t in range(24):
        rot[x][y] = ((t + 1) * (t + 2) // 2) % 64
        x, y = y, (2 * x + 3 * y) % 5
    return rot


_RC = _round_constants()
_ROT = _rotations()


def _rotl(v: int, n: int) -> int:
    return ((v << n) | (v >> (64 - n))) & _MASK if n else v


def _permute(a: list[list[int]]) -> None:
    for rc in _RC:
        c = [a[x][0] ^ a[x][1] ^ a[x][2] ^ a[x][3] ^ a[x][4] for x in range(5)]
        d = [c[(x - 1) % 5] ^ _rotl(c[(x + 1) % 5], 1) for x in range(5)]
        for x in range(5):
            for y in range(5):
                a[x][y] ^= d[x]
        b = [[0] * 5 for _ in range(5)]
        for x in range(5):
            for y in range(5):
                b[y][(2 * x + 3 * y) % 5] = _rotl(a[x][y], _ROT[x][y])
        for x in range(5):
            for y in range(5):
                a[x][y] = b[x][y] ^ ((~b[(x + 1) % 5][y]) & b[(x + 2) % 5][y])
        a[0][0] ^= rc


def keccak_with_padding(data: bytes, pad: int) -> bytes:
    """The 256-bit sponge with a chosen domain padding byte (0x01 Keccak, 0x06 SHA3)."""
    msg = bytearray(data)
    msg.append(pad)
    while len(msg) % _RATE:
        msg.append(0)
    msg[-1] |= 0x80
    a = [[0] * 5 for _ in range(5)]
    for off in range(0, len(msg), _RATE):
        block = msg[off : off + _RATE]
        for i in range(_RATE // 8):
            a[i % 5][i // 5] ^= int.from_bytes(block[8 * i : 8 * i + 8], "little")
        _permute(a)
    out = b"".join(a[i % 5][i // 5].to_bytes(8, "little") for i in range(4))
    return out


def keccak256(data: bytes | str) -> bytes:
    """Keccak-256 of bytes, or of the UTF-8 encoding of a string."""
    if isinstance(data, str):
        data = data.encode("utf-8")
    return keccak_with_padding(data, 0x01)


def selector(signature: str) -> str:
    """First 4 bytes of the Keccak-256 of a function signature, as 8 hex characters."""
    return keccak256(signature).hex()[:8]


def topic(signature: str) -> str:
    """Keccak-256 of an event signature, as 64 hex characters."""
    return keccak256(signature).hex()
