"""CRC32C (Castagnoli) checksums and the masked form used by record framing.

Many payloads are checked at once: they are sorted by length and processed
column by column with numpy, so each table lookup covers every payload still
long enough.  The polynomial is the reflected Castagnoli polynomial
``0x82F63B78``; the check value of ASCII ``123456789`` is ``0xE3069283``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np

POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

#: Largest padded block (payloads x longest length) processed at once.
#: Buffers longer than this are cut into pieces of so many bytes.
_LONG, _PIECE = 8192, 1024
_BLOCK_BYTES = 32 * 1024 * 1024


def _make_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint32)
    for i in range(256):
        c = i
        for _ in range(8):
            c = (c >> 1) ^ POLYNOMIAL if c & 1 else c >> 1
        table[i] = c
    return table


TABLE = _make_table()
_TABLE_LIST = TABLE.tolist()


def crc32c(data: bytes | memoryview) -> int:
    """CRC32C of one buffer (byte loop; used for short headers and outliers)."""
    crc = 0xFFFFFFFF
    table = _TABLE_LIST
    for b in bytes(data):
        crc = table[(crc ^ b) & 0xFF] ^ (crc >> 8)
    return crc ^ 0xFFFFFFFF


def mask(crc: int) -> int:
    """Masked checksum: rotate right by 15 bits, add ``0xa282ead8`` modulo 2^32."""
    rotated = ((crc >> 15) | (crc << 17)) & 0xFFFFFFFF
    return (rotated + MASK_DELTA) & 0xFFFFFFFF


def _zero_bytes(state: np.ndarray, n: int) -> np.ndarray:
    """Checksum registers after ``n`` zero bytes."""
    for _ in range(n):
        state = TABLE[state & 0xFF] ^ (state >> 8)
    return state


@lru_cache(maxsize=1)
def _skip_piece() -> list[list[int]]:
    """For each byte of the register, what its 256 values become after a piece of zeros."""
    values = np.arange(256, dtype=np.uint32)
    return [_zero_bytes(values << np.uint32(8 * i), _PIECE).tolist() for i in range(4)]


def _crc_of_long(buffer: bytes | memoryview) -> int:
    """CRC32C of a long buffer: all pieces at once, then joined in order.

    The register is linear in its input: the checksum of two parts is that of
    the first carried over as many zero bytes as the second has, XOR that of the
    second.  Zeros in front change nothing, so the first piece is filled up.
    """
    data = np.frombuffer(buffer, np.uint8)
    block = np.zeros(-(-data.size // _PIECE) * _PIECE, np.uint8)
    block[block.size - data.size :] = data
    block[block.size - data.size :][:4] ^= 0xFF  # the same as starting with all bits set
    columns = np.ascontiguousarray(block.reshape(-1, _PIECE).T)
    pieces = np.zeros(columns.shape[1], np.uint32)
    for column in columns:
        pieces = TABLE[(pieces ^ column) & 0xFF] ^ (pieces >> 8)
    a, b, c, d = _skip_piece()
    state = 0
    for piece in pieces.tolist():
        state = a[state & 255] ^ b[state >> 8 & 255] ^ c[state >> 16 & 255] ^ d[state >> 24] ^ piece
    return state ^ 0xFFFFFFFF


def crc32c_many(buffers: Sequence[bytes | memoryview]) -> np.ndarray:
    """CRC32C of every buffer, vectorized across buffers."""
    n = len(buffers)
    out = np.zeros(n, dtype=np.uint32)
    if n == 0:
        return out
    lengths = np.fromiter((len(b) for b in buffers), dtype=np.int64, count=n)
    order = np.argsort(-lengths, kind="stable")
    start = 0
    while start < n and lengths[order[start]] > _LONG:
        out[order[start]] = _crc_of_long(buffers[order[start]])
        start += 1
    while start < n:
        longest = int(lengths[order[start]])
        if longest == 0:
            out[order[start:]] = 0
            break
        rows = max(1, min(n - start, _BLOCK_BYTES // longest))
        idx = order[start : start + rows]
        block = np.zeros((rows, longest), dtype=np.uint8)
        for r, i in enumerate(idx):
            b = np.frombuffer(buffers[i], dtype=np.uint8)
            block[r, : b.size] = b
        lens = lengths[idx]
        # active[j]: how many rows (a prefix, as lengths are descending) reach column j
        active = np.searchsorted(-lens, -np.arange(longest), side="left")
        crc = np.full(rows, 0xFFFFFFFF, dtype=np.uint32)
        for j in range(longest):
            a = int(active[j])
            c = crc[:a]
            crc[:a] = TABLE[(c ^ block[:a, j]) & 0xFF] ^ (c >> 8)
        out[idx] = crc ^ np.uint32(0xFFFFFFFF)
        start += rows
    return out


def masked_many(buffers: Sequence[bytes | memoryview]) -> np.ndarray:
    """Masked CRC32C of every buffer, as ``uint32``."""
    crc = crc32c_many(buffers).astype(np.uint64)
    rotated = ((crc >> np.uint64(15)) | (crc << np.uint64(17))) & np.uint64(0xFFFFFFFF)
    return ((rotated + np.uint64(MASK_DELTA)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
