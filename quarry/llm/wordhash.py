"""Hashes of all words and word windows of many texts at once, with numpy.

Words are found on the UTF-8 bytes: they are separated by space, tab, line feed,
vertical tab, form feed and carriage return.  A word's hash is a polynomial in
its bytes modulo 2**64, read off running sums, so there is no loop over words.
Equal words have equal hashes in every task and run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: An odd multiplier; odd numbers have an inverse modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


#: Text that is hashed at a time, in bytes.
BLOCK = 4 << 20


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    if n:
        steps[0] = 1
    return np.multiply.accumulate(steps)


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and where each text starts and ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return content[ends[0] : ends[-1]], ends - ends[0]


def word_hashes(texts: pa.StringArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and per text the position of its first word.

    The second array has one more entry, the number of words.  With ``lower``,
    A-Z count as a-z.  NULL texts have no words.
    """
    content, ends = text_bytes(texts)
    inside = ~_BLANK[content]
    edge = np.zeros(len(content) + 1, bool)
    edge[ends] = True
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    stops = np.flatnonzero(inside & (~after | edge[1:])) + 1
    if lower:
        content = _LOWER[content]
    hashes, word = np.empty(len(starts), np.uint64), 0
    while word < len(starts):
        start = starts[word]
        after = max(word + 1, int(np.searchsorted(starts, start + BLOCK)))
        hashes[word:after] = _run_hashes(content[start : stops[after - 1]], starts[word:after] - start, stops[word:after] - start)
        word = after
    return hashes, np.searchsorted(starts, ends)


def _run_hashes(content: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of the words that start and stop at these bytes."""
    sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum((content.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(content)), out=sums[1:])
    return mix((sums[stops] - sums[starts]) * _powers(_INVERSE, len(content) + 1)[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    found = np.zeros(n, np.uint64)
    for i in range(size):
        found = found * _BASE + words[i : i + n]
    return mix(found)
