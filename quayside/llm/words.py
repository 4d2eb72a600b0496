"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than space and the control characters tab to
carriage return. Hashing works on the UTF-8 bytes of a whole chunk of texts, so no
Python object is made per word and memory follows the chunk, not the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

CHUNK_BYTES = 2_000_000
_PERIOD = 1 << 16
_WEIGHTS = np.random.default_rng(20240331).integers(0, 2**64, _PERIOD, dtype=np.uint64) | np.uint64(1)


class Words(NamedTuple):
    hashes: np.ndarray  # uint64, one per word
    first: np.ndarray  # index of each text's first word, and the number of words at the end
    start: np.ndarray  # first byte of each word in data
    end: np.ndarray  # byte after each word
    data: np.ndarray  # bytes of all texts, a line feed after each


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte spans that do not overlap and are in order."""
    if not len(start):
        return np.zeros(0, np.uint64)
    lengths = end - start
    before = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) - np.repeat(before, lengths)
    values = (data[np.repeat(start, lengths) + at].astype(np.uint64) + np.uint64(1)) * _WEIGHTS[at & (_PERIOD - 1)]
    return mixed(np.add.reduceat(values, before))


def words(texts: list[str | None], fold: bool = True) -> Words:
    """All words of ``texts`` (NULL counts as empty); ``fold`` lower-cases A to Z first."""
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    if fold:
        data = data + np.uint8(32) * ((data >= 65) & (data <= 90)).view(np.uint8)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    start, end = edges[::2], edges[1::2]
    offsets = np.cumsum([0] + [len(e) + 1 for e in encoded])
    return Words(span_hashes(data, start, end), np.searchsorted(start, offsets), start, end, data)


def chunks(texts: list[str | None], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts of about ``limit`` characters; a longer text has a slice of its own."""
    begin = size = 0
    for i, text in enumerate(texts):
        length = len(text) if text else 0
        if i > begin and size + length > limit:
            yield slice(begin, i)
            begin, size = i, 0
        size += length
    if begin < len(texts):
        yield slice(begin, len(texts))


def windows(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words inside each text, and the text each window belongs to."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[at + k]
    return mixed(total), text
