"""Hashed word shingles of whole texts, computed for Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
#: Bytes of text that are hashed at a time, which takes many times their memory.
_CHUNK = 1 << 20
_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _chunk_shingles(raw: np.ndarray, ends: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; ``ends`` are the texts' bounds in the bytes."""
    blank = (raw == 32) | (raw >= 9) & (raw <= 13)
    first = np.zeros(len(raw) + 1, bool)
    first[ends] = True
    edge = np.ones(len(raw) + 1, bool)
    edge[1:-1] = blank[1:] | blank[:-1] | first[1:-1]
    # Words lie between two edges and hold no blank.
    edges = np.flatnonzero(edge)
    starts, stops = edges[:-1], edges[1:]
    words = ~blank[starts] if len(raw) else np.zeros(0, bool)
    starts, stops = starts[words], stops[words]
    # A polynomial over the bytes, read off at both ends of a word and shifted to where it starts.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_LOWER[raw] * powers(_BASE, max(1, len(raw)))[: len(raw)], dtype=np.uint64)])
    shift = powers(pow(_BASE, -1, 1 << 64), max(1, len(raw)))
    hashes = mixed((sums[stops] - sums[starts]) * shift[starts] + (stops - starts).astype(np.uint64))
    bounds = np.searchsorted(starts, ends)
    factors = powers(0xD1342543DE82EF95, width + 1)[1:]
    count = max(0, len(hashes) - width + 1)
    rolled = np.zeros(count, np.uint64)
    for k in range(width):
        rolled += hashes[k : k + count] * factors[k]
    rolled = mixed(rolled)
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            yield mixed((hashes[a:b] * factors[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)


def shingles(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words, A-Z lower-cased.

    Words are parted by ASCII white space. A text with fewer words is one shingle as a whole,
    one without words has none.
    """
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        # As many texts as fit a chunk, at least one.
        end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + _CHUNK, "right")) - 1)
        end = min(end, len(texts))
        own = ends[begin : end + 1]
        yield from _chunk_shingles(raw[own[0] : own[-1]], own - own[0], width)
        begin = end
