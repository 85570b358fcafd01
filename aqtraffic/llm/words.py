"""Words, windows of words and their hashes for many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: White space that ends a word: space, and tab to carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Longer ranges are hashed one by one: sums modulo 2**64 could be made to collide there.
LONG_RANGE = 1024
SPAN = 1 << 17
BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = np.cumprod(np.full(SPAN, BASE, np.uint64))
_INVERSES = np.cumprod(np.full(SPAN, pow(BASE, -1, 2**64), np.uint64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) ^ (x >> np.uint64(17))


def blocks(batch: pa.RecordBatch, column: str = "text", limit: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``first`` to ``last`` with about ``limit`` bytes of text: their bytes, and where each text begins and ends.

    A text is never cut: one longer than the limit makes a block of its own.
    """
    texts = batch.column(column)
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    wide = np.int64 if pa.types.is_large_binary(texts.type) or pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, wide)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values; a run ends where its text ends."""
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    cuts = bounds[bounds < len(inside)]
    before[cuts] = False
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    after[cuts[cuts > 0] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the index of its first word (one more at the end)."""
    starts, ends = runs(~IS_SPACE[data], bounds)
    return starts, ends, np.searchsorted(starts, bounds)


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each range; the ranges are in order and do not overlap."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + SPAN, "right")))
        size = ends[to - 1] - base
        if size <= SPAN:
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(_BYTE_CODES[data[base: base + size]] * _POWERS[:size], out=sums[1:])
            first = starts[at:to] - base
            out[at:to] = (sums[ends[at:to] - base] - sums[first]) * _INVERSES[np.minimum(first, SPAN - 1)]
        at = to
    for k in np.flatnonzero(ends - starts > LONG_RANGE):
        out[k] = xxhash.xxh64_intdigest(data[starts[k]: ends[k]].tobytes())
    return mix(out)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each position, the hash of the ``length`` values from there on; positions without so many are left out.

    Two windows are equal where their halves are: the length doubles until it is reached.
    """
    size = 1
    while size < length and len(hashes):
        step = min(size, length - size)
        hashes = mix(hashes[: max(0, len(hashes) - step)] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[step:])
        size += step
    return hashes


def rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """For each position the hash of the ``length`` bytes from there on (``length`` below ``LONG_RANGE``)."""
    count = max(0, len(data) - length + 1)
    out = np.empty(count, np.uint64)
    for at in range(0, count, SPAN - length):
        part = data[at: at + SPAN]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[part] * _POWERS[: len(part)], out=sums[1:])
        n = min(SPAN - length, count - at)
        out[at: at + n] = (sums[length: length + n] - sums[:n]) * _INVERSES[:n]
    return mix(out)


def owners(firsts: np.ndarray) -> np.ndarray:
    """For each item the index of its text, given each text's first item and the total."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def spread(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges, one range after the other."""
    lengths = ends - starts
    if not lengths.sum():
        return np.empty(0, np.int64)
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window of ``length`` from one of the starts."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, size), -1)
    return np.cumsum(change[:-1]) > 0
