"""Hashes of all words in a batch of texts, with numpy over Arrow's buffers.

A word's hash depends on its bytes alone, so equal words have equal hashes in
every task. Sequences of words are hashed from the hashes of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at once; this bounds the memory, whatever a text's length.
BLOCK = 1 << 21
#: Bytes of text in one slice of a batch; a longer text has a slice of its own.
SLICE = 1 << 23

_random = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_random.integers(1, 2**60)) * 8 + 5
_STEP = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_table(separators: bytes, fold_case: bool = True) -> np.ndarray:
    """What each byte adds to a word's hash: 0 for separators, the same for A-Z and a-z if case is folded."""
    table = _BYTE.copy()
    if fold_case:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


#: Words are parted by the six ASCII white-space characters.
SPACED = word_table(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
ALPHANUMERIC = word_table(bytes(c for c in range(128) if not chr(c).isalnum()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash's bits over all 64."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or of one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, end - at)
            at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins and the last one ends. Null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = texts.cast(pa.large_binary())
    offsets = np.frombuffer(wide.buffers()[1], np.int64, len(wide) + 1, wide.offset * 8)
    data = wide.buffers()[2]
    found = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return found[offsets[0] : offsets[-1]], offsets - offsets[0]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_cache: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if len(_cache.get("up", ())) < n:
        _cache["up"], _cache["down"] = _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)
    return _cache["up"][:n], _cache["down"][:n]


def word_hashes(texts: pa.Array, table: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and for each text the number of words before it, with the total at the end."""
    data, offsets = text_bytes(texts)
    hashes, starts, at, n = [], [], 0, len(data)
    while at < n:
        end = min(at + BLOCK, n)
        while end < n and table[data[end]] and offsets[np.searchsorted(offsets, end)] != end:
            ahead = min(end + 4096, int(offsets[np.searchsorted(offsets, end)]))
            gaps = np.flatnonzero(table[data[end:ahead]] == 0)
            end = end + int(gaps[0]) if len(gaps) else ahead
        values = table[data[at:end]]
        inside = values != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        first[begins] = inside[begins]
        where = np.flatnonzero(first)
        if len(where):
            up, down = powers(end - at)
            hashes.append(mix(np.add.reduceat(values * up, where) * down[where]))
            starts.append(where + at)
        at = end
    if not starts:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` words, by its first word."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    end = len(words) - length + 1
    total = np.full(end, length, np.uint64)
    for i in range(length):
        total += words[i : i + end] * _STEP[i]
    return mix(total)
