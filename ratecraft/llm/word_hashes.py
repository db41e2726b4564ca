"""64-bit hashes of the words of many texts at once, as numpy arrays.

A word is a run of bytes without ASCII white space, with A-Z taken as a-z. Each
byte adds a random number times a power of a base, so a word's hash is the
difference of two prefix sums, moved back to the word's start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACE = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64 bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((_BASE, _INVERSE)):
            grown = np.full(size, base, np.uint64)
            grown[0] = 1
            _powers[i] = np.multiply.accumulate(grown)
    return _powers[0], _powers[1]


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``data``, and the first word of each text beginning at ``starts`` (ascending)."""
    space = np.ones(len(data) + 1, bool)
    space[:-1] = _SPACE[data]
    first = ~space[:-1]
    first[1:] &= space[:-2]
    inner = starts[(starts > 0) & (starts < len(data))]
    first[inner] = ~space[inner]
    begin = np.flatnonzero(first)
    last = ~space[:-1] & space[1:]
    last[inner - 1] = ~space[inner - 1]
    end = np.flatnonzero(last) + 1
    up, down = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[begin]) * down[begin]), np.searchsorted(begin, starts)


def text_words(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (number of the first text, word hashes, bounds) for stretches of ``texts``.

    Text i of a stretch has the hashes from ``bounds[i]`` to ``bounds[i + 1]``.
    A null text has none. Stretches hold about half a megabyte, or one long text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pa.concat_arrays([texts.cast(pa.large_string()).fill_null("")])
    _, offsets, values = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + CHUNK_BYTES, "right")) - 1)
        j = min(j, len(texts))
        hashes, bounds = _words(data[at[i] : at[j]], at[i : j + 1] - at[i])
        yield i, hashes, bounds
        i = j


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` words; runs of different lengths never share hashes by design."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, _PLACE[length % 64] >> np.uint64(1), np.uint64)
    for k in range(length):
        # A turn of the table ends in a mix, so that places stay apart in longer runs.
        total = mixed(total + words[k : k + count] * _PLACE[k % 64]) if k % 64 == 63 else total + words[k : k + count] * _PLACE[k % 64]
    return mixed(total)
