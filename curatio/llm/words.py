"""Vectorised word splitting and hashing of text batches.

Words are maximal runs of bytes other than space and the control characters tab to
carriage return.  Hashes are polynomial in the word's bytes (modulo 2**64, over a random
value per byte), so a whole batch is hashed with a few array operations, and the hash of
any run of words follows from prefix sums of the word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Text bytes handled at once; longer single texts are still handled whole.
SLICE_BYTES = 4 << 20
#: Bytes hashed at once.
_BLOCK = 1 << 20

_U = np.uint64
_BYTE_VALUES = np.random.default_rng(20011).integers(1, 2**64, 256, dtype=_U)
_BASE = 0x9E3779B97F4A7C15 | 1
_RUN_BASE = 0xD1342543DE82EF95 | 1

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Everything except ASCII letters, digits and bytes of non-ASCII characters separates terms.
NOT_TERMS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


_cache: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of an odd base and of its inverse, modulo 2**64."""
    have = _cache.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 16)
        have = _cache[base] = (_powers(base, size), _powers(pow(base, -1, 2**64), size))
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column, joined, and the offsets of its rows (null counts as empty)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` text bytes, or one longer text."""
    for batch in batches:
        _, at = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def find_words(data: np.ndarray, at: np.ndarray, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the position of each text's first word (one more than texts)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(at), np.int64)
    word = ~spaces[data]
    before = np.empty_like(word)
    before[1:] = word[:-1]
    before[at[:-1][at[:-1] < len(data)]] = False
    after = np.empty_like(word)
    after[:-1] = word[1:]
    after[at[1:][at[1:] > 0] - 1] = False
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    return starts, ends, np.searchsorted(starts, at)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    out = np.empty(len(starts), _U)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _BLOCK, "right")))
        part = data[first : ends[j - 1]]
        up, down = powers(_BASE, len(part) + 1)
        sums = np.zeros(len(part) + 1, _U)
        np.cumsum(_BYTE_VALUES[part] * up[: len(part)], out=sums[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[e] - sums[s]) * down[s] + (e - s).astype(_U)
        i = j
    return mix(out)


def run_hashes(values: np.ndarray, length: int, base: int = _RUN_BASE) -> np.ndarray:
    """The hash of every run of ``length`` consecutive values; element i starts at value i."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, _U)
    up, down = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[length:] - sums[:n]) * down[:n])


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The least (or with ``np.maximum`` the largest) of every ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[: len(out) - step], out[step:])
        have += step
    return out


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each pair of hashes; ``sliding(hashes, n, joined)`` hashes every run of ``n`` values."""
    return mix(first * _U(_RUN_BASE) + second)


#: Longer words are hashed one by one.
_LONG_WORD = 128
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], _U)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, mixed after every eight of them, so that no pattern of bytes makes words collide."""
    size = ends - starts
    out = mix(size.astype(_U) + _U(_BASE))
    blocks = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    left = np.flatnonzero(size <= _LONG_WORD)
    for i in range(0, _LONG_WORD, 8):
        left = left[size[left] > i]
        if not len(left):
            break
        block = blocks[starts[left] + i].view(_U)[:, 0] & _LOW_BYTES[np.minimum(size[left] - i, 8)]
        out[left] = joined(out[left], block)
    for i in np.flatnonzero(size > _LONG_WORD).tolist():
        out[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes())
    return out
