"""Rolling hashes over blocks of concatenated texts, one NumPy pass per block.

A block holds whole texts back to back, so that short documents cost no NumPy
call each; every helper says how it treats positions that cross a text's end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
#: Arrays of 64-bit hashes over so many bytes stay in a core's cache.
HASH_BYTES = 1 << 16
#: Powers that a worker keeps between blocks.
KEPT_POWERS = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges [first, last) of texts of about `limit` bytes; a longer text stands alone, and nulls have no length."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first, done = 0, 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield first, last
        first, done = last, ends[last - 1]


def flatten(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts as one array, and where each starts (with the total last)."""
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=starts[1:])
    return np.frombuffer(b"".join(texts), np.uint8), starts


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of polynomial hashes over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    """The first n powers of `base`; those of a usual block are kept, a long text's are not."""
    powers = _powers[kind]
    if len(powers) < n:
        powers = np.full(max(n, KEPT_POWERS), base, np.uint64)
        powers[0] = 1
        np.cumprod(powers, out=powers)
        _powers[kind] = powers[:KEPT_POWERS].copy() if n > KEPT_POWERS else powers
    return powers[:n]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Sums from which `range_hashes` reads the hash of any range of `values`."""
    out = np.zeros(len(values) + 1, np.uint64)
    scaled = (values.astype(np.uint64) + np.uint64(1)) * _power("up", _BASE, len(values))
    np.cumsum(scaled, out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each range [start, end), equal for equal contents wherever they stand."""
    return mix((prefix[end] - prefix[start]) * _power("down", _INVERSE, len(prefix))[start])


def gram_hashes(values: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of k consecutive values."""
    n = len(values) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    prefix = prefix_hashes(values)
    return mix((prefix[k:] - prefix[:n]) * _power("down", _INVERSE, len(prefix))[:n])


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of `width` consecutive values, by doubling."""
    span, out = 1, values
    while 2 * span <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, with A-Z in lower case, and the words of each text.

    Words are what spaces and the control characters 9 to 13 leave.
    """
    text = np.frombuffer(b" " + b" ".join(texts).lower() + b" ", np.uint8)
    blank = (text == 32) | (text - np.uint8(9) < 5)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    begins, ends = edges[::2], edges[1::2]
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return range_hashes(prefix_hashes(text), begins, ends), np.diff(np.searchsorted(begins, starts))


def word_places(counts: np.ndarray) -> np.ndarray:
    """The place of each word in its text, from the words of each text."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def shingle_hashes(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, and the text of each; a shorter text is one run."""
    words, counts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), counts)
    padded = np.append(words, np.zeros(width - 1, np.uint64))
    place = word_places(counts)
    left = np.repeat(counts, counts) - place
    out = np.zeros(len(words), np.uint64)
    for i in range(width):
        out = (out + np.where(left > i, padded[i : len(words) + i], 0)) * _BASE + (left > i)
    keep = (left >= width) | (place == 0)
    return mix(out[keep]), owner[keep]
