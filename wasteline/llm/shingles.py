"""Hashed five-word shingles of a text."""

from __future__ import annotations

import numpy as np

WORDS = 5
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
#: ASCII white space, which parts words.
_BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Words that are hashed at once, which bounds the memory that a long text takes.
_AT_ONCE = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A number per byte: the same for both cases of A-Z, and zero for white space.
_BYTES = np.where(_BLANKS, np.uint64(0), mix(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + _FACTORS[0]))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash per run without ASCII white space, A-Z as lower case; null has none.

    A word's hash is a polynomial of its bytes' numbers, summed up for many words at a time.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    edges = np.flatnonzero(np.diff(_BLANKS[data], prepend=True, append=True))
    starts, ends, out = edges[::2], edges[1::2], [np.zeros(0, np.uint64)]
    for i in range(0, len(starts), _AT_ONCE):
        begin, end = starts[i], ends[i : i + _AT_ONCE][-1]
        first = starts[i : i + _AT_ONCE] - begin
        spans = np.diff(first, append=end - begin)
        place = np.arange(end - begin) - np.repeat(first, spans)
        powers = np.full(spans.max(), _FACTORS[1]).cumprod()
        out.append(mix(np.add.reduceat(_BYTES[data[begin:end]] * powers[place], first)))
    return np.concatenate(out)


def shingle_hashes(text: str | None) -> np.ndarray:
    """A hash per window of five words, in order; fewer words are one window, none have none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    size = min(WORDS, len(hashes))
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total += hashes[i : len(hashes) - size + 1 + i] * _FACTORS[i]
    return mix(total)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of all shingles, in order, per window of `size` shingles."""
    if len(hashes) < size:
        return hashes[:0]
    base = 0x9E3779B97F4A7C15
    powers, back = (np.append(np.uint64(1), np.full(len(hashes), b, np.uint64).cumprod()) for b in (base, pow(base, -1, 1 << 64)))
    sums = np.append(np.uint64(0), (hashes * powers[:-1]).cumsum())
    return mix((sums[size:] - sums[:-size]) * back[: len(sums) - size])
