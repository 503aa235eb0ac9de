"""Hashes of words and word n-grams of one text, vectorised over its bytes.

Words are runs of anything but ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_EMPTY = np.zeros(0, np.uint64)
_powers = np.ones(1, np.uint64)


def _power_table(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    global _powers
    if _powers.size < n:
        table = np.full(max(n, 4096), _BASE, np.uint64)
        table[0] = 1
        _powers = np.cumprod(table, dtype=np.uint64)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all of their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _split(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes in lower case, starts of the words, and for each byte from the
    first word on its value (0 for white space) and its place in the word."""
    raw = _LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    ink = ~_SPACE[raw]
    before = np.concatenate(([False], ink[:-1])) if ink.size else ink
    starts = np.flatnonzero(ink & ~before)
    if not starts.size:
        return raw, starts, _EMPTY, starts
    first = int(starts[0])
    lengths = np.diff(np.append(starts, raw.size))
    place = np.arange(first, raw.size) - np.repeat(starts, lengths)
    return raw, starts, np.where(ink[first:], raw[first:].astype(np.uint64) + np.uint64(1), np.uint64(0)), place


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each word of the text, in order."""
    _, starts, value, place = _split(text)
    if not starts.size:
        return _EMPTY
    return mix(np.add.reduceat(value * _power_table(int(place.max()) + 1)[place], starts - starts[0]))


def word_beginnings(text: str | None, lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the text in lower case, starts of its words, and a row of
    hashes for each word: one of its first bytes for each of ``lengths``."""
    raw, starts, value, place = _split(text)
    if not starts.size:
        return raw, starts, np.zeros((0, len(lengths)), np.uint64)
    value = value * _power_table(int(place.max()) + 1)[place]
    return raw, starts, np.stack([mix(np.add.reduceat(np.where(place < k, value, np.uint64(0)), starts - starts[0])
                                      + np.uint64(k)) for k in lengths], axis=1)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` words, in order; a shorter text has one
    for the whole of it, and a text without words has none."""
    n = min(n, words.size)
    if not n:
        return _EMPTY
    h = np.full(words.size - n + 1, n, np.uint64)
    for k in range(n):
        h = mix(h * np.uint64(_BASE) + words[k:words.size - n + 1 + k])
    return h


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """The distinct ``n``-word shingles of a text as sorted hashes."""
    return np.unique(ngram_hashes(word_hashes(text), n))
