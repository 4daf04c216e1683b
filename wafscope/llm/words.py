"""Hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = [0x20, *range(0x09, 0x0E)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_IS_SPACE = np.isin(np.arange(256), _SPACES)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64, out=factors)


def _range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, with A-Z in lower case: polynomials in the bytes, taken from running sums."""
    sums = _powers(_BASE, len(data))
    sums[1:] = _BYTE_VALUES[data] * sums[:-1]
    sums[0] = 0
    np.cumsum(sums, dtype=np.uint64, out=sums)
    found = sums[ends] - sums[starts]
    del sums
    return mix(found * _powers(_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))


def _word_ranges(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes, the starts and ends of words in them, and the position of each word's text."""
    data = np.frombuffer(b" ".join([*texts, b" "]), np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return data, edges[::2], edges[1::2], np.searchsorted(text_ends, edges[::2], side="right")


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and the position of each word's text.

    Words are runs of bytes other than space and 0x09 to 0x0D, with A-Z in lower case.
    """
    data, starts, ends, text = _word_ranges(texts)
    return _range_hashes(data, starts, ends), text


def word_parts(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word as a position in a list of distinct words, each word's text, and the distinct words' parts.

    Parts are the hash of the whole word and of each run of ``size`` bytes in it.
    They come as one array with the position of each distinct word's first part.
    """
    data, starts, ends, text = _word_ranges(texts)
    hashes = _range_hashes(data, starts, ends)
    distinct, first, words = np.unique(hashes, return_index=True, return_inverse=True)
    runs = np.maximum(ends[first] - starts[first] - size + 1, 0)
    begins = np.concatenate([[0], np.cumsum(runs + 1)]).astype(np.int64)
    owner = np.repeat(np.arange(len(distinct)), runs + 1)
    at = starts[first][owner] + np.arange(len(owner)) - begins[owner] - 1
    whole = np.arange(len(owner)) == begins[owner]
    parts = _range_hashes(data, np.where(whole, 0, at), np.where(whole, 0, at + size))
    return words, text, np.where(whole, distinct[owner], parts), begins[:-1]


def shingles(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``words`` successive words in each text, sorted by text and hash, with each one's text.

    A text of fewer words has its whole sequence as one shingle, one without words none.
    """
    hashes, text = word_hashes(texts)
    counts = np.bincount(text, minlength=len(texts))
    first = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype(np.int64)
    left = (first + counts)[text] - np.arange(len(text))
    short = counts < words
    begins = np.flatnonzero((left >= words) | (short[text] & (left == counts[text])))
    value = np.zeros(len(begins), np.uint64)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    for i in range(words):
        value = value * np.uint64(_BASE) + np.where(left[begins] > i, padded[begins + i], np.uint64(i + 1))
    value, text = mix(value), text[begins]
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.concatenate([[True], (value[1:] != value[:-1]) | (text[1:] != text[:-1])])[:len(value)]
    return value[new], text[new]
