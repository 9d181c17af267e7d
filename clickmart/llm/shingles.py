"""Hashes of the words and word shingles of many texts at once.

A batch of texts is one array of bytes. A word's hash is a sum of byte codes
times powers of an odd number, so it is the difference of two running sums,
shifted back by the inverse power; no text or word becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BYTES_AT_ONCE = 1 << 21
BASE = 0x9E3779B97F4A7C15
JOIN = 0xD6E8FEB86659FD93

BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
BYTE_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(values: np.ndarray) -> np.ndarray:
    """A permutation of 64-bit numbers that spreads nearby ones."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(JOIN)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(BASE)
    return values ^ (values >> np.uint64(32))


def powers(of: int, count: int) -> np.ndarray:
    found = np.full(count, of % (1 << 64), np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


def slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) for a few megabytes of texts at a time; a null text is empty, a long one whole."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.array([], np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BYTES_AT_ONCE, "right")) - 1)
        yield data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, A-Z read as a-z, and how many words each text has. White space parts words."""
    if not len(data):
        return np.array([], np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~IS_SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside & (border[:-1] | np.concatenate([[True], ~inside[:-1]])))
    ends = np.flatnonzero(inside & (border[1:] | np.concatenate([~inside[1:], [True]]))) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(pow(BASE, -1, 1 << 64), len(data))[starts]
    return mixed(hashes), np.diff(np.searchsorted(starts, offsets))


def shingle_hashes(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashes, counts) for some texts at a time: the distinct shingles of `size` words of each, in order of hash.

    A text of fewer words has its whole sequence as one shingle, one without words has none.
    """
    for data, offsets in slices(texts):
        words, n_words = word_hashes(data, offsets)
        factors = powers(JOIN, size)
        padded = np.concatenate([words, np.zeros(size - 1, np.uint64)])
        whole = sum(padded[i : i + len(words)] * factors[i] for i in range(size))
        first = np.cumsum(n_words) - n_words
        counts = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
        for text in np.flatnonzero((n_words > 0) & (n_words < size)):
            n = n_words[text]
            whole[first[text]] = (words[first[text] : first[text] + n] * factors[:n]).sum(dtype=np.uint64) + np.uint64(n)
        whole, found = mixed(whole), []
        for start, count in zip(first.tolist(), counts.tolist()):
            found.append(np.unique(whole[start : start + count]))
        yield np.concatenate([np.array([], np.uint64), *found]), np.array([len(x) for x in found], np.int64)
