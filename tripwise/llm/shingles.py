"""Word shingles of whole batches of texts, as hashes in NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripwise.llm.columns import scramble, text_bytes

# Bytes that belong to words: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
FACTOR = np.uint64(0x100000001B3)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in lower case, and the number of words of each text."""
    data, bounds = text_bytes(pc.utf8_lower(texts))
    inside = WORD_BYTE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    opens = bounds[:-1][bounds[:-1] < len(data)]
    first[opens] = inside[opens]  # a word never runs on into the next text
    starts = np.flatnonzero(first)
    words_before = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), np.diff(words_before)
    at = np.flatnonzero(inside)
    word = np.cumsum(first)[at] - 1
    place = at - starts[word]
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, FACTOR))
    letters = (data[at].astype(np.uint64) + np.uint64(1)) * powers[place]
    return scramble(np.add.reduceat(letters, np.flatnonzero(first[at]))), np.diff(words_before)


def shingle_hashes(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, 48-bit hash and count, ordered by text and hash.

    A text of fewer than ``words`` words has one shingle, all its words; one without words has none.
    """
    hashes, lengths = word_hashes(texts)
    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(hashes)) - (ends - lengths)[text]
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    mixed = np.zeros(len(hashes), np.uint64)
    for j in range(words):
        here = np.where(place + j < lengths[text], padded[j : j + len(hashes)], np.uint64(j))
        mixed = (mixed + here) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    whole = (place + words <= lengths[text]) | (place == 0)
    keys = (text[whole].astype(np.uint64) << np.uint64(48)) | (scramble(mixed[whole]) >> np.uint64(16))
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts
