"""Words of many texts at once, as 64-bit hashes, straight from their UTF-8 bytes.

A word is a run of letters, digits and characters outside ASCII; A-Z count as
a-z.  All bytes of a character outside ASCII are above 127, so bytes suffice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Lower-case byte of each byte of a word, 0 for bytes between words.
_LOWER = np.zeros(256, np.uint8)
for _first, _last, _to in ((0x30, 0x39, 0x30), (0x41, 0x5A, 0x61), (0x61, 0x7A, 0x61), (0x80, 0xFF, 0x80)):
    _LOWER[_first:_last + 1] = np.arange(_to, _to + _last - _first + 1)
#: The same for words that end at white space alone and keep their case: a value of its own for every other byte.
BETWEEN_SPACES = np.zeros(256, np.uint8)
BETWEEN_SPACES[[byte for byte in range(256) if not bytes([byte]).isspace()]] = np.arange(1, 251)
#: Words hashed, and bytes of text handled, at once, which bounds a task's memory.
AT_ONCE, BYTES_AT_ONCE = 100_000, 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def parts(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of a few megabytes; a longer text has a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield texts.slice(start, end - start)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts and the last ends; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(data: np.ndarray, breaks: np.ndarray, letters: np.ndarray = _LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word and the number of words before each break; no word spans a break.

    ``breaks`` are ascending positions in ``data`` that include its end.  ``letters`` has a value for each byte, 0 for
    those between words.
    """
    lower = letters[data]
    inside = np.append(lower > 0, False)
    before = np.concatenate([[False], inside[:-1]])
    before[breaks] = False
    starts = np.flatnonzero(inside & ~before)
    hashes = np.empty(len(starts), np.uint64)
    for k in range(0, len(starts), AT_ONCE):
        own = starts[k:k + AT_ONCE]
        end = starts[k + AT_ONCE] if k + AT_ONCE < len(starts) else len(lower)
        sizes = np.diff(own, append=end)
        place = np.arange(end - own[0]) - np.repeat(own - own[0], sizes)
        powers = np.cumprod(np.full(int(sizes.max()), 0x9E3779B97F4A7C15, np.uint64))
        hashes[k:k + AT_ONCE] = mix(np.add.reduceat(lower[own[0]:end] * powers[place], own - own[0]))
    return hashes, np.searchsorted(starts, breaks)


def ngram_hashes(words: np.ndarray, n: int, at: np.ndarray | None = None) -> np.ndarray:
    """Hash of the ``n`` words from each position on, as far as there are so many, or from the positions ``at`` alone."""
    count = max(0, len(words) - n + 1) if at is None else len(at)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + (words[k:k + count] if at is None else words[at + k])
    return mix(total)


def winnowed(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """For each position in ``at``, that of the smallest of the ``n`` hashes from there on; among equal ones the last."""
    best, place = hashes[at].copy(), at.copy()
    for k in range(1, n):
        smaller = hashes[at + k] <= best
        best = np.where(smaller, hashes[at + k], best)
        place = np.where(smaller, at + k, place)
    return place
