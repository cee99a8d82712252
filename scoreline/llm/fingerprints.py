"""Document fingerprints that add up: a multiset hash of paragraphs.

Each paragraph, a line that isn't blank, is hashed to a wide vector, and the
fingerprint of a document is their sum.  So the order of paragraphs doesn't
matter, repeated ones count, and adding or removing a paragraph adds or
subtracts its vector without the rest of the text.

The vector has two parts.  Eight lanes modulo 2**64 identify the paragraph:
fingerprints are equal only if the paragraphs are, but for a chance too small to
matter unless someone searches for a collision.  256 lanes modulo 2**32
count the paragraph's runs of three words, each with a sign in a lane of its
own; the angle between two such sums tells how much text both documents share,
to about 0.06.

A missing or blank text has the fingerprint of no paragraphs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType
from xxhash import xxh3_128_digest

from scoreline.llm.words import mix, ngram_hashes, parts, utf8, word_hashes

IDENTITY_LANES, CONTENT_LANES = 8, 256
#: Words in a run; a paragraph with fewer is one run.
RUN = 3
#: Fingerprints handled at once, which bounds a task's memory where texts are short.
ROWS_AT_ONCE = 1000
SIZE = 8 * IDENTITY_LANES + 4 * CONTENT_LANES


def _content(data: np.ndarray, starts: np.ndarray, lines: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Signed counts of the runs of words in each text; a run lies within one line."""
    words, first = word_hashes(data, np.append(lines, len(data)))
    counts = np.diff(first)
    at = np.arange(len(words))
    end = np.repeat(first[1:], counts)
    runs = [(at[at + RUN <= end], RUN), *((first[:-1][counts == size], size) for size in range(1, RUN))]
    keys = [ngram_hashes(words, size)[own] for own, size in runs if len(own)]
    if not keys:
        return np.zeros((texts, CONTENT_LANES), np.uint32)
    place = np.concatenate([own for own, _ in runs if len(own)])
    key = np.concatenate(keys)
    text = owner[np.searchsorted(first, place, side="right") - 1]
    lane = text * CONTENT_LANES + (key % np.uint64(CONTENT_LANES)).astype(np.int64)
    sign = 1.0 - 2.0 * (key >> np.uint64(63))
    total = np.bincount(lane, weights=sign, minlength=texts * CONTENT_LANES)
    return total.astype(np.int64).astype(np.uint32).reshape(texts, CONTENT_LANES)


def _identity(data: np.ndarray, lines: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    raw, ends = data.tobytes(), np.append(lines[1:], len(data)).tolist()
    found = [(k, line) for k, start, end in zip(owner.tolist(), lines.tolist(), ends)
             if (line := raw[start:end].strip())]
    out = np.zeros((texts, IDENTITY_LANES), np.uint64)
    if found:
        halves = np.frombuffer(b"".join(xxh3_128_digest(line) for _, line in found), np.uint64).reshape(-1, 2)
        lanes = np.arange(1, IDENTITY_LANES + 1, dtype=np.uint64)
        vectors = mix(halves[:, :1] + mix(halves[:, 1:] + lanes) * lanes)
        text = np.array([k for k, _ in found])
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        out[text[starts]] = np.add.reduceat(vectors, starts, axis=0)
    return out


def _fingerprints(texts: pa.Array) -> pa.Array:
    data, breaks = utf8(texts)
    lines = np.unique(np.concatenate([breaks[:-1], np.flatnonzero(data == 10) + 1]))
    lines = lines[lines < len(data)]
    owner = np.searchsorted(breaks, lines, side="right") - 1
    rows = np.hstack([_identity(data, lines, owner, len(texts)).view(np.uint8),
                      _content(data, breaks, lines, owner, len(texts)).view(np.uint8)])
    return _binary(rows)


def _binary(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * SIZE
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows.tobytes())])


def _lanes(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(b"".join(fingerprints.fill_null(bytes(SIZE)).to_pylist()), np.uint8).reshape(-1, SIZE)
    cut = 8 * IDENTITY_LANES
    return rows[:, :cut].copy().view(np.uint64), rows[:, cut:].copy().view(np.uint32)


def _few(rows: pa.Array) -> Iterator[pa.Array]:
    for start in range(0, max(len(rows), 1), ROWS_AT_ONCE):
        yield rows.slice(start, ROWS_AT_ONCE)


@F.arrow_udf(BinaryType())
def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Fingerprint of a text."""
    for texts in batches:
        for part in parts(texts):
            yield from map(_fingerprints, _few(part))


def _combine(a: pa.Array, b: pa.Array, sign: int) -> pa.Array:
    sums = [x + y if sign > 0 else x - y for x, y in zip(_lanes(a), _lanes(b))]
    return _binary(np.hstack([x.view(np.uint8) for x in sums]))


@F.arrow_udf(BinaryType())
def insert(whole: pa.Array, part: pa.Array) -> pa.Array:
    """Fingerprint after the paragraphs of ``part`` were added."""
    return _combine(whole, part, 1)


@F.arrow_udf(BinaryType())
def remove(whole: pa.Array, part: pa.Array) -> pa.Array:
    """Fingerprint after the paragraphs of ``part`` were taken away."""
    return _combine(whole, part, -1)


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    (own, content), (other, others) = _lanes(a), _lanes(b)
    x, y = content.view(np.int32).astype(np.float64), others.view(np.int32).astype(np.float64)
    norm = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = np.divide((x * y).sum(axis=1), norm, out=np.zeros(len(x)), where=norm > 0)
    return pa.array(np.where((own == other).all(axis=1), 1.0, np.clip(cosine, 0.0, 1.0)))


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of text that two fingerprints have in common, from 0 to 1; 1 if they are equal."""
    return pa.concat_arrays(list(map(_likeness, _few(a), _few(b))))


def readable(value: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.lower(F.hex(value))
