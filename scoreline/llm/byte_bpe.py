"""Byte-level BPE: texts to token ids and back, exactly as the rank file defines them.

A text is split by a pattern; every piece is merged separately.  Pieces not
seen before go into padded matrices, one per length class, one row per piece.
In each round every row merges its leftmost pair of lowest rank.  Pair ranks
come from an open-addressing hash table in numpy, finished rows leave the
matrix, and the merged columns are compacted, so a round costs one pass over
what is still unfinished.

A missing text stays missing; an empty text has no ids.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.words import parts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Rank of a pair that does not merge.
NO_MERGE = np.int32(2**31 - 1)
#: Pieces of up to this many bytes are merged in matrices; longer ones, such as
#: a long run of one letter, by the same rule with a priority queue, whose cost
#: grows almost linearly with the length.
LONGEST_ROW = 128
#: Characters of text encoded at once, and of words whose ids a worker remembers.
AT_ONCE, REMEMBERED = 500_000, 3_000_000


#: A space between other white space, whose piece depends on what surrounds it.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")


def _words(text: str) -> list[str | tuple[str]]:
    """The text cut before spaces where a piece always starts, without those spaces.

    No piece has a space before a later word in it, so words can be split into
    pieces one by one and their ids remembered.  The first word, which follows
    no space, comes as a tuple.
    """
    words = _WORD_START.split(text) if _INNER_SPACE.search(text) else text.split(" ")
    return [(words[0],), *words[1:]]


def _plain(word: str | tuple[str]) -> bool:
    """Whether the word is of letters alone, with its space: one piece, as most words are."""
    return isinstance(word, str) and word.isalpha()


def _grouped(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size > AT_ONCE:
            yield group
            group, size = [], 0
    yield group


class PairTable:
    """Token pair -> merged token, as a hash table with linear probing."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        """``pairs``: distinct keys ``left << 32 | right``; ``merged``: the ids they merge to."""
        self.bits = max(4, int(2 * len(pairs)).bit_length() + 1)
        self.keys = np.full(1 << self.bits, np.uint64(2**64 - 1))
        self.ids = np.full(1 << self.bits, NO_MERGE)
        slots, waiting = self._slots(pairs), np.arange(len(pairs))
        while waiting.size:
            at = slots[waiting]
            free = self.keys[at] == np.uint64(2**64 - 1)
            _, first = np.unique(at[free], return_index=True)
            placed = waiting[free][first]
            self.keys[slots[placed]], self.ids[slots[placed]] = pairs[placed], merged[placed]
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            taken = self.keys[slots[waiting]] != pairs[waiting]
            slots[waiting[taken]] = (slots[waiting[taken]] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id each pair merges to, or ``NO_MERGE``; a negative id is padding."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(2**32 - 1)
        slots = self._slots(keys)
        found, out = self.keys[slots], self.ids[slots]
        out[found != keys] = NO_MERGE
        probing = np.flatnonzero((found != keys) & (found != np.uint64(2**64 - 1)))
        while probing.size:
            slots[probing] = (slots[probing] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[probing]]
            hit = found == keys[probing]
            out[probing[hit]] = self.ids[slots[probing[hit]]]
            probing = probing[~hit & (found != np.uint64(2**64 - 1))]
        out[(left < 0) | (right < 0)] = NO_MERGE
        return out


class Vocabulary:
    """Token ranks with everything that encoding and decoding look up."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = PairTable(np.fromiter(pairs.keys(), np.uint64, len(pairs)),
                               np.fromiter(pairs.values(), np.int32, len(pairs)))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.known: dict[str | tuple[str], bytes] = {}
        self.held = 0

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes | None]:
        """Per text its ids as packed 32-bit integers."""
        for group in _grouped(texts):
            words = [_words(text) if text else [] for text in group]
            if self.held > REMEMBERED:
                self.known.clear()
                self.held = 0
            new = list(set().union(*words).difference(self.known))
            self.held += sum(map(len, new)) + len(new)
            pieces = [[" " + word] if _plain(word) else self.split(word[0] if isinstance(word, tuple) else " " + word)
                      for word in new]
            distinct = list(set().union(*pieces))
            ids = dict(zip(distinct, self.encode_pieces([piece.encode() for piece in distinct])))
            self.known.update((word, b"".join(map(ids.__getitem__, own))) for word, own in zip(new, pieces))
            for text, own in zip(group, words):
                yield None if text is None else b"".join(map(self.known.__getitem__, own))

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece."""
        out: list[bytes] = [b""] * len(pieces)
        classes: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            if piece in self.ranks:
                out[k] = np.int32(self.ranks[piece]).tobytes()
            elif len(piece) > LONGEST_ROW:
                out[k] = self._merge_long(piece)
            else:
                classes.setdefault((len(piece) - 1).bit_length(), []).append(k)
        for members in classes.values():
            for k, ids in zip(members, self._merge_rows([pieces[k] for k in members])):
                out[k] = ids
        return out

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(lengths.max())
        ids = np.full((len(pieces), width), -1, dtype=np.int32)
        ids[np.arange(width) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pairs.merge(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(pieces), width - 1)
        rows, out = np.arange(len(pieces)), [b""] * len(pieces)
        while rows.size:
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_MERGE)
            done = best == NO_MERGE
            if done.any():
                left = ids[done]
                for row, own, size in zip(rows[done].tolist(), left, (left >= 0).sum(axis=1).tolist()):
                    out[row] = own[:size].tobytes()
                rows, ids, ranks, at, best = rows[~done], ids[~done], ranks[~done], at[~done], best[~done]
                if not rows.size:
                    break
            # Every row left loses one element, so both matrices stay rectangular.
            line = np.arange(len(rows))
            ids[line, at] = best
            keep = np.ones(ids.shape, dtype=bool)
            keep[line, at + 1] = False
            ids = ids[keep].reshape(len(rows), -1)
            keep = np.ones(ranks.shape, dtype=bool)
            keep[line, at] = False
            ranks = ranks[keep].reshape(len(rows), -1)
            for first in (at - 1, at):
                inside = (first >= 0) & (first < ranks.shape[1])
                row, column = line[inside], first[inside]
                ranks[row, column] = self.pairs.merge(ids[row, column], ids[row, column + 1])
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.merge(ids[:-1], ids[1:])
        queue = [(int(ranks[k]), int(k)) for k in np.flatnonzero(ranks != NO_MERGE)]
        heapq.heapify(queue)
        ids, ranks = ids.tolist(), [*ranks.tolist(), int(NO_MERGE)]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        while queue:
            rank, k = heapq.heappop(queue)
            if ranks[k] != rank:
                continue
            gone = after[k]
            ids[k], ids[gone], ranks[gone] = rank, -1, int(NO_MERGE)
            after[k] = after[gone]
            if after[k] < len(ids):
                before[after[k]] = k
            for left in (before[k], k):
                if left >= 0:
                    right = after[left]
                    ranks[left] = self._rank(ids[left], ids[right]) if right < len(ids) else int(NO_MERGE)
                    if ranks[left] != NO_MERGE:
                        heapq.heappush(queue, (ranks[left], left))
        return np.array([x for x in ids if x >= 0], dtype=np.int32).tobytes()

    def _rank(self, left: int, right: int) -> int:
        return self.ranks.get(self.tokens[left] + self.tokens[right], int(NO_MERGE))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: per line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _lists(packed: list[bytes | None]) -> pa.Array:
    sizes = np.array([len(x or b"") // 4 for x in packed], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    flat = pa.array(np.frombuffer(b"".join(x or b"" for x in packed), np.int32))
    missing = pa.array([x is None for x in packed], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets), flat, mask=missing)


class Tokenizer:
    """Column functions for one vocabulary, which is read once and sent to every executor."""

    def __init__(self, spark: SparkSession, path: str):
        vocabulary = Vocabulary(read_ranks(path))
        shared, tokens = map(spark.sparkContext.broadcast, (vocabulary, vocabulary.tokens))

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for some in parts(texts):
                    yield _lists(list(shared.value.encode(text.as_py() for text in some)))

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for rows in batches:
                ids, ends = rows.values.to_numpy(), rows.offsets.to_numpy().tolist()
                yield pa.array([b"".join(map(tokens.value.__getitem__, ids[start:end].tolist())) if there else None
                                for start, end, there in zip(ends, ends[1:], rows.is_valid().to_pylist())], pa.binary())

        self._encode, self._decode = F.arrow_udf(encode, "array<int>"), F.arrow_udf(decode, "binary")

    def encode(self, text: Column) -> Column:
        """Token ids of a text."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for.  An id outside the vocabulary fails the job."""
        return self._decode(ids)


def round_trip_digests(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Per document the number of its tokens and digests of the ids and of the bytes they decode to."""
    ids = documents.select("doc_id", tokenizer.encode(F.coalesce("text", F.lit(""))).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )
