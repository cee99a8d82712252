"""Align the tokens of two tokenizers and count which pairs of ids cover the same text.

Each text is encoded twice, by byte-level BPE (side A) and by a sentence-piece
model (side B).  Two tokens are linked where their byte ranges overlap.  How
often a pair of ids is linked in the whole corpus tells which A ids an id of
side B usually stands for.

The pairs of all documents don't fit into memory, so they are counted outside
it.  Texts are taken a few megabytes at a time; the pair-document records of
each such slice are sorted by B id, then A id, and kept as runs, one for each
radix of the B id, compressed with zstd.  A task merges its runs with a heap,
which counts each pair once before anything is shuffled.  As all pairs of a B id
come one after another, so do the counts from which its highest is taken.
Finally the counts return to the slices, whose runs are read once more to add
them up by document.

What travels are pairs and counts of a slice and not of a document, so a pair
that nearly every document has costs each slice one row.

A text that is missing, empty, or not given back exactly by both tokenizers, has
no tokens.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import cached_property
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from scoreline.llm.words import parts
from scoreline.plans.common import materialize

#: Parts into which B ids are dealt by their lowest bits, and slices whose runs are merged at once.
RADIXES, MERGED = 16, 32
#: Slices that a task holds at once while it writes or reads them.
HELD = 8
COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_RECORD = np.dtype([("pair", "<i8"), ("document", "<i4"), ("links", "<i4")])


class TokenizerPair:
    """Both tokenizers, built where they are used, as only their files' contents travel."""

    def __init__(self, ranks_path: str, model_path: str):
        self.ranks = read_ranks(ranks_path)
        with open(model_path, "rb") as model:
            self.model = model.read()

    @cached_property
    def encoders(self) -> tuple:
        byte_level = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return byte_level.encode_ordinary, self.pieces.encode

    @cached_property
    def pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def tokens(self) -> tuple[list[bytes], list[bytes]]:
        """The bytes of every id of either side."""
        side_a = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            side_a[rank] = token
        texts = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        return side_a, [bytes([int(text[3:5], 16)]) if self.pieces.is_byte(k) else text.replace("▁", " ").encode()
                        for k, text in enumerate(texts)]

    @cached_property
    def sizes(self) -> list[np.ndarray]:
        return [np.array([len(token) for token in side]) for side in self.tokens]

    @cached_property
    def printed(self) -> np.ndarray:
        """Every id in decimal, followed by a comma, a bar or a semicolon: a row for each of these."""
        ids = range(max(map(len, self.tokens)))
        return np.array([[f"{k}{mark}" for k in ids] for mark in ",|;"], object)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        if not text:
            return [], []
        whole = " " + text
        ids = [encode(own) for encode, own in zip(self.encoders, (whole, text))]
        same = all(b"".join(map(tokens.__getitem__, own)) == whole.encode() for tokens, own in zip(self.tokens, ids))
        return tuple(ids) if same else ([], [])


def _aligned(texts: pa.Array, pair: TokenizerPair) -> tuple[list[pa.Array], np.ndarray]:
    """Per text ``n_a, n_b, n_groups, n_links, groups``, and the pair-document records of all, by B id, then A id."""
    encoded = [pair.encode(text.as_py()) for text in texts]
    counts = [np.array([len(ids[side]) for ids in encoded]) for side in (0, 1)]
    a, b = (np.fromiter((x for ids in encoded for x in ids[side]), np.int64, int(counts[side].sum())) for side in (0, 1))
    # Both sides of a text have the same bytes, so places can be counted through all texts.
    ends_a, ends_b = np.cumsum(pair.sizes[0][a]), np.cumsum(pair.sizes[1][b])
    last = np.cumsum(counts[0])
    text_ends = np.concatenate([[0], ends_a])[last]
    # Between two neighbouring ends of either side lies exactly one linked pair of tokens.
    ends, cuts = np.union1d(ends_a, ends_b), np.intersect1d(ends_a, ends_b, assume_unique=True)
    of_link, of_group = np.searchsorted(text_ends, ends), np.searchsorted(text_ends, cuts)
    linked = b[np.searchsorted(ends_b, ends)] << 32 | a[np.searchsorted(ends_a, ends)]
    order = np.argsort(linked, kind="stable")
    linked, document = linked[order], of_link[order]
    new = np.flatnonzero((np.diff(linked, prepend=-1) != 0) | (np.diff(document, prepend=-1) != 0))
    records = np.empty(len(new), _RECORD)
    records["pair"], records["document"], records["links"] = linked[new], document[new], np.diff(new, append=len(linked))
    groups = _groups(a, b, np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b), pair.printed)
    stops = np.cumsum(counts[0] + counts[1]).tolist()
    digests = [sha256("".join(groups[start:stop])[:-1].encode()).hexdigest() if stop > start else ""
               for start, stop in zip([0, *stops], stops)]
    number = lambda of: pa.array(np.bincount(of, minlength=len(texts)), pa.int64())
    return [*map(pa.array, counts), number(of_group), number(of_link), pa.array(digests, pa.string())], records


def _groups(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, printed: np.ndarray) -> list[str]:
    """The ids in decimal, those of side A before those of side B in each group, with the mark that follows each."""
    closes = lambda group: np.diff(group, append=-1) != 0
    texts = np.concatenate([printed[closes(group_a) * 1, a], printed[closes(group_b) * 2, b]])
    return texts[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")].tolist()


def _read(run: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(run), _RECORD)


def _totals(run: bytes) -> Iterator[tuple[int, int]]:
    """Each pair in a run and how many links it has there."""
    records = _read(run)
    new = np.flatnonzero(np.diff(records["pair"], prepend=-1))
    return zip(records["pair"][new].tolist(), np.add.reduceat(records["links"], new, dtype=np.int64).tolist() if len(new) else ())


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each pair over the runs of up to ``MERGED`` slices at once, one radix after another."""
    for batch in batches:
        for start in range(0, len(batch), MERGED):
            slices = batch.column("runs").slice(start, MERGED).to_pylist()
            for runs in zip(*slices):
                merged = groupby(heapq.merge(*map(_totals, runs)), key=lambda counted: counted[0])
                counted = [(pair, sum(links for _, links in same)) for pair, same in merged]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([pair for pair, _ in counted], pa.int64()), pa.array([n for _, n in counted], pa.int64())],
                    ["pair", "links"])


def _add_up(own: pa.Table, counted: pa.Table) -> pa.Table:
    """The documents of a slice, with the links whose count is the highest of their B id, and the counts of all links."""
    documents = own.column("documents").combine_chunks().flatten()
    best, total = np.zeros((2, len(documents)), np.int64)
    pair, count, highest = (counted.column(name).to_numpy() for name in ("pair", "count", "best"))
    order = np.argsort(pair)
    for run in own.column("runs")[0].as_py():
        records = _read(run)
        if len(records):
            at = order[np.searchsorted(pair, records["pair"], sorter=order)]
            np.add.at(total, records["document"], records["links"] * count[at])
            np.add.at(best, records["document"], records["links"] * highest[at])
    names = [documents.type.field(k).name for k in range(documents.type.num_fields)]
    return pa.Table.from_arrays([*documents.flatten(), pa.array(best), pa.array(total)], [*names, "n_best", "count_sum"])


def _slices(documents: DataFrame, pair: TokenizerPair, text: str, keep: Sequence[str]) -> DataFrame:
    """``slice, documents, pairs, runs``: a row for every few megabytes of text."""
    shared = documents.sparkSession.sparkContext.broadcast(pair)
    rows = documents.select(F.struct(*keep).alias("document"), F.col(text).alias("text"))
    kind = rows.schema["document"].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            done = 0
            for texts in parts(batch.column("text")):
                columns, records = _aligned(texts, shared.value)
                own = pa.StructArray.from_arrays(
                    [batch.column("document").slice(done, len(texts)), *columns],
                    ["document", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
                radix = (records["pair"] >> 32) % RADIXES
                runs = [zstandard.compress(records[radix == k].tobytes()) for k in range(RADIXES)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
                     pa.array([np.unique(records["pair"])], pa.list_(pa.int64())), pa.array([runs], pa.list_(pa.binary()))],
                    ["slice", "documents", "pairs", "runs"])
                done, number = done + len(texts), number + 1

    return rows.mapInArrow(
        align, f"slice long, documents array<struct<document {kind}, {COUNTS}>>, pairs array<long>, runs array<binary>")


def align_tokens(documents: DataFrame, pair: TokenizerPair, text: str = "text", keep: Sequence[str] = ("*",)) -> DataFrame:
    """``document``, the row as it came or the columns to ``keep`` of it, and how its tokens fit together.

    ``n_a`` and ``n_b`` count the tokens of each side, ``n_groups`` the shortest stretches in which tokens of both sides
    start and end together, and ``n_links`` the overlapping pairs of tokens.  ``groups_sha256`` is a digest of the ids by
    group.  ``n_best`` counts the links whose pair is the most frequent one of its B id in all documents, ties included,
    and ``count_sum`` adds up how often the pairs of all links occur there.
    """
    slices = materialize(_slices(documents, pair, text, keep), "token-runs", group_rows=HELD)
    side_b = F.shiftright("pair", 32)
    counts = slices.select("runs").mapInArrow(_merge, "pair long, links long").groupBy("pair").agg(
        F.sum("links").alias("count"))
    counts = materialize(counts, "pair-counts")
    highest = counts.groupBy(side_b.alias("b")).agg(F.max("count").alias("highest"))
    rated = counts.join(highest, side_b == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    returned = slices.select(F.col("slice").alias("of"), F.explode("pairs").alias("pair")).join(rated, "pair")
    # Slices meet their counts one at a time, however many a task has.
    kind = slices.select(F.col("documents.document").getItem(0).alias("document")).schema["document"].dataType.simpleString()
    return slices.select("slice", "documents", "runs").groupBy("slice").cogroup(returned.groupBy("of")).applyInArrow(
        _add_up, f"document {kind}, {COUNTS}, n_best long, count_sum long")


def alignment_report(documents: DataFrame, pair: TokenizerPair) -> DataFrame:
    """The alignment of every document by its id."""
    return align_tokens(documents, pair, keep=["doc_id"]).select("document.doc_id", "*").drop("document")
