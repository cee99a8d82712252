"""Find benchmark passages in training documents by winnowing.

Of every six neighbouring runs of five words the one with the smallest hash is
kept, on both sides by the same rule.  Ten equal words hold six such runs, so
any span of ten or more words that a document shares with a benchmark item
shares a kept run too.  Only kept runs that the benchmark has are extended: to
the windows of ten words that chose them.  Both sides are joined on the hashes
of the run and of the window around it, so a phrase that very many texts and
items have in common costs each text a row and not each pair.  Windows that
overlap add up to the whole passage.  An item of fewer than ten words has to
occur whole, and is looked up by the hash of all its words.

Runs of the documents that no item can have are dropped before the shuffle by a
bitmap of the items' hashes.  Its size is fixed; a larger benchmark lets more
runs pass, and the join sorts them out.

Missing texts have no words.  Copies of a text are searched once each and
joined once; repeated items count by their distinct ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.words import ngram_hashes, parts, utf8, winnowed, word_hashes
from scoreline.plans.common import materialize

#: Words that must agree in a row, and words in a run that is hashed.
WINDOW, RUN = 10, 5
BITMAP_BITS = 22

_WINDOWS = "n_words long, windows array<struct<size int, run long, window long, at int>>"
_SAME = ["size", "run", "window"]


def _windows(texts: pa.Array, short: list[int] | None, passes: Callable[[np.ndarray], np.ndarray]) -> pa.Array:
    """Number of words and the windows of each text, those with a kept run that ``passes`` lets through.

    ``short``: sizes under ten to hash at every position; None: texts are
    benchmark items, of which those under ten words are hashed whole.
    """
    data, breaks = utf8(texts)
    words, first = word_hashes(data, breaks)
    counts, end = np.diff(first), np.repeat(first[1:], np.diff(first))
    every = np.arange(len(words))
    found = [(every[:0], every[:0], words[:0], words[:0])]
    at = every[every + WINDOW <= end]
    if len(at):
        runs = ngram_hashes(words, RUN)
        runs = runs[winnowed(runs, at, WINDOW - RUN + 1)]
        some = passes(runs)
        found.append((at[some], np.full(int(some.sum()), WINDOW), runs[some], ngram_hashes(words, WINDOW, at[some])))
    for size in range(1, WINDOW) if short is None else short:
        at = first[:-1][counts == size] if short is None else every[every + size <= end]
        hashes = ngram_hashes(words, size, at)
        some = passes(hashes)
        found.append((at[some], np.full(int(some.sum()), size), hashes[some], hashes[some]))
    at, size, run, window = map(np.concatenate, zip(*found))
    order = np.argsort(at, kind="stable")
    text = np.searchsorted(first, at[order], side="right") - 1
    rows = pa.StructArray.from_arrays(
        [pa.array(size[order], pa.int32()), pa.array(run[order].view(np.int64)), pa.array(window[order].view(np.int64)),
         pa.array(at[order] - first[text], pa.int32())], [*_SAME, "at"])
    owned = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.ListArray.from_arrays(owned, rows)],
                                      ["n_words", "windows"])


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """The windows to look for, ``size, run, window``, each with its ``items``: their ids as sorted strings."""

    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for some in parts(texts):
                yield _windows(some, None, lambda hashes: np.ones(len(hashes), bool))

    windows = benchmark.select(F.col(item).cast("string").alias("item"), F.inline(F.arrow_udf(cut, _WINDOWS)(text)["windows"]))
    return windows.groupBy(*_SAME).agg(F.sort_array(F.collect_set("item")).alias("items"))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """For each document its ``keep`` columns, ``n_words``, ``n_hit`` words inside benchmark windows, and ``items``.

    ``items`` are the distinct ids, as sorted strings, of the items with such windows; ``text_key``, the SHA-256 of
    the text, is equal for copies and null for a missing text.
    """
    wanted = materialize(benchmark_windows(benchmark), "benchmark-windows")
    slots = F.shiftrightunsigned("run", 64 - BITMAP_BITS)
    present = np.zeros(1 << BITMAP_BITS, bool)
    present[wanted.select(slots.alias("slot")).distinct().toPandas()["slot"]] = True
    short = [row["size"] for row in wanted.where(F.col("size") < WINDOW).select("size").distinct().collect()]
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(present))

    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = np.unpackbits(shared.value).view(bool)
        for texts in batches:
            for some in parts(texts):
                yield _windows(some, short, lambda hashes: known[_slot(hashes)])

    scanned = materialize(
        documents.select(*(F.col(c).alias(f"keep_{c}") for c in keep), F.sha2("text", 256).alias("text_key"),
                         F.arrow_udf(cut, _WINDOWS)("text").alias("found"))
        .select("*", "found.n_words", "found.windows").drop("found"), "document-windows")
    windows = scanned.where(F.size("windows") > 0).select("text_key", F.inline("windows")).distinct()
    hits = materialize(windows.join(wanted, _SAME).select("text_key", "at", "size", "items"), "hits")
    words = (hits.select("text_key", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("word")).distinct()
             .groupBy("text_key").agg(F.count("*").alias("n_hit")))
    items = hits.groupBy("text_key").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    # Written, so that the join can split the copies of a frequent text among tasks.
    found = materialize(words.join(items, "text_key"), "texts-with-hits")
    return (
        scanned.drop("windows").join(found, "text_key", "left")
        .select(*(F.col(f"keep_{c}").alias(c) for c in keep), "text_key", "n_words",
                F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document how many of its words are benchmark text, and a digest of the items they come from."""
    return benchmark_overlaps(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no window of words with the benchmark."""
    found = benchmark_overlaps(documents, benchmark, keep=()).where("n_hit > 0").select("text_key").distinct()
    rows = documents.select(F.struct("*").alias("row"))
    return rows.join(found, F.sha2("row.text", 256) == F.col("text_key"), "left_anti").select("row.*")
