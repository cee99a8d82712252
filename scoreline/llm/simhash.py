"""Near-duplicate documents by SimHash: fingerprints that differ in few bits.

Two fingerprints within three bits have a bit pattern between them that one
reaches by flipping at most one of its bits and the other by flipping at most
two.  So every distinct fingerprint sends itself, all its variants with one bit
flipped, and those with two flipped bits in one half of the word to the
shuffle.  The half depends on the parity of the fingerprint: two fingerprints
that differ in three bits have unlike parity, and two of the three bits lie in
the same half, so exactly one of both flips them.  That makes 561 variants
instead of 2,081 and misses no pair.

In a group that shares a variant, every member is linked to one that is at
most one flip away; two members that need two flips each are linked in another
group if they are close enough.  So links grow with the members, not with
their pairs, and copies of a text count once.

A missing text or one without words has fingerprint zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scoreline.llm.components import components
from scoreline.llm.words import parts
from scoreline.plans.common import materialize

#: Bits in which linked fingerprints may differ.
MAX_DISTANCE = 3
SHINGLE_WORDS = 3
SEED = 42


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


#: Bits to flip: none, each single one, each pair in the lower half, each pair in the upper half.
_FLIPS = [0, *(_signed(1 << k) for k in range(64)),
          *(_signed(1 << a | 1 << b) for half in (range(32), range(32, 64)) for a, b in combinations(half, 2))]
_FEW, _PAIRS = range(65), (len(_FLIPS) - 65) // 2


def _shingle_hashes(text: str | None, words: int) -> list[int]:
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(found) <= words:
        return [xxh64_intdigest(b" ".join(found), SEED)] if found else []
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found])
    starts = [0, *ends[:-words].tolist()]
    return [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (ends[words - 1:] - 1).tolist())]


#: Shingles whose bits are counted at once, which bounds a task's memory.
AT_ONCE = 200_000


def _bit_counts(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set in the runs of hashes that begin at ``starts``."""
    total = np.zeros((len(starts), 64), np.int64)
    for first in range(0, len(hashes), AT_ONCE):
        some = hashes[first:first + AT_ONCE]
        bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        begun = np.searchsorted(starts, [first, first + len(some) - 1], side="right")
        runs = np.arange(begun[0] - 1, begun[1])
        total[runs] += np.add.reduceat(bits, np.maximum(starts[runs] - first, 0), axis=0, dtype=np.int64)
    return total


def _fold(hashes: list[int], sizes: list[int]) -> np.ndarray:
    """A fingerprint for each run of ``sizes`` hashes: the bits set in over half of them."""
    out, sizes = np.zeros(len(sizes), np.uint64), np.array(sizes)
    some = np.flatnonzero(sizes)
    if some.size:
        counts = _bit_counts(np.array(hashes, np.uint64), (np.cumsum(sizes) - sizes)[some])
        most = np.packbits(2 * counts > sizes[some, None], axis=1, bitorder="little")
        out[some] = most.view(np.uint64).ravel()
    return out


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text's word shingles, as a signed long."""

    def fold(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for some in parts(texts):
                found = [_shingle_hashes(text.as_py(), words) for text in some]
                yield pa.array(_fold(list(chain.from_iterable(found)), [len(own) for own in found]).view(np.int64))

    return F.arrow_udf(fold, "long")(text)


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the distinct longs of column ``fingerprint`` that are at most three bits apart."""
    own = F.col("fingerprint")
    lower, upper = ([*_FEW, *range(first, first + _PAIRS)] for first in (65, 65 + _PAIRS))
    # A small table makes many variants, so it is dealt out to all tasks first.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    flips = fingerprints.repartition(tasks, "fingerprint").select(own, F.explode(
        F.when(F.bit_count(own) % 2 == 0, F.lit(lower)).otherwise(F.lit(upper))).alias("flip"))
    # Rows travel as the fingerprint and the number of its flip, which compress well, and not as the variant.
    variant = own.bitwiseXOR(F.get(F.lit(_FLIPS), F.col("flip")))
    variants = flips.repartition(tasks, variant).withColumn("variant", variant)
    close = F.when(F.col("flip") < len(_FEW), own)
    return (
        variants.withColumn("centre", F.min(close).over(Window.partitionBy("variant")))
        .where((F.col("centre") != own) & (F.bit_count(own.bitwiseXOR(F.col("centre"))) <= MAX_DISTANCE))
        .select(F.col("centre").alias("a"), own.alias("b"))
    )


def _rooted(rows: DataFrame) -> DataFrame:
    """``fingerprint, first, root`` for the distinct fingerprints of ``key, fingerprint``; ``first`` is their least key."""
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("key").alias("first")), "fingerprints")
    roots = components(near_links(distinct)).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          words: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's ``key``, its fingerprint as a long, and ``component_id``.

    That is the smallest key among all documents linked to it directly or
    through others, itself included; missing keys don't count.
    """
    rows = materialize(documents.select(F.col(key).alias("key"), fingerprint(F.col(text), words).alias("fingerprint")),
                       "simhash")
    rooted = _rooted(rows)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(classes, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def one_of_each_group(documents: DataFrame, key: str = "doc_id", text: str = "text",
                      words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest key, a missing key last.

    Texts pass through Python once, for their fingerprints.  The rows that stay are told by key and by a hash of the text.
    """
    own = F.xxhash64(text)
    rows = materialize(documents.select(F.col(key).alias("key"), fingerprint(F.col(text), words).alias("fingerprint"),
                                        own.alias("text_key")), "simhash")
    best = F.min(F.struct(F.col("key").isNull().alias("missing"), "key", "text_key"))
    of_print = rows.groupBy("fingerprint").agg(best.alias("best"))
    kept = materialize(
        _rooted(rows).join(of_print, "fingerprint").groupBy("root").agg(F.min("best").alias("best"))
        .select(F.col("best.key").alias("kept_key"), F.col("best.text_key").alias("kept_text")), "kept-documents")
    marked = documents.select(F.struct("*").alias("row"), F.col(key).alias("key"), own.alias("text_key"))
    return (
        marked.join(kept, F.col("key").eqNullSafe(F.col("kept_key")) & (F.col("text_key") == F.col("kept_text")), "left_semi")
        .dropDuplicates(["key", "text_key"]).select("row.*")
    )


def near_duplicate_report(documents: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents, with fingerprints as 16 hexadecimal digits."""
    return near_duplicate_groups(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
