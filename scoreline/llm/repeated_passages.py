"""Remove passages that an earlier document has too, by seeds and their extension.

A passage is a run of 13 words or more.  Every window of 13 words holds ten
runs of four words; the one with the smallest hash is the window's seed.  Equal
windows have equal seeds, so documents are joined on seeds, and each seed is
extended both ways to the windows around it.  A window that also starts in a
document with a smaller key is removed; windows that overlap add up to the
longest repeat.  Windows are judged on the texts as they came.

Few seeds are in more than one text, and only their windows are compared.  One
shuffle brings a seed's windows together.  A sample of the documents tells which
seeds are so frequent that they would crowd one task: their windows are
aggregated before the shuffle and joined back, with the same result.

Words are runs of characters other than ASCII white space, compared exactly.
Windows are told apart by their seed's 64-bit hash and 40 bits of their own.  A
missing text has no words.  Documents without a key stay as they are, and
nothing is removed because of them.  Documents with the same key don't remove
each other's passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm.words import BETWEEN_SPACES, ngram_hashes, parts, utf8, winnowed, word_hashes
from scoreline.plans.common import materialize

#: Words in a window and in a seed, and bytes kept of a window's hash.
WINDOW, SEED, HASH_BYTES = 13, 4, 5
#: About so many documents are looked at to find frequent seeds: those that occur more than once in so many of them.
SAMPLE, FREQUENT = 5_000, 500
#: The most seeds that are treated as frequent; others take the ordinary way.
MOST_FREQUENT = 10_000

_SEEDS = "array<struct<seed long, start int, windows binary>>"


def _seeds(texts: pa.Array) -> pa.Array:
    """Each text's seeds, with the position and the hashes of the windows that have them."""
    data, breaks = utf8(texts)
    words, first = word_hashes(data, breaks, BETWEEN_SPACES)
    every = np.arange(len(words))
    at = every[every + WINDOW <= np.repeat(first[1:], np.diff(first))]
    runs = ngram_hashes(words, SEED)
    place = winnowed(runs, at, WINDOW - SEED + 1)
    new = np.flatnonzero(np.diff(place, prepend=-1))
    hashes = ngram_hashes(words, WINDOW)[at].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
    ends = pa.py_buffer((np.append(new, len(at)) * HASH_BYTES).astype(np.int32))
    text = np.searchsorted(first, at[new], side="right") - 1
    rows = pa.StructArray.from_arrays(
        [pa.array(runs[place[new]].view(np.int64)), pa.array((at[new] - first[text]).astype(np.int32)),
         pa.Array.from_buffers(pa.binary(), len(new), [None, ends, pa.py_buffer(hashes.tobytes())])],
        ["seed", "start", "windows"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), rows)


def _scan(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``doc, text_key, seed, start, windows`` for every seed in the texts."""

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(_seeds, parts(texts))

    rows = documents.where(F.col(key).isNotNull() & F.col(text).isNotNull())
    return rows.select(F.col(key).alias("doc"), F.hash(text).alias("text_key"), F.inline(F.arrow_udf(scan, _SEEDS)(text)))


def _frequent(documents: DataFrame, key: str, text: str) -> DataFrame:
    """Seeds that a sample of the documents has often."""
    one_in = max(1, documents.count() // SAMPLE)
    sample = documents.where(F.pmod(F.xxhash64(key, text), F.lit(one_in)) == 0)
    found = _scan(sample, key, text).groupBy("seed").count().where(F.col("count") > SAMPLE // FREQUENT)
    return materialize(found.orderBy(F.desc("count"), "seed").limit(MOST_FREQUENT).select("seed"), "frequent-seeds")


def _windows(seeds: DataFrame) -> DataFrame:
    count = F.octet_length("windows") / HASH_BYTES
    each = seeds.withColumn("k", F.explode(F.sequence(F.lit(0), count.cast("int") - 1)))
    return each.select("doc", "text_key", "seed", (F.col("start") + F.col("k")).alias("at"),
                       F.substring("windows", F.col("k") * HASH_BYTES + 1, F.lit(HASH_BYTES)).alias("window"))


def repeated_windows(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, text_key, at``: the windows, by their first word, that also start in a document with a smaller key.

    ``text_key`` is the text's hash, which tells documents with the same key apart.
    """
    seeds, frequent = _scan(documents, key, text), _frequent(documents, key, text)
    of_seed = Window.partitionBy("seed")
    rare = seeds.join(F.broadcast(frequent), "seed", "left_anti")
    shared = rare.where("windows is not null").withColumns(
        {"least": F.min("doc").over(of_seed), "most": F.max("doc").over(of_seed)}).where("least < most")
    rare_windows = _windows(shared).withColumn("least", F.min("doc").over(Window.partitionBy("seed", "window")))
    common = _windows(seeds.join(F.broadcast(frequent), "seed", "left_semi"))
    earliest = common.groupBy("seed", "window").agg(F.min("doc").alias("least"), F.max("doc").alias("most"))
    # Written, so that the join shuffles both sides by itself and can split the windows that crowd a task.
    common_windows = common.join(materialize(earliest.where("least < most"), "frequent-windows"), ["seed", "window"])
    columns = ("doc", "text_key", "at", "least")
    return rare_windows.select(*columns).unionByName(common_windows.select(*columns)).where("least < doc").drop("least")


def _keep(text: Column, repeated: Column) -> Column:
    """``n_words``, ``n_removed`` and the words of ``text`` outside the ``repeated`` windows, joined by blanks."""

    def kept(text: str | None, repeated: np.ndarray) -> tuple[int, int, str | None]:
        words = (text or "").encode().split()
        if not len(repeated):
            return len(words), 0, None if text is None else b" ".join(words).decode()
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + WINDOW, -1)
        left = np.flatnonzero(np.cumsum(change)[:-1] == 0)
        return len(words), len(words) - len(left), b" ".join([words[k] for k in left.tolist()]).decode()

    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, places in batches:
            done = 0
            for some in parts(texts):
                own = places.slice(done, len(some))
                rows = [kept(text.as_py(), place.values.to_numpy() if place.is_valid else ())
                        for text, place in zip(some, own)]
                done += len(some)
                yield pa.StructArray.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string()))],
                    ["n_words", "n_removed", "kept"])

    return F.arrow_udf(keep, "n_words long, n_removed long, kept string")(text, repeated)


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``document``, the row as it came, and ``n_words``, ``n_removed`` and ``kept``: the words left, joined by blanks."""
    places = repeated_windows(documents, key, text).groupBy("doc", "text_key").agg(F.collect_list("at").alias("places"))
    rows = documents.select(F.struct("*").alias("document"))
    own = F.col("document")[text]
    marked = rows.join(places, (F.col("document")[key] == F.col("doc")) & (F.hash(own) == F.col("text_key")), "left")
    return marked.select("document", _keep(own, F.col("places")).alias("found")).select("document", "found.*")


def repeat_report(documents: DataFrame) -> DataFrame:
    """Per document how many words it has, how many are removed as repeats, and a digest of the rest."""
    return without_repeats(documents.select("doc_id", "text")).select(
        "document.doc_id", "n_words", "n_removed", F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))
