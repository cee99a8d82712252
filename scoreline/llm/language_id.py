"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts per language in Spark; the table
of log-probabilities, whose size is fixed by the number of languages and
buckets, is broadcast.  A batch of texts is scored at once: all its n-grams
look up their rows of the table and the rows are summed per text.

Case is ignored and so is everything but letters.  A text without a letter, a
missing text, and any text before something was learned are ``und``, score 0.
A tie goes to the language first in the alphabet.

The likeliest language can still be a wrong one: a text may be in a language that
was not learned, or in none.  ``known`` tells such texts by how well their
n-grams fit, compared with labelled texts that were held out from training.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS, LONGEST_NGRAM = 1 << 16, 3
#: Characters handled at once, which bounds a task's memory.
AT_ONCE = 500_000
#: One labelled text in so many is held out to see how well texts of a language fit.
HELD_OUT = 5
#: A text is of no known language if its fit is this many times as far below the median of held-out texts as their 5%
#: quantile is.  Texts with few letters vary more: with ``FEW`` of them, the distance grows by the root of two.
FARTHEST, FEW = 8, 100

_LETTER: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """For every code point, whether it is a letter; made once in each process."""
    if not _LETTER:
        _LETTER.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTER[0]


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams that end in a letter, a row for each length, and the letters in each text.

    Other characters count as one blank each, and blanks part the texts.
    """
    blank = " " * (LONGEST_NGRAM - 1)
    joined = blank + blank.join(text.lower() for text in texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    ends = np.cumsum([len(text.lower()) + len(blank) for text in texts])
    at = np.flatnonzero(letter)
    points = np.where(letter, points, np.uint32(32))
    rows, key = [], np.zeros(len(at), np.uint32)
    for back in range(LONGEST_NGRAM):
        key = (key ^ points[at - back]) * np.uint32(0x9E3779B1) + np.uint32(back)
        rows.append((key ^ (key >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(16))
    return np.array(rows), np.diff(np.searchsorted(at, ends), prepend=0)


def _grouped(texts: pa.Array) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size > AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    documents: dict[str, int] = {}
    for batch in batches:
        languages = np.array(batch.column("language").to_pylist(), dtype=object)
        for language in set(languages):
            own = batch.column("text").filter(pa.array(languages == language))
            documents[language] = documents.get(language, 0) + len(own)
            total = counts.setdefault(language, np.zeros(BUCKETS, np.int64))
            for group in _grouped(own):
                total += np.bincount(_ngrams(group)[0].ravel(), minlength=BUCKETS)
    for language, total in counts.items():
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({
            "language": pa.array([language] * (len(found) + 1)),
            "bucket": pa.array(np.append(found, -1), pa.int32()),
            "n": pa.array(np.append(total[found], documents[language]), pa.int64()),
        })


class LanguageModel:
    """Log-probabilities: ``table`` has a row for each bucket and a column for each language."""

    def __init__(self, languages: list[str], table: np.ndarray, prior: np.ndarray):
        self.languages, self.table, self.prior = languages, table, prior

    def _totals(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each text in each language, and the letters in each text."""
        ngrams, letters = _ngrams(texts)
        total = np.tile(self.prior, (len(texts), 1))
        some = np.flatnonzero(letters)
        if some.size and self.languages:
            starts = (np.cumsum(letters) - letters)[some]
            for row in ngrams:
                total[some] += np.add.reduceat(self.table[row], starts, axis=0, dtype=np.float64)
        return total, letters

    def score(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        total, letters = self._totals(texts)
        if not letters.any() or not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        return ([self.languages[k] if n else UNDETERMINED for k, n in zip(best, letters)],
                np.where(letters > 0, odds.max(axis=1) / odds.sum(axis=1), 0.0))

    def predict(self, spark: SparkSession, text: Column) -> Column:
        """Column of structs ``language, score``."""
        shared = spark.sparkContext.broadcast(self)

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for languages, scores in map(shared.value.score, _grouped(texts)):
                    yield pa.StructArray.from_arrays(
                        [pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["language", "score"])

        return F.arrow_udf(predict, "language string, score double")(text)

    def fit(self, spark: SparkSession, text: Column) -> Column:
        """Column of structs ``language, fit, letters``: the mean log-probability of an n-gram in the likeliest language."""
        shared = spark.sparkContext.broadcast(self)

        def fit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for group in _grouped(texts):
                    model = shared.value
                    total, letters = model._totals(group)
                    best = total.argmax(axis=1) if model.languages else np.zeros(len(group), np.int64)
                    some = (letters > 0) & bool(model.languages)
                    mean = np.zeros(len(group))
                    mean[some] = (total - model.prior)[some, best[some]] / (LONGEST_NGRAM * letters[some])
                    yield pa.StructArray.from_arrays(
                        [pa.array([model.languages[k] if s else None for k, s in zip(best, some)], pa.string()),
                         pa.array(mean), pa.array(letters.astype(np.int64))], ["language", "fit", "letters"])

        return F.arrow_udf(fit, "language string, fit double, letters long")(text)


def train(labelled: DataFrame, text: str, language: str, rows_per_language: int = 20_000) -> LanguageModel:
    """Fit on the rows that have both columns, on about ``rows_per_language`` of them where a language has more.

    Repeated rows count once.  Which rows are drawn depends only on their texts.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    sizes = {row["language"]: row["count"] for row in rows.groupBy("language").agg(
        F.count_distinct(F.xxhash64("text")).alias("count")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    large = {name: rows_per_language / size for name, size in sizes.items() if size > rows_per_language}
    if large:
        share = F.create_map(*(F.lit(x) for pair in large.items() for x in pair))[F.col("language")]
        drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
        rows = rows.where(drawn < F.coalesce(share, F.lit(1.0)))
    counted = rows.distinct().mapInArrow(_count, "language string, bucket int, n long").groupBy("language", "bucket").agg(
        F.sum("n").alias("n"))
    # One row with two arrays comes back for each language.
    packed = counted.groupBy("language").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).select(
        "language", "counts.bucket", "counts.n").orderBy("language").toArrow()
    languages = packed["language"].to_pylist()
    counts = np.ones((BUCKETS, len(languages)))
    prior = np.ones(len(languages))
    for k in range(len(languages)):
        bucket, n = (packed[c][k].values.to_numpy() for c in ("bucket", "n"))
        counts[bucket[bucket >= 0], k] += n[bucket >= 0]
        prior[k] = n[bucket < 0].sum()
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), np.log(prior / prior.sum()))


def known(documents: DataFrame, text: str, language: str) -> DataFrame:
    """The documents whose text is in one of the languages that the labelled ones have.

    A language without held-out texts has no bound, so all texts that are likeliest in it stay.
    """
    spark = documents.sparkSession
    held_out = F.pmod(F.xxhash64(text), F.lit(HELD_OUT)) == 0
    labelled = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    model = train(labelled.where(~held_out), text, language)
    if not model.languages:
        model = train(labelled, text, language)
    fits = labelled.where(held_out).select(model.fit(spark, F.col(text)).alias("found")).select("found.*").dropna()
    usual = fits.groupBy("language").agg(F.percentile_approx("fit", [0.05, 0.5]).alias("fit")).collect()
    found = F.col("found")
    least = F.lit(float("-inf"))
    for row in usual:
        low, middle = row["fit"]
        if low < middle:
            far = F.sqrt(1 + FEW / found["letters"]) * (FARTHEST * (middle - low))
            least = F.when(found["language"] == row["language"], middle - far).otherwise(least)
    rows = documents.select(F.struct("*").alias("row"), model.fit(spark, F.col(text)).alias("found"))
    return rows.where(found["language"].isNotNull() & (found["fit"] >= least)).select("row.*")


def held_out_predictions(documents: DataFrame) -> DataFrame:
    """Predict every document's language with a model that never saw a third of them, marked ``held_out``."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(documents.where(~held_out), "text", "lang")
    found = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                             model.predict(documents.sparkSession, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
