"""Match tables as CSV files with a header.

Fields are bound by header name, never by position, and parsed with the same
rules as scrape lines: ``NA``, ``NaN`` and empty fields are missing, numbers
may be written ``24.0``, kick-off times are ``yyyy-MM-ddTHH:mmZ``.  Text keeps
its spaces and case.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline import layout
from scoreline.sources import feed as feed_source


#: Quotes inside quoted fields are doubled.
_FORMAT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

#: Rows of a written file at most, some 50 MB.
FILE_ROWS = 200_000


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files at ``path``, those with equal headers together."""
    lines = spark.read.text(path)
    named = F.col("value").contains(layout.KEY) & F.col("value").contains(layout.DATE)
    headers = lines.where(named).select("value", F.input_file_name().alias("file")).groupBy("file").agg(F.first("value").alias("header"))
    found = {row["file"]: row["header"] for row in headers.collect()}  # a row for each file, as the session lists them too
    without = set(map(unquote, lines.inputFiles())) - set(map(unquote, found))
    if without:
        raise ValueError(f"no header with {layout.KEY} and {layout.DATE} in {sorted(without)[:5]}")
    groups: dict[str, list[str]] = {}
    for file, header in found.items():
        groups.setdefault(header, []).append(unquote(file))
    return list(groups.values())


def _typed(raw: DataFrame, malformed: str | None) -> DataFrame:
    missing = [c for c in layout.FEED_FIELDS if c not in raw.columns]
    if missing:
        raise ValueError(f"CSV header lacks {missing}")
    cols = [feed_source.typed_field(f).alias(f) for f in layout.FEED_FIELDS]
    if layout.SCRAPED_AT in raw.columns:
        cols.append(F.to_timestamp(F.col(layout.SCRAPED_AT)).alias(layout.SCRAPED_AT))
    if malformed:
        cols.append(F.array_compact(F.array(*(
            F.when(feed_source.is_malformed(f), F.struct(
                F.lit(f).alias("column"), F.col(f).alias("value"), F.lit(feed_source.malformed_reason(f)).alias("reason")))
            for f in layout.FEED_FIELDS))).alias(malformed))
    return raw.select(*cols)


def read_matches_csv(spark: SparkSession, path: str, malformed: str | None = None, line_breaks: bool = True,
                     same_columns: bool = False) -> DataFrame:
    """A typed match table from CSV files, each with a header; a column that a header lacks is an error.

    Files may have their columns in different orders.  ``same_columns`` says that
    they haven't, which saves looking at all headers first.  With ``line_breaks``
    fields may hold line breaks, and each file is read by one task; without,
    large files are split.

    A value that isn't of its column's type is null.  A column named
    ``malformed`` lists such values, if asked for: ``column, value, reason``.
    """
    options = {**_FORMAT, "multiLine": line_breaks}
    groups = [path] if same_columns else _files_by_header(spark, path)
    tables = (_typed(spark.read.options(**options).csv(files), malformed) for files in groups)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def malformed_values(table: DataFrame, malformed: str) -> DataFrame:
    """How often each malformed value occurs: ``column, value, reason, rows``."""
    return table.select(F.inline(malformed)).groupBy("column", "value", "reason").agg(F.count("*").alias("rows"))


def write_matches_csv(matches: DataFrame, path: str) -> None:
    """Write a match table as CSV with a header, times as ``yyyy-MM-ddTHH:mmZ`` and spaces kept.

    No file gets more than ``FILE_ROWS``, as one with line breaks in its fields is read by a single task.
    """
    flags = {c: F.initcap(F.col(c).cast("string")) for c, kind in matches.dtypes if kind == "boolean"}
    out = matches.withColumns({layout.DATE: F.date_format(layout.DATE, "yyyy-MM-dd'T'HH:mm'Z'"), **flags})
    (out.write.mode("overwrite").options(**_FORMAT, emptyValue="", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                                            maxRecordsPerFile=FILE_ROWS)
     .csv(path))
