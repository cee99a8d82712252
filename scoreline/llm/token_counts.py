"""Count the tokens of each document in flat token files that have no index.

Such a file is nothing but token ids of fixed width, each document followed by a
separator id.  Files are cut into blocks, and each task searches its blocks for
separators.  A document may begin in an earlier block: one row for each block,
with the number of its separators and the place of the last, goes through a
prefix scan over the blocks of a file, which tells every block how many
documents ended before it and where the last of them did.

Two separators in a row enclose a document without tokens.  Tokens behind the
last separator are a last document, marked as not ``ended``.  An empty file has
no documents.  If a file was cut off within an id, the bytes of that id are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.plans.common import materialize

#: Bytes that a task searches at once.
BLOCK_BYTES = 8 << 20


def _separators(separator: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reader of blocks ``file, block, bytes``; gives the places of separators, in tokens from the file's start."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                files, path = FileSystem.from_uri(re.sub("^file:/+", "file:///", row["file"]))
                with files.open_input_file(path) as source:
                    data = source.read_at(row["bytes"], row["block"] * BLOCK_BYTES)
                found = np.flatnonzero(np.frombuffer(data, f"<u{width}", len(data) // width) == separator)
                found += row["block"] * (BLOCK_BYTES // width)
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([row["file"]]), "block": pa.array([row["block"]], pa.int64()),
                    "ends": pa.array([found], pa.list_(pa.int64()))})

    return search


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2) -> DataFrame:
    """``file, document, start, n_tokens, ended`` for each document of all files in ``folder``.

    ``document`` counts from 0 in each file, ``start`` in tokens; an id has ``width`` bytes, the lowest first.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select(F.col("path").alias("file"), "length")
    blocks = files.select("file", "length", F.explode(
        F.sequence(F.lit(0), F.floor((F.col("length") - 1) / BLOCK_BYTES))).alias("block")).select(
        "file", "block", F.least(F.lit(BLOCK_BYTES), F.col("length") - F.col("block") * BLOCK_BYTES).alias("bytes"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = materialize(blocks.repartition(tasks, "file", "block").mapInArrow(
        _separators(separator, width), "file string, block long, ends array<long>"), "separators")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        "file", "block", F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last_end"))
    ended = found.join(carried, ["file", "block"]).select("file", F.inline(F.transform("ends", lambda end, k: F.struct(
        (F.col("documents") + k).alias("document"),
        (F.when(k == 0, F.col("last_end")).otherwise(F.get("ends", k - 1)) + 1).alias("start"), end.alias("end")))))
    last = found.groupBy("file").agg(F.sum(F.size("ends")).alias("document"),
                                     (F.coalesce(F.max(F.array_max("ends")), F.lit(-1)) + 1).alias("start"))
    open_end = last.join(files, "file").withColumn("end", F.floor(F.col("length") / width)).where("end > start")
    columns = ("file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"))
    return ended.select(*columns, F.lit(True).alias("ended")).unionByName(
        open_end.select(*columns, F.lit(False).alias("ended")))
