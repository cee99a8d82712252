"""Tables that are updated by adding layers, so that a stop at any moment loses nothing.

A table is a folder of numbered layers.  An update writes its rows to a layer of
its own and touches no other, so it costs what it changes; readers take the
newest row of each key over all layers.  An update that is repeated after a
stop has the same number and replaces only itself.  Spark shows the files of a
layer when all of them are written.  ``compact`` writes a table's present rows
as the only layer of a new folder, which keeps reading cheap.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_layer(rows: DataFrame, path: str, layer: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` as a layer; 0 is the starting table."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/layer={layer}", compression="zstd")


def read_layers(spark: SparkSession, path: str, key: Sequence[str], order: Sequence[Column] = (),
                before: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """The first row of each ``key`` by ``order``, then the newest layer.

    Reads only layers under ``before``, and only keys that occur in ``only``, if given.
    """
    rows = spark.read.parquet(path)
    if before is not None:
        rows = rows.filter(F.col("layer") < before)
    if only is not None:
        rows = rows.join(only.select(*key), [*key], "left_semi")
    newest = Window.partitionBy(*key).orderBy(*order, F.col("layer").desc())
    return rows.withColumn("_rank", F.row_number().over(newest)).filter("_rank = 1").drop("_rank", "layer")


def compact(spark: SparkSession, path: str, new_path: str, key: Sequence[str], order: Sequence[Column] = (),
            partition_by: Sequence[str] = ()) -> None:
    """Write the table's present rows to the new folder ``new_path``."""
    write_layer(read_layers(spark, path, key, order), new_path, 0, partition_by)


def replace_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as a whole new version of the table at ``path`` and return it.

    A version is a layer that counts once its marker is written beside the table,
    so readers and a stopped writer always find a complete one.  The marker holds
    the schema, which a version without rows has nowhere else.  Older versions
    stay until their owner removes them.
    """
    spark = rows.sparkSession
    version = last_version(spark, path) + 1
    write_layer(rows, path, version, partition_by)
    spark.range(1).select(F.lit(rows.schema.json()).alias("schema")).coalesce(1).write.mode("overwrite").parquet(
        f"{path}.versions/version={version}")
    return read_version(spark, path, version)


def last_version(spark: SparkSession, path: str) -> int:
    """Number of the newest version, -1 if there is none; lists the markers and opens no file."""
    try:
        markers = spark.read.schema("schema string").parquet(f"{path}.versions").inputFiles()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return -1
        raise
    return max((int(re.search(r"version=([0-9]+)/[^/]*$", marker)[1]) for marker in markers), default=-1)


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of a table written by ``replace_table``, the newest by default."""
    version = last_version(spark, path) if version is None else version
    schema = spark.read.schema("schema string").parquet(f"{path}.versions/version={version}").first()["schema"]
    kinds = StructType.fromJson(json.loads(schema))
    return spark.read.schema(kinds).parquet(f"{path}/layer={version}").select(*kinds.names)
