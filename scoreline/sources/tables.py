"""Loading the match tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline import layout


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder; Parquet, so filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def match_results(spark: SparkSession, folder: str) -> DataFrame:
    """The accumulated scrape: one row per match as scraped, appended over time."""
    return read_table(spark, folder, "match_results").select(*layout.MATCH_COLUMNS)


def match_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of the delivered scrape files, all fields as text."""
    return read_table(spark, folder, "match_feed")


def competition_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The competition vocabulary: exact name and group."""
    return read_table(spark, folder, "competition_groups").select("competition", "grp")
