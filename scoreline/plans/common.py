"""Shared steps of the jobs: the current match table, team rows and written tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreline import layout
from scoreline.operators import clean, reshape
from scoreline.session import checkpoint_root, fresh_path
from scoreline.sources import tables
from scoreline.sources.layers import replace_table


def materialize(df: DataFrame, name: str, partition_by: tuple[str, ...] = (), group_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder below the checkpoint root and read it back.

    Cuts lineage once a result feeds several branches, so the work above it
    runs once, survives executor loss, and later scans prune columns.
    ``group_rows`` limits how many rows a task holds while it writes or reads,
    for rows of megabytes.
    """
    path = fresh_path(df.sparkSession, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def publish(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a job's result table to ``tables/NAME`` below the checkpoint root, in place of its last run's, and read it."""
    return replace_table(df, f"{checkpoint_root(df.sparkSession)}/tables/{name}", partition_by)


#: What form and scoring jobs need of a match; names and places are left in the scrape.
MODEL_COLUMNS = (layout.KEY, layout.DATE, "neutral_site", "indoor", "competition", "season",
                 *(layout.side_column(side, a) for side in (1, 2) for a in ("id", "home_away", "score")))


def current(spark: SparkSession, folder: str, write: bool = True) -> DataFrame:
    """Current matches of the folder's scrape; by default their ``MODEL_COLUMNS``, written once and read back."""
    matches = clean.current_matches(tables.match_results(spark, folder))
    return materialize(matches.select(*MODEL_COLUMNS), "current-matches") if write else matches


def team_rows(matches: DataFrame, drop_nil_draws: bool = True) -> DataFrame:
    """Two rows per match (side, own and ``_opposition`` attributes), 0-0 matches dropped by default."""
    if drop_nil_draws:
        matches = clean.drop_scoreless(matches)
    return narrow_team_level(matches) if set(matches.columns) <= set(MODEL_COLUMNS) else reshape.team_level(matches)


def narrow_team_level(matches: DataFrame) -> DataFrame:
    """Team rows of matches that have only ``MODEL_COLUMNS``."""
    context = [c for c in layout.CONTEXT if c in MODEL_COLUMNS]
    return reshape.team_level(matches, ("id", "home_away", "score"), context)
