"""Cleaning the scraped match table: latest version per match and row filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline import layout
from scoreline.functions import member
from scoreline.operators.vocabulary import with_group


def latest_version(df: DataFrame, key: str | list[str] = layout.KEY, order: list[Column] | None = None) -> DataFrame:
    """One row per key: the first row by ``order`` (default: greatest ``scraped_at``).

    ``row_number() == 1`` lets Spark insert a partial per-key limit before the
    shuffle, so re-scrapes of one hot key are cut down map-side and never reach
    a single task in full.
    """
    order = order or [F.col(layout.SCRAPED_AT).desc()]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).filter(F.col("_version_rank") == 1).drop(
        "_version_rank"
    )


def current_matches(match_results: DataFrame) -> DataFrame:
    """Each match as last scraped; identical copies count once. Nulls are kept."""
    return latest_version(match_results.select(*layout.MATCH_COLUMNS))


def nil_draw(score_1: str = "team_1_score", score_2: str = "team_2_score") -> Column:
    """True for a 0-0 result, which the source uses for invalid matches; never null."""
    return F.col(score_1).eqNullSafe(0) & F.col(score_2).eqNullSafe(0)


def drop_scoreless(df: DataFrame, score_1: str = "team_1_score", score_2: str = "team_2_score") -> DataFrame:
    """Remove 0-0 matches; other draws, one-sided zeros and missing scores stay."""
    return df.filter(~nil_draw(score_1, score_2))


def exclude_competitions(df: DataFrame, groups: DataFrame, excluded_group: str = layout.EXCLUDED) -> DataFrame:
    """Remove matches whose competition is exactly a name of the excluded group.

    Rows without a competition, and case or space variants of excluded names,
    are kept.
    """
    tagged = with_group(df, groups, "_grp")
    return tagged.filter(~F.col("_grp").eqNullSafe(excluded_group)).drop("_grp")


def exclude_listed(df: DataFrame, names: Iterable[str | None]) -> DataFrame:
    """Remove matches whose competition is exactly one of ``names``; rows without a competition stay."""
    listed = sorted({name for name in names if name is not None})
    return df.filter(~member("competition", listed)) if listed else df
