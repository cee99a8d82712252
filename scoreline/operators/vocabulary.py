"""Looking up competition groups by exact name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline import layout

def with_group(df: DataFrame, groups: DataFrame, name: str = "grp", column: str = "competition") -> DataFrame:
    """Append the vocabulary group of ``column`` (exact text), null when unknown.

    The vocabulary holds each name once, so the row count is unchanged.
    """
    vocab = groups.select(F.col("competition").alias("_vocab_name"), F.col("grp").alias(name))
    joined = df.join(vocab, df[column] == vocab["_vocab_name"], "left")
    return joined.drop("_vocab_name")


def flags_from_group(grp: str, as_type: str = "int") -> dict[str, F.Column]:
    """The three 0/1 group flags from an already looked-up group column."""
    g = F.col(grp)
    intl = g.eqNullSafe(layout.INTERNATIONAL)
    club = g.eqNullSafe(layout.CLUB)
    return {
        "international_competition": intl.cast(as_type),
        "club_competition": club.cast(as_type),
        "unknown_competition": (~(intl | club)).cast(as_type),
    }


def competition_flags(
    df: DataFrame,
    groups: DataFrame,
    column: str = "competition",
    drop_granular: bool = False,
    as_type: str = "int",
) -> DataFrame:
    """Append 0/1 ``international_competition``, ``club_competition``, ``unknown_competition``.

    Names match exactly, without trimming or case folding; a missing, excluded
    or unlisted name is unknown.  Exactly one flag is 1 on every row.
    """
    tagged = with_group(df, groups, "_flag_grp", column)
    out = tagged.withColumns(flags_from_group("_flag_grp", as_type)).drop("_flag_grp")
    return out.drop(column) if drop_granular else out


def group_or_unknown(df: DataFrame, groups: DataFrame, name: str = "grp", column: str = "competition") -> DataFrame:
    """Append the group of the exact competition name, ``unknown`` when not listed."""
    tagged = with_group(df, groups, name, column)
    return tagged.withColumn(name, F.coalesce(F.col(name), F.lit("unknown")))
