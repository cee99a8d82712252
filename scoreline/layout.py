"""Column layout of the match tables.

A match row holds context columns shared by both teams and one group of
columns per side, prefixed ``team_1_`` and ``team_2_``.  Team rows hold the
context, the team's own attributes and the opponent's attributes suffixed
``_opposition``.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "unique_id"
DATE = "match_date"
SCRAPED_AT = "scraped_at"

# Context columns copied to both team rows, in output order.
CONTEXT = (
    "match_id",
    "match_date",
    "venue",
    "city",
    "state",
    "neutral_site",
    "indoor",
    "competition",
    "season",
)

# Per-side attributes carried into team rows by default.
SIDE_ATTRIBUTES = ("id", "home_away", "score", "winner")

# All per-side attributes of the scraped table.
ALL_SIDE_ATTRIBUTES = ("id", "name", "abbreviation", "home_away", "score", "winner")

OPPOSITION_SUFFIX = "_opposition"

# Competition groups of the vocabulary table.
INTERNATIONAL = "international"
CLUB = "club"
EXCLUDED = "excluded"

MATCH_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("match_date", T.TimestampType()),
        T.StructField("venue", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("neutral_site", T.BooleanType()),
        T.StructField("indoor", T.BooleanType()),
        T.StructField("team_1_id", T.LongType()),
        T.StructField("team_1_name", T.StringType()),
        T.StructField("team_1_abbreviation", T.StringType()),
        T.StructField("team_1_home_away", T.StringType()),
        T.StructField("team_1_score", T.IntegerType()),
        T.StructField("team_1_winner", T.BooleanType()),
        T.StructField("team_2_id", T.LongType()),
        T.StructField("team_2_name", T.StringType()),
        T.StructField("team_2_abbreviation", T.StringType()),
        T.StructField("team_2_home_away", T.StringType()),
        T.StructField("team_2_score", T.IntegerType()),
        T.StructField("team_2_winner", T.BooleanType()),
        T.StructField("competition", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
)

MATCH_COLUMNS = tuple(f.name for f in MATCH_SCHEMA.fields)

# The 22 data fields of a scrape line, match_id through season.
FEED_FIELDS = MATCH_COLUMNS[:-1]


def side_column(side: int, attribute: str) -> str:
    """Name of a side attribute in the wide match table, e.g. ``team_1_score``."""
    return f"team_{side}_{attribute}"
