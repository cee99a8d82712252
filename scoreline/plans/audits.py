"""Cleaning and data-quality jobs over the scraped match table.

Each job takes a Spark session and the folder holding the tables, and returns
a lazy DataFrame (jobs that produce a table write it first and
return it read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions import utc_year
from scoreline.operators import clean, profile, vocabulary
from scoreline.plans.common import current, publish
from scoreline.sources import tables


def current_matches(spark: SparkSession, folder: str) -> DataFrame:
    """One row per match, its latest scrape, written as the clean input of all feature jobs."""
    return publish(current(spark, folder, write=False), "current-matches")


def drop_scoreless(spark: SparkSession, folder: str) -> DataFrame:
    """The scrape without 0-0 rows (invalid results); everything else unchanged, repeats kept."""
    return clean.drop_scoreless(tables.match_results(spark, folder))


def exclude_competitions(spark: SparkSession, folder: str) -> DataFrame:
    """The scrape without matches of competitions in the excluded group (exact names)."""
    return clean.exclude_competitions(tables.match_results(spark, folder), tables.competition_groups(spark, folder))


def competition_flags(spark: SparkSession, folder: str) -> DataFrame:
    """International, club and unknown flags of each current match's competition."""
    flagged = vocabulary.competition_flags(current(spark, folder, write=False), tables.competition_groups(spark, folder))
    return flagged.select(
        "unique_id", "competition", "international_competition", "club_competition", "unknown_competition"
    )


def _rules(m: DataFrame) -> DataFrame:
    s1, s2 = F.col("team_1_score"), F.col("team_2_score")
    i1, i2 = F.col("team_1_id"), F.col("team_2_id")
    both = s1.isNotNull() & s2.isNotNull()
    year = utc_year("match_date")
    season = F.col("season")

    def known(side: int) -> F.Column:
        return F.coalesce(F.col(f"team_{side}_home_away").isin("home", "away"), F.lit(False))

    checks = {
        "nil_draw": clean.nil_draw(),
        "missing_score": s1.isNull() | s2.isNull(),
        "winner_mismatch": both
        & (~F.col("team_1_winner").eqNullSafe(s1 > s2) | ~F.col("team_2_winner").eqNullSafe(s2 > s1)),
        "self_match": i1.isNotNull() & i2.isNotNull() & (i1 == i2),
        "missing_team": i1.isNull() | i2.isNull(),
        "missing_date": F.col("match_date").isNull(),
        "home_away_unknown": ~known(1) | ~known(2),
        "season_mismatch": F.col("match_date").isNotNull()
        & (season.isNull() | ~F.coalesce(season.isin(year, year - 1), F.lit(False))),
    }
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]), lambda x: x.isNotNull()
    )
    return m.select("unique_id", F.explode(broken).alias("rule"))


def match_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per current match and data rule it breaks."""
    return _rules(current(spark, folder, write=False))


def duplicate_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Match keys scraped more than once: copies, distinct versions, first and last scrape."""
    raw = tables.match_results(spark, folder)
    return (
        raw.groupBy("unique_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("scraped_at").alias("versions"),
            F.min("scraped_at").alias("first_scraped_at"),
            F.max("scraped_at").alias("last_scraped_at"),
        )
        .filter(F.col("rows") >= 2)
    )


def team_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every name each team id has carried, with match count and first and last date."""
    m = current(spark, folder, write=False)
    pairs = F.array_distinct(
        F.array(
            F.struct(F.col("team_1_id").alias("team_id"), F.col("team_1_name").alias("name")),
            F.struct(F.col("team_2_id").alias("team_id"), F.col("team_2_name").alias("name")),
        )
    )
    exploded = m.select("match_date", F.inline(pairs)).filter(F.col("team_id").isNotNull() & F.col("name").isNotNull())
    return exploded.groupBy("team_id", "name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.min("match_date").alias("first_date"),
        F.max("match_date").alias("last_date"),
    )


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the scrape as given, repeated rows counted each time."""
    return profile.null_counts(tables.match_results(spark, folder))


def unmapped_competitions(spark: SparkSession, folder: str) -> DataFrame:
    """Competition names the vocabulary does not know, with the listed name they probably mean."""
    m = current(spark, folder, write=False)
    groups = tables.competition_groups(spark, folder)
    counts = m.filter(F.col("competition").isNotNull()).groupBy("competition").agg(
        F.count(F.lit(1)).alias("matches")
    )
    unknown = vocabulary.with_group(counts, groups, "_grp").filter(F.col("_grp").isNull()).drop("_grp")
    norm = groups.select(
        F.lower(F.trim(F.col("competition"))).alias("_norm"), F.col("competition").alias("_listed")
    )
    near = norm.groupBy("_norm").agg(F.min("_listed").alias("near_name"))
    keyed = unknown.withColumn("_norm", F.lower(F.trim(F.col("competition"))))
    return keyed.join(near, "_norm", "left").select("competition", "matches", "near_name")


def competition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per competition name as scraped: group, matches, draws, invalid and missing results, teams."""
    m = current(spark, folder, write=False)
    s1, s2 = F.col("team_1_score"), F.col("team_2_score")
    both = s1.isNotNull() & s2.isNotNull()
    per_team = m.select(
        "competition",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("slot"), F.col("team_1_id").alias("team_id")),
                F.struct(F.lit(2).alias("slot"), F.col("team_2_id").alias("team_id")),
            )
        ).alias("_t"),
        clean.nil_draw().alias("_nil"),
        (s1.isNull() | s2.isNull()).alias("_missing"),
        (both & (s1 == s2) & ~clean.nil_draw()).alias("_draw"),
        F.when(both, s1 + s2).alias("_total"),
    )
    first = F.col("_t.slot") == 1
    stats = per_team.groupBy("competition").agg(
        F.count_if(first).alias("matches"),
        F.count_if(first & F.col("_nil")).alias("nil_draws"),
        F.count_if(first & F.col("_missing")).alias("missing_scores"),
        F.count_if(first & F.col("_draw")).alias("draws"),
        F.avg(F.when(first, F.col("_total"))).alias("mean_total"),
        F.count_distinct(F.col("_t.team_id")).alias("teams"),
    )
    grouped = vocabulary.group_or_unknown(stats, tables.competition_groups(spark, folder))
    return grouped.select("competition", "grp", "matches", "nil_draws", "missing_scores", "draws", "mean_total",
                          "teams")


def approx_teams_per_competition(spark: SparkSession, folder: str, relative_sd: float = 0.003) -> DataFrame:
    """Distinct teams per competition by HyperLogLog++, with a fixed 200 KB of state per group.

    So many registers keep groups of a few thousand teams within two of the exact number.
    """
    m = current(spark, folder, write=False)
    ids = m.select(
        "competition",
        F.explode(F.array(F.struct(F.lit(1).alias("slot"), F.col("team_1_id").alias("team_id")),
                          F.struct(F.lit(2).alias("slot"), F.col("team_2_id").alias("team_id")))).alias("_t"),
    )
    return ids.groupBy("competition").agg(
        F.count_if(F.col("_t.slot") == 1).alias("matches"),
        F.approx_count_distinct(F.col("_t.team_id"), relative_sd).alias("teams_estimate"),
    )


def first_matches(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` earliest current matches with their position (a top-k, not a full sort)."""
    m = current(spark, folder, write=False)
    order = [F.col("match_date").asc_nulls_last(), F.col("unique_id").asc()]
    top = m.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
        "unique_id", "match_date", "team_1_id", "team_2_id", "team_1_score", "team_2_score", "competition",
    )


def matches_in_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every current match numbered 1..n in kick-off order (missing dates last, ties by key)."""
    m = current(spark, folder).select("unique_id", "match_date")
    order = [F.col("match_date").asc_nulls_last(), F.col("unique_id").asc()]
    return profile.dense_position(m, order).select("unique_id", "match_date", "position")



#: Formats that are played differently, by name; the vocabulary doesn't list them all.
LEFT_OUT_COMPETITIONS = ("Women's World Challenge", "Games Women's 7s", "Games Men's 7s", "Barrier Reef Sevens")


def exclude_listed_competitions(spark: SparkSession, folder: str,
                                names: tuple[str, ...] = LEFT_OUT_COMPETITIONS) -> DataFrame:
    """Every scraped row but those of the named competitions."""
    return clean.exclude_listed(tables.match_results(spark, folder), names)
