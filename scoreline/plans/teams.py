"""Team-row jobs: reshape, outcomes, history features and team records.

Two meanings of history are used.  *Team history* is all of a team's rows in
either slot; *slot history* is only the matches where it played in the same
slot (team_1 or team_2), as the boosted models use.  Slot features are
computed on the wide match table (one window per slot), so the later reshape
yields own and ``_opposition`` values without pairing rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.operators import clean, derive, history, impute, profile, reshape, vocabulary
from scoreline.operators.history import Lag, TrailingMean
from scoreline.plans.common import current, materialize, narrow_team_level, publish, team_rows
from scoreline.sources import tables


#: What a row needs to take its place in a history.
HISTORY_KEYS = ("unique_id", "side", "id", "match_date")


def team_level(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows per current match with own and opponent attributes."""
    return reshape.team_level(current(spark, folder, write=False))


def match_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's result by the scores, with points scored and conceded."""
    rows = team_rows(current(spark, folder, write=False), drop_nil_draws=False)
    rows = derive.with_result(derive.with_points_conceded(rows))
    return rows.select("unique_id", "side", "id", "score", "score_against", "result")


def team_history_rows(matches: DataFrame, drop_nil_draws: bool = True) -> DataFrame:
    """Team rows with ``score_against`` and ``result``: the inputs of team history features."""
    rows = team_rows(matches, drop_nil_draws)
    return derive.with_result(derive.with_points_conceded(rows))


def team_previous_match(spark: SparkSession, folder: str) -> DataFrame:
    """Score, points conceded and result of each team's previous match in either slot."""
    rows = team_history_rows(current(spark, folder)).select(*HISTORY_KEYS, "score", "score_against", "result")
    out = history.add_history(
        rows,
        ["id"],
        [Lag("score", "prev_score"), Lag("score_against", "prev_score_against"), Lag("result", "prev_result")],
    )
    return out.select("unique_id", "side", "id", "prev_score", "prev_score_against", "prev_result")


def team_form(rows: DataFrame, window: int = 5, name: str | None = None) -> DataFrame:
    """Mean score over exactly the previous ``window`` matches in either slot, not imputed."""
    name = name or f"rolling_{window}_score"
    return history.add_history(rows, ["id"], [TrailingMean("score", window, name)])


def team_rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Five-match mean score per team row, missing without five valid previous scores."""
    rows = team_rows(current(spark, folder)).select(*HISTORY_KEYS, "score")
    return team_form(rows).select("unique_id", "side", "id", "rolling_5_score")


def imputed_team_form(rows: DataFrame, window: int = 5, name: str | None = None) -> DataFrame:
    """``team_form`` with gaps filled by the exact median score of all rows (never rounded)."""
    return imputed_form(rows, ["id"], "score", window, name or f"rolling_{window}_score")


def imputed_form(rows: DataFrame, group: list[str], column: str, window: int, name: str,
                 tie: tuple[str, ...] = ("side",)) -> DataFrame:
    """Mean of any ``column`` over the previous ``window`` rows of each ``group``, gaps filled by the column's median.

    The median is kept as ``_median_{column}``.
    """
    median_name = f"_median_{column}"
    median = profile.exact_median(rows, column, median_name).select(median_name)
    formed = history.add_history(rows, group, [TrailingMean(column, window, name)], tie=tie)
    return impute.fill_numeric(impute.with_statistic(formed, median), [name], F.col(median_name))


def team_rolling_imputed(spark: SparkSession, folder: str) -> DataFrame:
    """Five-match mean score per team row with gaps filled by the median score."""
    rows = team_rows(current(spark, folder)).select(*HISTORY_KEYS, "score")
    return imputed_team_form(rows).select("unique_id", "side", "id", "score", "rolling_5_score")


def team_context_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Home flag, indoor with gaps as false, and competition group flags per team row."""
    rows = team_rows(current(spark, folder, write=False), drop_nil_draws=False)
    rows = derive.fill_indoor(derive.with_home(rows))
    rows = vocabulary.competition_flags(rows, tables.competition_groups(spark, folder))
    return rows.select("unique_id", "side", "home", "indoor", "international_competition", "club_competition",
                       "unknown_competition")


def slot_history(rows: DataFrame, features: list[tuple[str, str, int | None]]) -> DataFrame:
    """Slot-history features on team rows, with the opponent's copies suffixed ``_opposition``.

    ``rows`` are team rows (``side``, ``id``, ``score``, ``score_opposition``).
    ``features`` lists (source, output, window): window None is the previous
    value, an integer the trailing mean.  Sources are ``score``, ``conceded``
    (the opponent's score) and ``result``.  Both slots are computed by one
    window keyed by (side, id); a second shuffle by match key pairs the sides.
    """
    rows = derive.with_result(rows.withColumn("conceded", F.col("score_opposition")))
    specs = [Lag(src, out) if w is None else TrailingMean(src, w, out) for src, out, w in features]
    formed = history.add_history(rows, ["side", "id"], specs)
    return reshape.with_opposition(formed, [out for _, out, _ in features])


def with_slot_history(matches: DataFrame, features: list[tuple[str, str, int | None]]) -> DataFrame:
    """Slot-history features for both slots of each match, named ``team_{s}_{output}``, one row per match."""
    rows = narrow_team_level(matches).select(*HISTORY_KEYS, "score", "score_opposition")
    paired = slot_history(rows, features).filter(F.col("side") == 1)
    outs = [out for _, out, _ in features]
    return paired.select(
        "unique_id",
        *[F.col(o).alias(f"team_1_{o}") for o in outs],
        *[F.col(o + "_opposition").alias(f"team_2_{o}") for o in outs],
    )


def slot_previous_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each side's points scored and conceded in its previous match in the same slot."""
    wide = with_slot_history(
        current(spark, folder), [("score", "prev_score", None), ("conceded", "prev_conceded", None)]
    )
    return wide.select("unique_id", "team_1_prev_score", "team_1_prev_conceded", "team_2_prev_score",
                       "team_2_prev_conceded")


def slot_previous_result(spark: SparkSession, folder: str) -> DataFrame:
    """Each side's result in its previous match in the same slot."""
    wide = with_slot_history(current(spark, folder), [("result", "prev_result", None)])
    return wide.select("unique_id", "team_1_prev_result", "team_2_prev_result")


def slot_rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    """Each side's mean points scored and conceded over its previous five matches in the same slot."""
    wide = with_slot_history(
        current(spark, folder), [("score", "rolling_score", 5), ("conceded", "rolling_conceded", 5)]
    )
    return wide.select("unique_id", "team_1_rolling_score", "team_1_rolling_conceded", "team_2_rolling_score",
                       "team_2_rolling_conceded")


FORM_TABLE_COLUMNS = ("unique_id", "side", "id", "season", "score", "team_prev_score", "team_rolling_5_score",
                      "slot_prev_score", "slot_rolling_5_score")


#: How many earlier matches the form table looks back, in each meaning of history.
FORM_DEPTH = 5


def form_table(matches: DataFrame) -> DataFrame:
    """Team form per match and side under both meanings of history; nothing dropped, not imputed.

    The columns are ``FORM_TABLE_COLUMNS``.
    """
    return form_of_rows(form_rows(matches))


def form_rows(matches: DataFrame) -> DataFrame:
    """Team rows with the columns that the form table is made of."""
    return reshape.team_level(matches, ("id", "score"), ("match_date", "season")).select(*HISTORY_KEYS, "season", "score")


def form_of_rows(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The form table of team histories given as ``form_rows``, with the columns ``keep`` besides its own."""
    rows = history.add_history(
        rows, ["id"], [Lag("score", "team_prev_score"), TrailingMean("score", FORM_DEPTH, "team_rolling_5_score")]
    )
    rows = materialize(rows, "team-history")
    rows = history.add_history(
        rows, ["side", "id"], [Lag("score", "slot_prev_score"), TrailingMean("score", FORM_DEPTH, "slot_rolling_5_score")]
    )
    return rows.select(*FORM_TABLE_COLUMNS, *keep)


def team_form_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the season-partitioned form table of the current matches and return it."""
    return publish(form_table(current(spark, folder)), "team-form", ["season"])


def last_match_keys(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Team rows and filled ids and scores for the ``n`` greatest match keys."""
    rows = team_rows(current(spark, folder, write=False))
    counts = profile.counts_by_key(rows, "unique_id", ["id", "score"], rows_name="team_rows")
    top = counts.orderBy(F.col("unique_id").desc()).limit(n)
    return top.select("unique_id", "team_rows", F.col("id").alias("ids"), F.col("score").alias("scores"))


def season_team_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Season record of every team: matches, wins, draws, losses, points for and against."""
    rows = derive.with_result(team_rows(current(spark, folder, write=False)))
    both = F.col("score").isNotNull() & F.col("score_opposition").isNotNull()
    return (
        rows.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("team_id"), "season")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("result") == "win").alias("wins"),
            F.count_if(F.col("result") == "draw").alias("draws"),
            F.count_if(F.col("result") == "loss").alias("losses"),
            F.coalesce(F.sum(F.when(both, F.col("score"))), F.lit(0)).cast("long").alias("points_for"),
            F.coalesce(F.sum(F.when(both, F.col("score_opposition"))), F.lit(0)).cast("long").alias("points_against"),
        )
    )


def head_to_head_record(spark: SparkSession, folder: str) -> DataFrame:
    """Record between every pair of teams that met, whichever slot each played in."""
    m = clean.drop_scoreless(current(spark, folder, write=False))
    i1, i2 = F.col("team_1_id"), F.col("team_2_id")
    m = m.filter(i1.isNotNull() & i2.isNotNull() & (i1 != i2))
    a_first = i1 < i2
    pairs = m.select(
        F.least(i1, i2).alias("team_a"),
        F.greatest(i1, i2).alias("team_b"),
        F.when(a_first, F.col("team_1_score")).otherwise(F.col("team_2_score")).alias("_a"),
        F.when(a_first, F.col("team_2_score")).otherwise(F.col("team_1_score")).alias("_b"),
        "match_date",
    )
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(both & (F.col("_a") > F.col("_b"))).alias("a_wins"),
        F.count_if(both & (F.col("_a") < F.col("_b"))).alias("b_wins"),
        F.count_if(both & (F.col("_a") == F.col("_b"))).alias("draws"),
        F.coalesce(F.sum(F.when(both, F.col("_a"))), F.lit(0)).cast("long").alias("a_points"),
        F.coalesce(F.sum(F.when(both, F.col("_b"))), F.lit(0)).cast("long").alias("b_points"),
        F.max("match_date").alias("last_met"),
    )


def home_advantage_by_competition(spark: SparkSession, folder: str) -> DataFrame:
    """Mean points of home and away sides and the home win share, per competition group."""
    m = current(spark, folder, write=False)
    h1, h2 = F.col("team_1_home_away"), F.col("team_2_home_away")
    s1, s2 = F.col("team_1_score"), F.col("team_2_score")
    one_home = (h1 == "home") & (h2 == "away")
    two_home = (h1 == "away") & (h2 == "home")
    keep = (
        F.col("neutral_site").eqNullSafe(False)
        & s1.isNotNull() & s2.isNotNull() & ~clean.nil_draw()
        & F.coalesce(one_home | two_home, F.lit(False))
    )
    games = m.filter(keep).select(
        "competition",
        F.when(one_home, s1).otherwise(s2).alias("_home"),
        F.when(one_home, s2).otherwise(s1).alias("_away"),
    )
    grouped = vocabulary.group_or_unknown(games, tables.competition_groups(spark, folder))
    return grouped.groupBy("grp").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("_home").alias("home_mean"),
        F.avg("_away").alias("away_mean"),
        F.avg((F.col("_home") > F.col("_away")).cast("double")).alias("home_win_share"),
    )


def season_standings(spark: SparkSession, folder: str) -> DataFrame:
    """League table per competition and season: played, won, drawn, lost, points for and against, position.

    Current matches without 0-0 results; a team row counts toward the table
    of its match's competition and season (nulls are their own group).  Only
    rows with both scores count as played.  Positions rank by wins, then
    points difference, then points for, then team id; each table is one small
    window partition (the teams of one competition and season).
    """
    rows = derive.with_result(team_rows(current(spark, folder, write=False)))
    played = rows.filter(F.col("id").isNotNull() & F.col("result").isNotNull())
    table = played.groupBy("competition", "season", F.col("id").alias("team_id")).agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("result") == "win").alias("won"),
        F.count_if(F.col("result") == "draw").alias("drawn"),
        F.count_if(F.col("result") == "loss").alias("lost"),
        F.sum("score").cast("long").alias("points_for"),
        F.sum("score_opposition").cast("long").alias("points_against"),
    )
    order = Window.partitionBy("competition", "season").orderBy(
        F.col("won").desc(), (F.col("points_for") - F.col("points_against")).desc(), F.col("points_for").desc(),
        F.col("team_id").asc(),
    )
    return table.withColumn("position", F.row_number().over(order).cast("long"))


def opponent_strength_form(spark: SparkSession, folder: str, window: int = 5) -> DataFrame:
    """Each team row's own five-match form, its opponent's, and the difference.

    Team history over both slots (current matches without 0-0 results), not
    imputed: a form is missing unless all five previous scores exist.  The
    opponent's form is that of the other row of the same match, paired by one
    shuffle on the match key.
    """
    rows = team_rows(current(spark, folder)).select(*HISTORY_KEYS, "score")
    formed = team_form(rows, window, "form")
    paired = reshape.with_opposition(formed, ["form"])
    return paired.select(
        "unique_id", "side", "id", "form", F.col("form_opposition").alias("opponent_form"),
        (F.col("form") - F.col("form_opposition")).alias("form_difference"),
    )


def rest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days since each team's previous match (either slot) and since its opponent's.

    Current matches without 0-0 results; missing when the team has no earlier
    match, when either kick-off is missing, or the team id is missing.  Tests
    whether fatigue helps predict scores.
    """
    rows = team_rows(current(spark, folder)).select(*HISTORY_KEYS)
    formed = history.add_history(rows, ["id"], [Lag("match_date", "_previous_kickoff")])
    gap = (F.unix_seconds("match_date") - F.unix_seconds("_previous_kickoff")) / F.lit(86400.0)
    rested = formed.withColumn("rest_days", gap)
    paired = reshape.with_opposition(rested, ["rest_days"])
    return paired.select("unique_id", "side", "id", "rest_days",
                         F.col("rest_days_opposition").alias("opponent_rest_days"))


def venue_scoring_form(spark: SparkSession, folder: str, window: int = 5) -> DataFrame:
    """Mean total points of the previous matches at each venue, gaps filled with the median total."""
    matches = clean.drop_scoreless(current(spark, folder, write=False))
    totals = materialize(matches.select("unique_id", "match_date", "venue", (
        F.col("team_1_score").cast("long") + F.col("team_2_score")).alias("total")), "venue-totals")
    out = imputed_form(totals, ["venue"], "total", window, f"rolling_{window}_total", tie=())
    return out.select("unique_id", "venue", "total", f"rolling_{window}_total")
