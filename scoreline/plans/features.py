"""Model feature tables: the compact eight-feature table and the full encoded table.

Order of steps matters and follows the models' design: history windows and the
pooled median fill value are computed over all current matches, and only then
are excluded competitions removed, so those matches still feed the histories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline import layout
from scoreline.functions import home_flag
from scoreline.operators import clean, derive, history, impute, profile, vocabulary
from scoreline.operators.history import Lag, TrailingMean
from scoreline.plans.common import current, materialize, narrow_team_level, publish
from scoreline.plans.teams import slot_history
from scoreline.sources import tables

FLAGS = ("international_competition", "club_competition", "unknown_competition")
RESULT_LEVELS = ("Unknown", "draw", "loss", "win")

COMPACT_FEATURES = ("neutral_site", "season", "home", "rolling_score", "rolling_conceded_opposition", *FLAGS)

FORM_FEATURES = ("rolling_score", "rolling_score_against", "prev_score", "prev_score_against")
NUMERIC_FORM = (*FORM_FEATURES, *[f + "_opposition" for f in FORM_FEATURES])
RESULT_COLUMNS = ("prev_result", "prev_result_opposition")
FULL_UNENCODED = ("neutral_site", "season", "home", "rolling_score", "rolling_score_against", "prev_score",
                  "prev_score_against", "prev_result", "rolling_score_opposition",
                  "rolling_score_against_opposition", "prev_score_opposition", "prev_score_against_opposition",
                  "prev_result_opposition", *FLAGS)
INDICATORS = tuple(f"{c}_{v}" for c in RESULT_COLUMNS for v in RESULT_LEVELS)
FULL_FEATURES = ("neutral_site", "season", "home", *FORM_FEATURES,
                 *[f + "_opposition" for f in FORM_FEATURES], *FLAGS, *INDICATORS)


def drop_excluded_and_flag(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Remove excluded competitions and add the group flags, from one vocabulary lookup."""
    tagged = vocabulary.with_group(rows, groups, "_grp")
    kept = tagged.filter(~F.col("_grp").eqNullSafe(layout.EXCLUDED))
    return kept.withColumns(vocabulary.flags_from_group("_grp")).drop("_grp")


def pooled_median_of(matches: DataFrame) -> DataFrame:
    """One row ``_median``: the exact median of both sides' scores, missing scores skipped."""
    return profile.exact_median(profile.pooled_scores(matches), "score", "_median").select("_median")


def compact_features(spark: SparkSession, folder: str, window: int = 5) -> DataFrame:
    """The first boosted model's table: slot form, opponent concession form, context, flags.

    0-0 matches are kept.  Every missing feature becomes the pooled median.
    """
    matches = current(spark, folder)
    groups = tables.competition_groups(spark, folder)
    rows = slot_history(narrow_team_level(matches),
                        [("score", "rolling_score", window), ("conceded", "rolling_conceded", window)])
    median = pooled_median_of(matches)
    rows = drop_excluded_and_flag(rows, groups).withColumn("home", home_flag("home_away"))
    rows = impute.with_statistic(rows, median)
    filled = impute.fill_numeric(rows, COMPACT_FEATURES, F.col("_median"))
    return filled.select("unique_id", "side", *COMPACT_FEATURES, "score")


def compact_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the compact feature table and return it."""
    return publish(compact_features(spark, folder), "compact-features")


def _team_history_features(rows: DataFrame) -> DataFrame:
    """Team-history form features over both slots; a self-match counts once in the history.

    History is taken over one entry per team and match; the second row of a
    self-match then takes the first row's values.
    """
    self_match = F.col("id").isNotNull() & F.col("id").eqNullSafe(F.col("id_opposition"))
    second_of_self = self_match & (F.col("side") == 2)
    specs = [
        Lag("score", "prev_score"),
        Lag("score_against", "prev_score_against"),
        Lag("result", "prev_result"),
        TrailingMean("score", 5, "rolling_score"),
        TrailingMean("score_against", 5, "rolling_score_against"),
    ]
    names = [s.name for s in specs]
    entries = history.add_history(rows.filter(~second_of_self), ["id"], specs)
    rest = rows.filter(second_of_self)
    stacked = entries.unionByName(rest, allowMissingColumns=True)
    w = Window.partitionBy("unique_id").orderBy("side")
    side1 = {n: F.first(n).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) for n in names}
    is_self = self_match
    other = {n: F.when(F.col("side") == 1, F.lead(n).over(w)).otherwise(F.lag(n).over(w)) for n in names}
    out = stacked.withColumns({n + "_opposition": F.when(is_self, side1[n]).otherwise(other[n]) for n in names})
    return out.withColumns({n: F.when(is_self, side1[n]).otherwise(F.col(n)) for n in names})


def full_features_unfilled(spark: SparkSession, folder: str, history_kind: str = "slot") -> DataFrame:
    """The improved model's 16 features before filling, with ``_median`` and the label."""
    return unfilled_features(current(spark, folder), tables.competition_groups(spark, folder), history_kind)


def unfilled_features(matches: DataFrame, groups: DataFrame, history_kind: str = "slot") -> DataFrame:
    """``full_features_unfilled`` of any match table.

    ``history_kind`` is ``slot`` (matches in the same slot) or ``team`` (all of
    a team's matches).
    """
    matches = clean.drop_scoreless(matches)
    median = pooled_median_of(matches)
    if history_kind == "slot":
        rows = slot_history(
            narrow_team_level(matches),
            [("score", "prev_score", None), ("conceded", "prev_score_against", None),
             ("result", "prev_result", None), ("score", "rolling_score", 5),
             ("conceded", "rolling_score_against", 5)],
        )
    elif history_kind == "team":
        rows = derive.with_result(derive.with_points_conceded(narrow_team_level(matches)))
        rows = _team_history_features(rows)
    else:
        raise ValueError(f"unknown history kind {history_kind!r}")
    rows = drop_excluded_and_flag(rows, groups).withColumn("home", home_flag("home_away"))
    rows = impute.with_statistic(rows, median)
    return rows.select("unique_id", "side", *FULL_UNENCODED, "score", "_median")


def fill_full(rows: DataFrame) -> DataFrame:
    """Numeric form features get the median, results ``Unknown``; season and neutral site stay as they are."""
    filled = impute.fill_numeric(rows, NUMERIC_FORM, F.col("_median"))
    return impute.fill_text(filled, {c: "Unknown" for c in RESULT_COLUMNS})


def encode_full(rows: DataFrame) -> DataFrame:
    """Booleans and flags as doubles, results as fixed 0/1 indicators, in model column order."""
    out = rows.withColumns(
        {c: F.col(c).cast("double") for c in ("neutral_site", "season", "home", *FLAGS)}
    )
    for c in RESULT_COLUMNS:
        out = impute.one_hot(out, c, RESULT_LEVELS)
    return out.select("unique_id", "side", *FULL_FEATURES, "score")


def full_features(spark: SparkSession, folder: str, history_kind: str = "slot") -> DataFrame:
    """The improved model's encoded table (22 features and the label)."""
    return encode_full(fill_full(full_features_unfilled(spark, folder, history_kind)))


def full_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full encoded feature table (slot history) and its missing values per column; return the table."""
    table = publish(full_features(spark, folder), "full-features")
    publish(profile.null_counts(table), "full-features-missing-values")
    return table


def full_features_team_history(spark: SparkSession, folder: str) -> DataFrame:
    """The full encoded table with history over all of a team's matches."""
    return full_features(spark, folder, history_kind="team")


def result_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Previous slot results one-hot encoded over the levels actually observed."""
    rows = fill_full(full_features_unfilled(spark, folder)).select("unique_id", "side", *RESULT_COLUMNS)
    rows = materialize(rows, "result-columns")
    for c in RESULT_COLUMNS:
        rows = impute.one_hot(rows, c, impute.observed_levels(rows, c))
    return rows


def feature_null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values of each of the 16 features before and after the fill step, in one pass."""
    before = full_features_unfilled(spark, folder)
    both = fill_full(before.select(
        *[F.col(c) for c in FULL_UNENCODED], "_median",
        *[F.col(c).isNull().alias("_was_null_" + c) for c in FULL_UNENCODED],
    ))
    counts = both.agg(
        *[F.count_if(F.col("_was_null_" + c)).alias("b_" + c) for c in FULL_UNENCODED],
        *[F.count_if(F.col(c).isNull()).alias("a_" + c) for c in FULL_UNENCODED],
    )
    stacked = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col("b_" + c).alias("before"), F.col("a_" + c).alias("after"))
        for c in FULL_UNENCODED
    ])
    return counts.select(F.inline(stacked))
