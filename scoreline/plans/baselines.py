"""Baseline predictors of a team's score and their evaluation.

Team rows are current matches without 0-0 results, two per match.  Rows with
a missing score count in histories but are never scored.  Randomness (draws,
splits, folds) is a hash of a seed and the row key, so results repeat
whatever the partitioning.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions import home_flag, utc_date
from scoreline.models import evaluate, linear
from scoreline.operators import history, impute, profile, sampling, vocabulary
from scoreline.operators.history import TrailingMean
from scoreline.plans.common import current, materialize, publish, team_rows
from scoreline.plans.teams import HISTORY_KEYS, imputed_team_form
from scoreline.sources import tables

LINEAR_FEATURES = ("neutral_site", "indoor", "home", "form")
DEFAULT_CUTOFF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def form_rows(spark: SparkSession, folder: str, window: int = 5) -> DataFrame:
    """Team rows with ``form``: the imputed mean score of the previous ``window`` matches."""
    rows = team_rows(current(spark, folder))
    return imputed_team_form(rows, window, "form")


def form_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Error of predicting each team's score by its five-match form, gaps filled by the median."""
    rows = form_rows(spark, folder)
    scored = rows.filter(F.col("score").isNotNull())
    return scored.agg(
        F.count(F.lit(1)).alias("team_rows"),
        F.first("_median_score").alias("median_score"),
        F.avg(F.abs(F.col("score") - F.col("form"))).alias("mae"),
    )


def form_baseline_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Form-baseline error per competition group, plus the overall row ``all``."""
    rows = vocabulary.group_or_unknown(form_rows(spark, folder), tables.competition_groups(spark, folder))
    scored = rows.filter(F.col("score").isNotNull()).withColumn("_err", F.abs(F.col("score") - F.col("form")))
    per_group = materialize(
        scored.groupBy("grp").agg(F.count(F.lit(1)).alias("team_rows"), F.avg("_err").alias("mae")), "form-errors")
    total = F.sum(F.col("mae") * F.col("team_rows")) / F.sum("team_rows")
    overall = per_group.agg(F.lit("all").alias("grp"), F.sum("team_rows").alias("team_rows"), total.alias("mae"))
    return per_group.unionByName(overall)


def rolling_window_sweep(spark: SparkSession, folder: str, windows: range = range(1, 11)) -> DataFrame:
    """The form baseline for history windows 1..10, all windows in one window pass."""
    rows = team_rows(current(spark, folder)).select(*HISTORY_KEYS, "score")
    specs = [TrailingMean("score", w, f"_form_{w}") for w in windows]
    formed = history.add_history(rows, ["id"], specs)
    median = profile.exact_median(rows, "score", "_median").select("_median")
    scored = impute.with_statistic(formed, median).filter(F.col("score").isNotNull())
    errs = {
        w: F.abs(F.col("score") - F.coalesce(F.col(f"_form_{w}"), F.col("_median"))) for w in windows
    }
    agg = scored.agg(
        F.count(F.lit(1)).alias("team_rows"), F.first("_median").alias("median_score"),
        *[F.avg(e).alias(f"_mae_{w}") for w, e in errs.items()],
    )
    stacked = F.array(*[
        F.struct(F.lit(w).alias("window"), F.col(f"_mae_{w}").alias("mae")) for w in windows
    ])
    return agg.select("team_rows", "median_score", F.inline(stacked)).select(
        "window", "team_rows", "median_score", "mae"
    )


def random_baseline(spark: SparkSession, folder: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Each scored team row predicted by an independent normal draw fitted to the scores."""
    rows = team_rows(current(spark, folder))
    stats = profile.moments(rows, "score").select(F.col("mean").alias("_mu"), F.col("sd").alias("_sd"))
    scored = impute.with_statistic(rows.filter(F.col("score").isNotNull()), stats)
    drawn = sampling.with_normal_prediction(scored, F.col("_mu"), F.col("_sd"), seed)
    return drawn.select("unique_id", "side", "score", "prediction")


def _scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    return team_rows(current(spark, folder, write=False)).filter(F.col("score").isNotNull())


def holdout_split(spark: SparkSession, folder: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """A repeatable random 20% of scored team rows marked as test rows."""
    return sampling.with_test_flag(_scored_rows(spark, folder), seed).select("unique_id", "side", "is_test")


def match_holdout_split(spark: SparkSession, folder: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """A repeatable random 20% of matches as test matches; both rows of a match share the flag."""
    rows = sampling.with_test_flag(_scored_rows(spark, folder), seed, by_match=True)
    return rows.select("unique_id", "side", "is_test")


def cv_fold_assignment(spark: SparkSession, folder: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Training rows (not test) in ten random folds of near-equal size."""
    rows = sampling.with_test_flag(_scored_rows(spark, folder).select("unique_id", "side"), seed)
    rows = rows.filter(~F.col("is_test"))
    return sampling.with_fold(rows, 10, seed).select("unique_id", "side", "fold")


def with_linear_features(rows: DataFrame) -> DataFrame:
    """Team rows with the linear baseline's flags as numbers, gaps as false."""
    return rows.withColumns(
        {
            "neutral_site": F.coalesce(F.col("neutral_site"), F.lit(False)).cast("double"),
            "indoor": F.coalesce(F.col("indoor"), F.lit(False)).cast("double"),
            "home": home_flag("home_away").cast("double"),
        }
    )


def linear_rows(spark: SparkSession, folder: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Scored team rows with the four baseline features, test flag and fold, written once."""
    rows = with_linear_features(form_rows(spark, folder))
    rows = sampling.with_test_flag(rows.filter(F.col("score").isNotNull()), seed)
    rows = rows.select("unique_id", "side", "match_date", "score", *LINEAR_FEATURES, "is_test")
    return materialize(sampling.with_fold(rows, 10, seed, within=["is_test"]), "linear-rows")


def _fit_train(rows: DataFrame) -> DataFrame:
    train = rows.filter(~F.col("is_test"))
    return linear.solve(linear.sufficient_statistics(train, LINEAR_FEATURES, "score"), LINEAR_FEATURES)


def linear_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients of the linear baseline fitted on the training rows."""
    return linear.coefficient_table(_fit_train(linear_rows(spark, folder)), LINEAR_FEATURES)


def linear_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The linear baseline's prediction for each held-out row."""
    rows = linear_rows(spark, folder)
    test = rows.filter(F.col("is_test"))
    return linear.predict(test, _fit_train(rows), LINEAR_FEATURES).select("unique_id", "side", "score", "prediction")


def _linear_holdout(rows: DataFrame) -> DataFrame:
    coef = _fit_train(rows)
    test = linear.predict(rows.filter(F.col("is_test")), coef, LINEAR_FEATURES, carry=["train_rows"])
    train_mean = rows.filter(~F.col("is_test")).agg(F.avg("score").alias("_train_mean"))
    scored = impute.with_statistic(test, train_mean)
    return scored.agg(
        F.first(F.col("train_rows")).alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("score") - F.col("prediction"))).alias("mae"),
        F.avg(F.abs(F.col("score") - F.col("_train_mean"))).alias("mean_predictor_mae"),
    )


def linear_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the linear baseline with training and test row counts."""
    rows = linear_rows(spark, folder)
    coef = _fit_train(rows)
    test = linear.predict(rows.filter(F.col("is_test")), coef, LINEAR_FEATURES, carry=["train_rows"])
    return test.agg(
        F.first("train_rows").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("score") - F.col("prediction"))).alias("mae"),
    )


def cross_validated_linear_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-fold error of the linear baseline on the training rows, all folds from one pass."""
    rows = linear_rows(spark, folder).filter(~F.col("is_test"))
    per_fold = linear.sufficient_statistics(rows, LINEAR_FEATURES, "score", by=["fold"])
    coef = linear.solve(linear.complement_statistics(per_fold, LINEAR_FEATURES, ["fold"]), LINEAR_FEATURES, ["fold"])
    pred = linear.predict(rows, coef, LINEAR_FEATURES, by=["fold"], carry=["train_rows"])
    return pred.groupBy("fold").agg(
        F.first("train_rows").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("score") - F.col("prediction"))).alias("mae"),
    )


def time_holdout_linear_mae(spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """The linear baseline fitted on matches before ``cutoff`` and scored on those from it on."""
    rows = linear_rows(spark, folder).filter(F.col("match_date").isNotNull())
    split = rows.withColumn("is_test", F.col("match_date") >= F.lit(cutoff))
    return _linear_holdout(split)


def monthly_errors(rows: DataFrame) -> DataFrame:
    """Error in each ``month`` of ``month, score`` and the linear features, fitted on all earlier months.

    Sums of products are taken once for each month, and their running totals give
    every month's model, so no row is read again for the fits.
    """
    months = materialize(linear.sufficient_statistics(rows, LINEAR_FEATURES, "score", by=["month"]), "monthly-sums")
    before = linear.earlier_statistics(months, LINEAR_FEATURES, "month")
    fitted = linear.solve(before, LINEAR_FEATURES, ["month"], unique=True).join(
        linear.mean_label(before, LINEAR_FEATURES, ["month"], "mean_score"), "month")
    scored = linear.predict(rows, fitted, LINEAR_FEATURES, by=["month"], carry=["train_rows", "mean_score"])
    return scored.groupBy("month").agg(
        F.first("train_rows").alias("train_rows"),
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(F.col("score") - F.col("prediction"))).alias("mae"),
        F.avg(F.abs(F.col("score") - F.col("mean_score"))).alias("mean_predictor_mae"),
    )


def monthly_linear_error(spark: SparkSession, folder: str) -> DataFrame:
    """The linear baseline's error month by month, as it would have been in use."""
    rows = with_linear_features(form_rows(spark, folder)).where("score is not null and match_date is not null")
    month = F.trunc(utc_date("match_date"), "month").alias("month")
    return monthly_errors(materialize(rows.select(month, "score", *LINEAR_FEATURES), "monthly-rows"))


def baseline_metrics(spark: SparkSession, folder: str, seed: int = sampling.DEFAULT_SEED) -> DataFrame:
    """Random, form and linear baselines: predictor, population, rows scored and error."""
    rows = linear_rows(spark, folder, seed)
    stats = profile.moments(rows, "score").select(F.col("mean").alias("_mu"), F.col("sd").alias("_sd"))
    drawn = sampling.with_normal_prediction(impute.with_statistic(rows, stats), F.col("_mu"), F.col("_sd"), seed)
    random_mae = evaluate.mae(drawn).select(F.lit("random").alias("predictor"), F.lit("all").alias("population"),
                                            "rows", "mae")
    form_mae = evaluate.mae(rows, prediction="form").select(
        F.lit("form").alias("predictor"), F.lit("all").alias("population"), "rows", "mae"
    )
    test = linear.predict(rows.filter(F.col("is_test")), _fit_train(rows), LINEAR_FEATURES)
    linear_mae = evaluate.mae(test).select(F.lit("linear").alias("predictor"), F.lit("test").alias("population"),
                                           "rows", "mae")
    return random_mae.unionByName(form_mae).unionByName(linear_mae)


def baseline_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three baselines' metrics table and return it."""
    return publish(baseline_metrics(spark, folder), "baseline-metrics")
