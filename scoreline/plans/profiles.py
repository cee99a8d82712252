"""Profiles of the points a team scores: summaries, histogram, medians, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators import clean, profile
from scoreline.plans.common import current, team_rows

QUANTILE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    """Team rows of current matches without 0-0 results."""
    return team_rows(current(spark, folder, write=False)).select("score")


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of team scores."""
    return profile.summary(_scores(spark, folder), "score")


def score_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Team scores counted in equal-width bins from the least to the greatest score."""
    return profile.histogram(_scores(spark, folder), "score", bins)


def score_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, sample deviation and row counts of team scores: the random baseline's parameters."""
    return profile.moments(_scores(spark, folder), "score")


def score_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of team scores, the fill value of the form features."""
    return profile.exact_median(_scores(spark, folder), "score")


def pooled_median(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of both sides' scores pooled, over all matches and without 0-0 results.

    Both populations come from one pass over the pooled scores.
    """
    m = current(spark, folder, write=False)
    pooled = m.select(clean.nil_draw().alias("_nil"), F.explode(F.array("team_1_score", "team_2_score")).alias("s"))
    s = F.col("s").cast("double")
    kept = F.when(~F.col("_nil"), s)
    stats = pooled.agg(
        F.count(s).alias("n_all"),
        F.percentile(s, F.lit(0.5)).alias("m_all"),
        F.count(kept).alias("n_kept"),
        F.percentile(kept, F.lit(0.5)).alias("m_kept"),
    )
    rows = F.array(
        F.struct(F.lit("all_matches").alias("population"), F.col("n_all").alias("n"), F.col("m_all").alias("median")),
        F.struct(F.lit("without_nil_draws").alias("population"), F.col("n_kept").alias("n"),
                 F.col("m_kept").alias("median")),
    )
    return stats.select(F.inline(rows))


def approx_score_quantiles(spark: SparkSession, folder: str, rank_error: float = 0.001) -> DataFrame:
    """Approximate percentiles of team scores; each value is an observed score within the rank error."""
    return profile.approx_quantiles(_scores(spark, folder), "score", QUANTILE_LEVELS, rank_error)


def approx_pooled_median(spark: SparkSession, folder: str, rank_error: float = 0.0001) -> DataFrame:
    """Pooled median of both sides' scores by a quantile sketch, with the exact pool size."""
    pooled = profile.pooled_scores(current(spark, folder, write=False))
    accuracy = int(round(1.0 / rank_error))
    return pooled.agg(
        F.count("score").alias("n"),
        F.percentile_approx(F.col("score").cast("double"), F.lit(0.5), accuracy).alias("median"),
    )
