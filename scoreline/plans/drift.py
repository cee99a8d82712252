"""Whether the model's inputs still look like those it was trained on."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions import utc_date
from scoreline.plans import features
from scoreline.plans.baselines import DEFAULT_CUTOFF
from scoreline.plans.common import current, materialize, publish


def _shares(rows: DataFrame, group: Sequence[str], count: str, name: str) -> DataFrame:
    """Add the shares of a group's values that are below each value, and at or below it; null without values."""
    whole = Window.partitionBy(*group)
    running = F.sum(count).over(whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    total = F.nullif(F.sum(count).over(whole), F.lit(0))
    return rows.withColumns({f"{name}_below": (running - F.col(count)) / total, f"{name}_upto": running / total})


def distances(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per ``month`` and feature: rows, missing values, and the greatest distance to the distribution of the reference.

    Reference rows have no month.  Rows are first reduced to counts of different
    values.  Between two values of a month only the reference's share grows, so
    the greatest difference lies at a value of the month or just below one.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns)))
    counts = materialize(rows.select("month", pairs.alias("pair")).groupBy("month", "pair.feature", "pair.value")
                         .agg(F.count("*").alias("n")), "feature-values")
    known = counts.where("value is not null").groupBy("feature", "value").agg(
        F.sum(F.when(F.col("month").isNull(), F.col("n")).otherwise(0)).alias("reference"))
    reference = _shares(known, ["feature"], "reference", "reference")
    monthly = _shares(counts.where("month is not null and value is not null"), ["month", "feature"], "n", "month")
    apart = F.greatest(*(F.abs(F.col(f"month_{at}") - F.col(f"reference_{at}")) for at in ("below", "upto")))
    furthest = monthly.join(reference, ["feature", "value"]).groupBy("month", "feature").agg(F.max(apart).alias("distance"))
    sizes = counts.where("month is not null").groupBy("month", "feature").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("missing"))
    return sizes.join(furthest, ["month", "feature"], "left").select("month", "feature", "rows", "missing", "distance")


def feature_drift(spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Write how far each input of the full model is, month by month from ``cutoff`` on, from the rows before it."""
    dates = current(spark, folder).where("match_date is not null").select("unique_id", "match_date")
    month = F.when(F.col("match_date") >= F.lit(cutoff), F.trunc(utc_date("match_date"), "month"))
    rows = features.full_features(spark, folder).join(dates, "unique_id").withColumn("month", month)
    return publish(distances(rows, features.FULL_FEATURES), "feature-drift")
