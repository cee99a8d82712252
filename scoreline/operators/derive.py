"""Scalar per-row features of team rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.functions import home_flag, result_label


def with_result(rows: DataFrame, own: str = "score", other: str = "score_opposition", name: str = "result") -> DataFrame:
    """Label the row ``win``, ``draw`` or ``loss`` by the scores; winner flags are ignored."""
    return rows.withColumn(name, result_label(own, other))


def with_points_conceded(rows: DataFrame, other: str = "score_opposition", name: str = "score_against") -> DataFrame:
    """The opponent's score under the name the model uses for points conceded."""
    return rows.withColumn(name, F.col(other))


def with_home(rows: DataFrame, home_away: str = "home_away", name: str = "home") -> DataFrame:
    """True exactly when the side is listed as ``home``; neutral sites are not consulted."""
    return rows.withColumn(name, home_flag(home_away))


def fill_indoor(rows: DataFrame, column: str = "indoor") -> DataFrame:
    """Missing ``indoor`` reads as false."""
    return rows.withColumn(column, F.coalesce(F.col(column), F.lit(False)))
