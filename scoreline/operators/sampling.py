"""Repeatable random splits, folds and draws.

Every random choice is a hash of a seed, a salt and the row key, so it is the
same on every run whatever the input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline import layout
from scoreline.functions import normal_draw, uniform
from scoreline.operators.profile import dense_position

DEFAULT_SEED = 42


def row_key() -> list[Column]:
    """The identity of a team row: match key and side."""
    return [F.col(layout.KEY), F.col("side")]


def with_test_flag(rows: DataFrame, seed: int = DEFAULT_SEED, test_fraction: float = 0.2,
                   by_match: bool = False, name: str = "is_test") -> DataFrame:
    """Mark a random ``test_fraction`` of rows (or of matches, with ``by_match``) as test rows."""
    key = [F.col(layout.KEY)] if by_match else row_key()
    salt = "match-split" if by_match else "split"
    return rows.withColumn(name, uniform(seed, salt, *key) < F.lit(test_fraction))


def with_fold(rows: DataFrame, folds: int = 10, seed: int = DEFAULT_SEED, name: str = "fold",
              within: Sequence[str] = ()) -> DataFrame:
    """Deal the rows out to folds 1..``folds`` in a random order, so that sizes differ by one row at most.

    That also holds among the rows with equal values of the columns ``within``.
    """
    order = [*map(F.col, within), uniform(seed, "fold", *row_key()), *row_key()]
    dealt = dense_position(rows, order, "_place")
    return dealt.withColumn(name, (F.col("_place") % folds + 1).cast("int")).drop("_place")


def with_normal_prediction(rows: DataFrame, mean: Column, sd: Column, seed: int = DEFAULT_SEED,
                           name: str = "prediction") -> DataFrame:
    """An independent draw from normal(mean, sd) per row, not rounded or clipped."""
    return rows.withColumn(name, normal_draw(seed, "normal", mean, sd, *row_key()))
