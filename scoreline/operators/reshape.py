"""Reshaping the wide match table into team rows, without a join or shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline import layout


def _side_struct(side: int, attributes: Sequence[str], suffix: str) -> F.Column:
    other = 3 - side
    fields = [F.lit(side).alias("side")]
    fields += [F.col(layout.side_column(side, a)).alias(a) for a in attributes]
    fields += [F.col(layout.side_column(other, a)).alias(a + suffix) for a in attributes]
    return F.struct(*fields)


def team_level(
    matches: DataFrame,
    attributes: Sequence[str] = layout.SIDE_ATTRIBUTES,
    context: Sequence[str] = layout.CONTEXT,
    key: str = layout.KEY,
    suffix: str = layout.OPPOSITION_SUFFIX,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Two rows per match: side 1 owns the ``team_1_`` columns, side 2 the ``team_2_`` ones.

    Columns: key, context, ``side``, own attributes, then the opponent's
    attributes with ``suffix``.  Names and abbreviations are dropped unless
    listed.  ``carry`` names extra wide columns to copy to both rows.
    Swapping sides maps the two rows of a match onto each other.
    """
    sides = F.array(_side_struct(1, attributes, suffix), _side_struct(2, attributes, suffix))
    return matches.select(key, *context, *carry, F.inline(sides))


def with_opposition(rows: DataFrame, columns: Sequence[str], suffix: str = layout.OPPOSITION_SUFFIX,
                    key: str = layout.KEY) -> DataFrame:
    """Give each team row the other side's values of ``columns``.

    Rows are paired within their match (two rows per key, sides 1 and 2), so
    this is one shuffle by match key with two rows per window partition.
    """
    w = Window.partitionBy(key).orderBy("side")
    side = F.col("side")
    return rows.withColumns(
        {c + suffix: F.when(side == 1, F.lead(c).over(w)).otherwise(F.lag(c).over(w)) for c in columns}
    )
