"""Filling missing feature values and encoding categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_statistic(rows: DataFrame, stat: DataFrame) -> DataFrame:
    """Attach a one-row statistic table to every row (a broadcast of one row)."""
    return rows.crossJoin(F.broadcast(stat))


def fill_numeric(rows: DataFrame, columns: Sequence[str], value: Column | float) -> DataFrame:
    """Cast ``columns`` to double and replace missing values with ``value``.

    Casting first keeps a fractional fill such as 20.5 intact; a value column
    from ``with_statistic`` may be passed.
    """
    fill = value if isinstance(value, Column) else F.lit(float(value))
    return rows.withColumns({c: F.coalesce(F.col(c).cast("double"), fill) for c in columns})


def fill_text(rows: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Replace missing values of text columns with fixed labels."""
    return rows.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in mapping.items()})


def one_hot(rows: DataFrame, column: str, levels: Sequence[str], drop_source: bool = True) -> DataFrame:
    """One 0/1 column ``{column}_{level}`` per level; all zero for a missing value."""
    out = rows.withColumns({f"{column}_{v}": F.col(column).eqNullSafe(v).cast("int") for v in levels})
    return out.drop(column) if drop_source else out


def observed_levels(rows: DataFrame, column: str) -> list[str]:
    """Distinct non-null values of a categorical column, ascending in byte order.

    For columns with few values by their nature, such as results: each value
    becomes a column.  For others, pass the levels to ``one_hot`` yourself.
    """
    values = rows.select(column).where(F.col(column).isNotNull()).distinct().collect()
    return sorted((r[0] for r in values), key=lambda s: s.encode("utf-8"))
