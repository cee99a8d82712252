"""History features: values from a team's earlier matches.

A team's history is its rows in kick-off order (missing dates last, ties by
match key, then side).  Features look back a fixed number of rows: the
previous value (``Lag``) and the mean of exactly the previous ``n`` values
(``TrailingMean``), which is missing unless all ``n`` rows exist with values.
Rows without a team id have no history.

Scale: most teams have few matches, so one shuffle by team is enough for their
windows.  But one side may play in a large share of all matches, and a window
over its whole history would be a single task.  The rows of such teams are
numbered in the order of team and kick-off, and cut into chunks of equal length
by that number.  The last rows of a chunk, as many as the longest feature looks
back, are copied into the next one, and each window covers one team in one
chunk.  Every feature is what a single pass over the history would give.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scoreline import layout
from scoreline.operators.profile import dense_position
from scoreline.plans.common import materialize

#: The most rows that one window covers: those of a team, or of all teams together in a chunk.
CHUNK_ROWS = 100_000


@dataclass(frozen=True)
class Lag:
    """Value of ``column`` in the immediately preceding row of the history."""

    column: str
    name: str

    @property
    def depth(self) -> int:
        return 1

    def expr(self, w: Window) -> Column:
        return F.lag(self.column, 1).over(w)


@dataclass(frozen=True)
class TrailingMean:
    """Mean of ``column`` over exactly ``window`` rows: those before the current one, or up to it with ``own``.

    Missing where there are fewer rows and whenever one of those values is
    missing; partial windows never give a value.
    """

    column: str
    window: int
    name: str
    own: bool = False

    @property
    def depth(self) -> int:
        return self.window

    def expr(self, w: Window) -> Column:
        frame = w.rowsBetween(self.own - self.window, self.own - 1)
        return F.when(
            F.count(self.column).over(frame) == self.window,
            F.avg(F.col(self.column).cast("double")).over(frame),
        )


@dataclass(frozen=True)
class Preceding:
    """A struct of ``values``, those of ``column`` in the ``window`` preceding rows, oldest first and without nulls,
    and ``complete``: whether no earlier row is left out."""

    column: str
    window: int
    name: str

    @property
    def depth(self) -> int:
        return self.window

    def expr(self, w: Window) -> Column:
        frame = w.rowsBetween(-self.window, -1)
        return F.struct(F.collect_list(self.column).over(frame).alias("values"),
                        (F.count(F.lit(1)).over(frame) < self.window).alias("complete"))


Feature = Lag | TrailingMean | Preceding


def history_order(date: str = layout.DATE, key: str = layout.KEY, tie: Sequence[str] = ("side",)) -> list[Column]:
    """Kick-off order: date ascending with missing dates last, then match key, then ``tie``."""
    return [F.col(date).asc_nulls_last(), F.col(key).asc(), *[F.col(t).asc() for t in tie]]


def long_histories(rows: DataFrame, group: Sequence[str], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The values of ``group`` without nulls that have more than ``chunk_rows`` rows, too many for one task."""
    counts = rows.dropna(subset=[*group]).groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    return materialize(counts.where(F.col("_rows") > chunk_rows).select(*group), "long-histories")


def add_history(
    rows: DataFrame,
    group: Sequence[str],
    features: Sequence[Feature],
    *,
    date: str = layout.DATE,
    key: str = layout.KEY,
    tie: Sequence[str] = ("side",),
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Append history ``features`` computed over the rows of each ``group`` value.

    ``group`` names the history key: ``["id"]`` for a team's matches in either
    slot, ``["side", "id"]`` for its matches in the same slot.  Rows whose
    group has a null get null features.
    """
    present = reduce(and_, (F.col(g).isNotNull() for g in group))
    order = history_order(date, key, tie)
    with_features = lambda placed, w: placed.withColumns({f.name: F.when(present, f.expr(w)) for f in features})
    names = [*rows.columns, *(f.name for f in features)]
    long = long_histories(rows, group, chunk_rows)
    # Rows without a group have no history, so they needn't meet in one task.
    alone = F.when(~present, F.xxhash64(key, *tie)).alias("_alone")
    short = lambda own: with_features(own.withColumn("_alone", alone), Window.partitionBy(*group, "_alone").orderBy(*order))
    if long.isEmpty():
        return short(rows).select(*names)
    found = F.broadcast(long.withColumn("_long", F.lit(True)))
    marked = rows.join(found, [*group], "left")
    parts = short(marked.where("_long is null")), _in_chunks(marked.where("_long"), group, order, features, with_features, chunk_rows)
    return parts[0].select(*names).unionByName(parts[1].select(*names))


def _in_chunks(rows: DataFrame, group: Sequence[str], order: Sequence[Column], features: Sequence[Feature],
               with_features: Callable[[DataFrame, WindowSpec], DataFrame], chunk_rows: int) -> DataFrame:
    """The rows ``with_features``, from windows that cover a chunk at most."""
    depth = max(f.depth for f in features)
    placed = dense_position(rows, [*(F.col(g).asc() for g in group), *order], "_position")
    chunk_of = lambda position: F.floor((position - 1) / chunk_rows)
    own, last = chunk_of(F.col("_position")), chunk_of(F.col("_position") + depth)
    placed = placed.withColumn("_chunk", F.explode(F.sequence(own, last)))
    return with_features(placed, Window.partitionBy(*group, "_chunk").orderBy("_position")).where(F.col("_chunk") == own)


def numbered(rows: DataFrame, group: Sequence[str], order: Sequence[Column], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The rows with ``_position`` by ``group`` and ``order``, and the number of their ``_chunk``."""
    placed = dense_position(rows, [*(F.col(g).asc() for g in group), *order], "_position")
    return placed.withColumn("_chunk", F.floor((F.col("_position") - 1) / chunk_rows))


def carry_forward(rows: DataFrame, group: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``numbered`` rows with each of ``columns`` replaced by its last value before the row that isn't missing.

    A window covers one group in one chunk.  A value that was set in an earlier
    chunk comes from a small table with the last values of each group and chunk.
    """
    key = [*group, "_chunk"]
    earlier_rows = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    here = earlier_rows(Window.partitionBy(*key).orderBy("_position"))
    before = earlier_rows(Window.partitionBy(*group).orderBy("_chunk"))
    ends = rows.groupBy(*key).agg(*(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_position"))).alias(c) for c in columns))
    handed = ends.select(*key, *(F.last(c, ignorenulls=True).over(before).alias(f"_before_{c}") for c in columns))
    handed = handed.dropna("all", subset=[f"_before_{c}" for c in columns])
    carried = rows.withColumns({c: F.last(c, ignorenulls=True).over(here) for c in columns}).join(handed, key, "left")
    return carried.withColumns({c: F.coalesce(c, f"_before_{c}") for c in columns}).drop(*(f"_before_{c}" for c in columns))
