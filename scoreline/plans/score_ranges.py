"""Score summaries per season and competition, and percentiles of any range of seasons from them.

A summary counts how often each score occurred.  Scores take few different
values, so a summary stays small however many matches it stands for, summaries
of several seasons add up without an error, and a corrected match is taken out
of one and put into another.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline import layout
from scoreline.operators import clean
from scoreline.plans.common import current, materialize
from scoreline.plans.feed import merge
from scoreline.session import fresh_path
from scoreline.sources import feed as feed_source
from scoreline.sources import tables
from scoreline.sources.layers import read_layers, write_layer

GROUP = ("competition", "season")
PERCENTILES = (0.1, 0.5, 0.9)


def score_counts(matches: DataFrame, sign: int = 1) -> DataFrame:
    """``competition, season, score, n`` over both sides of the matches with a season, without 0-0 results."""
    scores = clean.drop_scoreless(matches).where("season is not null").select(
        *GROUP, F.explode(F.array("team_1_score", "team_2_score")).alias("score"))
    return scores.dropna(subset=["score"]).groupBy(*GROUP, "score").agg((F.count("*") * sign).alias("n"))


def summaries(counts: DataFrame) -> DataFrame:
    """One row per competition and season with its ``counts``; an emptied one stays, without any."""
    added = counts.groupBy(*GROUP, "score").agg(F.sum("n").alias("n"))
    return added.groupBy(*GROUP).agg(
        F.filter(F.sort_array(F.collect_list(F.struct("score", "n"))), lambda x: x["n"] > 0).alias("counts"))


def read_summaries(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The present summaries of the layered table at ``path``."""
    return read_layers(spark, path, GROUP, before=before).select(*GROUP, "counts")


def renew_summaries(spark: SparkSession, path: str, held: DataFrame, accepted: DataFrame, delivery: int) -> None:
    """Write the summaries that a delivery's ``accepted`` lines change, given the matches ``held`` before it.

    Only matches that were delivered are looked at: their old scores are taken
    out and their new ones added.
    """
    touched = held.join(accepted.select(layout.KEY).distinct(), layout.KEY, "left_semi").select(*layout.MATCH_COLUMNS)
    moved = score_counts(touched, -1).unionByName(score_counts(merge(touched, accepted)))
    changes = materialize(moved.groupBy(*GROUP, "score").agg(F.sum("n").alias("n")).where("n <> 0"), "score-changes")
    groups = changes.select(*(F.col(c).alias(f"_{c}") for c in GROUP)).distinct()
    same = F.col("competition").eqNullSafe(F.col("_competition")) & (F.col("season") == F.col("_season"))
    old = read_summaries(spark, path, before=delivery).join(groups, same, "left_semi").select(*GROUP, F.inline("counts"))
    write_layer(summaries(old.unionByName(changes)), path, delivery)


def range_percentiles(summarised: DataFrame, percentiles: Sequence[float] = PERCENTILES) -> DataFrame:
    """For each competition and range of its seasons the number of scores and their percentiles.

    A percentile is the least score with at least that share of the range's
    scores at or below it.  A competition is one small table of seasons and
    scores; running totals over both give each range by one subtraction.
    """
    names = [f"p{round(100 * p)}" for p in percentiles]

    def ranges(counts: pd.DataFrame) -> pd.DataFrame:
        seasons, row = np.unique(counts["season"], return_inverse=True)
        scores, column = np.unique(counts["score"], return_inverse=True)
        table = np.zeros((len(seasons) + 1, len(scores)), np.int64)
        np.add.at(table, (row + 1, column), counts["n"])
        totals = table.cumsum(axis=0).cumsum(axis=1)
        found = []
        for first, season in enumerate(seasons):
            upto = totals[first + 1:] - totals[first]
            size = upto[:, -1]
            found.append(pd.DataFrame({
                "competition": counts["competition"].iloc[0], "first_season": season, "last_season": seasons[first:],
                "scores": size,
                **{name: scores[(upto < p * size[:, None]).sum(axis=1)].astype(float) for name, p in zip(names, percentiles)}}))
        return pd.concat(found)

    schema = "competition string, first_season int, last_season int, scores bigint, " + ", ".join(f"{n} double" for n in names)
    return summarised.select(*GROUP, F.inline("counts")).groupBy("competition").applyInPandas(ranges, schema)


def score_range_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Write the summaries of the held matches, renew those that the feed changes, and answer all ranges from them."""
    path = fresh_path(spark, "score-summaries")
    held = materialize(current(spark, folder, write=False), "held-matches")
    write_layer(summaries(score_counts(held)), path, 0)
    renew_summaries(spark, path, held, feed_source.accepted_rows(tables.match_feed(spark, folder)), 1)
    return range_percentiles(read_summaries(spark, path))
