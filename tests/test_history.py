"""History windows: hand-built histories, and chunks of any length against one window per team."""

from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline.operators import history
from scoreline.operators.history import Lag, TrailingMean
from scoreline.plans.common import current, materialize, team_rows

SCHEMA = T.StructType([
    T.StructField("unique_id", T.StringType()),
    T.StructField("side", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("match_date", T.TimestampType()),
    T.StructField("score", T.IntegerType()),
])


def d(day):
    return datetime(2020, 1, day, 12, 0)


def rows(spark):
    # Invented rows for the test.  Team 1: six dated matches (one score missing), a tie on date broken by key,
    # and an undated match that sorts last.  A row without a team id has no history.
    data = [
        ("m01", 1, 1, d(1), 10), ("m02", 1, 1, d(2), 20), ("m03", 2, 1, d(3), 30),
        ("m05", 1, 1, d(4), 40), ("m04", 1, 1, d(4), 50), ("m06", 2, 1, d(6), None),
        ("m07", 1, 1, d(7), 70), ("m08", 1, 1, None, 80),
        ("m09", 1, None, d(1), 5), ("m10", 2, 2, d(1), 7),
    ]
    return spark.createDataFrame(data, SCHEMA)


@pytest.mark.parametrize("chunk_rows", [1, 2, 4, 1000])
def test_lag_and_trailing_mean_follow_kickoff_order(spark, chunk_rows):
    out = history.add_history(rows(spark), ["id"], [Lag("score", "prev"), TrailingMean("score", 3, "r3")],
                              chunk_rows=chunk_rows)
    got = {r["unique_id"]: (r["prev"], r["r3"]) for r in out.collect()}
    assert got["m01"] == (None, None)
    assert got["m02"] == (10, None)
    assert got["m04"] == (30, 20.0)  # m04 precedes m05 on the same date
    assert got["m05"] == (50, pytest.approx((20 + 30 + 50) / 3))
    assert got["m06"] == (40, pytest.approx((30 + 50 + 40) / 3))
    assert got["m07"] == (None, None)  # a missing score in the window leaves it missing
    assert got["m08"] == (70, None)  # undated rows come last
    assert got["m09"] == (None, None)  # no team id, no history
    assert got["m10"] == (None, None)


@pytest.mark.parametrize("group", [["id"], ["side", "id"]])
def test_chunks_equal_one_window_per_team(spark, sf0001, group):
    team = team_rows(current(spark, sf0001)).select("unique_id", "side", "id", "match_date", "score")
    feats = [Lag("score", "prev"), TrailingMean("score", 5, "r5"), TrailingMean("score", 10, "r10")]
    whole = Window.partitionBy(*group).orderBy(*history.history_order())
    plain = team.withColumns({f.name: F.when(F.col("id").isNotNull(), f.expr(whole)) for f in feats})
    for chunk_rows in (7, 400):
        chunked = history.add_history(team, group, feats, chunk_rows=chunk_rows)
        assert plain.count() == chunked.count()
        assert plain.exceptAll(chunked).count() == 0


def test_short_histories_are_neither_numbered_nor_written(spark):
    source = materialize(rows(spark), "few-matches")
    out = history.add_history(source, ["id"], [Lag("score", "prev")])
    assert set(out.inputFiles()) == set(source.inputFiles())


def test_history_does_not_depend_on_partitioning(spark, sf001):
    team = team_rows(current(spark, sf001))
    feats = [TrailingMean("score", 5, "r5")]
    a = history.add_history(team, ["id"], feats).select("unique_id", "side", "r5")
    b = history.add_history(team.repartition(13, F.rand(7)), ["id"], feats).select("unique_id", "side", "r5")
    assert a.exceptAll(b).count() == 0


def test_plan_has_no_python_and_partitions_by_team(spark, sf001, capsys):
    team = team_rows(current(spark, sf001, write=False))
    history.add_history(team, ["id"], [Lag("score", "prev")]).explain("formatted")
    plan = capsys.readouterr().out
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "hashpartitioning(id" in plan
    assert plan.count("Scan ") <= 4 and "CartesianProduct" not in plan


def test_tables_between_steps_are_written_compactly(spark):
    from urllib.parse import urlparse

    import pyarrow.parquet as pq

    path, *_ = materialize(spark.range(0, 10, 1, 1), "compact").inputFiles()
    assert pq.ParquetFile(urlparse(path).path).metadata.row_group(0).column(0).compression == "ZSTD"
