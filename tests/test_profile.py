"""Medians, histograms, sketches and the reshape laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreline import layout
from scoreline.operators import profile, reshape
from scoreline.plans import audits, profiles
from scoreline.plans.common import current


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    row = profile.exact_median(df, "x").first()
    assert row["n"] == 4 and row["median"] == 2.5


def test_histogram_of_constant_column(spark):
    df = spark.createDataFrame([(7,), (7,), (None,)], "x int")
    out = profile.histogram(df, "x").orderBy("bin").collect()
    assert len(out) == 10 and sum(r["count"] for r in out) == 2
    assert out[0]["lower"] == 6.5 and out[-1]["upper"] == pytest.approx(7.5)


def test_histogram_last_bin_holds_the_maximum(spark):
    df = spark.createDataFrame([(0,), (10,), (5,), (9,)], "x int")
    out = {r["bin"]: r["count"] for r in profile.histogram(df, "x").collect()}
    assert out[10] == 2 and out[6] == 1 and out[1] == 1


def scores(spark, folder):
    from scoreline.plans.common import team_rows

    return np.array([r[0] for r in team_rows(current(spark, folder, write=False)).select("score")
                     .where(F.col("score").isNotNull()).collect()])


def test_approx_quantiles_within_rank_error(spark, sf001):
    s = np.sort(scores(spark, sf001))
    n = len(s)
    for r in profiles.approx_score_quantiles(spark, sf001).collect():
        below = np.searchsorted(s, r["value"], side="left") / n
        at_or_below = np.searchsorted(s, r["value"], side="right") / n
        assert r["value"] in s
        assert below <= r["p"] + 0.01 and at_or_below >= r["p"] - 0.01


def test_approx_pooled_median_rank(spark, sf001):
    m = current(spark, sf001, write=False)
    pooled = np.array([v for r in m.select("team_1_score", "team_2_score").collect() for v in r if v is not None])
    row = profiles.approx_pooled_median(spark, sf001).first()
    n = len(pooled)
    assert row["n"] == n
    assert (pooled < row["median"]).sum() <= n / 2 + 0.001 * n
    assert (pooled > row["median"]).sum() <= n / 2 + 0.001 * n


def test_approx_teams_within_tolerance(spark, sf001):
    got = {r["competition"]: r["teams_estimate"] for r in audits.approx_teams_per_competition(spark, sf001).collect()}
    exact = {r["competition"]: r["teams"] for r in audits.competition_profile(spark, sf001).collect()}
    for comp, teams in exact.items():
        assert abs(got[comp] - teams) <= max(2, 0.1 * teams)


def test_team_rows_of_a_match(spark):
    # An invented match of a team against itself, with a missing score.
    row = {f: None for f in layout.MATCH_COLUMNS} | {
        "unique_id": "m", "venue": "Park", "team_1_id": 7, "team_1_score": 3, "team_1_home_away": "home", "team_2_id": 7}
    m = spark.createDataFrame([tuple(row[f] for f in layout.MATCH_COLUMNS)], layout.MATCH_SCHEMA)
    out = {r["side"]: r for r in reshape.team_level(m).collect()}
    assert sorted(out) == [1, 2]
    assert (out[1]["id"], out[1]["score"], out[1]["home_away"], out[1]["score_opposition"]) == (7, 3, "home", None)
    assert (out[2]["id"], out[2]["score"], out[2]["home_away"], out[2]["score_opposition"]) == (7, None, None, 3)
    assert out[1]["venue"] == out[2]["venue"] == "Park" and "name" not in out[1]


def test_dense_position_numbers_without_gaps(spark, sf001):
    out = audits.matches_in_date_order(spark, sf001).toPandas()
    assert sorted(out["position"]) == list(range(1, len(out) + 1))


def test_season_standings_against_pandas(spark, sf001):
    from scoreline.plans import teams

    got = teams.season_standings(spark, sf001).toPandas()
    rows = teams.match_outcomes(spark, sf001).toPandas()
    m = current(spark, sf001, write=False).select("unique_id", "competition", "season", "team_1_score",
                                                  "team_2_score").toPandas()
    nil = (m["team_1_score"] == 0) & (m["team_2_score"] == 0)
    rows = rows.merge(m[~nil][["unique_id", "competition", "season"]], on="unique_id")
    rows = rows[rows["id"].notna() & rows["result"].notna()]
    assert got["played"].sum() == len(rows)
    assert got["won"].sum() == (rows["result"] == "win").sum()
    sizes = got.groupby(["competition", "season"], dropna=False)["position"].agg(["min", "max", "count"])
    assert (sizes["min"] == 1).all() and (sizes["max"] == sizes["count"]).all()


def test_opponent_strength_form_pairs_the_sides(spark, sf001):
    from scoreline.plans import teams

    got = teams.opponent_strength_form(spark, sf001).toPandas().set_index(["unique_id", "side"])
    own = teams.team_rolling_mean(spark, sf001).toPandas().set_index(["unique_id", "side"])["rolling_5_score"]
    assert len(got) == len(own)
    for (uid, side), row in got.sample(500, random_state=1).iterrows():
        other = own.get((uid, 3 - side))
        mine = own[(uid, side)]
        assert (row["form"] == mine) or (np.isnan(row["form"]) and np.isnan(mine))
        assert (row["opponent_form"] == other) or (np.isnan(row["opponent_form"]) and np.isnan(other))


def test_rest_days_against_pandas(spark, sf001):
    import pandas as pd

    from scoreline.plans import teams
    from scoreline.plans.common import team_rows

    got = teams.rest_days(spark, sf001).toPandas().set_index(["unique_id", "side"])
    rows = team_rows(current(spark, sf001, write=False)).select("unique_id", "side", "id", "match_date").toPandas()
    rows = rows.sort_values(["id", "match_date", "unique_id", "side"], na_position="last")
    rows["prev"] = rows.groupby("id", dropna=True)["match_date"].shift(1)
    rows["rest"] = (rows["match_date"] - rows["prev"]).dt.total_seconds() / 86400.0
    rows.loc[rows["id"].isna(), "rest"] = float("nan")
    want = rows.set_index(["unique_id", "side"])["rest"]
    joined = pd.concat([got["rest_days"], want], axis=1, keys=["got", "want"])
    both_nan = joined["got"].isna() & joined["want"].isna()
    assert (both_nan | ((joined["got"] - joined["want"]).abs() < 1e-9)).all()


def test_reshape_does_not_shuffle(spark, sf001, capsys):
    from scoreline.sources import tables

    reshape.team_level(tables.match_results(spark, sf001)).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Generate" in plan
    assert "Join" not in plan.split("\n\n")[0]
