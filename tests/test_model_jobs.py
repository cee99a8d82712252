"""Jobs around models, with small trees, against their laws or plain Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from scoreline.plans import audits, baselines, features, teams
from scoreline.plans.common import current, team_rows
from scoreline.sources import tables


@pytest.fixture(scope="module")
def table(spark, sf0001):
    return features.full_feature_table(spark, sf0001)


def test_each_month_is_predicted_from_earlier_ones(spark):
    draw = np.random.default_rng(1)
    kinds = "month date, score int, neutral_site double, indoor double, home double, form double"
    rows = [(f"2024-{1 + k // 40:02}-01", int(draw.integers(0, 50)), float(draw.integers(0, 2)), float(k > 70),
             float(draw.integers(0, 2)), float(draw.integers(5, 30))) for k in range(240)]
    table = spark.createDataFrame(rows, "month string, " + kinds.split(", ", 1)[1]).withColumn("month", F.to_date("month"))
    found = {str(r.month): r for r in baselines.monthly_errors(table).collect()}
    for month, r in found.items():
        train, test = [row for row in rows if row[0] < month], [row for row in rows if row[0] == month]
        assert (r.train_rows, r.test_rows) == (len(train), len(test))
        x, y = (np.array([[1, *row[2:]] for row in part]) for part in (train or test, test))
        score = np.array([row[1] for row in train])
        if np.linalg.matrix_rank(x) < 5 or not train:
            assert r.mae is None
        else:
            fitted = np.linalg.lstsq(x, score, rcond=None)[0]
            assert r.mae == pytest.approx(np.mean(np.abs([row[1] for row in test] - y @ fitted)))
        assert r.mean_predictor_mae == (pytest.approx(np.mean(np.abs([row[1] for row in test] - score.mean()))) if train else None)
    assert sum(r.mae is None for r in found.values()) == 2


def test_listed_competitions_are_removed(spark, sf0001):
    rows = tables.match_results(spark, sf0001)
    name = rows.where("competition is not null").first().competition
    from scoreline.operators import clean

    kept = clean.exclude_listed(rows, [name, None, "no such cup"])
    assert kept.count() == rows.where(~F.col("competition").eqNullSafe(name)).count()
    assert audits.exclude_listed_competitions(spark, sf0001).columns == rows.columns


def test_venue_form_is_the_mean_of_five_totals(spark, sf0001):
    found = {r.unique_id: r for r in teams.venue_scoring_form(spark, sf0001).collect()}
    rows = team_rows(current(spark, sf0001)).where("side = 1").select("unique_id", "match_date").toPandas()
    dated = dict(zip(rows["unique_id"], rows["match_date"]))
    totals = sorted(r.total for r in found.values() if r.total is not None)
    seen = {}
    for key in sorted(found, key=lambda key: (dated[key] is None or dated[key] != dated[key], dated[key], key)):
        r, last = found[key], seen.get(found[key].venue, [])[-5:]
        full = r.venue is not None and len(last) == 5 and None not in last
        assert r.rolling_5_total == pytest.approx(np.mean(last) if full else np.median(totals))
        seen.setdefault(r.venue, []).append(r.total)
