"""Splits, draws and models: laws, and least squares against a direct numpy solution."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from scoreline.plans import baselines, features


@pytest.fixture(scope="module")
def linear_rows(spark, sf001):
    return baselines.linear_rows(spark, sf001).toPandas()


def lstsq(frame):
    x = np.column_stack([np.ones(len(frame))] + [frame[f].to_numpy(float) for f in baselines.LINEAR_FEATURES])
    return np.linalg.lstsq(x, frame["score"].to_numpy(float), rcond=None)[0]


def predict(beta, frame):
    x = np.column_stack([np.ones(len(frame))] + [frame[f].to_numpy(float) for f in baselines.LINEAR_FEATURES])
    return x @ beta


def test_linear_coefficients_solve_least_squares(spark, sf001, linear_rows):
    got = {r["term"]: r["coefficient"] for r in baselines.linear_coefficients(spark, sf001).collect()}
    train = linear_rows[~linear_rows["is_test"]]
    beta = lstsq(train)
    want = dict(zip(["intercept", *baselines.LINEAR_FEATURES], beta))
    for term, value in want.items():
        assert got[term] == pytest.approx(value, rel=1e-6, abs=1e-9)


def test_linear_baseline_beats_training_mean(spark, sf001, linear_rows):
    row = baselines.linear_baseline(spark, sf001).first()
    train = linear_rows[~linear_rows["is_test"]]
    test = linear_rows[linear_rows["is_test"]]
    assert row["train_rows"] == len(train) and row["test_rows"] == len(test)
    mae = np.mean(np.abs(test["score"] - predict(lstsq(train), test)))
    assert row["mae"] == pytest.approx(mae, rel=1e-9)
    assert row["mae"] <= np.mean(np.abs(test["score"] - train["score"].mean()))


def test_cross_validated_linear_folds(spark, sf001, linear_rows):
    got = {r["fold"]: r for r in baselines.cross_validated_linear_mae(spark, sf001).collect()}
    train = linear_rows[~linear_rows["is_test"]]
    assert sorted(got) == list(range(1, 11))
    for k, row in got.items():
        inside, outside = train[train["fold"] == k], train[train["fold"] != k]
        assert row["test_rows"] == len(inside) and row["train_rows"] == len(outside)
        mae = np.mean(np.abs(inside["score"] - predict(lstsq(outside), inside)))
        assert row["mae"] == pytest.approx(mae, rel=1e-8)


def test_split_and_fold_laws(spark, sf001):
    split = baselines.holdout_split(spark, sf001).toPandas()
    n = len(split)
    assert abs(split["is_test"].mean() - 0.2) <= 0.01 + 3 / math.sqrt(n)
    folds = baselines.cv_fold_assignment(spark, sf001).toPandas()
    assert set(folds["fold"]) == set(range(1, 11))
    sizes = folds["fold"].value_counts()
    m = len(folds)
    assert ((sizes - m / 10).abs() <= 0.1 * m / 10 + 3 * math.sqrt(m / 10)).all()
    test_keys = set(map(tuple, split[split["is_test"]][["unique_id", "side"]].to_numpy()))
    assert not test_keys & set(map(tuple, folds[["unique_id", "side"]].to_numpy()))


def test_match_split_keeps_matches_together(spark, sf001):
    split = baselines.match_holdout_split(spark, sf001).toPandas()
    per_match = split.groupby("unique_id")["is_test"].nunique()
    assert (per_match == 1).all()
    share = split.groupby("unique_id")["is_test"].first().mean()
    assert abs(share - 0.2) <= 0.01 + 3 / math.sqrt(len(per_match))


def test_splits_repeat_whatever_the_partitioning(spark, sf001):
    a = baselines.holdout_split(spark, sf001)
    b = baselines.holdout_split(spark, sf001).repartition(17)
    assert a.exceptAll(b).count() == 0


def test_random_baseline_laws(spark, sf001):
    pdf = baselines.random_baseline(spark, sf001).toPandas()
    mu, sd, n = pdf["score"].mean(), pdf["score"].std(), len(pdf)
    assert abs(pdf["prediction"].mean() - mu) <= 4 * sd / math.sqrt(n)
    assert abs(pdf["prediction"].std() - sd) <= 0.1 * sd


def test_time_holdout_fits_on_earlier_rows(spark, sf001, linear_rows):
    row = baselines.time_holdout_linear_mae(spark, sf001).first()
    dated = linear_rows[linear_rows["match_date"].notna()]
    cutoff = np.datetime64("2025-01-01T00:00")
    dates = dated["match_date"].to_numpy("datetime64[m]")
    assert row["train_rows"] == int((dates < cutoff).sum())
    assert row["test_rows"] == int((dates >= cutoff).sum())


def test_form_baseline_matches_sweep_at_five(spark, sf001):
    base = baselines.form_baseline(spark, sf001).first()
    sweep = {r["window"]: r for r in baselines.rolling_window_sweep(spark, sf001).collect()}
    assert sweep[5]["mae"] == pytest.approx(base["mae"], rel=1e-12)
    assert sweep[5]["team_rows"] == base["team_rows"]
