"""Distances between distributions against a comparison at every value."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from scoreline.plans import drift, features

JANUARY, MARCH, MAY = date(2025, 1, 1), date(2025, 3, 1), date(2025, 5, 1)


def share(values, x):
    return sum(v <= x for v in values) / len(values)


def test_distances_equal_a_comparison_at_every_value(spark):
    samples = {
        None: {"a": [1.0, 2.0, 2.0, 5.0, None], "b": [None] * 5},
        JANUARY: {"a": [1.0, 2.0, 2.0, 5.0] * 2, "b": [1.0] * 8},
        MARCH: {"a": [0.0, 3.0, 9.0, None], "b": [None, 2.0, 2.0, 3.0]},
        MAY: {"a": [None, None], "b": [None, None]},
    }
    rows = [(month, a, b) for month, own in samples.items() for a, b in zip(own["a"], own["b"])]
    found = drift.distances(spark.createDataFrame(rows, "month date, a double, b double"), ["a", "b"]).collect()
    assert len(found) == 6
    for r in found:
        own, reference = ([v for v in samples[m][r.feature] if v is not None] for m in (r.month, None))
        assert (r.rows, r.missing) == (len(samples[r.month][r.feature]), samples[r.month][r.feature].count(None))
        if own and reference:
            assert r.distance == pytest.approx(max(abs(share(own, x) - share(reference, x)) for x in own + reference))
        else:
            assert r.distance is None


def test_each_month_reports_each_feature(spark, sf0001):
    report = drift.feature_drift(spark, sf0001)
    months = report.groupBy("month").agg(F.count_distinct("feature").alias("features"), F.count("*").alias("lines"),
                                         F.count_distinct("rows").alias("sizes")).collect()
    assert months and all((m.features, m.lines, m.sizes) == (len(features.FULL_FEATURES),) * 2 + (1,) for m in months)
    assert report.where("distance not between 0 and 1 or month < '2025-01-01'").isEmpty()
