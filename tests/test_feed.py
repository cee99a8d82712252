"""Scrape-line validation, merge rules and incremental form updates."""

from datetime import datetime

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline import layout
from scoreline.plans import teams
from scoreline.plans.common import current, publish
from scoreline.session import checkpoint_root, fresh_path
from scoreline.sources import tables
from scoreline.sources.csv import read_matches_csv, write_matches_csv
from scoreline.sources.layers import  read_version

FEED_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
     T.StructField("arrived_at", T.TimestampType())]
    + [T.StructField(f, T.StringType()) for f in layout.FEED_FIELDS]
)


def line(**overrides):
    # An invented, well-formed scrape line; each test changes a few fields.
    base = {
        "match_id": "101", "unique_id": "evt-101", "match_date": "2025-03-14T15:00Z", "venue": " Park, O'Hare ",
        "city": "Town", "state": "NA", "neutral_site": "False", "indoor": "true", "team_1_id": "7",
        "team_1_name": "Alpha", "team_1_abbreviation": "ALP", "team_1_home_away": "home", "team_1_score": "24.0",
        "team_1_winner": "True", "team_2_id": "8", "team_2_name": "Beta", "team_2_abbreviation": "BET",
        "team_2_home_away": "away", "team_2_score": "17", "team_2_winner": "FALSE", "competition": "Cup",
        "season": "2025.0",
    }
    base.update(overrides)
    return base


def frame(spark, lines):
    rows = [("f.csv", i + 2, datetime(2025, 3, 15)) + tuple(d[f] for f in layout.FEED_FIELDS)
            for i, d in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


MATCH_SCHEMA = ("unique_id string, match_date timestamp, season int, team_1_id long, team_1_score int, "
                "team_2_id long, team_2_score int")


def match(key, day, season, home, away, score=(10, 20)):
    # An invented match.
    return (key, datetime(2024, 1, day), season, home, score[0], away, score[1])


def test_csv_round_trip_is_lossless(spark, sf0001):
    matches = current(spark, sf0001, write=False)
    path = fresh_path(spark, "csv")
    write_matches_csv(matches, path)
    back = read_matches_csv(spark, path).select(*layout.MATCH_COLUMNS)
    assert back.count() == matches.count()
    assert back.exceptAll(matches).count() == 0


def test_csv_text_and_malformed_values(spark):
    # Invented values that plain splitting would break, in another order of columns.
    fields = line(venue='The "Old" Ground, East\n\\ ', team_1_score="17pts", city='"', competition=" Cup")
    quoted = ",".join('"' + fields[f].replace('"', '""') + '"' for f in reversed(layout.FEED_FIELDS))
    path = fresh_path(spark, "csv-text")
    spark.createDataFrame([(",".join(reversed(layout.FEED_FIELDS)) + "\n" + quoted,)], "value string").coalesce(1).write.text(path)
    row = read_matches_csv(spark, path, malformed="malformed").collect()
    assert len(row) == 1
    assert (row[0].venue, row[0].city, row[0].competition, row[0].team_2_score) == (fields["venue"], '"', " Cup", 17)
    assert row[0].team_1_score is None and list(map(tuple, row[0].malformed)) == [("team_1_score", "17pts", "bad_number")]


def test_csv_files_with_columns_in_different_orders(spark):
    # Two made-up files; the second has its columns turned round and one more.
    path = fresh_path(spark, "csv-orders")
    for k, fields in enumerate((layout.FEED_FIELDS, (*reversed(layout.FEED_FIELDS), "note"))):
        values = {**line(unique_id=f"evt-{k}", venue=f"Ground {k}"), "note": "x"}
        text = ",".join(fields) + "\n" + ",".join(values[f] for f in fields)
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(path)
    for line_breaks in (True, False):
        rows = read_matches_csv(spark, path, line_breaks=line_breaks).orderBy("unique_id").collect()
        assert [(r.unique_id, r.venue, r.team_2_score) for r in rows] == [("evt-0", "Ground 0", 17), ("evt-1", "Ground 1", 17)]


def test_tables_without_rows_are_published(spark):
    rows = spark.createDataFrame([(1, 2020)], "a long, season int")
    for some in (rows, rows.limit(0), rows):
        table = publish(some, "maybe-empty", ["season"])
        assert table.columns == ["a", "season"] and table.count() == some.count()
    assert read_version(spark, f"{checkpoint_root(spark)}/tables/maybe-empty", 1).count() == 0


def test_a_rerun_replaces_the_form_table(spark, sf0001):
    first, second = (teams.team_form_table(spark, sf0001) for _ in range(2))
    assert first.count() == second.count() == 2 * current(spark, sf0001).count()
    stored = read_version(spark, f"{checkpoint_root(spark)}/tables/team-form")
    assert stored.count() == second.count() and stored.select(*second.columns).exceptAll(second).count() == 0


def test_written_csv_files_are_of_limited_size(spark, tmp_path, monkeypatch):
    from scoreline.sources import csv

    monkeypatch.setattr(csv, "FILE_ROWS", 10)
    rows = spark.range(0, 25, 1, 1).selectExpr("cast(id as string) unique_id", "timestamp '2024-01-01' match_date")
    csv.write_matches_csv(rows, f"{tmp_path}/matches")
    written = [len(file.read_text().splitlines()) - 1 for file in (tmp_path / "matches").glob("*.csv")]
    assert sorted(written) == [5, 10, 10]
