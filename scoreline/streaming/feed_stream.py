"""Streaming ingestion of scrape deliveries with Structured Streaming.

Delivered files are read as a file stream in arrival order, oldest first.  A
micro-batch takes the files that are waiting, up to a size, so that a backlog of
many small deliveries costs a few updates and not one for each.  Every table is
kept in layers (``sources.layers``): a batch adds one layer that holds what it
changes.  A batch that is replayed after a stop derives its layer from earlier
layers only and replaces nothing but that layer, so a restart ends where an
uninterrupted run does.

- Match table: the accepted rows of the batch.
- Quarantine: its rejected lines.
- Live team form: new form rows of the teams whose matches the batch changed.
- Arrival counts: the new totals of the days and competitions in the batch,
  from a streaming aggregation without a watermark, so no line is ever late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoreline import layout
from scoreline.functions import utc_date
from scoreline.operators import clean
from scoreline.plans.common import materialize
from scoreline.plans.feed import MERGE_COLUMNS, merge_order, written_matches
from scoreline.sources import feed as feed_source
from scoreline.sources.layers import read_layers, write_layer

ON_TIME_DAYS = 14

#: Bytes of delivered files that one micro-batch takes at most.
BATCH_BYTES = 256 << 20

FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        *[T.StructField(f, T.StringType()) for f in layout.FEED_FIELDS],
    ]
)

#: What team form is made of.
_FORM_INPUT = ("match_date", "team_1_id", "team_1_score", "team_2_id", "team_2_score")


@dataclass(frozen=True)
class StreamPaths:
    """Where a feed stream keeps its tables and progress."""

    landing: str
    matches: str
    quarantine: str
    checkpoint: str
    team_form: str | None = None


def feed_files(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Delivered files as a stream, oldest first, ``files_per_batch`` or else ``BATCH_BYTES`` per micro-batch."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(FEED_SCHEMA).option(*limit).parquet(landing)


def team_rows_of(matches: DataFrame) -> DataFrame:
    """One row per match and non-null team id, 0-0 matches dropped.

    A self-match counts once, with the first slot's score.
    """
    m = clean.drop_scoreless(matches)
    one = F.struct(F.col("team_1_id").alias("team_id"), F.col("team_1_score").alias("score"))
    two = F.struct(F.col("team_2_id").alias("team_id"), F.col("team_2_score").alias("score"))
    self_match = F.coalesce(F.col("team_1_id") == F.col("team_2_id"), F.lit(False))
    sides = F.when(self_match, F.array(one)).otherwise(F.array(one, two))
    rows = m.select("unique_id", "match_date", F.inline(sides))
    return rows.filter(F.col("team_id").isNotNull()).select("team_id", "unique_id", "match_date", "score")


def team_form_of(matches: DataFrame) -> DataFrame:
    """Per team: matches, last match date, and the mean of its five latest dated scores.

    The five latest rows come from ``row_number() <= 5``, which Spark limits
    per team before the shuffle, so a team with very many rows is cheap.
    """
    return _form_from_rows(team_rows_of(matches))


def _form_from_rows(rows: DataFrame) -> DataFrame:
    latest = Window.partitionBy("team_id").orderBy(F.col("match_date").desc(), F.col("unique_id").desc())
    last5 = (rows.filter(F.col("match_date").isNotNull())
             .withColumn("_n", F.row_number().over(latest)).filter(F.col("_n") <= 5)
             .groupBy("team_id").agg(F.count(F.lit(1)).alias("_k"), F.count("score").alias("_s"),
                                     F.avg("score").alias("_m")))
    totals = rows.groupBy("team_id").agg(F.count(F.lit(1)).alias("matches"),
                                         F.max("match_date").alias("last_match_date"))
    return totals.join(last5, "team_id", "left").select(
        "team_id", "matches", "last_match_date",
        F.when((F.col("_k") == 5) & (F.col("_s") == 5), F.col("_m")).alias("last5_mean"),
    )


def start_tables(matches: DataFrame, paths: StreamPaths) -> None:
    """Write the tables that the stream starts from; team form is made from the written matches."""
    write_layer(written_matches(matches), paths.matches, 0)
    if paths.team_form:
        written = matches.sparkSession.read.parquet(f"{paths.matches}/layer=0")
        write_layer(team_form_of(written), paths.team_form, 0)


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """The merged match table."""
    return read_layers(spark, path, [layout.KEY], merge_order()).select(*layout.MATCH_COLUMNS)


def read_team_form(spark: SparkSession, path: str) -> DataFrame:
    """The live team form table; a team that lost its last match is gone."""
    return read_layers(spark, path, ["team_id"]).filter("matches > 0")


def _apply_batch(batch: DataFrame, batch_id: int, paths: StreamPaths) -> None:
    layer = batch_id + 1
    judged = materialize(feed_source.judged_lines(batch), "judged-batch")
    write_layer(judged.filter("reason is not null").select("source_file", "line_no", "reason"), paths.quarantine, layer)
    write_layer(judged.filter("reason is null").select(*MERGE_COLUMNS), paths.matches, layer)
    if paths.team_form:
        write_layer(_changed_form(batch.sparkSession, paths.matches, layer), paths.team_form, layer)


def _changed_form(spark: SparkSession, matches: str, layer: int) -> DataFrame:
    """Form of every team in an old or new version of the matches in a layer; 0 matches if none are left.

    Reads only the columns that form needs, and layers up to this one.
    """
    versions = spark.read.parquet(matches).filter(F.col("layer") <= layer)
    keys = versions.filter(F.col("layer") == layer).select(layout.KEY).distinct()
    touched = materialize(
        versions.join(keys, layout.KEY, "left_semi")
        .select(F.explode(F.array("team_1_id", "team_2_id")).alias("team_id")).dropna().distinct(), "touched-teams")
    merged = read_layers(spark, matches, [layout.KEY], merge_order(), before=layer + 1)
    rows = team_rows_of(merged.select(layout.KEY, *_FORM_INPUT)).join(touched, "team_id", "left_semi")
    return touched.join(_form_from_rows(materialize(rows, "touched-team-rows")), "team_id", "left").fillna(0, ["matches"])


def run_feed_stream(spark: SparkSession, paths: StreamPaths, files_per_batch: int | None = None) -> None:
    """Process every delivered file not yet applied, then stop; a later run resumes from the checkpoint."""
    stream = feed_files(spark, paths.landing, files_per_batch)
    query = (stream.writeStream.foreachBatch(lambda df, batch_id: _apply_batch(df, batch_id, paths))
             .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def arrival_counts_stream(spark: SparkSession, landing: str, result: str, checkpoint: str,
                          files_per_batch: int | None = None) -> None:
    """Count accepted dated lines per UTC arrival day and competition, on time or late."""
    lines = feed_files(spark, landing, files_per_batch)
    judged = feed_source.judged_lines(lines).filter(F.col("reason").isNull() & F.col("match_date").isNotNull())
    late_after = F.col("match_date") + F.expr(f"INTERVAL {ON_TIME_DAYS} DAYS")
    counted = (
        judged.groupBy(F.window("scraped_at", "1 day"), "competition")
        .agg(F.count_if(F.col("scraped_at") <= late_after).alias("on_time"),
             F.count_if(F.col("scraped_at") > late_after).alias("late"))
        .select(utc_date(F.col("window.start")).alias("arrival_date"), "competition", "on_time", "late")
    )
    query = (counted.writeStream.outputMode("update")
             .foreachBatch(lambda totals, batch_id: write_layer(totals, result, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_arrival_counts(spark: SparkSession, path: str) -> DataFrame:
    """The newest totals of each arrival day and competition."""
    return read_layers(spark, path, ["arrival_date", "competition"])
