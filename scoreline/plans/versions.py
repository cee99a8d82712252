"""Every version of each match, with the time in which it was valid.

The match table keeps what was scraped last.  Models that are to be checked
against the past need what was known then, so this table keeps each state of a
match once, however often it was scraped.  The data as it stood at a moment are
the rows with ``valid_from <= moment`` and ``valid_to`` later or missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline import layout
from scoreline.operators import clean, history, impute, profile
from scoreline.plans.common import materialize, publish
from scoreline.plans.feed import MERGE_COLUMNS, changed_columns, merge_order, written_matches
from scoreline.sources import feed as feed_source
from scoreline.sources import tables

#: What makes up a match's state.
FIELDS = tuple(f for f in layout.FEED_FIELDS if f != layout.KEY)


def scrapes(held: DataFrame, accepted: DataFrame) -> DataFrame:
    """All scrapes of all matches."""
    return written_matches(held).unionByName(accepted.select(*MERGE_COLUMNS))


def _one_at_a_time(rows: DataFrame) -> DataFrame:
    """Of the scrapes of one match at one time, the one that a merge would keep."""
    return clean.latest_version(rows, [layout.KEY, layout.SCRAPED_AT], merge_order()).select(*layout.MATCH_COLUMNS)


def _changed() -> Column:
    """Names of the fields in which ``_now`` differs from ``_before``; none for a match's first scrape."""
    return F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(
        changed_columns("_before", "_now", FIELDS))


def version_starts(placed: DataFrame, chunk_rows: int = history.CHUNK_ROWS) -> DataFrame:
    """Of scrapes ``numbered`` by match and time, those that differ from the match's scrape before, and in what.

    The last scrape of a chunk is also shown to the next one, so that a match
    with very many scrapes is compared in several tasks.
    """
    shown = placed.withColumn("_part", F.explode(F.sequence("_chunk", F.floor(F.col("_position") / chunk_rows))))
    here = Window.partitionBy(layout.KEY, "_part").orderBy("_position")
    compared = shown.withColumn("_now", F.struct(*FIELDS)).withColumn("_before", F.lag("_now").over(here))
    return (
        compared.where("_part = _chunk").withColumn("changed_columns", _changed())
        .where("_before is null or size(changed_columns) > 0")
        .select(layout.KEY, F.col("_position").alias("_scrape"), F.col(layout.SCRAPED_AT).alias("valid_from"),
                "changed_columns", *FIELDS)
    )


def version_history(rows: DataFrame, chunk_rows: int = history.CHUNK_ROWS) -> DataFrame:
    """The versions in ``scrapes``: number, time of validity, number of scrapes, what changed, and the match's fields.

    One shuffle by match serves all steps.  Only matches with more than
    ``chunk_rows`` scrapes are numbered and spread over several tasks.
    """
    rows = rows.where(F.col(layout.KEY).isNotNull())
    long = history.long_histories(rows, [layout.KEY], chunk_rows)
    if long.isEmpty():
        return _versions_in_match(rows)
    marked = rows.join(F.broadcast(long.withColumn("_long", F.lit(True))), layout.KEY, "left")
    short, rest = (marked.where(own).drop("_long") for own in ("_long is null", "_long"))
    return _versions_in_match(short).unionByName(_versions_in_chunks(_one_at_a_time(rest), chunk_rows))


def _versions_in_match(rows: DataFrame) -> DataFrame:
    """Versions from windows over whole matches."""
    match = Window.partitionBy(layout.KEY)
    by_time = match.orderBy(layout.SCRAPED_AT)
    placed = _one_at_a_time(rows.repartition(layout.KEY)).withColumn("_now", F.struct(*FIELDS)).withColumns({
        "_scrape": F.row_number().over(by_time).cast("long"), "_before": F.lag("_now").over(by_time),
        "_end": F.count(F.lit(1)).over(match) + 1})
    starts = placed.withColumn("changed_columns", _changed()).where("_before is null or size(changed_columns) > 0")
    return starts.select(
        layout.KEY, F.row_number().over(by_time).alias("version"), F.col(layout.SCRAPED_AT).alias("valid_from"),
        F.lead(layout.SCRAPED_AT).over(by_time).alias("valid_to"),
        (F.coalesce(F.lead("_scrape").over(by_time), "_end") - F.col("_scrape")).alias("scrapes"), "changed_columns", *FIELDS)


def _versions_in_chunks(rows: DataFrame, chunk_rows: int) -> DataFrame:
    """The same from windows over ``chunk_rows`` scrapes.

    Each match begins with a version, so a version's scrapes end where the next
    version of any match begins.
    """
    placed = history.numbered(rows, [layout.KEY], [F.col(layout.SCRAPED_AT)], chunk_rows)
    starts = materialize(version_starts(placed, chunk_rows), "version-starts")
    numbered = profile.dense_position(starts.select(layout.KEY, "_scrape", "valid_from"), [F.col("_scrape")], "_position")
    following = numbered.select((F.col("_position") - 1).alias("_position"), F.col(layout.KEY).alias("_next_key"),
                                F.col("valid_from").alias("_next_from"), F.col("_scrape").alias("_next_scrape"))
    firsts = numbered.groupBy(layout.KEY).agg(F.min("_position").alias("_first"))
    end = placed.agg((F.max("_position") + 1).alias("_end"))
    spans = impute.with_statistic(numbered.join(following, "_position", "left").join(firsts, layout.KEY), end).select(
        "_scrape",
        (F.col("_position") - F.col("_first") + 1).cast("int").alias("version"),
        F.when(F.col("_next_key") == F.col(layout.KEY), F.col("_next_from")).alias("valid_to"),
        (F.coalesce("_next_scrape", "_end") - F.col("_scrape")).alias("scrapes"),
    )
    return starts.join(spans, "_scrape").select(
        layout.KEY, "version", "valid_from", "valid_to", "scrapes", "changed_columns", *FIELDS)


def match_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the versions of all matches, as scraped and as delivered since, and return them."""
    accepted = feed_source.accepted_rows(tables.match_feed(spark, folder))
    return publish(version_history(scrapes(tables.match_results(spark, folder), accepted)), "match-versions")
