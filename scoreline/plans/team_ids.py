"""Teams that the source lists under two ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.plans.common import materialize
from scoreline.operators import clean
from scoreline.sources import tables


def _keys(name: Column) -> Column:
    """Keys under which a name looks for others and under which others find it, ``key, distance, asks, offers``.

    Two names differ by one replaced character exactly if they are equal without
    the character at one place.  They differ by one more character exactly if one
    is the other without some character.  So names with a key in common need no
    further comparison.
    """
    key = lambda kind, text, distance, asks, offers: F.struct(
        F.concat(F.lit(f"{kind} "), text).alias("key"), F.lit(distance).alias("distance"), F.lit(asks).alias("asks"),
        F.lit(offers).alias("offers"))
    shorter = lambda k: F.concat(F.substring(name, F.lit(1), k - 1), F.substring(name, k + 1, F.length(name)))
    whole = F.array(key("equal", name, 0, True, True), key("longer", name, 1, True, False), key("shorter", name, 1, False, True))
    cut = F.transform(F.sequence(F.lit(1), F.length(name)), lambda k: F.array(
        key("replaced", F.concat_ws(" ", k.cast("string"), shorter(k)), 1, True, True),
        key("longer", shorter(k), 1, False, True), key("shorter", shorter(k), 1, True, False)))
    return F.concat(whole, F.flatten(cut))


def doubles(matches: DataFrame) -> DataFrame:
    """``team_id, double_id, distance, meetings`` for each team with another id whose name differs by one character at most.

    Case and white space don't count.  Under a key shared by very many ids, only
    the two in most matches are offered to the others.
    """
    teams = [F.struct(F.col(f"team_{k}_id").alias("id"), F.col(f"team_{k}_name").alias("name")) for k in (1, 2)]
    plain = F.lower(F.regexp_replace("name", r"[\s\p{Z}]+", ""))
    listed = matches.select("unique_id", F.inline(F.array(*teams))).where("id is not null").select("unique_id", "id", plain.alias("name"))
    played = listed.groupBy("id").agg(F.count_distinct("unique_id").alias("played"))
    names = listed.where("name <> ''").select("id", "name").distinct().join(played, "id")
    keyed = materialize(names.select("id", "played", F.inline(_keys(F.col("name")))).distinct(), "name-keys")
    busiest = Window.partitionBy("key").orderBy(F.desc("played"), "id")
    offered = (keyed.where("offers").select("key", "id", "played").distinct().withColumn("place", F.row_number().over(busiest))
               .where("place <= 2").select("key", F.col("id").alias("other"), F.col("played").alias("other_played")))
    nearest = F.min(F.struct("distance", -F.col("other_played"), "other"))
    found = keyed.where("asks").join(offered, "key").where("id <> other").groupBy("id").agg(nearest.alias("nearest"))
    pair = lambda a, b: (F.least(a, b).alias("lesser"), F.greatest(a, b).alias("greater"))
    met = matches.groupBy(*pair("team_1_id", "team_2_id")).agg(F.count("*").alias("meetings"))
    out = found.select(F.col("id").alias("team_id"), F.col("nearest.other").alias("double_id"), "nearest.distance")
    return (out.select("*", *pair("team_id", "double_id")).join(met, ["lesser", "greater"], "left")
            .select("team_id", "double_id", "distance", F.coalesce("meetings", F.lit(0)).cast("long").alias("meetings")))


def team_id_doubles(spark: SparkSession, folder: str) -> DataFrame:
    """Teams whose form and ratings may be split, as another id has the same name or nearly so."""
    wanted = ("unique_id", "team_1_id", "team_1_name", "team_2_id", "team_2_name")
    return doubles(materialize(clean.current_matches(tables.match_results(spark, folder)).select(*wanted), "named-teams"))
