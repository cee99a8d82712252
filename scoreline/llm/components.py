"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.plans.common import materialize


def components(links: DataFrame, level: int = 0) -> DataFrame:
    """One row ``node, root`` for each node of ``links(a, b)``; nodes that are connected share their root.

    Each node joins the neighbour, or itself, that comes first in a random
    order drawn anew at each level, and the links between joined nodes vanish.
    The links that are left form a much smaller graph, solved the same way, so
    the number of levels grows with the logarithm of the largest component.
    Minima are taken before the shuffle, so a node with very many links costs
    no more than others.
    """
    if level == 0:
        links = materialize(links.where("a <> b").distinct(), "links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    own, other = (F.struct(F.xxhash64(x, F.lit(level)).alias("order"), F.col(x).alias("root")) for x in "ab")
    joined = materialize(
        both.groupBy("a").agg(F.least(own, F.min(other))["root"].alias("root")).withColumnRenamed("a", "node"),
        "joined-nodes")
    to_a, to_b = (joined.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab")
    left = materialize(
        links.join(to_a, "a").join(to_b, "b").where("a_root <> b_root")
        .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b")).distinct(), "links")
    if left.isEmpty():
        return joined
    above = components(left, level + 1).select(F.col("node").alias("root"), F.col("root").alias("top"))
    return joined.join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
