"""Judge web pages by rules for hosts and paths, and hosts without a rule by their links.

Trust flows from hosts whose pages the rules allow to the hosts they link to;
distrust flows from hosts whose pages the rules block back to the hosts that
link to them.  Both are personalised PageRanks over links between hosts,
computed together, one join and one aggregation a step, until no score changes
by more than a small share of itself.  So every host that links lead to has a
score, however far it is.  A host is blocked if
it has clearly more distrust than trust.

A missing URL, or one without ``://``, has an empty host and path and is allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.plans.common import materialize

#: Share of a score that is passed on along links in a step.
DAMPING = 0.85
#: The steps end when each host's score changes by no more than this share of it; looked at after every few steps.
TOLERANCE, STEPS_AT_ONCE = 0.001, 5
#: A host is blocked from this share of distrust in its trust and distrust on.
BLOCK_FROM = 0.75
_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """Holds for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host(url: Column) -> Column:
    """The part after the first ``://`` up to a slash, question mark, hash or the end, A-Z in lower case."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _A_TO_Z, _A_TO_Z.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``: struct ``rule, verdict``, or null."""
    fits = [F.when((F.concat(F.lit("."), F.col("host")).endswith(f".{r.host}")) & F.col("path").startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links ``source, target`` between different hosts, from the full addresses in ``href`` attributes."""
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), 1)
    links = pages.select(host(F.col("url")).alias("source"), F.explode(targets).alias("target")).withColumn(
        "target", host(F.when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target"))
                       .otherwise(F.col("target"))))
    return links.where("source <> target and source <> '' and target <> ''")


def host_scores(judged: DataFrame, links: DataFrame) -> DataFrame:
    """``host, trust, distrust`` from pages ``host, verdict`` (null without a rule) and links ``source, target``."""
    edges = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    # Distrust runs against the links.
    edges = edges.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), "target", "n").unionByName(
        edges.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("target"), "n"))
    total = edges.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    edges = materialize(edges.join(total, ["kind", "host"]).select(
        "kind", "host", "target", (F.col("n") / F.col("total")).alias("share")), "host-links")
    seeds = (judged.groupBy("host").agg(
        *(F.avg((F.coalesce("verdict", F.lit("")) == verdict).cast("int")).alias(kind)
          for kind, verdict in (("trust", "allow"), ("distrust", "block"))))
        .unpivot("host", ["trust", "distrust"], "kind", "score").where("score > 0"))
    mass = seeds.groupBy("kind").agg(F.sum("score").alias("mass"))
    seeds = materialize(seeds.join(F.broadcast(mass), "kind").select(
        "kind", "host", (F.col("score") / F.col("mass")).alias("score")), "seed-hosts")
    restart = seeds.select("kind", "host", (F.col("score") * (1 - DAMPING)).alias("score"), F.lit(0.0).alias("change"))
    # What a step adds to a score is what the step before added elsewhere, passed on.
    scores = restart.withColumn("change", F.col("score"))
    while not scores.where(F.col("change") > TOLERANCE * F.col("score")).isEmpty():
        for _ in range(STEPS_AT_ONCE):
            passed = scores.join(edges, ["kind", "host"]).select(
                "kind", F.col("target").alias("host"),
                *((F.col(c) * F.col("share") * DAMPING).alias(c) for c in ("score", "change")))
            scores = restart.unionByName(passed).groupBy("kind", "host").agg(
                *(F.sum(c).alias(c) for c in ("score", "change")))
        scores = materialize(scores, "host-scores")
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge(pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per page ``page_id, host, path, rule, verdict``: the rule's verdict, else that of the page's host."""
    judged = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")).withColumn(
        "found", matching_rule(rules)).select("page_id", "host", "path", "found.*")
    blocked = host_scores(judged, links).where(
        F.col("distrust") >= BLOCK_FROM * (F.col("trust") + F.col("distrust"))).select("host", F.lit("block").alias("by_host"))
    return judged.join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "by_host", F.lit("allow")).alias("verdict"))
