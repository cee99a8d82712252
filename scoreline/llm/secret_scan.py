"""Secrets in texts, found once per distinct text and rule and kept in a ledger.

Every version of a file is addressed by the SHA-256 of its text, its blob.  The
ledger holds, for each blob scanned so far, the rules it was scanned with and
what they found.  A scan reads only blobs that the ledger lacks, or lacks for
some rule, and appends to it; findings are then joined to all versions that
have the blob.  A changed pattern is a new rule version, so it is scanned anew.

Spans count code points, with the end exclusive.  A missing text counts as empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Finds ``pattern``, leftmost first and without overlaps; ``group`` of it has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0

    @property
    def version(self) -> str:
        return f"{self.kind}-{sha256(repr(self).encode()).hexdigest()[:12]}"


_KEY_NAME = r"[A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
#: What separates lines of a key: white space, also written as \\n in a string, and marks of quotes and comments.
_KEY_GAP = r"""(?:\s|\\[nrt]|["'>#,])"""
#: A private key up to its END line, whatever is between.  Without an END line, up to the end of the base64 lines: long
#: runs anywhere, then at most two short lines, which have nothing else in them.
_KEY = (rf"-----BEGIN {_KEY_NAME}(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END {_KEY_NAME}"
        rf"|(?:{_KEY_GAP}*+(?:(?:Proc-Type|DEK-Info|Version|Comment):[^\n\\]*+|[A-Za-z0-9+/=]{{20,}}+))*+"
        r"""(?:(?:\r?\n|\\n)[\x20\t]*+[A-Za-z0-9+/=]++(?=[\x20\t\r]*+(?:\n|\\|["']|\z))){0,2}+)""")

#: In the order in which findings with the same start are listed, and in which they are replaced: keys come first, as
#: another rule could take away their BEGIN.  The shortest length is part of a pattern where the pattern can match only
#: whole runs.
RULES = (
    Rule("key_block", _KEY),
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
PLACEHOLDER = "[secret]"

_SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def blob(text: Column) -> Column:
    """The address of a text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(text: Column, rule: Rule) -> Column:
    """Per match: its place in the order of matches, the characters since the match before, its own text."""
    pattern = F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    found = F.transform(
        F.regexp_extract_all(text, pattern, 0),
        lambda match, k: F.struct(F.lit(rule.kind).alias("kind"), k.alias("k"),
                                  F.length(F.get(between, k)).alias("gap"), match.alias("match")))
    return F.when(text.rlike(rule.pattern), found)


def scan(versions: DataFrame, ledger: DataFrame | None = None, text: str = "text",
         rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows ``blob, rules, spans`` for what the ledger doesn't have yet; append them to it."""
    blobs = versions.select(blob(F.col(text)).alias("blob"), F.coalesce(text, F.lit("")).alias("text"))
    blobs = blobs.dropDuplicates(["blob"])
    wanted = F.array(*(F.lit(rule.version) for rule in rules))
    if ledger is None:
        blobs = blobs.withColumn("rules", wanted)
    else:
        done = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(
            F.collect_set("rule").alias("done"))
        blobs = (blobs.join(done, "blob", "left")
                 .withColumn("rules", F.when(F.col("done").isNull(), wanted).otherwise(F.array_except(wanted, "done")))
                 .where(F.size("rules") > 0))
    every = F.array_compact(F.array(*(
        F.when(F.array_contains("rules", rule.version), _matches(F.col("text"), rule)) for rule in rules)))
    matches = blobs.select("blob", "rules", F.explode_outer(F.flatten(every)).alias("found")).select(
        "blob", "rules", "found.*")
    before = Window.partitionBy("blob", "kind").orderBy("k")
    placed = matches.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(before)).withColumn(
        "start", F.col("end") - F.length("match"))
    strong = F.lit(True)
    for rule in rules:
        if rule.least:
            value = F.regexp_extract("match", rule.pattern, rule.group)
            strong = strong & ((F.col("kind") != rule.kind) | (F.length(value) >= rule.least))
    span = F.when(F.col("kind").isNotNull() & strong, F.struct("kind", "start", "end"))
    return placed.groupBy("blob").agg(F.first("rules").alias("rules"), F.collect_list(span).cast(_SPANS).alias("spans"))


def findings(versions: DataFrame, ledger: DataFrame, keep: tuple[str, ...], text: str = "text",
             rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every version's ``keep`` columns and its ``spans`` by start, then in the order of ``rules``."""
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    order = F.transform(F.flatten("all_spans"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("k"), s["kind"].alias("kind"),
        s["end"].alias("end")))
    # A row may hold findings of a rule that was replaced since beside those of others.
    current = lambda span: reduce(or_, (
        (span["kind"] == rule.kind) & F.array_contains("rules", rule.version) for rule in rules))
    known = (ledger.withColumn("spans", F.filter("spans", current)).where(F.size("spans") > 0)
             .groupBy("blob").agg(F.collect_list("spans").alias("all_spans"))
             .select("blob", F.array_sort(F.array_distinct(order)).alias("ordered")))
    own = versions.select(*(F.col(c).alias(f"keep_{c}") for c in keep), blob(F.col(text)).alias("blob"))
    return own.join(known, "blob", "left").select(
        *(F.col(f"keep_{c}").alias(c) for c in keep), "blob",
        F.coalesce(F.transform("ordered", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                             s["end"].alias("end"))), F.array().cast(_SPANS)).alias("spans"))


def redact(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The text with every match that the rules can report replaced by a placeholder."""
    for rule in rules:
        pattern = rule.pattern.removesuffix("+)") + f"{{{rule.least},}})" if rule.least else rule.pattern
        text = F.regexp_replace(text, pattern, PLACEHOLDER)
    return text


def redact_documents(documents: DataFrame, ledger: DataFrame, text: str = "text") -> DataFrame:
    """All documents; those whose text has findings in the ledger get it redacted."""
    found = ledger.where(F.size("spans") > 0).select(F.col("blob").alias("found_blob")).distinct()
    rows, own = documents.select(F.struct("*").alias("row")), F.col("row")[text]
    text_now = F.when(F.col("found_blob").isNotNull(), redact(own)).otherwise(own)
    return rows.join(found, blob(own) == F.col("found_blob"), "left").select(
        F.col("row").withField(text, text_now).alias("row")).select("row.*")


def secret_report(documents: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per document how many secrets of the common kinds it has, and where all are."""
    base = ("assign", "access", "hex")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return findings(documents, ledger, ("doc_id",)).select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(joined(of(*base)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
