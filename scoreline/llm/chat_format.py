"""Rebuild conversations from event logs and render them for training.

A log row is ``conv_id, message_id, seq, event, role, text``.  Events of a
message are applied in the order of ``seq``:

- ``start``: the message begins, with its role and maybe some text;
- ``delta``: more text, as it was streamed;
- ``edit``: the text so far is replaced;
- ``regenerate``: the text so far is dropped, and what follows replaces it.

A log may deliver rows more than once: of the events of a message with the same
``seq`` only the first counts, by the name of the event, then by its text.

Messages stand in the order in which they started; equal ``seq`` fall back on
the message id.  Missing text and roles count as empty, and a message without a
``start`` stands where its first event does.

Rendered turns are ``<|start|>role<|message|>text<|end|>``.  Control strings of
this and other common templates are broken up by a backslash after their first
character, and backslashes are doubled, so a text can neither end a turn nor
start one, and the original comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"
#: Control strings, without their first character.
_CONTROL = r"\|[a-z_]+\|>|/?s>|/?INST\]|<SYS>>|</SYS>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), rf"([<\[])(?={_CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def messages(log: DataFrame) -> DataFrame:
    """Final messages: ``conv_id, message_id, started, role, text``."""
    events = log.select("conv_id", "message_id", "seq", "event", "role", F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("started"),
        F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"),
        F.sort_array(F.collect_set(F.struct("seq", "event", "text"))).alias("delivered"))
    single = F.filter("delivered", lambda e, k: (k == 0) | ~e["seq"].eqNullSafe(F.get("delivered", k - 1)["seq"]))
    version = F.array_max(F.transform(F.filter("events", lambda e: e["event"].isin("start", "edit", "regenerate")),
                                      lambda e: e["seq"]))
    current = F.filter("events", lambda e: F.col("last_version").isNull() | (e["seq"] >= F.col("last_version")))
    text = F.transform(current, lambda e: F.when(e["event"].eqNullSafe("regenerate"), "").otherwise(e["text"]))
    return folded.withColumn("events", single).withColumn("last_version", version).select(
        "conv_id", "message_id", "started", F.coalesce("role", F.lit("")).alias("role"), F.array_join(text, "").alias("text"))


def render(final: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, segments, formatted``.

    ``segments`` are the pieces of ``formatted`` in order, each with ``loss``:
    whether a model is trained on it.  That is the text of every ``learn`` turn.
    """
    turns = final.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("started", "message_id", "role", "text"))).alias("turns"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda turn: F.array(
        piece(F.concat(F.lit(START), escape(turn["role"]), F.lit(MESSAGE)), F.lit(False)),
        piece(escape(turn["text"]), turn["role"] == learn),
        piece(F.lit(END), F.lit(False)))))
    return turns.select("conv_id", segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.col("segments.text"), ""))


def parse(formatted: Column) -> Column:
    """The turns of a rendered conversation: array of ``role, text``."""
    turns = F.filter(F.split(formatted, r"<\|end\|>", -1), lambda turn: turn != "")
    return F.transform(turns, lambda turn: F.struct(
        unescape(F.substring(F.substring_index(turn, MESSAGE, 1), F.lit(len(START) + 1), F.length(turn))).alias("role"),
        unescape(F.substring_index(turn, MESSAGE, -1)).alias("text")))


def format_report(log: DataFrame) -> DataFrame:
    """Format every conversation of a log and read its turns and trained text back from the result."""
    rendered = render(messages(log))
    read = rendered.select(
        "conv_id", parse(F.col("formatted")).alias("turns"), F.length("formatted").cast("long").alias("formatted_chars"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
