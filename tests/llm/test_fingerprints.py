"""Fingerprints are sums: order doesn't matter, and parts can be added and taken away."""

from pyspark.sql import functions as F

from scoreline.llm.fingerprints import fingerprint, insert, likeness, remove


def test_sums_of_paragraphs(spark):
    a, b = "One two three four.\nFive six.", "\n\nSeven é eight nine ten.  \nOne two three four."
    swapped = "Five six.\n\nOne two three four."
    row = spark.createDataFrame([(a, b, swapped, a + "\n" + b, None, "")], "a string, b string, c string, ab string, n string, e string")
    of = {c: fingerprint(c) for c in row.columns}
    out = row.select(
        (of["a"] == of["c"]).alias("order"), (of["a"] == of["b"]).alias("other"),
        (insert(of["a"], of["b"]) == of["ab"]).alias("inserted"), (remove(of["ab"], of["b"]) == of["a"]).alias("removed"),
        (of["n"] == of["e"]).alias("missing"), likeness(of["a"], of["c"]).alias("same"),
        (fingerprint(F.concat_ws("\n", "a", "a")) == of["a"]).alias("repeated")).first()
    assert (out.order, out.other, out.inserted, out.removed, out.missing, out.same, out.repeated) == (
        True, False, True, True, True, 1.0, False)


def test_likeness_tells_how_much_is_shared(spark):
    words = lambda seed, n: " ".join(f"w{(k * 7919 + seed * 104729) % 99991}" for k in range(n))
    first, second, other = words(1, 500), words(2, 500), words(3, 1000)
    row = spark.createDataFrame([(first + "\n" + second, first + "\n" + words(4, 500), other)], "a string, b string, c string")
    near, far = row.select(likeness(fingerprint("a"), fingerprint("b")), likeness(fingerprint("a"), fingerprint("c"))).first()
    assert 0.3 < near < 0.7 and far < 0.25


def test_likeness_of_long_texts_that_repeat_a_line(spark):
    row = spark.range(1).select(F.repeat(F.lit("the same line again\n"), 60_000).alias("a"),
                                F.repeat(F.lit("the same line again\n"), 30_000).alias("b"))
    assert row.select(likeness(fingerprint("a"), fingerprint("b"))).first()[0] > 0.99
