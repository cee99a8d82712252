"""Hit words equal those of a plain search over all windows."""

import random
import re

from scoreline.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(documents, items):
    windows = {}
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k:k + 10]), set()).add(str(item))
    out = {}
    for doc, text in documents:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if (w := tuple(own[k:k + size])) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[w]
        out[doc] = (len(own), len(hit), sorted(found))
    return out


def compare(spark, documents, items):
    docs = spark.createDataFrame(documents, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, list(r["items"]))
             for r in decontamination.benchmark_overlaps(docs, bench).collect()}
    assert found == expected(documents, items)
    clean = {r.doc_id for r in decontamination.without_benchmark_text(docs, bench).collect()}
    assert clean == {doc for doc, (_, hit, _) in found.items() if not hit}


def test_hits_equal_a_plain_search(spark):
    draw = random.Random(3)
    # Few different words, so that runs repeat and hashes tie.
    text = lambda n: "".join(draw.choice(["a", "b", "ß", "D", "7"]) + draw.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(k, text(draw.choice([1, 3, 9, 10, 11, 14, 25]))) for k in range(8)] + [(8, ""), (9, None), (10, "...")]
    items += [(11, items[0][1]), (0, items[0][1])]
    documents = [(k, text(draw.choice([0, 2, 8, 9, 10, 11, 40, 300]))) for k in range(80)]
    documents += [(80, None), (81, "!?"), (82, items[5][1]), (83, "x " * 3000 + items[6][1] + " y" * 3000)]
    compare(spark, documents, [i for i in items if len(words(i[1])) > 3 or not words(i[1])])
    compare(spark, documents, items)


def test_empty_tables(spark):
    compare(spark, [(1, "a b c")], [])
    compare(spark, [], [(1, "a b c")])


def test_common_phrases_cost_no_pairs(spark, monkeypatch):
    """A phrase of nine words in all texts and items gives no joined row, and a shared window one for each text."""
    sizes = {}
    write = decontamination.materialize

    def counted(rows, name):
        table = write(rows, name)
        sizes[name] = table.count()
        return table

    monkeypatch.setattr(decontamination, "materialize", counted)
    phrase = "which of the following is not a kind of"
    documents = [(k, f"d{k} {phrase} x{k}") for k in range(300)]
    compare(spark, documents, [(k, f"q{k} {phrase} y{k}") for k in range(300)])
    assert sizes["hits"] == 0
    compare(spark, [(k, f"{text} {phrase} fruit") for k, text in documents], [(k, f"{k} {phrase} fruit") for k in range(300)])
    assert sizes["hits"] == 300
