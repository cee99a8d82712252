"""Removed words equal those of a plain search over all windows."""

import random

from scoreline.llm import repeated_passages


def expected(rows):
    first = {}
    split = [(doc, (text or "").encode().split()) for doc, text in rows]
    for doc, words in split:
        for k in range(len(words) - 12 if doc is not None else 0):
            window = tuple(words[k:k + 13])
            first[window] = min(doc, first.get(window, doc))
    out = []
    for doc, words in split:
        gone = set()
        for k in range(len(words) - 12 if doc is not None else 0):
            if first[tuple(words[k:k + 13])] < doc:
                gone.update(range(k, k + 13))
        out.append((doc, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return sorted(out, key=repr)


def found(spark, rows):
    table = spark.createDataFrame([(doc, text, 1) for doc, text in rows], "doc_id long, text string, seed int")
    result = repeated_passages.without_repeats(table)
    return sorted([(r.document.doc_id, r.n_words, r.n_removed, r.kept or "") for r in result.collect()], key=repr)


def documents():
    draw = random.Random(8)
    word = lambda: draw.choice(["a", "A", "b\x00", "ß", " ", "c,", "d"])
    passages = [[word() for _ in range(n)] for n in (12, 13, 14, 40)]
    rows = [(5, None), (6, ""), (7, " \n"), (8, "x " * 3000), (9, "x " * 13), (10, "x " * 12), (None, "x " * 50)]
    for doc in range(20, 120):
        words = [word() for _ in range(draw.choice([0, 5, 30, 200]))]
        for passage in draw.sample(passages, draw.randint(0, 3)):
            at = draw.randint(0, len(words))
            words[at:at] = passage
        rows.append((doc, draw.choice([" ", "\t", " \r\n"]).join(words)))
    rows += [(15, rows[-1][1]), (130, rows[-1][1]), (130, rows[-2][1]), (130, rows[-1][1])]
    draw.shuffle(rows)
    return rows


def test_removed_words_equal_a_plain_search(spark, monkeypatch):
    rows = documents()
    assert found(spark, rows) == expected(rows)
    monkeypatch.setattr(repeated_passages, "FREQUENT", 10**6)  # every seed that occurs counts as frequent
    assert found(spark, rows) == expected(rows)


def test_empty_table(spark):
    assert found(spark, []) == []
