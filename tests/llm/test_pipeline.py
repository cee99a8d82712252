"""The corpus pipeline from end to end, over small invented documents."""

import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "which of these ten words in a row is the last one"


def folder(spark, documents):
    from scoreline.session import fresh_path

    path = fresh_path(spark, "corpus")
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", QUESTION)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_take_effect_one_after_another(spark):
    draw = random.Random(1)
    words = {"en": "the and of to in that house water people day".split(), "de": "der und von zu das Haus Wasser Leute Tag ist".split()}
    text = lambda lang: " ".join(draw.choice(words[lang]) for _ in range(80))
    rows = [(k, text(lang), lang, "web") for k, lang in enumerate(["en", "de"] * 45)]
    path = folder(spark, [(*row, len(row[1])) for row in [
        *rows, (100, rows[0][1], "en", "web"), (101, f"{text('en')} {QUESTION} {text('en')}", "en", "web"),
        (102, f"{text('en')} password=madeUp99", "en", "web"), (103, "12 34 !", None, "web")]] + [(104, None, None, None, None)])
    found = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, path).collect()}
    assert found.keys() == {*range(90), 102} and all(n > 50 for n in found.values())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_no_documents(spark):
    assert corpus_pipeline.run(spark, folder(spark, [])).collect() == []
