"""Languages are told apart on texts that were not learned."""

import os
import random

from pyspark.sql import functions as F

from scoreline.llm import jobs, language_id


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = jobs.document_languages(spark, folder).join(jobs.documents(spark, folder), "doc_id").where(
        "held_out and lang is not null and n_chars > 20")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_texts_without_letters_are_undetermined(spark):
    rows = spark.createDataFrame([("the cat", "en"), ("die Katze", "de"), (None, "de"), ("x", None), ("12 %", "en")],
                                 "text string, lang string")
    model = language_id.train(rows, "text", "lang")
    assert model.languages == ["de", "en"]
    found = rows.select("text", model.predict(spark, F.col("text")).alias("lang")).collect()
    assert {r.text: r.lang.language for r in found} == {
        "the cat": "en", "die Katze": "de", None: "und", "x": found[3].lang.language, "12 %": "und"}
    assert all(0 <= r.lang.score <= 1 for r in found)
    long = spark.createDataFrame([("the cat " * 200_000,)], "text string")
    assert long.select(model.predict(spark, F.col("text"))["language"]).first()[0] == "en"


def test_texts_of_no_known_language_go(spark):
    # Sentences and gibberish are made up for the test.
    pick = random.Random(1)
    words = {"en": "the house and garden with old trees which they bought from her mother this winter because nobody else wanted it",
             "de": "das Haus und der Garten mit alten Bäumen die wir von seiner Mutter kauften weil niemand sonst danach fragte"}
    text = lambda lang: " ".join(pick.choices(words[lang].split(), k=pick.randint(5, 60)))
    clean = [(text(lang), lang if k % 4 else None) for k in range(400) for lang in words]
    letters = lambda alphabet: "".join(pick.choices(alphabet, k=200))
    other = [letters("abcdefghijklmnopqrstuvwxyz "), letters("qxzjkvwpy "), "Привет, как дела сегодня у вас дома",
             "Rząd ogłosił nową ustawę o ochronie danych osobowych w szkołach", "12 %", "", None]
    rows = spark.createDataFrame([*clean, *((t, None) for t in other)], "text string, lang string")
    kept = language_id.known(rows, "text", "lang")
    assert kept.columns == rows.columns
    assert sorted(r.text for r in kept.collect()) == sorted(t for t, _ in clean)


def test_clean_documents_stay(spark, data_root):
    docs = jobs.documents(spark, os.path.join(data_root, "sf0.01")).where("n_chars > 20")
    assert language_id.known(docs, "text", "lang").count() == docs.count()


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = language_id.train(empty, "text", "lang")
    row = spark.createDataFrame([("the cat",)], "text string").select(model.predict(spark, F.col("text")).alias("x")).first()
    assert (row.x.language, row.x.score) == ("und", 0.0)


def test_large_languages_are_sampled_by_text(spark):
    rows = spark.range(3000).select(F.concat(F.lit("the cat "), "id").alias("text"), F.lit("en").alias("lang"))
    prior = lambda model: model.table
    assert (prior(language_id.train(rows, "text", "lang", 500)) == prior(
        language_id.train(rows.repartition(5), "text", "lang", 500))).all()


def test_copies_of_a_text_count_once(spark):
    once = spark.range(20).select(F.concat(F.lit("die Katze "), F.repeat(F.lit("und noch "), F.col("id").cast("int"))).alias("text"),
                                  F.lit("de").alias("lang"))
    english = spark.createDataFrame([("the cat", "en")], once.schema)
    copies = once.crossJoin(spark.range(300)).select("text", "lang").unionByName(english)
    found, plain = language_id.train(copies, "text", "lang", 20), language_id.train(once.unionByName(english), "text", "lang")
    assert found.languages == plain.languages == ["de", "en"]
    assert (found.table == plain.table).all() and (found.prior == plain.prior).all()
