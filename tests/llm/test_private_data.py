"""Surrogates replace every mention alike.  All names, addresses and numbers here are made up."""

import re

import pytest
from pyspark.sql import functions as F

from scoreline.llm import private_data

TEXT = ("Frau Anna Becker (anna.07@mail5.example.com, +1 (743) 555-3824) met Mr. Jones at 13.149.130.89. "
        "Card 4316522678525456, 4465758382889437 4465758382889437. Госпожа Иванова, Mrs Jones; 2021, 1.2.3, x@y")


def rows(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_mentions_are_replaced_in_kind(spark):
    out = {r.doc_id: r for r in private_data.pseudonymize(rows(spark, [TEXT, TEXT, None, "", "plain Anna"]), "k").collect()}
    assert [out[k].n_replaced for k in range(5)] == [10, 10, 0, 0, 0]
    assert (out[2].text, out[3].text, out[4].text) == (None, "", "plain Anna")
    text = out[0].text
    assert text == out[1].text
    for value in ("Anna", "Becker", "anna.07", "555-3824", "Jones", "13.149", "4316522678525456", "4465758382889437", "Иванова"):
        assert value not in text
    shape = re.fullmatch(r"Frau ([A-Z][a-z]+) ([A-Z][a-z]+) \(([a-z]{4}\.\d\d)@example\.\w+, \+1 \(\d{3}\) \d{3}-\d{4}\) met Mr\. (\w+) at "
                         r"10\.\d+\.\d+\.\d+\. Card 4\d{15}, (4\d{15}) (4\d{15})\. Госпожа ([А-Я][а-я]+), Mrs (\w+); 2021, 1\.2\.3, x@y", text)
    assert shape, text
    assert shape[5] == shape[6] and shape[4] == shape[8]


def test_further_mentions_stacked_titles_and_initials(spark):
    texts = ["Frau Anna Becker called. Becker said Anna's Beckerei is shut.", "Prof. Dr. Müller, Müller", "Becker and Müller",
             "Mr. J. Smith's car: I saw J. Smith, Smith-Jones and J.", "Mr. I. O’Neil and I", "Mr John F. Kennedy",
             "Frau Émilie. Émilie-07@mail.example.com", "Herr Becker.Karl@mail.example.com"]
    found = [r.text for r in private_data.pseudonymize(rows(spark, texts), "k").orderBy("doc_id").collect()]
    word = r"([A-Z][a-z]+)"
    shapes = [rf"Frau {word} {word} called\. \2 said \1's Beckerei is shut\.", rf"Prof\. Dr\. {word}, \1", "Becker and Müller",
              rf"Mr\. {word} {word}'s car: I saw \1 \2, \2-Jones and J\.", rf"Mr\. {word} {word} and I", rf"Mr {word} {word} {word}",
              rf"Frau {word}\. É\S+@example\.\w+", r"Herr \S+@example\.\w+"]
    for text, shape in zip(found, shapes, strict=True):
        assert re.fullmatch(shape, text), text
    assert not any(re.search("Anna|Smith|Neil|John|Kennedy|Karl", text) for text in found)


@pytest.fixture(scope="module")
def replaced(spark):
    """Replaces the personal data in all numbers of the tests below at once."""
    texts = [f"a {value}, b" for value in (*ACCOUNTS, *PHONES, *PLAIN)]
    found = private_data.pseudonymize(rows(spark, texts), "k").orderBy("doc_id").collect()
    return {text[2:-3]: r.text for text, r in zip(texts, found, strict=True)}


ACCOUNTS = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "FR76 3000 6000 0112 3456 7890 189", "FR7630006000011234567890189",
            "ES9121000418450200051332", "ES91 2100 0418 4502 0005 1332", "GB29 NWBK 6016 1331 9268 19", "21000418450200051332"]
PHONES = ["01 23 45 67 89", "01.23.45.67.89", "0123456789", "0171 2345678", "0171/2345678", "(030) 123456", "030 12 34 56 78",
          "01712345678", "020 7946 0958", "07700 900123", "612 34 56 78", "612 345 678", "612345678", "91 234 56 78", "555 123 4567"]
PLAIN = ["01.02.2023 12:30", "2023-01-02 10:11", "600 000 000", "0.0123456789", "1,234,567", "AB12 CD", "12 345 678", "3.14159265358"]


@pytest.mark.parametrize("value", [*ACCOUNTS, *PHONES])
def test_account_and_telephone_numbers(replaced, value):
    shape = re.sub("[A-Z]", "[A-Z]", re.sub("[0-9]", r"\\d", re.escape(value)))
    assert re.fullmatch(f"a {shape}, b", replaced[value]), replaced[value]
    assert not set(re.findall("[A-Z0-9]{5,}", value)) & set(re.findall("[A-Z0-9]{5,}", replaced[value]))
    assert value not in replaced[value]


@pytest.mark.parametrize("value", PLAIN)
def test_other_numbers_stay(replaced, value):
    assert replaced[value] == f"a {value}, b"


def test_another_key_gives_other_surrogates(spark):
    a, b = (private_data.pseudonymize(rows(spark, [TEXT]), key).first().text for key in "ab")
    assert a != b


def test_clashing_surrogates_are_drawn_again(spark):
    # Names have few surrogates at first, so thousands of them clash.
    names = [chr(65 + k // 676) + chr(97 + k // 26 % 26) + chr(97 + k % 26) for k in range(9000)]
    entities = spark.createDataFrame([(n, "name", "female") for n in names], "value string, kind string, gender string")
    out = private_data.surrogates(entities, "k").collect()
    made = {r.surrogate for r in out}
    assert len(out) == len(made) == len(names) and not made & set(names)


def test_empty_table_and_other_columns(spark):
    table = spark.createDataFrame([], "doc_id long, text string, value string, text_key string")
    assert private_data.pseudonymize(table, "k").columns == [*table.columns, "n_replaced"]
    one = table.unionByName(spark.createDataFrame([(1, "a@b.com", "v", "t")], table.schema))
    row = private_data.pseudonymize(one.unionByName(one), "k").where(F.col("value") == "v").collect()
    assert len(row) == 2 and row[0].text_key == "t" and row[0].text != "a@b.com"


def test_surnames_have_no_gender(spark, monkeypatch):
    """One surname behind titles of both genders, and a first name behind one; the names are made up."""
    rows = spark.createDataFrame([(1, "Herr Becker met Frau Becker and Frau Anna Lang.")], "doc_id long, text string")
    genders = {}
    draw = private_data.surrogates

    def seen(entities, key):
        genders.update({r.value: r.gender for r in entities.collect()})
        return draw(entities, key)

    monkeypatch.setattr(private_data, "surrogates", seen)
    text = private_data.pseudonymize(rows, "key").first().text
    assert genders == {"Becker": "any", "Anna": "female", "Lang": "any"}
    assert re.fullmatch(r"Herr (\w+) met Frau \1 and Frau \w+ \w+\.", text)
