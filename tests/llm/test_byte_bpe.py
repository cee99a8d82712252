"""Token ids equal those of the reference library, and decode to the text."""

import random

import pytest
import tiktoken

from scoreline.llm import byte_bpe
from scoreline.llm.jobs import rank_file


@pytest.fixture(scope="module")
def reference():
    return tiktoken.Encoding("reference", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(rank_file()),
                             special_tokens={})


def odd_texts():
    draw = random.Random(7)
    yield from ["", " ", "  ", "a  b", "a\n b", "\n  b", "x \n", "don't you're 12345", "<|endoftext|>", "\x00\x01", "é" * 700,
                "a" * 5000, "ab" * 3000, "あ" * 300 + "🎉" * 200, "".join(draw.choice("abcdefgh") for _ in range(20000))]
    for _ in range(500):
        yield "".join(draw.choice(" \n\tab'1.sé世") for _ in range(draw.randrange(30)))


def test_ids_equal_the_reference_and_decode_to_the_text(reference):
    vocabulary = byte_bpe.Vocabulary(byte_bpe.read_ranks(rank_file()))
    texts = list(odd_texts())
    for _ in range(2):  # the second time from memory
        for text, packed in zip(texts, vocabulary.encode(texts), strict=True):
            ids = byte_bpe.np.frombuffer(packed, "int32").tolist()
            assert ids == reference.encode_ordinary(text), repr(text[:50])
            assert vocabulary.decode(ids) == text.encode()


def test_columns_keep_missing_texts_and_other_columns(spark, reference):
    tokenizer = byte_bpe.Tokenizer(spark, rank_file())
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None), (3, "")], "ids long, text string")
    found = rows.select("ids", tokenizer.encode(rows.text).alias("tokens")).collect()
    assert sorted((r.ids, r.tokens) for r in found if r.ids != 2) == [
        (1, reference.encode_ordinary("a b")), (1, reference.encode_ordinary("a b")), (3, [])]
    assert [r.tokens for r in found if r.ids == 2] == [None]
    back = rows.select(tokenizer.decode(tokenizer.encode(rows.text)).alias("bytes")).collect()
    assert sorted((r.bytes is not None, bytes(r.bytes or b"")) for r in back) == [
        (False, b""), (True, b""), (True, b"a b"), (True, b"a b")]


def test_report_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.round_trip_digests(empty, byte_bpe.Tokenizer(spark, rank_file())).collect() == []
