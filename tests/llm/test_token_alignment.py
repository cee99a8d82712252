"""Alignments equal those found by comparing all tokens of a text with each other."""

import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from scoreline.llm import token_alignment
from scoreline.llm.token_alignment import TokenizerPair, align_tokens

TEXTS = [None, "", " ", "Hello there, Wörld!", "Hello there, Wörld!", "<|endoftext|> </s> <s> <unk>", "a▁b", "日本語 text\x00\n\n\t x",
         "the the the of the " * 400, "aaaa" * 500, "  two  spaces ", "Страница 12 of 1234567", "it's <0x41> they'll 😀😀", " "]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def pair(folder):
    return TokenizerPair(f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model")


def expected(folder, texts):
    side_a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    side_a.encode_special_tokens = True
    side_b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    found = []
    for text in texts:
        a = side_a.encode(" " + (text or ""), add_special_tokens=False).ids
        b = side_b.encode(text or "")
        size_a = [len(side_a.id_to_token(k)) for k in a]
        size_b = [1 if side_b.is_byte(k) else len(side_b.id_to_piece(k).replace("▁", " ").encode()) for k in b]
        if not text or "▁" in text:
            a, b, size_a, size_b = [], [], [], []
        ends_a, ends_b = ([sum(s[:k + 1]) for k in range(len(s))] for s in (size_a, size_b))
        links = [(x, y) for x, end_x, n_x in zip(a, ends_a, size_a) for y, end_y, n_y in zip(b, ends_b, size_b)
                 if max(end_x - n_x, end_y - n_y) < min(end_x, end_y)]
        groups, start = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            inside = lambda ids, ends: ",".join(str(k) for k, e in zip(ids, ends) if start < e <= end)
            groups.append(f"{inside(a, ends_a)}|{inside(b, ends_b)}")
            start = end
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        found.append((len(a), len(b), len(groups), digest, links))
    counts = Counter(link for *_, links in found for link in links)
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    return [(n_a, n_b, n_groups, len(links), digest, sum(counts[link] == highest[link[1]] for link in links),
             sum(counts[link] for link in links)) for n_a, n_b, n_groups, digest, links in found]


def test_alignment_equals_all_pairs_compared(spark, folder, pair, monkeypatch):
    rows = spark.createDataFrame([(text, k, "x") for k, text in enumerate(TEXTS)], "text string, document int, pair string")
    result = align_tokens(rows.repartition(3), pair).collect()
    found = {r.document.document: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in result}
    assert len(result) == len(TEXTS)
    assert [found[k] for k in range(len(TEXTS))] == expected(folder, TEXTS)


def test_runs_of_many_slices_merge_to_one_count(pair):
    import pyarrow as pa
    import zstandard

    slices = []
    for texts in (TEXTS[:5], TEXTS[5:9], TEXTS[9:]):
        _, records = token_alignment._aligned(pa.array(texts, pa.string()), pair)
        slices.append([zstandard.compress(records.tobytes())])
    merged = [pair for batch in token_alignment._merge([pa.record_batch([pa.array(slices)], ["runs"])])
              for pair in batch.column("pair").to_pylist()]
    assert merged == sorted(set(merged)) and len(merged) > 50


def test_empty_table(spark, pair):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), pair).collect() == []


def test_a_task_writes_and_reads_few_large_rows_at_once(spark):
    from urllib.parse import urlparse

    import pyarrow.parquet as pq

    from scoreline.plans.common import materialize

    table = materialize(spark.range(0, 50, 1, 1), "large-rows", group_rows=8)
    found = [pq.ParquetFile(urlparse(path).path).metadata for path in table.inputFiles()]
    assert [file.row_group(k).num_rows for file in found for k in range(file.num_row_groups)] == [8] * 6 + [2]
