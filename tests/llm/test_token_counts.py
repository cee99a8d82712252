"""Counts equal those of the whole file searched at once.  The token files are made up."""

import os
import tempfile

import numpy as np

from scoreline.llm import token_counts

END = 50256


def test_documents_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 16)
    draw = np.random.default_rng(2)
    files = [np.where(draw.random(n) < 0.1, END, draw.integers(0, 50000, n)).astype("<u2") for n in (1, 8, 9, 300, 1000)]
    files += [np.full(20, END, "<u2"), np.arange(100, dtype="<u2")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for k, tokens in enumerate([*files, files[0][:0]]):
        with open(os.path.join(folder, f"{k}.bin"), "wb") as file:
            file.write(tokens.tobytes() + b"x" * (k % 2))  # every second file was cut off within an id
    expected = []
    for k, tokens in enumerate(files):
        ends = np.flatnonzero(tokens == END)
        starts = np.concatenate([[0], ends + 1])
        expected += [(k, d, s, e - s, True) for d, (s, e) in enumerate(zip(starts.tolist(), ends.tolist()))]
        if starts[-1] < len(tokens):
            expected.append((k, len(ends), int(starts[-1]), len(tokens) - int(starts[-1]), False))
    found = [(int(r.file.rpartition("/")[2][:-4]), r.document, r.start, r.n_tokens, r.ended)
             for r in token_counts.count_tokens(spark, folder, END).collect()]
    assert sorted(found) == sorted(expected)


def test_no_files(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    open(os.path.join(folder, "empty.bin"), "wb").close()
    assert token_counts.count_tokens(spark, folder, END).collect() == []
