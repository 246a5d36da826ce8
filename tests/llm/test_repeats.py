import re
from collections import Counter

import numpy as np
import pytest

from proxima.llm import substring_dedup
from proxima.llm.run_index import repeated_windows
from proxima.llm.substring_dedup import remove_repeated_strings
from proxima.llm.window_dedup import remove_repeated_passages
from samples import documents, frame


def test_run_index_finds_what_counting_finds():
    draw = np.random.default_rng(1)
    for _ in range(200):
        base, width = draw.integers(97, 99, 60).astype(np.uint8), int(draw.integers(2, 12))
        strings = [base[i : i + draw.integers(1, 30)] for i in draw.integers(0, 40, draw.integers(1, 8))]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in strings])])
        places = [(a + i, bytes(x[i : i + width])) for a, x in zip(offsets, strings) for i in range(len(x) - width + 1)]
        counts = Counter(window for _, window in places)
        expected = [at for at, window in places if counts[window] > 1]
        assert repeated_windows(np.concatenate(strings), offsets, width).tolist() == expected


@pytest.mark.parametrize("group", [4000, 2])
def test_repeated_strings(spark, monkeypatch, group):
    monkeypatch.setattr(substring_dedup, "GROUP", group)
    rows, width = documents(), 40
    raw = {i: (text or "").encode() for i, text, *_ in rows}
    counts = Counter(x[j : j + width] for x in raw.values() for j in range(len(x) - width + 1))
    for row in remove_repeated_strings(frame(spark, rows), width).collect():
        text = raw[row.doc_id]
        cut = bytearray(len(text))
        for j in range(len(text) - width + 1):
            if counts[text[j : j + width]] > 1:
                cut[j : j + width] = b"\1" * width
        kept = bytes(x for x, gone in zip(text, cut) if not gone)
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(text), sum(cut), len(re.findall(b"\1+", cut)), kept)


def test_repeated_passages(spark):
    rows, width, seen = documents(), 20, {}
    got = {row.doc_id: row for row in remove_repeated_passages(frame(spark, rows), width).collect()}
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        cut = [False] * len(words)
        for j in range(len(words) - width + 1):
            if seen.setdefault(tuple(words[j : j + width]), i) < i:
                cut[j : j + width] = [True] * width
        kept = b" ".join(x for x, gone in zip(words, cut) if not gone)
        assert (got[i].n_words, got[i].n_removed, bytes(got[i].kept)) == (len(words), sum(cut), kept)


def test_rows_that_share_a_doc_id_keep_their_own_bytes(spark):
    # So many different texts that hashes of 24 bits would take some for the same.
    passage, width = " ".join(f"p{i}" for i in range(30)), 60
    raw = [f"{'ab'[i % 2] * (i % 70)}{i} {passage}".encode() for i in range(12_000)]
    counts = Counter(x[j : j + width] for x in raw for j in range(len(x) - width + 1))
    expected = []
    for text in raw:
        cut = bytearray(len(text))
        for j in range(len(text) - width + 1):
            if counts[text[j : j + width]] > 1:
                cut[j : j + width] = b"\1" * width
        expected.append(bytes(x for x, gone in zip(text, cut) if not gone))
    got = remove_repeated_strings(frame(spark, [(None, x.decode(), None, None, None, None) for x in raw]), width).collect()
    assert {row.doc_id for row in got} == {None} and sorted(bytes(row.kept) for row in got) == sorted(expected)


def test_no_documents(spark):
    assert remove_repeated_strings(frame(spark, [])).count() == 0
    assert remove_repeated_passages(frame(spark, [])).count() == 0
