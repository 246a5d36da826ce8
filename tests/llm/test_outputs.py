import base64
import hashlib
import io
import os
import zipfile

import numpy as np
import pytest

from proxima.llm.nearest import BlockMaxIndex
from proxima.llm.mixing import mix_sources
from proxima.llm.quality import judge
from proxima.llm.sharding import shard_documents
from proxima.llm.token_files import from_planes, read_tokens, to_planes, write_tokens
from proxima.llm.toxicity import score_toxicity
from proxima.llm.web_archive import read_archives, write_archives
from proxima.llm.zip_reader import data_start, members
from samples import documents, frame


def test_planes_round_trip():
    ids = np.random.default_rng(0).integers(0, 2**32, 150_000, dtype=np.uint32)
    for n in (0, 1, 65_536, 150_000):
        assert (from_planes(to_planes(ids[:n])) == ids[:n]).all()


def test_token_files_hold_the_tokenizers_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, at = Tokenizer.from_file(path), 0
    rows = documents() + [(900, "don't a<|endoftext|>b 3.5, x́ end.", None, None, None, None)]
    write_tokens(frame(spark, rows), str(tmp_path / "tokens"), path)
    got = sorted(read_tokens(spark, str(tmp_path / "tokens")).collect())
    for (i, text, *_), row in zip(rows, got, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (i, at, ids)
        at += len(ids)


def test_archives_keep_one_response_for_equal_payloads(spark, tmp_path):
    pages = [(1, "http://a/", "same"), (2, None, "same"), (5, "http://b/ x", "same"), (3, "http://c/", None), (4, "u", "<p>ä\r\n\r\n</p>")]
    df = spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING")
    got = {row.page_id: row for row in read_archives(write_archives(df, f"file://{tmp_path}/archives")).collect()}
    assert {i: (row.record_type, row.refers_to) for i, row in got.items()} == {
        1: ("revisit", 5), 2: ("revisit", 5), 5: ("response", None), 3: ("response", None), 4: ("response", None)
    }
    for i, _, html in pages:
        payload = (html or "").encode()
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_stored_members_are_found_in_both_directories(monkeypatch, limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("a", b"first member")
        package.writestr("b", b"second member, longer")
    found = members(file, len(file.getvalue()))
    for name, data in (("a", b"first member"), ("b", b"second member, longer")):
        start = data_start(file, found[name])
        assert file.getvalue()[start : start + found[name].size] == data


def test_shards_fit_and_split_only_when_needed(spark):
    rows = documents() + [(3, "the same id again", None, None, None, None)] * 200
    got, limit = shard_documents(frame(spark, rows), 2000).collect(), 2000
    sizes = {}
    for row in got:
        sizes.setdefault(row.shard, []).append(row.n_bytes)
    assert len(got) == len(rows)
    for shard, each in sizes.items():
        assert sum(each) <= limit or len(each) == 1
        assert not shard or sum(sum(x) for other, x in sizes.items() if other.startswith(shard[:-1])) > limit


def test_block_max_search_equals_full_search():
    draw = np.random.default_rng(3)

    def vector():
        terms = np.sort(draw.choice(30, draw.integers(1, 6), replace=False))
        weights = draw.random(len(terms)) + 0.1
        return terms, weights / np.sqrt(weights @ weights)

    vectors = [vector() for _ in range(700)]
    full = np.zeros((700, 30))
    for i, (terms, weights) in enumerate(vectors):
        full[i, terms] = weights
    rows = np.repeat(np.arange(700), [len(t) for t, _ in vectors])
    index = BlockMaxIndex(rows, np.concatenate([t for t, _ in vectors]), np.concatenate([w for _, w in vectors]), 700, 30)
    for terms, weights in (vector() for _ in range(100)):
        scores = full[:, terms] @ weights
        last = max(np.sort(scores)[-10], 1e-12)
        near, similar = index.search(terms, weights, 10)
        assert set(near) == set(np.flatnonzero(scores >= last - 1e-9))
        assert np.allclose(scores[near], similar)


def test_toxic_texts_score_high_on_held_out_rows(spark):
    rows = [(i, f"plain words number{i} here and there" + (" you vilethng" if i % 4 == 0 else ""), None, None, None, None) for i in range(200)]
    rows += [(900, None, None, None, None, None), (901, "", None, None, None, None)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id LONG, label INT")
    got = {row.doc_id: row.score for row in score_toxicity(frame(spark, rows), labels).collect()}
    assert len(got) == 202
    assert all((got[i] >= 0.7) == (i % 4 == 0) for i in range(200)) and got[900] == got[901] < 0.7
    assert {row.score for row in score_toxicity(frame(spark, rows), labels.limit(0)).collect()} == {0.0}


def test_a_label_has_no_part_in_the_score_of_its_document(spark):
    rows = [(i, f"plain words number{i} here" + (" you vilethng" if i % 4 == 0 else ""), None, None, None, None) for i in range(100)]
    before, after = (
        {row.doc_id: row for row in score_toxicity(frame(spark, rows), spark.createDataFrame(
            [(i, int((i % 4 == 0) != (i == changed))) for i in range(100)], "doc_id LONG, label INT")).collect()}
        for changed in (None, 8)
    )
    assert before[8] == after[8] and before != after
    assert all(row.evidence and i not in [x.doc_id for x in row.evidence] for i, row in before.items())


def test_toxicity_of_tables_without_rows_or_words(spark):
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1)], "doc_id LONG, label INT")
    assert score_toxicity(frame(spark, []), labels).count() == 0
    rows = [(i, text, None, None, None, None) for i, text in ((1, None), (2, ""), (None, " .,"))]
    assert [row.score for row in score_toxicity(frame(spark, rows), labels).collect()] == [0.0] * 3


def test_junk_is_an_outlier_and_plain_texts_stay(spark):
    rows = [(i, " ".join(f"w{(i * 7 + j * j) % 997}" for j in range(60 + i % 40)), "en", None, "x", 1) for i in range(150)]
    junk = " ".join(f"w{j}###$$$" for j in range(80))
    rows += [(800, junk, "en", None, "x", 1), (801, None, None, None, None, None), (802, "a b c " * 40, "en", None, "x", 1)]
    got = {row.doc_id: row for row in judge(frame(spark, rows)).collect()}
    assert all(got[i].kept for i in range(150)) and not got[800].kept and not got[800].base_failed
    assert got[801].base_failed and (got[802].n_words, got[802].n_repeat_words, got[802].base_failed) == (120, 120, True)
    assert judge(frame(spark, [])).count() == 0


def test_mixed_weights_meet_their_targets(spark):
    rows = [(i, "word " * (i % 9 + 1), "en" if i % 3 else None, f"s{i % 5 // 2}", "x", 1) for i in range(300)]
    got = mix_sources(frame(spark, rows), {"source": 0.0, "lang": 1.0}).collect()
    weight = {}
    for row in got:
        weight[row.source] = weight.get(row.source, 0) + row.probability * row.n_tokens
    assert len(got) == 300 and max(weight.values()) - min(weight.values()) < 1e-6 * sum(weight.values())
    assert all(0 <= row.probability <= 1 for row in got)
    assert mix_sources(frame(spark, [])).count() == 0


def test_small_sources_are_held_against_their_language(spark):
    # Made-up texts: 150 plain ones, and junk that fills a new source and a new language.
    rows = [(i, " ".join(f"w{(i * 7 + j * j) % 997}" for j in range(60 + i % 40)), "en", None, "x", 1) for i in range(150)]
    junk = [" ".join(f"w{i}{j}###$$$" for j in range(80)) for i in range(8)]
    rows += [(800 + i, text, "en" if i < 6 else "new", "new", "x", 1) for i, text in enumerate(junk)]
    rows += [(900, rows[3][1], "en", "other", "x", 1)]
    got = {row.doc_id: row.kept for row in judge(frame(spark, rows)).collect()}
    assert {i for i, kept in got.items() if not kept} == set(range(800, 808))


def test_mixing_keeps_the_share_asked_for(spark):
    rows = [(i, "word " * 10, "en", "large" if i % 10 else f"small{i % 3}", "x", 1) for i in range(300)]
    for share in (0.5, 0.9, 1.0):
        got = mix_sources(frame(spark, rows), {"source": 0.0}, share=share).collect()
        assert abs(sum(row.probability for row in got) - share * 300) < 1e-6 and max(row.probability for row in got) <= 1
    assert mix_sources(frame(spark, []), share=0.9).count() == 0
