import os
from collections import Counter

import numpy as np
import pytest

from proxima.llm import token_alignment as ta
from proxima.llm.perfect_hash import PerfectHash
from samples import documents, frame

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_every_key_has_its_own_place():
    keys = np.unique(np.random.default_rng(0).integers(0, 2**62, 50_000))
    for n in (0, 1, 2, 65, len(keys)):
        assert sorted(PerfectHash.of(keys[:n]).places(keys[:n])) == list(range(n))


def by_definition(texts):
    """Tokens of whole texts, compared byte by byte."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    code = ta._byte_level()
    aligned = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        spell = lambda x: bytes([int(x[3:5], 16)]) if x.startswith("<0x") and len(x) == 6 else x.replace("▁", " ").encode()
        a_bytes = [bytes(code[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [spell(second.id_to_piece(i)) for i in b]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            aligned.append(([], [], [], ""))
            continue
        a_of, b_of = ([i for i, x in enumerate(side) for _ in x] for side in (a_bytes, b_bytes))
        links = [(a[i], b[k]) for i, k in dict.fromkeys(zip(a_of, b_of))]
        groups, i, k = [], 0, 0
        for at in range(1, len(whole) + 1):
            if at == len(whole) or (a_of[at] != a_of[at - 1] and b_of[at] != b_of[at - 1]):
                groups.append(",".join(map(str, a[i : a_of[at - 1] + 1])) + "|" + ",".join(map(str, b[k : b_of[at - 1] + 1])))
                i, k = a_of[at - 1] + 1, b_of[at - 1] + 1
        aligned.append((a, b, links, ";".join(groups)))
    counts = Counter(pair for _, _, links, _ in aligned for pair in set(links))
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    for a, b, links, groups in aligned:
        sums = sum(counts[x] == best[x[0]] for x in links), sum(counts[x] for x in links)
        yield (len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), *sums, groups)


@pytest.mark.parametrize("table", [1 << 22, 300])
def test_equals_whole_texts_compared_by_bytes(spark, monkeypatch, table):
    monkeypatch.setattr(ta, "TABLE", table)
    monkeypatch.setattr(ta, "BLOCK", 100)
    draw = np.random.default_rng(7)
    parts = [*"aZé漢ก🙂’'", "the", "don't", "▁", "　", " ", "\n", "\t", "  ", " ", " ", " ", " ", "12", ".", "<s>", "<|endoftext|>", "\x00", " ", "\x85"]
    odd = ["".join(draw.choice(parts, draw.integers(1, 30))) for _ in range(700)]
    found = [*(row[1] for row in documents()), *odd, *(x.replace("▁", "") for x in odd)]
    rows = [(i, text, None, None, "clash", 1) for i, text in enumerate(found)]
    got = {row.doc_id: tuple(row)[1:] for row in ta.align_tokenizers(frame(spark, rows).repartition(20), ta.Tokenizers.read(*FILES)).collect()}
    for i, expected in enumerate(by_definition(found)):
        assert got[i] == expected, found[i]


def test_empty_table_and_missing_ids(spark):
    files = ta.Tokenizers.read(*FILES)
    assert ta.align_tokenizers(frame(spark, []), files).collect() == []
    rows = [(i, text, None, None, None, None) for i in (None, None, 4) for text in ("a b", None)]
    got = ta.align_tokenizers(frame(spark, rows), files).collect()
    assert sorted((row.doc_id or 0, row.n_a) for row in got) == [(0, 0), (0, 0), (0, 2), (0, 2), (4, 0), (4, 2)]
