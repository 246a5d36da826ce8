import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from proxima.llm.divergence import audit_sources, skyband
from samples import frame


def by_definition(rows, min_docs, top):
    counts, lang_counts, held, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        sources[lang].add(source)
        counts[lang, source].update(terms)
        lang_counts[lang].update(terms)
        held[lang].update(set(terms))
    found = set()
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(of):
            total = sum(of[t] for t in kept)
            return {t: 1 + 10**9 * (of[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole, each = shares(lang_counts[lang]), {s: shares(counts[lang, s]) for s in names}
        for s in names:
            pairs = [(-sum(abs(each[s][t] - each[o][t]) for t in kept), o) for o in names if o != s]
            terms = [(whole[t] - each[s][t], t) for t in kept if counts[lang, s][t] and each[s][t] > whole[t]]
            for part, ranked in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                ranked = sorted(ranked, key=lambda x: (x[0], x[1].encode()))
                found |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return found


@pytest.mark.parametrize("min_docs, top", [(3, 50), (1, 4), (10**6, 50)])
def test_equals_the_definition(spark, min_docs, top):
    draw = np.random.default_rng(5)
    words = ["".join(x) for x in product("aBé", "çd", "eÉ", "fg")] + ["日本", "x1y", "it's"]
    rows = []
    for i in range(300):
        text = " ".join(draw.choice(words, draw.integers(0, 40), p=None))
        rows.append((i, text, [None, "en", "de"][i % 3], f"s{min(i % 7, 4)}", "clash", 1))
    rows += [(1, None, "en", None, None, None), (2, "", "fr", "only", None, None), (3, "a " * 50_000, "en", "s1", None, None)] * 2
    got = [tuple(row) for row in audit_sources(frame(spark, rows), min_docs, top).collect()]
    assert len(got) == len(set(got))
    assert set(got) == by_definition(rows, min_docs, top)


def test_empty_table(spark):
    assert audit_sources(frame(spark, [])).collect() == []


def test_skyband_keeps_what_fewer_than_k_dominate():
    draw = np.random.default_rng(1)
    n, n_lang, order = draw.integers(0, 30, 900), draw.integers(0, 30, 900), draw.permutation(900)
    above = (n >= n[:, None]) & (n_lang <= n_lang[:, None]) & (order < order[:, None])
    assert set(skyband(n, n_lang, order, 7)) == set(np.flatnonzero(above.sum(axis=1) < 7))
