import re
from collections import Counter

from proxima.llm.quality import statistics
from samples import documents, frame


def repeated_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    return len({i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)})


def test_repeated_words_by_definition(spark):
    long = [f"{i:x}" for i in range(200_000)]
    texts = [row[1] for row in documents()] + [" ".join(long), " ".join(long[:70_000] + long[5:9] + ["x"] * 5), "a a a", "a b c a b c", "a b c d a b c"]
    rows = [(i, text, None, None, None, None) for i, text in enumerate(texts)]
    got = {row.doc_id: (row.n_words, row.n_repeat_words) for row in statistics(frame(spark, rows)).collect()}
    assert got == {i: (len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), repeated_words(text)) for i, text in enumerate(texts)}
