"""Documents made up for the tests, with odd rows: nulls, empty, short, long and repeated texts."""

import random

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, id STRING, n LONG"


def documents(seed=0, n=60):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcde") for _ in range(draw.randint(1, 6)))
    passage = " ".join(word() for _ in range(40))
    texts = [" ".join(word() for _ in range(draw.randint(1, 120))) for _ in range(n)]
    texts += [f"{draw.choice(texts)} {passage} {word()}" for _ in range(8)]
    base = " ".join(word() for _ in range(90)).split()
    for i in range(12):
        changed = list(base)
        changed[draw.randrange(90)] = f"new{i}"
        texts.append(" ".join(changed))
    texts += [texts[0]] * 5 + [None, "", " \n\t ", "Ä ö ü", "one", "ab" * 3000, "x y " * 800]
    return [(i, text, draw.choice(["en", None]), "s", "clash", 1) for i, text in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)
