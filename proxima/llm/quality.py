"""Quality rules for documents: fixed base rules and robust multivariate outliers.

Each document becomes a short vector of transformed statistics. For every language and source a
minimum-covariance-determinant estimate gives the centre and scatter of its most concentrated
three quarters, so junk does not shape the norm it is held against, and documents too far from the
centre by Mahalanobis distance are rejected. Only column functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxima.llm.words import words
from proxima.llm.work import stored

FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words", "length")
#: Smallest spread that counts in each feature, so a group without any variation rejects no small one.
RESOLUTION = (0.1, 0.35, 0.35, 0.5, 0.5)
#: Share of a group that its estimate is taken from, and the factor that makes the scatter of that
#: share of a normal distribution in five dimensions equal to the whole's.
CORE, CONSISTENCY = 0.75, 1.41
#: Groups with fewer documents are held against all documents of their language, or of every language
#: if that has fewer too.
LEAST_GROUP = 100


def statistics(docs: DataFrame) -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (see below).

    word_chars counts code points in words, n_symbols the characters #*$%&|<>, n_dup_lines the lines
    with a word that equal an earlier line, and n_repeat_words the words inside a 3-word window that
    the text has twice or more. Null and empty texts have zeros.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\x0b\x0c\r"))) > 0)
    rows = docs.withColumn("_w", words(text)).withColumn("_lines", lines)
    window = lambda i: F.xxhash64(*[F.get("_w", i + k) for k in range(3)])
    n = F.size("_w")
    starts = F.when(n >= 4, F.sequence(F.lit(0), n - 3)).otherwise(F.array().cast("array<int>"))
    # Sorted by their hashes, equal windows are neighbours. In texts of up to 65,536 words a hash of 48 bits
    # tells windows apart, so it fits into one number with the place; longer ones take whole hashes.
    packed = F.transform(starts, lambda i: F.shiftleft(F.shiftright(window(i), 16), 16).bitwiseOR(i.cast("long")))
    pairs = F.transform(starts, lambda i: F.struct(window(i).alias("hash"), i.alias("place")))
    short = n <= 1 << 16
    rows = rows.withColumn("_keys", F.when(short, F.array_sort(packed))).withColumn("_pairs", F.when(~short, F.array_sort(pairs)))

    def again(keys: str, group: Callable[[Column], Column], place: Callable[[Column], Column]) -> Column:
        same = lambda key, i: (group(key) == group(F.get(keys, i + 1))) | ((i > 0) & (group(key) == group(F.get(keys, i - 1))))
        return F.transform(F.filter(keys, lambda key, i: F.coalesce(same(key, i), F.lit(False))), place)

    of_short = again("_keys", lambda key: F.shiftright(key, 16), lambda key: key.bitwiseAND(F.lit((1 << 16) - 1)))
    of_long = again("_pairs", lambda key: key["hash"], lambda key: key["place"].cast("long"))
    rows = rows.withColumn("_at", F.array_sort(F.coalesce(of_short, of_long)))
    covered = F.aggregate(
        F.transform("_at", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_at", i + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return rows.select(
        *docs.columns,
        n.cast("long").alias("n_words"),
        F.length(F.array_join("_w", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
    )


def _features() -> list[Column]:
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    share = lambda x: F.log1p(100 * F.col(x) / n)
    found = (F.log1p(F.col("word_chars") / n), share("n_symbols"), share("n_dup_lines"), share("n_repeat_words"), F.log1p(n))
    return [x.alias(name) for x, name in zip(found, FEATURES)]


def _distance() -> Column:
    """Squared Mahalanobis distance from the columns of _estimate(), by forward substitution."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m{i}")
        for k, y in enumerate(solved):
            rest = rest - F.col(f"l{i}{k}") * y
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _estimate(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group."""
    size = range(len(FEATURES))
    sums = [F.avg(name).alias(f"m{i}") for i, name in enumerate(FEATURES)]
    sums += [F.covar_pop(FEATURES[i], FEATURES[k]).alias(f"c{i}{k}") for i in size for k in range(i + 1)]
    found = rows.groupBy("group").agg(*sums)
    for i in size:
        for k in range(i + 1):
            rest = F.col(f"c{i}{k}") * CONSISTENCY + (RESOLUTION[i] ** 2 if i == k else 0)
            for j in range(k):
                rest = rest - F.col(f"l{i}{j}") * F.col(f"l{k}{j}")
            found = found.withColumn(f"l{i}{k}", F.sqrt(rest) if i == k else rest / F.col(f"l{k}{k}"))
    return found.drop(*[f"c{i}{k}" for i in size for k in range(i + 1)])


def _start() -> list[Column]:
    """Medians and quartile spreads as a first estimate without correlations."""
    columns = []
    for i, name in enumerate(FEATURES):
        at = F.percentile_approx(name, [0.25, 0.5, 0.75], 1000)
        columns += [at[1].alias(f"m{i}"), F.greatest((at[2] - at[0]) / 1.35, F.lit(RESOLUTION[i])).alias(f"l{i}{i}")]
        columns += [F.lit(0.0).alias(f"l{i}{k}") for k in range(i)]
    return columns


def judge(docs: DataFrame, least_words: int = 50, most_repeated: int = 50, cut: float = 80.0, steps: int = 3) -> DataFrame:
    """docs(text, lang, source, ...) with their statistics, base_failed, distance and kept.

    base_failed: fewer than least_words words, or more than most_repeated % of them in repeated
    windows. The others are judged by squared distance from the estimate of their language and
    source, or of a wider group for small sources (see LEAST_GROUP), found in steps rounds of keeping the nearest three quarters; over cut they are rejected.
    Null languages and sources are groups of their own. Documents that fail a base rule have a null
    distance. Columns of docs that bear one of the new names are replaced.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept", "group"]
    every = statistics(docs.drop(*new, *FEATURES))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    every = every.withColumn("base_failed", failed)
    text = [c for c in ("text",) if c in docs.columns]
    small = stored(every.select("doc_id", "lang", "source", *new[:6], F.xxhash64(*text).alias("text_hash")), "statistics")
    key = lambda *c: F.to_json(F.struct(*c), {"ignoreNullFields": "false"}) if c else F.lit("")
    names = small.groupBy("lang", "source").agg(F.sum((~F.col("base_failed")).cast("long")).alias("n"))
    by_lang = names.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    names = names.alias("a").join(by_lang.alias("b"), F.col("a.lang").eqNullSafe(F.col("b.lang"))).select(
        "a.lang",
        "a.source",
        F.array(key("a.lang", "a.source"), key("a.lang"), key()).alias("member_of"),
        F.when(F.col("n") >= LEAST_GROUP, key("a.lang", "a.source")).when(F.col("n_lang") >= LEAST_GROUP, key("a.lang")).otherwise(key()).alias("group"),
    )
    names = stored(names, "groups")
    # Estimates come from all members of a group, also from those that are judged by a closer one.
    members = names.select("lang", "source", F.explode("member_of").alias("group")).join(names.select("group").distinct(), "group", "left_semi")
    members = stored(members, "members")
    grouped = lambda rows, groups: rows.alias("s").join(
        groups.alias("g"), F.col("s.lang").eqNullSafe(F.col("g.lang")) & F.col("s.source").eqNullSafe(F.col("g.source"))
    ).select("s.*", "group", *_features())
    known, core = grouped(small, names), grouped(small.where("not base_failed"), members)
    model = stored(core.groupBy("group").agg(*_start()), "estimate")
    for _ in range(steps):
        far = core.join(model, "group").withColumn("distance", _distance())
        edge = stored(far.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("edge")), "edges")
        model = stored(_estimate(far.select("group", "distance", *FEATURES).join(edge, "group").where("distance <= edge")), "estimate")
    return known.join(model, "group", "left").select(
        "doc_id", "text_hash", *new[:6],
        F.when(~F.col("base_failed"), _distance()).alias("distance"),
    ).withColumn("kept", ~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= cut))
