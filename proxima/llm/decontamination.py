"""Finding benchmark questions in documents, also with other numbers, names and units.

Texts are turned into templates: numbers, names and units become typed placeholders. Windows of
template tokens of the benchmark are joined with those of all documents by hash. Matching windows are
grouped by where the question would begin in the document, and the slots are checked in each of these
alignments: one value of the question must always stand for one value of the document. So neither a
variant nearby nor a template that repeats within itself hides a copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxima.llm.work import LOWEST, doc_id, stored

#: Placeholders. Every number becomes the first, so the others stand for nothing else.
NUMBER, NAME, UNIT = "0", "1", "2"
#: Units of measure and currency that may follow a number.
UNITS = (
    "mm|cm|m|km|inch|inches|feet|ft|yards|miles|mg|g|kg|lb|lbs|pounds|ounces|ml|l|liters|litres|gallons|"
    "seconds|minutes|hours|days|weeks|months|years|percent|cents|dollars|euros|usd|eur|degrees|mph|kmh"
)
#: Words that open sentences and are no names there.
OPENERS = (
    "About|After|All|Also|An|And|Another|Are|As|Assume|At|Because|Before|Both|But|By|Calculate|Can|Choose|Compute|Consider|"
    "Could|Describe|Determine|Did|Do|Does|During|Each|Either|Estimate|Every|Evaluate|Explain|Find|First|For|From|Given|Had|"
    "Has|Have|He|Her|Here|His|How|However|If|In|Into|Is|It|Its|Let|List|Many|More|Most|My|Name|Next|No|Not|Now|Of|On|Once|"
    "One|Only|Or|Other|Our|Over|Prove|Round|Select|She|Should|Show|Simplify|Since|So|Solve|Some|Suppose|That|The|Their|"
    "Then|There|These|They|This|Those|Though|To|Today|Two|Under|Until|Use|Using|Was|We|Were|What|When|Where|Which|While|Who|"
    "Whose|Why|With|Without|Would|Write|Yesterday|You|Your"
)
#: Capitalised words are names inside a sentence, after a small letter or comma, and elsewhere unless
#: they are openers. Words all in capitals are names only inside a sentence.
NAMES = (
    r"(?=\p{Lu})(?<![\p{L}\p{N}])(?:(?<=[\p{Ll},] )\p{Lu}\p{L}+"
    rf"|(?!(?:{OPENERS})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}\p{{L}}*)"
)
#: Letters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no spaces between words.
UNSPACED = r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}]"
#: Stands for the decimal point in tokens, so that no number is split there.
POINT = "\u066b"
#: Benchmark windows up to which they are broadcast, about 100 MB; beyond, the join shuffles.
BROADCAST = 2_000_000
#: Alignments are tried exactly, with words added or left out up to half of the wider reaches, and over
#: the whole document.
REACHES = (1, 8, 64)
#: Words of a question, or all if it has fewer, that must be in a copy with other values. Numbers in a
#: row alone are no question.
LEAST_WORDS = 4


def template(text: Column) -> Column:
    """Lower-case tokens with placeholders, in line with tokens()."""
    text = F.regexp_replace(_spaced(text), r"\p{N}+(?:,\p{N}{3}(?!\p{N})|[.\u066b]\p{N}+)*", NUMBER)
    text = F.regexp_replace(text, rf"(?i)(?<=0 )(?:{UNITS})(?![\p{{L}}\p{{N}}])", UNIT)
    return _split(F.lower(F.regexp_replace(text, NAMES, NAME)))


def tokens(text: Column) -> Column:
    """Lower-case runs of letters and digits, and single characters of scripts without spaces. A number
    with separators is one, without its commas."""
    text = F.regexp_replace(_spaced(text), r"(?<=\p{N}),(?=\p{N}{3}(?!\p{N}))", "")
    return _split(F.lower(F.regexp_replace(text, r"(?<=\p{N})\.(?=\p{N})", POINT)))


def _spaced(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, text).otherwise(F.regexp_replace(text, UNSPACED, " $0 "))


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, rf"[^\p{{L}}\p{{N}}{POINT}]+"), "")


def _windows(rows: DataFrame, widths: list[int], at: str) -> DataFrame:
    """rows(..., template) as (..., at, window), one for each window of each width."""
    n = F.size("template")

    def of(width: int) -> Column:
        starts = F.when(n >= width, F.sequence(F.lit(0), n - width)).otherwise(F.array().cast("array<int>"))
        window = lambda i: F.xxhash64(*[F.get("template", i + k) for k in range(width)])
        return F.transform(starts, lambda i: F.struct(i.alias(at), window(i).alias("window")))

    kept = [c for c in rows.columns if c != "template"]
    # Each token is hashed once, not again for each window it is in.
    rows = rows.select(*kept, F.transform("template", lambda x: F.xxhash64(x)).alias("template"))
    return rows.select(*kept, F.inline(F.concat(*map(of, widths))))


def _alignments() -> Column:
    """The groups (reach, start) that a window at doc_at and item_at belongs to. Those of a reach
    overlap by half, so shifts below half of it never fall between two groups."""
    start = F.col("doc_at") - F.col("item_at")
    groups = [(0, F.lit(0).cast("long"))]
    for reach in REACHES:
        groups += [(reach, 2 * F.floor((start + half) / reach) + int(half > 0)) for half in sorted({0, reach // 2})]
    return F.array(*[F.struct(F.lit(reach).alias("reach"), at.alias("start")) for reach, at in groups])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, width: int = 8, percent: int = 50) -> DataFrame:
    """(doc_id, item_id, matched_percent, same_values) for each document that holds a question.

    A question is held when one alignment has percent % of its template windows of width tokens or
    more with consistent slots. same_values is false where numbers, names or units differ in every
    such alignment. A question below width tokens is one window, too little to know it by with other
    values, so it is held only with its own. Null and empty texts match nothing; repeated rows give one
    result. docs needs doc_id and text, benchmark item_id and text.
    """
    items = benchmark.select("item_id", F.col("text").alias("item_text")).where("item_id is not null").distinct()
    asked = stored(
        items.select("item_id", F.xxhash64("item_id", "item_text").alias("item"), tokens(F.col("item_text")).alias("theirs"), template(F.col("item_text")).alias("template")),
        "items",
    )
    wide = F.least(F.size("template"), F.lit(width)).alias("wide")
    widths = sorted(row.wide for row in asked.select(wide).where("wide > 0").distinct().collect()) or [width]
    windows = [_windows(asked.where(wide == w).select("item", "template"), [w], "item_at") for w in widths]
    windows = stored(reduce(DataFrame.unionByName, windows), "item-windows")
    sizes = asked.select("item", wide, (F.size("template") - wide + 1).alias("n_windows"))
    keys = windows.select("window").distinct()
    if windows.count() <= BROADCAST:
        keys = F.broadcast(keys)
    own = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("id"), F.xxhash64("text").alias("mark"), "text").where(F.length("text") > 0)
    found = _windows(own.select("id", "mark", template(F.col("text")).alias("template")), widths, "doc_at")
    found = stored(found.join(keys, "window", "left_semi").distinct(), "found-windows")
    pairs = found.join(windows, "window")
    line = ["id", "mark", "item"]
    enough = 100 * F.col("n_found") >= percent * F.col("n_windows")
    close = pairs.groupBy(*line).agg(F.countDistinct("item_at").alias("n_found")).join(sizes, "item").where(enough)
    close = stored(close.select(*line, "n_windows", "wide"), "close-items")

    group = [*line, "n_windows", "wide", "reach", "start"]
    near = stored(pairs.join(close, line).select(*line, "n_windows", "wide", "doc_at", "item_at", F.inline(_alignments())), "aligned-windows")
    aligned = near.groupBy(*group).agg(F.countDistinct("item_at").alias("n_found")).where(enough)
    places = near.join(aligned, group).select(*group, "n_found", "doc_at", "item_at", F.explode(F.sequence(F.lit(0), F.col("wide") - 1)).alias("k"))
    places = places.select(*group, "n_found", (F.col("doc_at") + F.col("k")).alias("doc_at"), (F.col("item_at") + F.col("k")).alias("item_at")).distinct()

    # Only texts of these pairs are needed again, for the values in their slots.
    texts = own.join(close.select("id", "mark").distinct(), ["id", "mark"], "left_semi").dropDuplicates(["id", "mark"])
    texts = texts.select("id", "mark", tokens(F.col("text")).alias("mine"))
    is_slot = lambda kind: kind.contains(NUMBER) | kind.isin(NAME, UNIT)
    words = F.size(F.filter("template", lambda kind: ~is_slot(kind)))
    asked = asked.select("item", "item_id", "theirs", "template", F.least(words, F.lit(LEAST_WORDS)).alias("least_words"))
    values = places.join(texts, ["id", "mark"]).join(asked, "item").select(
        *group, "n_found", "item_id", "least_words", "item_at",
        is_slot(F.get("template", F.col("item_at"))).alias("slot"),
        F.get("mine", F.col("doc_at")).alias("mine"),
        F.get("theirs", F.col("item_at")).alias("theirs"),
    )
    checked = values.groupBy(*group, "n_found", "item_id", "least_words").agg(
        F.countDistinct(F.when(F.col("slot"), F.struct("theirs", "mine"))).alias("values"),
        F.countDistinct(F.when(F.col("slot"), F.col("theirs"))).alias("distinct"),
        F.countDistinct(F.when(~F.col("slot"), F.col("item_at"))).alias("words"),
        F.coalesce(F.min(F.when(F.col("slot"), F.col("mine") == F.col("theirs"))), F.lit(True)).alias("same"),
    )
    held = checked.where(f"values = distinct and (same or (wide = {width} and words > 0 and words >= least_words))")
    return held.groupBy("id", "item_id").agg(
        F.max(F.floor(100 * F.col("n_found") / F.col("n_windows"))).alias("matched_percent"), F.max("same").alias("same_values")
    ).select(doc_id(), "item_id", "matched_percent", "same_values")
