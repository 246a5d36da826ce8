"""Mixing document sources to target weights by iterative proportional fitting."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proxima.llm.words import word_count
from proxima.llm.work import stored

DIMENSIONS = ("source", "lang", "topic")
#: A text's topic is the first of these whose pattern it holds.
TOPICS = {
    "legal": r"(?i)copyright|licen[cs]e|all rights reserved",
    "contact": r"\w@\w[\w-]*\.\w|\d[\d ()-]{8,20}\d",
    "listing": r"\|[^|\n]*\|[^|\n]*\|",
}


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    found = F.lit("prose")
    for name, pattern in reversed(topics.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return F.when(text.isNotNull(), found).otherwise("prose")


def tempered(cells: DataFrame, name: str, power: float) -> Column:
    """A marginal between the present one (power 1) and an even one (power 0)."""
    own = F.sum("n_tokens").over(Window.partitionBy(name))
    members = F.count("*").over(Window.partitionBy(name))
    return F.pow(own, F.lit(power)) / F.sum(F.pow(own, F.lit(power)) / members).over(Window.partitionBy(F.lit(0)))


def fit(cells: DataFrame, targets: Mapping[str, Column], rounds: int = 12) -> DataFrame:
    """cells with `weight`, the tokens scaled so that each dimension's shares approach its targets.

    cells has one row for each combination of the dimensions, however many documents there are. A
    round scales the weights to one marginal after the other; values without a positive target get
    no weight.
    """
    for name, target in targets.items():
        cells = cells.withColumn(f"_{name}", target)
    cells = stored(cells.withColumn("weight", F.col("n_tokens").cast("double")), "mixing-cells")
    for done in range(1, rounds + 1):
        for name in targets:
            now = F.sum("weight").over(Window.partitionBy(name))
            cells = cells.withColumn("weight", F.when(now > 0, F.col("weight") * F.col(f"_{name}") / now).otherwise(0.0))
        if done % 4 == 0 or done == rounds:
            cells = stored(cells, "mixing-cells")
    return cells.drop(*[f"_{name}" for name in targets])


def scale(cells: DataFrame, share: float) -> float:
    """The factor of the weights at which cells keep this share of all tokens, none more than it has."""
    factor, before = 0.0, -1
    while True:
        full = F.col("weight") * factor >= F.col("n_tokens")
        found = cells.agg(
            F.sum("n_tokens").alias("tokens"),
            F.count_if(full).alias("n_full"),
            F.coalesce(F.sum(F.when(full, F.col("n_tokens"))), F.lit(0)).alias("full"),
            F.sum(F.when(~full, F.col("weight"))).alias("rest"),
        ).first()
        # What full cells cannot take goes to the others, which may fill more of them.
        if found.n_full == before or not found.rest:
            return factor
        factor, before = (share * found.tokens - found.full) / found.rest, found.n_full


def mix_sources(
    docs: DataFrame, powers: Mapping[str, float] | None = None, share: float | None = None, rounds: int = 12, seed: int = 0
) -> DataFrame:
    """docs(doc_id, text, source, lang) with topic, n_tokens, probability and sampled.

    The targets of source, language and topic are their present token shares tempered by powers
    (0.7 each by default), which raises small ones. A document's probability is its cell's fitted
    weight over the cell's tokens. By default the scale is the largest at which no probability
    passes 1, so the targets hold and as much as possible is kept; share sets the expected share of
    tokens instead. Cells that would need more than they have are then kept whole and the others make up
    for it, so the targets hold only as far as the tokens reach. Sampling goes by a hash of doc_id, or of the text
    without one, so it repeats.

    Null sources and languages are values of their own. Texts without words weigh one token, so that
    each document has a cell. Columns of docs that bear one of the new names are replaced.
    """
    powers = powers or dict.fromkeys(DIMENSIONS, 0.7)
    new = ["topic", "n_tokens", "probability", "sampled"]
    text = F.col("text")
    rows = docs.drop(*new).withColumn("topic", topic_of(text)).withColumn("n_tokens", F.greatest(word_count(text), F.lit(1)))
    cells = stored(rows.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("n_tokens")), "mixing-cells")
    cells = fit(cells, {name: tempered(cells, name, power) for name, power in powers.items()}, rounds)
    ratio = F.col("weight") / F.col("n_tokens")
    if share is None:
        scaled = ratio / F.max(ratio).over(Window.partitionBy(F.lit(0)))
    else:
        scaled = F.least(F.lit(1.0), ratio * scale(cells, share))
    cells = stored(cells.select(*[F.col(c).alias(f"_{c}") for c in DIMENSIONS], scaled.alias("probability")), "mixing-weights")
    match = [rows[c].eqNullSafe(cells[f"_{c}"]) for c in DIMENSIONS]
    unit = F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)), F.lit(seed)), 11) / F.lit(float(1 << 53))
    return rows.join(cells, match).drop(*[f"_{c}" for c in DIMENSIONS]).withColumn("sampled", unit < F.col("probability"))
