"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all words of the examples. A word's weight also grows with how much more
often toxic examples hold it, as plain TF-IDF would find texts on the same subject rather than of the same
tone. The k nearest examples by cosine vote with their similarity, the vote becomes a probability that
labelled texts have confirmed, and the examples are returned as evidence.

The examples are dealt into two halves, and each document is scored by the half that it doesn't belong to.
So no label has a part in the score of its own document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proxima.llm.hashing import Ranges, byte_values, lower_ascii, pieces, signed
from proxima.llm.nearest import BlockMaxIndex
from proxima.llm.work import doc_id, stored, texts

#: Weight of a word that toxic and other examples hold alike, against log odds of those that they don't.
COMMON = 0.2
#: Weight of the overall rate of toxic examples in a vote.
PRIOR = 0.1
EVIDENCE = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("label", pa.int32())]))


def _counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word hash, count) of the distinct words of each text, in this order. Words end at ASCII
    punctuation and white space."""
    data = lower_ascii(data)
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = ((data - np.uint8(97)) < 26) | ((data - np.uint8(48)) < 10) | (data >= 128)
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    first = np.flatnonzero(letter[1:-1] & (~letter[:-2] | cut[:-1]))
    last = np.flatnonzero(letter[1:-1] & (~letter[2:] | cut[1:])) + 1
    text, words = np.searchsorted(offsets, first, "right") - 1, Ranges(byte_values(data)).of(first, last)
    by_word = np.lexsort((words, text))
    text, words = text[by_word], words[by_word]
    new = np.ones(len(words), bool)
    new[1:] = (np.diff(text) != 0) | (words[1:] != words[:-1])
    at = np.flatnonzero(new)
    return text[at], words[at], np.diff(at, append=len(words))


def _example_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in pieces(batches):
        text, words, counts = _counts(data, offsets)
        bounds = pa.array(np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, x) for x in (signed(words), pa.array(counts.astype(np.int32)))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), *lists], ["id", "label", "words", "counts"])


def _known(vocabulary: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether the vocabulary holds each word, and the places of those that it holds."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    known = vocabulary[at] == words
    return known, at[known]


def _frequencies(vocabulary: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many texts of a partition hold each word of the vocabulary."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for _, data, offsets in pieces(batches):
            total += np.bincount(_known(vocabulary, _counts(data, offsets)[1])[1], minlength=len(vocabulary))
        held = np.flatnonzero(total)
        for at in range(0, len(held), 1 << 16):
            part = held[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], ["word", "n"])

    return run


class Examples:
    """Labelled texts as an index of unit vectors, with what turns their votes into probabilities."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, text: np.ndarray, words: np.ndarray, counts: np.ndarray, idf: np.ndarray, k: int):
        """From the entries (text, word, count) of the examples, sorted by text."""
        self.ids, self.labels, self.k = ids, labels, k
        toxic = np.bincount(words[labels[text] == 1], minlength=len(idf)) + 0.5
        clean = np.bincount(words[labels[text] == 0], minlength=len(idf)) + 0.5
        odds = np.log(toxic / (labels.sum() + 1)) - np.log(clean / (len(labels) - labels.sum() + 1))
        # Two standard errors less, so that words of a few texts don't count as marks of either kind.
        self.weights = idf * (COMMON + np.maximum(0, odds - 2 * np.sqrt(1 / toxic + 1 / clean)))
        self.rate = float(labels.mean()) if len(labels) else 0.0
        values = (1 + np.log(counts)) * self.weights[words]
        values /= np.sqrt(np.bincount(text, values**2, len(ids)))[text]
        self.index = BlockMaxIndex(text, words, values, len(ids), len(idf))
        bounds = np.searchsorted(text, np.arange(len(ids) + 1))
        votes = [self._vote(words[a:b], values[a:b], own)[0] for own, (a, b) in enumerate(zip(bounds, bounds[1:]))]
        self.slope, self.base = _logistic(np.array(votes), labels)

    def _vote(self, words: np.ndarray, values: np.ndarray, own: int = -1) -> tuple[float, np.ndarray, np.ndarray]:
        """The share of toxic ones among the nearest examples by similarity, drawn towards the overall
        rate, without the example `own`; and these examples with their similarities."""
        near, similar = self.index.search(words, values, self.k + (own >= 0))
        near, similar = near[near != own], similar[near != own]
        return (float(similar @ self.labels[near]) + PRIOR * self.rate) / (float(similar.sum()) + PRIOR), near, similar

    def score(self, words: np.ndarray, counts: np.ndarray) -> tuple[float, list[dict]]:
        """The probability that a text is toxic, and the three nearest examples."""
        if not self.rate:
            return 0.0, []
        values = (1 + np.log(counts)) * self.weights[words]
        vote, near, similar = self._vote(words, values / np.sqrt(values @ values) if len(values) else values)
        first = np.lexsort((self.ids[near], -similar))[:3]
        evidence = [{"doc_id": int(self.ids[near[i]]), "similarity": float(similar[i]), "label": int(self.labels[near[i]])} for i in first]
        return float(1 / (1 + np.exp(-self.base - self.slope * vote))), evidence


def _logistic(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and base of the logistic curve through the labels, by Newton's method. A small penalty keeps
    the slope finite where votes tell the labels apart without fault."""
    x, at = np.stack([votes, np.ones(len(votes))], axis=1), np.zeros(2)
    penalty = np.array([1e-2, 1e-6])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-x @ at))
        step = np.linalg.solve((x.T * (chance * (1 - chance))) @ x + np.diag(penalty), x.T @ (labels - chance) - penalty * at)
        at = at + step
        if np.abs(step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])


def _scores(vocabulary: np.ndarray, halves: list[Examples]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in pieces(batches):
            text, words, counts = _counts(data, offsets)
            known, words = _known(vocabulary, words)
            bounds, counts = np.searchsorted(text[known], np.arange(len(batch) + 1)), counts[known]
            half = batch.column("half").to_numpy()
            found = [halves[1 - half[i]].score(words[a:b], counts[a:b]) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([x[0] for x in found], pa.float64()), pa.array([x[1] for x in found], EVIDENCE)],
                ["id", "score", "evidence"],
            )

    return run


def _half(i: str) -> Column:
    return F.pmod(F.xxhash64(i, F.lit("half")), F.lit(2)).cast("int")


def fit(examples: pa.Table, vocabulary: np.ndarray, idf: np.ndarray, k: int) -> list[Examples]:
    """The two halves of examples(id, half, label, words, counts), each with its own index."""
    halves = []
    for half in (0, 1):
        part = examples.filter(pa.array(examples.column("half").to_numpy() == half)).combine_chunks()
        lists = part.column("words").combine_chunks()
        text = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
        words = np.searchsorted(vocabulary, lists.flatten().to_numpy().view(np.uint64))
        counts = part.column("counts").combine_chunks().flatten().to_numpy()
        halves.append(Examples(part.column("id").to_numpy(), part.column("label").to_numpy(), text, words, counts, idf, k))
    return halves


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = 3_000, k: int = 15) -> DataFrame:
    """(doc_id, score, evidence) of every document, from labels(doc_id, label) with label 0 or 1.

    Learns from at most `examples` labelled documents, chosen by a hash of doc_id; the frequencies of their
    words come from all documents. The score, from 0 to 1, is the probability of label 1. Null and empty
    texts and those without any word of the examples have no neighbours: their score follows from the
    overall rate. Without toxic examples every score is 0. Rows of labels with nulls are ignored and
    repeated ones count once, as 1 if any says so. Of documents that share a doc_id the smallest text is
    the example, and each has a score of its own. Long texts count whole. An empty table gives no rows.
    """
    rows = texts(docs)
    chosen = labels.select(F.col("doc_id").cast("long").alias("id"), F.col("label").cast("int").alias("label")).dropna()
    chosen = chosen.groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(examples)
    chosen = F.broadcast(stored(chosen, "examples"))
    own = rows.join(chosen, "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    own = own.mapInArrow(_example_words, "id long, label int, words array<long>, counts array<int>")
    found = own.withColumn("half", _half("id")).orderBy("id").toArrow()
    vocabulary = np.unique(found.column("words").combine_chunks().flatten().to_numpy().view(np.uint64))
    if not len(vocabulary):
        return rows.select(doc_id(), F.lit(0.0).alias("score"), F.array().cast("array<struct<doc_id: long, similarity: double, label: int>>").alias("evidence"))
    counted = rows.select("text").mapInArrow(_frequencies(vocabulary), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    idf = np.zeros(len(vocabulary))
    idf[counted.column("word").to_numpy()] = np.log(1 + rows.count() / counted.column("n").to_numpy())
    scored = rows.select("id", _half("id").alias("half"), "text").mapInArrow(
        _scores(vocabulary, fit(found, vocabulary, idf, k)),
        "id long, score double, evidence array<struct<doc_id: long, similarity: double, label: int>>",
    )
    return scored.select(doc_id(), "score", "evidence")
