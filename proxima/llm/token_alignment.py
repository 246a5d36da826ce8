"""Alignment of two tokenizers over the same texts, with corpus-wide counts of the token pairs.

The first tokenizer is a byte-level one, the second cuts texts into pieces with a marked space before
each word. Both always part a text before a single space between two words, so each different word
of a batch is encoded and aligned once, together with the space before it.

The pairs are counted in two passes. The first finds the linked pairs of each document. Their different
ones get a minimal perfect hash, and every task adds what it has found to a dense vector that the hash
indexes; a tree of sums makes one vector of these. The second pass aligns the documents again and looks
each pair up, where the key kept beside the count tells whether it is the right one.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxima.llm.hashing import pieces
from proxima.llm.perfect_hash import PerfectHash
from proxima.llm.work import doc_id, stored, texts

#: A pair's key is the first id times this plus the second.
SECOND = 1 << 32
#: Bytes of text whose words are told apart at once.
TEXT = 4 << 20
#: Bytes of words that are encoded in one call.
JOINED = 1 << 14
#: Pairs that a task holds before it hands its counts on, and most pairs in one lookup table (24 bytes
#: each), which all tasks get. Further pairs make further tables, each with a pass of its own.
HELD, TABLE = 1 << 21, 1 << 22
#: Places of a count vector in one row, and vectors that are summed at once.
BLOCK, FAN_IN = 1 << 16, 16

# Kinds of bytes: 1 for visible ASCII, 2 to 4 for the first byte of a character of so many bytes, 5 for its
# others. White space beyond ASCII begins with one of the bytes left out, so these never part words.
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x21:0x7F], _KINDS[0x80:0xC0], _KINDS[0xC3:0xE0] = 1, 5, 2
_KINDS[[0xE0, *range(0xE4, 0xF0)]], _KINDS[0xF0:0xF5] = 3, 4


class Tokenizers(NamedTuple):
    """Contents of the files of both tokenizers."""

    first: str
    second: bytes

    @classmethod
    def read(cls, first_file: str, second_file: str) -> Tokenizers:
        with open(first_file, encoding="utf-8") as first, open(second_file, "rb") as second:
            return cls(first.read(), second.read())


class Aligned(NamedTuple):
    """Different words in arrays of one value for each, but for the keys of all links, where word i has
    those from link_ends[i] to link_ends[i + 1]."""

    known: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    link_ends: np.ndarray
    links: np.ndarray
    groups: pa.Array


def _sum(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[ends])


def _different(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _joined(parts: pa.Array, ends: np.ndarray) -> pa.Array:
    """Neighbouring texts or bytes put together, without a copy."""
    _, offsets, data = parts.buffers()
    at = np.frombuffer(offsets, np.int64)[parts.offset : parts.offset + len(parts) + 1] if len(parts) else np.zeros(1, np.int64)
    return pa.Array.from_buffers(parts.type, len(ends) - 1, [None, pa.py_buffer(at[ends]), data or pa.py_buffer(b"")])


def _byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1 characters for
    themselves, the rest in order from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [i for i in range(256) if i not in plain]
    return {chr(i): i for i in plain} | {chr(256 + n): i for n, i in enumerate(rest)}


@lru_cache(1)
def _aligner(files: Tokenizers) -> Callable[[pa.Array], Aligned]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_str(files.first), SentencePieceProcessor(model_proto=files.second)
    a.encode_special_tokens = True
    code = _byte_level()
    names = (a.id_to_token(i) or "" for i in range(a.get_vocab_size()))
    a_bytes = pa.array([bytes(code[c] for c in x) if code.keys() >= set(x) else b"" for x in names], pa.large_binary())
    b_bytes = pa.array(
        [bytes([int(x[3:5], 16)]) if b.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(map(b.id_to_piece, range(b.get_piece_size())))],
        pa.large_binary(),
    )
    a_sizes, b_sizes = pc.binary_length(a_bytes).to_numpy(), pc.binary_length(b_bytes).to_numpy()

    def encode_joined(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the first tokenizer and how many each word has. Words that it parts from their neighbours
        anyway go through few calls."""
        _, offsets, data = words.buffers()
        ends = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
        opens, closes = _edges(np.frombuffer(data, np.uint8)) if len(words) else np.zeros((2, 0), bool)
        apart = opens[np.minimum(ends[:-1] + 1, len(opens) - 1)] & closes[ends[1:] - 1] & (np.diff(ends) > 1)
        joined, single = words.filter(pa.array(apart)), words.filter(pa.array(~apart))
        size = pc.binary_length(joined).to_numpy()
        chunks = np.flatnonzero(np.diff(np.cumsum(size) // JOINED, prepend=-1))
        texts_ = _joined(joined, np.append(chunks, len(joined))).cast(pa.large_string()).to_pylist()
        found = [np.array(x.ids, np.int64) for x in a.encode_batch_fast(texts_, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.int64), *found])
        of_word = np.flatnonzero(apart)[np.searchsorted(np.cumsum(size), np.cumsum(a_sizes[ids]))]
        others = [x.ids for x in a.encode_batch_fast(single.cast(pa.large_string()).to_pylist(), add_special_tokens=False)]
        of_word = np.concatenate([of_word, np.repeat(np.flatnonzero(~apart), [len(x) for x in others])])
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(others), np.int64)])
        return ids[np.argsort(of_word, kind="stable")], np.bincount(of_word, minlength=len(words))

    def encode_each(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = b.encode([x[1:] for x in words.cast(pa.large_string()).to_pylist()], num_threads=1)
        n = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.int64, n.sum()), n

    def same(ids: np.ndarray, n: np.ndarray, table: pa.Array, words: pa.Array) -> np.ndarray:
        """Whether the tokens of a word together are the word."""
        return pc.equal(_joined(table.take(pa.array(ids)), np.concatenate([[0], np.cumsum(n)])), words).to_numpy(zero_copy_only=False)

    def align(words: pa.Array) -> Aligned:
        (a_ids, n_a), (b_ids, n_b) = encode_joined(words), encode_each(words)
        known = same(a_ids, n_a, a_bytes, words) & same(b_ids, n_b, b_bytes, words)
        # From here on the words that both give back stand one after the other.
        a_in, b_in = np.repeat(known, n_a), np.repeat(known, n_b)
        a_ids, b_ids, n_a, n_b = a_ids[a_in], b_ids[b_in], n_a * known, n_b * known
        a_ends, b_ends = np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids])
        word_ends = np.cumsum(pc.binary_length(words).to_numpy() * known)
        # Between two neighbouring ends lies one token of each side, and each overlap has one such place.
        at = np.zeros(a_ends[-1] + 1 if len(a_ends) else 0, np.uint8)
        at[a_ends] = 1
        at[b_ends] += 1
        ends, cuts = np.flatnonzero(at), np.flatnonzero(at == 2)
        links = a_ids[np.searchsorted(a_ends, ends)] * SECOND + b_ids[np.searchsorted(b_ends, ends)]
        upto = lambda x: np.concatenate([[0], np.searchsorted(x, word_ends, "right")])
        return Aligned(known, n_a, n_b, np.diff(upto(cuts)), upto(ends), links, _group_texts(a_ids, b_ids, a_ends, b_ends, cuts, n_a + n_b))

    return align


def _group_texts(a_ids, b_ids, a_ends, b_ends, cuts, n_tokens) -> pa.Array:
    """`a1,a2|b1;` for each group of each word."""
    a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
    a_at = np.arange(len(a_ids)) + np.searchsorted(b_group, a_group)
    b_at = np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, "right")
    ids, after = np.zeros(len(a_at) + len(b_at), np.int64), np.zeros(len(a_at) + len(b_at), np.int64)
    ids[a_at], ids[b_at] = a_ids, b_ids
    after[a_at[np.diff(a_group, append=-1) != 0]] = 1
    after[b_at[np.diff(b_group, append=-1) != 0]] = 2
    marks = pa.array([",", "|", ";"], pa.large_string()).take(pa.array(after))
    parts = pc.binary_join_element_wise(pa.array(ids).cast(pa.large_string()), marks, pa.scalar("", pa.large_string()))
    return _joined(parts, np.concatenate([[0], np.cumsum(n_tokens)]))


def _edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a byte begins, and whether it ends, a character that is certainly no white space."""
    kind = _KINDS[data]
    back = lambda n: np.concatenate([np.zeros(min(n, len(kind)), np.uint8), kind[:-n]])
    more, before, third, fourth = kind == 5, back(1), back(2), back(3)
    ends = (kind == 1) | more & ((before == 2) | (before == 5) & ((third == 3) | (third == 5) & (fourth == 4)))
    return (kind > 0) & (kind < 5), ends


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts with the space before each, and their offsets by text. Where it is not
    certain that both tokenizers part a text, a word goes on."""
    data = np.insert(data, offsets[:-1], 32)
    starts = offsets + np.arange(len(offsets))
    opens, closes = _edges(data)
    parted = data == 32
    parted[1:] &= closes[:-1]
    parted[:-1] &= opens[1:]
    parted[-1:] = False
    parted[starts[:-1]] = True
    first = np.flatnonzero(parted)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(np.append(first, len(data))), pa.py_buffer(data)])
    return words.dictionary_encode(), np.searchsorted(first, starts)


def _aligned(files: Tokenizers, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Each piece of the batches with its aligned words, the words of its texts, and whether a text has
    tokens."""
    align = _aligner(files)
    for batch, data, offsets in pieces(batches, size=TEXT):
        words, ends = _words(data, offsets)
        found, order = align(words.dictionary), words.indices.to_numpy().astype(np.int64)
        yield batch, found, order, ends, (np.diff(offsets) > 0) & (_sum(~found.known[order], ends) == 0)


def _pairs(files: Tokenizers) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(pair, n_docs) of what a task has read, where a pair may come more than once."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _, found, order, ends, has_tokens in _aligned(files, batches):
            n_words = len(found.known)
            doc = np.repeat(np.arange(len(has_tokens)), np.diff(ends))
            doc, word = np.divmod(_different((doc * n_words + order)[has_tokens[doc]]), n_words)
            pairs, code = np.unique(found.links, return_inverse=True)
            n = np.diff(found.link_ends)[word]
            link = np.arange(n.sum()) + np.repeat(found.link_ends[word] - np.cumsum(n) + n, n)
            once = _different(np.repeat(doc, n) * len(pairs) + code[link]) % max(1, len(pairs))
            new = np.bincount(once, minlength=len(pairs))
            held, at = np.unique(np.concatenate([held, pairs[new > 0]]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, new[new > 0]]), len(held)).astype(np.int64)
            if len(held) > HELD:
                yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], ["pair", "n_docs"])
                held, counts = held[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts)], ["pair", "n_docs"])

    return run


def _hash_table(rows: pd.DataFrame) -> pd.DataFrame:
    keys = rows["pair"].to_numpy()
    hashed = PerfectHash.of(keys)
    by_place = np.empty_like(keys)
    by_place[hashed.places(keys)] = keys
    return pd.DataFrame({"words": [hashed.words.tobytes()], "sizes": [hashed.sizes.tobytes()], "keys": [by_place.tobytes()]})


def _vectors(table: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's counts as blocks of a dense vector."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, keys = table.value
        total = np.zeros(len(keys), np.int64)
        for batch in batches:
            np.add.at(total, hashed.places(batch.column("pair").to_numpy()), batch.column("n_docs").to_numpy())
        task = TaskContext.get().partitionId()
        for at in range(0, len(total), BLOCK):
            values = [at // BLOCK], [task], [total[at : at + BLOCK].tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in values], ["block", "task", "counts"])

    return run


def _add(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, np.int64) for x in rows["counts"])
    return pd.DataFrame({"block": rows["block"][:1], "task": rows["task"][:1] // FAN_IN, "counts": [total.tobytes()]})


def _count_tables(rows: DataFrame, files: Tokenizers) -> Iterator[tuple[PerfectHash, np.ndarray, np.ndarray]]:
    """Lookup tables: a hash, and by its places the pairs and how many documents hold each. A first id
    has all its pairs in one table."""
    spark = rows.sparkSession
    held = stored(rows.mapInArrow(_pairs(files), "pair long, n_docs long"), "token-pairs")
    first = F.shiftright("pair", 32)
    different = stored(held.select("pair").distinct(), "different-pairs")
    # One row for each id of a vocabulary at most.
    sizes = sorted(different.groupBy(first.alias("id")).count().collect())
    ranges, size = [], TABLE
    for i, n in sizes:
        if size + n > TABLE:
            ranges.append([i, i])
            size = 0
        ranges[-1][1], size = i, size + n
    for low, high in ranges:
        inside = first.between(low, high)
        words, table_sizes, keys = different.where(inside).groupBy(F.lit("all")).applyInPandas(_hash_table, "words binary, sizes binary, keys binary").first()
        hashed = PerfectHash(np.frombuffer(words, np.uint64), np.frombuffer(table_sizes, np.int64))
        pairs = np.frombuffer(keys, np.int64)
        mine = held.where(inside)
        kind, vectors = "block long, task long, counts binary", None
        vectors, tasks = mine.mapInArrow(_vectors(spark.sparkContext.broadcast((hashed, pairs))), kind), mine.rdd.getNumPartitions()
        while tasks > 1:
            vectors = vectors.groupBy("block", F.floor(F.col("task") / FAN_IN).alias("next")).applyInPandas(_add, kind)
            tasks = -(-tasks // FAN_IN)
        counts = b"".join(row.counts for row in sorted(vectors.collect()))
        yield hashed, pairs, np.frombuffer(counts, np.int64)


RESULT = "id long, text string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _looked_up(files: Tokenizers, table: Broadcast | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds a table's counts to n_best and count_sum."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, pairs, counts = table.value
        highest = np.zeros(int(pairs.max(initial=0) >> 32) + 1, np.int64)
        np.maximum.at(highest, pairs >> 32, counts)
        for batch, found, order, ends, has_tokens in _aligned(files, batches):
            links, code = np.unique(found.links, return_inverse=True)
            at = hashed.places(links)
            there = at >= 0
            there[there] = pairs[at[there]] == links[there]
            n = np.where(there, counts[at], 0) if len(counts) else np.zeros(len(links), np.int64)
            best = there.copy()
            best[there] = n[there] == highest[links[there] >> 32]
            of_docs = lambda of_words: _sum(of_words[order], ends) * has_tokens
            of_links = lambda x: of_docs(_sum(x[code], found.link_ends))
            texts_ = _joined(found.groups.take(pa.array(order)), ends)
            columns = [of_docs(x) for x in (found.n_a, found.n_b, found.n_groups, np.diff(found.link_ends))]
            columns += [batch.column("n_best").to_numpy() + of_links(best), batch.column("count_sum").to_numpy() + of_links(n)]
            groups = pc.if_else(pa.array(has_tokens), pc.utf8_slice_codeunits(texts_, 0, -1), pa.scalar("", pa.large_string()))
            names = ["id", "text", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text"), *map(pa.array, columns), groups.cast(pa.string())], names)

    return run


def align_tokenizers(docs: DataFrame, files: Tokenizers) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every document.

    Each text is encoded with a space before it. A group ends where tokens of both sides end; `groups`
    lists them as `a1,a2|b1;a3|b2,b3`. Two tokens are linked where their bytes overlap. A pair of ids
    counts in as many documents as hold it linked: count_sum adds this up over all links of a document,
    and n_best counts the links whose pair is the most frequent of its first id, or one of these.

    Texts that are null or empty, or that either side does not give back byte by byte, have no tokens and
    zeros. Rows that share a doc_id, or have none, are documents of their own. Texts of any length are
    taken whole, other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = texts(docs).select("id", "text")
    empty = PerfectHash.of(np.zeros(0, np.int64)), np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = rows.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    tables = list(_count_tables(rows, files)) or [empty]
    for i, table in enumerate(tables):
        found = (stored(found, "token-counts") if i else found).mapInArrow(_looked_up(files, spark.sparkContext.broadcast(table)), RESULT)
    return found.select(doc_id(), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
