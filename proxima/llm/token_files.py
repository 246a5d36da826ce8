"""Token ids in byte planes: a compact table of chunks that keeps the order of the documents.

A row is a chunk of whole documents. Its ids are cut into blocks of BLOCK; a block's four bytes per
id are transposed into planes, so that like bytes stand together, and each plane is compressed with
zstandard by itself. The other columns are the chunk index: a reader finds a document's chunk from
them without touching a plane. Being a Parquet table, the format can be written and read wherever
Spark can, and a lost task leaves nothing behind.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from proxima.llm.hashing import pieces
from proxima.llm.work import doc_id, texts

BLOCK = 1 << 16
CHUNK = 4 * BLOCK
#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 500_000
#: Bytes of text whose words are told apart at once.
TEXT = 4 << 20

CHUNK_SCHEMA = "part int, chunk int, n_ids long, docs array<long>, lengths array<long>, planes array<binary>"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """The compressed planes of unsigned 32-bit ids, four for each block."""
    pack = zstandard.ZstdCompressor(level=1).compress
    blocks = (ids[i : i + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4) for i in range(0, len(ids), BLOCK))
    return [pack(np.ascontiguousarray(block[:, plane]).tobytes()) for block in blocks for plane in range(4)]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids behind to_planes()."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows = [np.frombuffer(unpack(plane), np.uint8) for plane in planes]
    blocks = [np.stack(rows[i : i + 4], axis=1).ravel().view("<u4") for i in range(0, len(rows), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


@lru_cache(1)
def _encoder(vocabulary: str) -> Callable[[pa.Array], list[bytes]]:
    """Encodes texts word by word. White space always separates tokens of these vocabularies, so a
    word's ids do not depend on its neighbours and are computed once. Later tasks of a Python worker
    go on with the words that it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    known: dict[str, bytes] = {}
    # Where a vocabulary marks the last token of a word, many words can go through one call.
    suffix = json.loads(vocabulary)["model"].get("end_of_word_suffix")
    last = np.zeros(tokenizer.get_vocab_size(), bool)
    if suffix:
        last[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True

    def encode_each(some: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in tokenizer.encode_batch_fast(some, add_special_tokens=False)]

    def encode_letters(some: list[str]) -> list[bytes]:
        """Words of letters only, each of which has at least one last token."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(last[ids]) + 4).tolist()
        if len(ends) != len(some):
            return encode_each(some)
        data = ids.tobytes()
        return [data[i:k] for i, k in zip([0, *ends], ends)]

    def learn(new: list[str]) -> None:
        stems = [word.rstrip(".,") for word in new]
        tails = list({word[len(stem) :] for word, stem in zip(new, stems)})
        alone = dict(zip(tails, encode_each(tails)))
        # Tails that the vocabulary splits from the word before them, so "end." shares the work of "end".
        joined = dict(zip(tails, encode_each(["ab" + tail for tail in tails])))
        apart = {tail for tail in tails if joined[tail] == joined.get("", encode_each(["ab"])[0]) + alone[tail]}
        # Normalised, some letters end in a mark, which a tail would join.
        whole = lambda stem: stem.isalpha() and (stem.isascii() or unicodedata.normalize("NFC", stem).lower().isalpha())
        letters = list({stem for word, stem in zip(new, stems) if word[len(stem) :] in apart and whole(stem)})
        found: dict[str, bytes] = {}
        for at in range(0, len(letters), 4096):
            some = letters[at : at + 4096]
            found.update(zip(some, encode_letters(some)))
        others = []
        for word, stem in zip(new, stems):
            tail = word[len(stem) :]
            if stem in found and tail in apart:
                known[word] = found[stem] + alone[tail]
            else:
                others.append(word)
        known.update(zip(others, encode_each(others)))

    def encode(texts_: pa.Array) -> list[bytes]:
        split = pc.ascii_split_whitespace(texts_)
        coded = split.flatten().dictionary_encode()
        every = coded.dictionary.to_pylist()
        new = [word for word in every if word not in known]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = every
        if new:
            learn(new)
        found = [known[word] for word in every]
        # The ids of all words in a row, then those of each text as a slice.
        places = np.cumsum([0, *map(len, found)])
        sizes, order = np.diff(places) // 4, coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[order])])
        ids = np.frombuffer(b"".join(found), "<u4")
        data = ids[np.arange(ends[-1]) + np.repeat(places[order] // 4 - ends[:-1], sizes[order])].tobytes()
        bounds = (4 * ends[split.offsets.to_numpy()]).tolist()
        return [data[i:k] for i, k in zip(bounds, bounds[1:])]

    return encode


def _chunks(vocabulary: str, end_id: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = _encoder(vocabulary), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        docs: list[int] = []
        parts: list[bytes] = []
        size = 0

        def chunk() -> pa.RecordBatch:
            row = {
                "part": part,
                "chunk": number,
                "n_ids": size,
                "docs": docs,
                "lengths": [len(x) // 4 for x in parts],
                "planes": to_planes(np.frombuffer(b"".join(parts), "<u4")),
            }
            return pa.RecordBatch.from_pylist([row], schema)

        longs = pa.list_(pa.int64())
        schema = pa.schema(
            [("part", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()), ("docs", longs), ("lengths", longs), ("planes", pa.list_(pa.binary()))]
        )
        for batch, _, _ in pieces(batches, size=TEXT):
            for doc, ids in zip(batch.column("id").to_pylist(), encode(batch.column("text"))):
                docs.append(doc)
                parts.append(ids + end)
                size += len(parts[-1]) // 4
                if size >= CHUNK:
                    yield chunk()
                    docs, parts, size, number = [], [], 0, number + 1
        if docs:
            yield chunk()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode every text, with end_id after it, and write the ids in ascending order of doc_id. A
    null text is an empty one, a null doc_id comes first."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    rows = texts(docs).select("id", "text").repartitionByRange("id").sortWithinPartitions("id", "text")
    rows.mapInArrow(_chunks(vocabulary, end_id), CHUNK_SCHEMA).write.option("compression", "none").parquet(path)


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            docs, lengths, start, planes = (batch.column(c)[row] for c in ("docs", "lengths", "start", "planes"))
            ids = from_planes(planes.as_py()).tobytes()
            sizes = lengths.values.to_numpy()
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    docs.values,
                    pa.array(start.as_py() + ends - sizes),
                    lengths.values,
                    pa.array([ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist())], pa.binary()),
                ],
                ["id", "start", "n_tokens", "ids"],
            )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document: the number of ids before it, of its own
    ids, and these as little-endian unsigned 32-bit integers."""
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    before = F.sum("n_ids").over
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = parts.select("part", (before(Window.orderBy("part")) - F.col("n_ids")).alias("first"))
    index = chunks.select("part", "chunk", "n_ids").withColumn(
        "inside", before(Window.partitionBy("part").orderBy("chunk")) - F.col("n_ids")
    )
    index = index.join(parts, "part").select("part", "chunk", (F.col("first") + F.col("inside")).alias("start"))
    found = chunks.join(index, ["part", "chunk"]).mapInArrow(_documents, "id long, start long, n_tokens long, ids binary")
    return found.select(doc_id(), "start", "n_tokens", "ids")
