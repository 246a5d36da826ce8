"""Web pages as WARC records in ZIP packages (the WACZ layout), written and read by Spark tasks.

A package stores archive/data.warc.gz, one gzip member per record, and indexes/index.cdxj with each
record's place in it. Neither is compressed again, so a reader takes single records by range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proxima.llm.work import LOWEST, stored
from proxima.llm.zip_reader import data_start, members

WARC, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Bytes of neighbouring records that are fetched by one read.
READ = 1 << 23
RECORD_SCHEMA = "id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int, url: str, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    digest = _digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        head["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 1, mtime=0), digest


def _packages(folder: str, date: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A repeated task writes a package of its own; only the one in the returned row is read.
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.wacz"
        index, at = [], 0
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            with package.open(WARC, "w", force_zip64=True) as archive:
                for batch in batches:
                    for page, url, html, refers_to in zip(*(batch.column(c) for c in ("id", "url", "html", "refers_to"))):
                        page, address = page.as_py(), "%20".join((url.as_py() or f"urn:page:{page.as_py()}").split())
                        record, digest = _record(page, address, html.as_py().encode(), refers_to.as_py(), date)
                        archive.write(record)
                        place = {"url": address, "digest": f"sha1:{digest}", "offset": at, "length": len(record), "filename": "data.warc.gz"}
                        index.append(f"{address} {date} {json.dumps(place)}\n")
                        at += len(record)
            with package.open(INDEX, "w", force_zip64=True) as lines:
                lines.write("".join(sorted(index)).encode())
        yield pa.RecordBatch.from_pydict({"package": [f"{folder}/{name}"], "n_records": [len(index)]})

    return run


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages(page_id, url, html) to packages in folder, a URI that every executor reaches;
    return (package, n_records).

    Of the records with equal payloads of least_bytes or more, the one with the largest page_id is
    a response and the others, if smaller, revisit it. Null html is an empty payload, a null page_id
    counts as the smallest, and white space in a URL becomes %20.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(
        F.coalesce(F.col("page_id").cast("long"), F.lit(LOWEST)).alias("id"), F.col("url").cast("string").alias("url"), html.alias("html")
    ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    small = stored(rows.where(F.octet_length("html") >= least_bytes).select("id", "digest"), "payloads")
    last = small.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("first")).where("first < refers_to")
    revisits = small.join(stored(last.drop("first"), "repeated-payloads"), "digest").where("id < refers_to").distinct()
    rows = rows.join(stored(revisits, "revisits"), ["id", "digest"], "left").select("id", "url", "html", "refers_to")
    return stored(rows.mapInArrow(_packages(folder, date), "package string, n_records long"), "packages")


def _parsed(raw: bytes) -> dict:
    head, _, rest = zlib.decompress(raw, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    full = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if full and _digest(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").rstrip(">"))
    length = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
    return {
        "id": number("WARC-Record-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "refers_to": None if full else number("WARC-Refers-To"),
        "payload_digest": digest,
        "payload_bytes": length,
        "payload": payload if full else None,
    }


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        + [("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )
    for batch in batches:
        for uri in batch.column("package").to_pylist():
            store, path = fs.FileSystem.from_uri(uri)
            with store.open_input_file(path) as file:
                found = members(file, file.size())
                file.seek(data_start(file, found[INDEX]))
                lines = file.read(found[INDEX].size).decode().splitlines()
                places = sorted((x["offset"], x["length"]) for x in (json.loads(line.split(" ", 2)[2]) for line in lines))
                start = data_start(file, found[WARC])
                held: list[tuple[int, int]] = []
                for place in [*places, None]:
                    if held and (place is None or place[0] + place[1] - held[0][0] > READ):
                        file.seek(start + held[0][0])
                        data = file.read(held[-1][0] + held[-1][1] - held[0][0])
                        yield pa.RecordBatch.from_pylist([_parsed(data[a - held[0][0] : a - held[0][0] + n]) for a, n in held], schema)
                        held = []
                    held.append(place)


def read_archives(packages: DataFrame) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload) of every
    record in packages(package), read by range. A revisit has no payload of its own; its digest and
    length are those of the full payload."""
    tasks = packages.sparkSession.sparkContext.defaultParallelism * 4
    found = packages.select("package").repartition(tasks, "package").mapInArrow(_records, RECORD_SCHEMA)
    page = lambda name: F.when(F.col(name) != LOWEST, F.col(name))
    return found.select(page("id").alias("page_id"), "url", "record_type", page("refers_to").alias("refers_to"), "payload_digest", "payload_bytes", "payload")
