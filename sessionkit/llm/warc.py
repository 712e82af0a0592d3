"""Dictionary-compressed WARC archives.

Each archive starts with a skippable Zstandard frame that holds a dictionary
built from its own first records; every record is a frame of its own, so single
records can be read without what comes before them. Pages repeat much of their
markup, which the dictionary saves in each record.

Archives are written by Spark tasks, one per partition. A task's archive only
counts if the task ends well: the list of archives is a result of the job, and
what a lost or repeated attempt has left is never read. Any file system that
both Spark and pyarrow reach by the same URI will do.
"""

from __future__ import annotations

import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionkit.config import work_dir
from sessionkit.llm.exact_dedup import resolve_copies
from sessionkit.llm.storage import stored
from sessionkit.llm.text import whole_text

_DICTIONARY_FRAME = 0x184D2A5D
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = "record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, payload binary"


def record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if it refers to another."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if refers_to else payload
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:record:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": refers_to and f"<urn:record:{refers_to}>",
        "WARC-Profile": refers_to and _SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the samples' own beginnings where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:size] or b"WARC/1.1\r\n", dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(out, records: Iterator[bytes], dictionary_bytes: int = 32_768, sample_bytes: int = 2_000_000) -> int:
    """Writes the records to a binary file and returns their number. The
    dictionary is built from the first ``sample_bytes`` of them."""
    first, size = [], 0
    for data in records:
        first.append(data)
        size += len(data)
        if size >= sample_bytes:
            break
    dictionary = build_dictionary(first, dictionary_bytes)
    content = dictionary.as_bytes()
    out.write(struct.pack("<II", _DICTIONARY_FRAME, len(content)) + content)
    compressor, n = zstandard.ZstdCompressor(level=3, dict_data=dictionary), 0
    for part in (first, records):
        for data in part:
            out.write(compressor.compress(data))
            n += 1
    return n


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != _DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(source.read(size)))
    stream = io.BufferedReader(decompressor.stream_reader(source, read_across_frames=True), 1 << 18)
    while stream.readline():
        lines = iter(lambda: stream.readline().rstrip(b"\r\n").decode(), "")
        head = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)}
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        yield head, block


def archive_pages(
    pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html", least_revisit: int = 100, date: str | None = None
) -> DataFrame:
    """Archives every row of ``pages`` and returns the archives: ``path`` and ``records``.

    Of equal payloads of at least ``least_revisit`` bytes, the one with the
    smallest id is stored and the others refer to it. NULL payload counts as
    empty, a NULL url is left out, a NULL id is written as ``null``. Repeated
    rows give repeated records. An empty table gives no archives. ``date`` is
    the capture time, by default the time of the call.
    """
    folder = work_dir(pages.sparkSession, "corpus", f"warc-{uuid.uuid4().hex}")
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = whole_text(payload)
    rows = resolve_copies(pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), body.alias("body")), "id", "body", keep_largest=False)
    refers = F.when(~F.col("kept") & (F.octet_length("doc.body") >= least_revisit), F.coalesce(F.col("keep_id").cast("string"), F.lit("null")))
    records = rows.select(
        F.coalesce(F.col("doc.id").cast("string"), F.lit("null")).alias("id"), "doc.url", "doc.body", F.col("text_sha256").alias("digest"), refers.alias("refers_to")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        data = (record(r.id, r.url, r.body.encode(), r.digest, r.refers_to, date) for batch in batches for r in batch.itertuples())
        first = next(data, None)
        if first is None:
            return
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base)
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.zst"
        with system.open_output_stream(f"{base}/{name}") as out:
            n = write_archive(out, (x for part in ([first], data) for x in part))
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [n]})

    return stored(records.mapInPandas(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives in column ``path``, see ``READ_SCHEMA``.
    Size and digest are those of the full payload, which a revisit lacks."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain = lambda uri: uri and uri[len("<urn:record:") : -1]
        for batch in batches:
            for path in batch["path"]:
                system, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with system.open_input_stream(name) as source:
                    for head, block in read_archive(source):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        kind = head["warc-type"]
                        rows.append((
                            plain(head["warc-record-id"]), kind, plain(head.get("warc-refers-to")), head.get("warc-target-uri"), length,
                            head["warc-payload-digest"].removeprefix("sha256:"), payload if kind == "response" else None,
                        ))
                        size += len(block)
                        if size > 16_000_000:
                            yield pd.DataFrame(rows, columns=columns)
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns)

    columns = [field.split()[0] for field in READ_SCHEMA.split(", ")]
    # With a given number of partitions Spark does not merge these few small rows into one task.
    return archives.repartition(max(1, archives.count()), "path").mapInPandas(read, READ_SCHEMA)
