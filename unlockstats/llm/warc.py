"""Web archives (WARC 1.1) compressed with a dictionary of their own.

Each file begins with a skippable frame that holds a Zstandard dictionary built
from records of that file; every record follows as a frame of its own, so
readers can jump to a record and still profit from what all pages share.
Payloads that occur again are written once; the other records refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unlockstats.llm.files import stored, write_file
from unlockstats.llm.joins import broadcast_if_small
from unlockstats.llm.tokens import slices
from unlockstats.session import is_folder

DICTIONARY_FRAME = (0x184D2A5D).to_bytes(4, "little")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_id(page_id: int) -> str:
    """A UUID of version 8 that carries the page's id."""
    bits = page_id & (2**64 - 1)
    return f"<urn:uuid:{uuid.UUID(int=bits >> 16 << 80 | 8 << 76 | 2 << 62 | bits & 0xFFFF)}>"


def page_id(record: str) -> int:
    """The page's id in a record's id."""
    bits = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    value = bits >> 80 << 16 | bits & 0xFFFF
    return value - 2**64 if value >= 2**63 else value


def record(page: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the response, or a revisit that leaves out the payload of another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": record_id(page), "WARC-Date": date,
               "WARC-Target-URI": "".join((url or "about:blank").split()), "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": record_id(refers_to)}
    block = http + payload if refers_to is None else http
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def compress(records: list[bytes], dictionary_bytes: int = 32_768) -> bytes:
    """A file of these records; too few or too uniform records for a dictionary go without."""
    step = max(1, sum(map(len, records)) // (100 * dictionary_bytes))
    try:
        trained = zstandard.train_dictionary(dictionary_bytes, [r[:131_072] for r in records[::step]], k=200, d=8)
    except zstandard.ZstdError:
        compressor = zstandard.ZstdCompressor(level=3)
        return b"".join(map(compressor.compress, records))
    compressor = zstandard.ZstdCompressor(level=3, dict_data=trained)
    data = trained.as_bytes()
    return b"".join([DICTIONARY_FRAME, len(data).to_bytes(4, "little"), data, *map(compressor.compress, records)])


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record in a file."""
    dictionary = None
    if data[:4] == DICTIONARY_FRAME:
        end = 8 + int.from_bytes(data[4:8], "little")
        dictionary, data = zstandard.ZstdCompressionDict(data[8:end]), data[end:]
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(io.BytesIO(data), read_across_frames=True)
    lines = io.BufferedReader(reader, 1 << 20)
    while lines.readline():
        headers = {}
        while (line := lines.readline().decode().rstrip("\r\n")):
            name, _, value = line.partition(":")
            headers[name.lower()] = value.strip()
        yield headers, lines.read(int(headers["content-length"]))
        lines.read(4)


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0, file_bytes: int = 16 << 20) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``), in files of about ``file_bytes`` uncompressed.

    Null html is an empty payload.  Of equal payloads of at least
    ``least_bytes``, the page with the largest id is the response that the
    others refer to.  ``date`` is when the pages were fetched, as in
    2026-01-31T12:00:00Z.  Rows without an id are left out; an empty table
    writes no file.  A task that is repeated writes the same files again.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.where("page_id IS NOT NULL").select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"))
    repeated = pages.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    repeated = stored(repeated.where("n > 1").drop("n"), "repeated-payloads")
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to")
    records = pages.join(broadcast_if_small(repeated), "digest", "left").select("page_id", "url", "html", refers_to)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, files, waiting, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in slices(batches, "html"):
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                waiting.append(record(row[0], row[1], row[2].encode(), row[3], date))
                size += len(waiting[-1])
                if size >= file_bytes:
                    write_file(f"{folder}/{task:08d}-{files:08d}.warc.zst", compress(waiting))
                    files, waiting, size = files + 1, [], 0
        if waiting:
            write_file(f"{folder}/{task:08d}-{files:08d}.warc.zst", compress(waiting))
        yield pa.record_batch({"files": pa.array([files + bool(waiting)])})

    records.sortWithinPartitions("page_id").mapInArrow(write, "files bigint").agg(F.sum("files")).collect()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record: ``page_id``, ``url``, ``html``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Size and digest are those of the full payload; revisits have no ``html`` of
    their own.  A payload that does not match its digest raises an error.  A
    folder that does not exist, as an empty table leaves it, holds no records.
    """
    schema = ("page_id bigint, url string, html string, payload_bytes bigint, payload_digest string, "
              "record_type string, refers_to bigint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows: list[tuple] = []
                for headers, block in read_records(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = next(int(h.split(b":")[1]) for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:"))
                    digest, kind = headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"]
                    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"the payload of {headers['warc-record-id']} does not match its digest")
                    other = headers.get("warc-refers-to")
                    rows.append((page_id(headers["warc-record-id"]), headers["warc-target-uri"], payload.decode() if kind == "response" else None,
                                 size, digest, kind, page_id(other) if other else None))
                types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = [field.split()[0] for field in schema.split(", ")]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    if not is_folder(spark, folder):
        return spark.createDataFrame([], schema)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("content").mapInArrow(read, schema)
