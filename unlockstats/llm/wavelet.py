"""Token ids as wavelet matrices: one compressed, searchable file per shard of documents.

A wavelet matrix stores a sequence of ids bit by bit, highest bit first.  Each
level holds one bit per id and then reorders the ids: zeros first, ones after,
each in their old order.  With the number of ones before a position (rank) and
the position of the n-th bit of a kind (select), an id can be read at a
position, counted in a range or found without unpacking the sequence.

File: magic, a length, a JSON header (ids, levels, the zeros of each level, the
place and size of every block), then zstandard frames: the documents' ids and
ends, and each level's bits in blocks of ``BLOCK`` positions.  Counts of ones
before each block stand in the header, so an access unpacks one block a level.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unlockstats.llm.files import write_file
from unlockstats.llm.joins import broadcast_if_small
from unlockstats.llm.tokens import encoder, slices
from unlockstats.session import is_folder

MAGIC = b"WVLT\x01\0\0\0"
BLOCK = 1 << 16


def pack(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """The file for documents of these lengths, whose ids stand in a row."""
    compress = zstandard.ZstdCompressor(level=1).compress
    levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    frames = [compress(doc_ids.astype("<i8").tobytes()), compress(np.cumsum(lengths).astype("<i8").tobytes())]
    if levels <= 16:
        ids = ids.astype(np.uint16)
    zeros, ones = [], []
    for level in range(levels):
        bits = (ids >> (levels - 1 - level) & 1).astype(bool)
        before = 0
        for start in range(0, len(ids), BLOCK):
            block = bits[start : start + BLOCK]
            frames.append(compress(np.packbits(block).tobytes()))
            ones.append(before)
            before += int(np.count_nonzero(block))
        zeros.append(len(ids) - before)
        ids = np.concatenate([ids[~bits], ids[bits]])
    header = json.dumps({
        "ids": len(ids), "documents": len(doc_ids), "levels": levels, "zeros": zeros, "ones": ones,
        "frames": [len(f) for f in frames],
    }).encode()
    return b"".join([MAGIC, len(header).to_bytes(8, "little"), header, *frames])


class WaveletFile:
    """Reads one file: whole, or at single positions and for single ids."""

    def __init__(self, data: bytes) -> None:
        if data[: len(MAGIC)] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        start = len(MAGIC) + 8
        size = int.from_bytes(data[len(MAGIC) : start], "little")
        header = json.loads(data[start : start + size])
        self.data, self.size, self.levels, self.zeros = data, header["ids"], header["levels"], header["zeros"]
        self._ends = start + size + np.cumsum([0, *header["frames"]])
        self._blocks = -(-self.size // BLOCK)
        self._ones = header["ones"]
        self.doc_ids = np.frombuffer(self._frame(0), "<i8")
        self.doc_ends = np.frombuffer(self._frame(1), "<i8")
        self._bits = lru_cache(maxsize=64)(self._read_bits)

    def _frame(self, k: int) -> bytes:
        return zstandard.ZstdDecompressor().decompress(self.data[self._ends[k] : self._ends[k + 1]])

    def _read_bits(self, level: int, block: int) -> np.ndarray:
        count = min(BLOCK, self.size - block * BLOCK)
        packed = np.frombuffer(self._frame(2 + level * self._blocks + block), np.uint8)
        return np.unpackbits(packed, count=count).astype(bool)

    def rank(self, level: int, position: int) -> int:
        """Ones of a level before a position."""
        block, rest = divmod(position, BLOCK)
        if block == self._blocks:
            return self.size - self.zeros[level]
        return self._ones[level * self._blocks + block] + int(np.count_nonzero(self._bits(level, block)[:rest]))

    def select(self, level: int, bit: int, n: int) -> int:
        """Position of a level's n-th (from 0) one or zero."""
        low, high = 0, self._blocks - 1
        first = lambda b: self._ones[level * self._blocks + b] if bit else b * BLOCK - self._ones[level * self._blocks + b]
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if first(middle) <= n else (low, middle - 1)
        return low * BLOCK + int(np.flatnonzero(self._bits(level, low) == bool(bit))[n - first(low)])

    def access(self, position: int) -> int:
        """The id at a position."""
        value = 0
        for level in range(self.levels):
            bit = int(self._bits(level, position // BLOCK)[position % BLOCK])
            ones = self.rank(level, position)
            position = self.zeros[level] + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences between two positions lie after the last level."""
        if token >> self.levels:
            return 0, 0
        for level in range(self.levels):
            ones = self.rank(level, start), self.rank(level, end)
            if token >> (self.levels - 1 - level) & 1:
                start, end = self.zeros[level] + ones[0], self.zeros[level] + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of an id between two positions."""
        low, high = self._range(token, start, self.size if end is None else end)
        return high - low

    def occurrences(self, token: int) -> Iterator[int]:
        """Positions of an id, in ascending order."""
        for position in range(*self._range(token, 0, self.size)):
            for level in reversed(range(self.levels)):
                bit = token >> (self.levels - 1 - level) & 1
                position = self.select(level, bit, position - self.zeros[level] if bit else position)
            yield position

    def all_ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last level to the first."""
        ids = np.zeros(self.size, np.uint32)
        for level in reversed(range(self.levels)):
            bits = np.concatenate([self._read_bits(level, b) for b in range(self._blocks)] or [np.zeros(0, bool)])
            merged = np.empty_like(ids)
            merged[~bits] = ids[: self.zeros[level]]
            merged[bits] = ids[self.zeros[level] :] | np.uint32(1 << (self.levels - 1 - level))
            ids = merged
        return ids


def write_token_files(
    documents: DataFrame, tokenizer: str, folder: str, end_id: int = 2, file_ids: int = 2_000_000
) -> None:
    """Write the ids of all ``documents`` (``doc_id``, ``text``), each followed by ``end_id``.

    Documents are dealt out by ranges of ``doc_id`` and written in ascending
    order, in files of about ``file_ids`` ids, whose names sort in that order.
    Null and empty texts are the end id alone; rows without an id are left out.  A task that is repeated writes
    the same files again.  An empty table writes none.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        task, written = TaskContext.get().partitionId(), 0
        docs: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def flush() -> None:
            all_ids = np.concatenate(ids)
            data = pack(np.concatenate(docs), np.concatenate(lengths), all_ids)
            write_file(f"{folder}/{task:08d}-{written:08d}-{len(all_ids)}.wavelet", data)

        for batch in slices(batches, "text"):
            flat, counts = encode(batch.column("text"))
            ids.append(np.insert(flat, np.cumsum(counts), end_id))
            docs.append(batch.column("doc_id").to_numpy(zero_copy_only=False))
            lengths.append(counts + 1)
            if sum(map(len, ids)) >= file_ids:
                flush()
                docs, lengths, ids, written = [], [], [], written + 1
        if docs:
            flush()
            written += 1
        yield pa.record_batch({"files": pa.array([written])})

    ordered = documents.select("doc_id", "text").where("doc_id IS NOT NULL").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, "files bigint").agg(F.sum("files")).collect()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """A row per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.  A folder that does not
    exist, as an empty table leaves it, holds no documents.
    """
    if not is_folder(spark, folder):
        return spark.createDataFrame([], "doc_id bigint, start bigint, ids binary")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.wavelet").load(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                file = WaveletFile(content.as_py())
                ids = file.all_ids().astype("<u4")
                starts = np.concatenate([[0], file.doc_ends[:-1]]).astype(np.int64)
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(starts),
                    [None, pa.py_buffer((np.append(starts, file.size) * 4).astype(np.int64)), pa.py_buffer(ids)])
                for k in range(0, len(starts), 1000):
                    yield pa.record_batch({
                        "file": pa.array([path] * len(starts[k : k + 1000])), "doc_id": pa.array(file.doc_ids[k : k + 1000]),
                        "file_start": pa.array(starts[k : k + 1000]), "ids": data[k : k + 1000].cast(pa.binary())})

    # One small row per file, whose name ends in its number of ids, so the running total is a small job.
    size = F.regexp_extract("file", r"-(\d+)\.wavelet$", 1).cast("bigint")
    before = F.sum(size).over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    sizes = files.select(F.col("path").alias("file")).select("file", F.coalesce(before, F.lit(0)).alias("before"))
    documents = files.select("path", "content").mapInArrow(read, "file string, doc_id bigint, file_start bigint, ids binary")
    joined = documents.join(broadcast_if_small(sizes), "file")
    return joined.select("doc_id", (F.col("before") + F.col("file_start")).alias("start"), "ids")
