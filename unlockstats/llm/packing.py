"""Packs the token ids of documents into training windows of fixed capacity.

A document longer than a window fills whole windows of its own; what remains
of it, always shorter than a window, is balanced with the remainders of other
documents by Karmarkar-Karp differencing.  Partial partitions with opposing
imbalances are merged until one is left, which spreads the tokens near-equally
over the windows; while a window exceeds its capacity, one more is opened.

Each task packs the documents it reads and keeps a bounded number of
remainders, so nothing is shuffled and a lost task repeats its own windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from unlockstats.llm.tokens import encoder, release_memory, slices

WINDOWS = """
sequence_id bigint, n_tokens int, ids binary,
pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>
"""
_PIECE = pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens", "offset")])
_WINDOW = pa.schema([("sequence_id", pa.int64()), ("n_tokens", pa.int32()), ("ids", pa.binary()),
                     ("pieces", pa.list_(_PIECE))])


def difference(sizes: np.ndarray, windows: int) -> list[list[int]]:
    """Spread items over so many windows by multiway differencing; returns each window's items.

    A partial partition holds one sum for each window, largest first, and its
    windows' items as chains (first and last item; ``after`` links them).
    """
    after = np.full(len(sizes), -1)
    heap = []
    for item, size in enumerate(sizes.tolist()):
        sums, first = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], first[0] = size, item
        heap.append((-size, item, sums, first, first.copy()))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, first, last = heapq.heappop(heap)
        _, _, other, other_first, other_last = heap[0]
        sums, other_first, other_last = sums + other[::-1], other_first[::-1], other_last[::-1]
        both = (last >= 0) & (other_first >= 0)
        after[last[both]] = other_first[both]
        first = np.where(first >= 0, first, other_first)
        last = np.where(other_last >= 0, other_last, last)
        by_sum = np.argsort(-sums, kind="stable")
        sums = sums[by_sum]
        heapq.heapreplace(heap, (int(sums[-1] - sums[0]), order, sums, first[by_sum], last[by_sum]))
    chains = []
    for item in heap[0][3].tolist() if heap else []:
        chain = []
        while item >= 0:
            chain.append(item)
            item = int(after[item])
        chains.append(chain)
    return chains


def balance(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Near-equal windows of items (none larger than the capacity) that all keep to the capacity."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        chains = difference(sizes, windows)
        excess = sum(max(0, int(sizes[c].sum()) - capacity) for c in chains)
        if not excess:
            return [c for c in chains if c]
        windows += max(1, excess // capacity)


Piece = tuple[int | None, int, np.ndarray, int]  # document, ids before it, its ids, the document's ids


def _rows(windows: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    """One row per window; its pieces lie in it one after another."""
    pieces = [piece for window in windows for piece in window]
    lengths = np.array([len(ids) for _, _, ids, _ in pieces], np.int64)
    window_ends = np.cumsum([len(window) for window in windows])
    totals = np.diff(np.cumsum(lengths)[window_ends - 1], prepend=0)
    before = np.repeat(np.cumsum(totals) - totals, np.diff(window_ends, prepend=0))
    columns = [
        pa.array([doc for doc, *_ in pieces], pa.int64()),
        pa.array([start for _, start, *_ in pieces], pa.int64()),
        pa.array(lengths),
        pa.array([total for *_, total in pieces], pa.int64()),
        pa.array(np.cumsum(lengths) - lengths - before),
    ]
    ids = [b"".join(ids.astype("<u4").tobytes() for _, _, ids, _ in window) for window in windows]
    return pa.record_batch([
        pa.array(np.arange(first_id, first_id + len(windows))), pa.array(totals, pa.int32()), pa.array(ids, pa.binary()),
        pa.ListArray.from_arrays(pa.array([0, *window_ends], pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_PIECE))),
    ], schema=_WINDOW)


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 0, together: int = 512
) -> DataFrame:
    """Pack all ``documents`` (``doc_id``, ``text``) into windows of at most ``capacity`` ids.

    A document is its ids under the ``tokenizer`` file, then ``end_id``; null
    and empty texts are the end id alone.  Returns a row per window:
    ``sequence_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and
    ``pieces``, each with its document, the ids of that document before it, its
    length, the document's length and its offset in the window.  Every id lies
    in exactly one piece.  Remainders are cut at half a window and balanced
    ``together`` so many at a time.  Repeated rows are packed as often as they
    occur; an empty table gives no window.
    """
    half = max(1, capacity // 2)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory(encoder_too=False)
        encode = encoder(tokenizer).encode
        next_id = TaskContext.get().partitionId() << 32
        waiting: list[Piece] = []
        for batch in slices(batches, "text"):
            flat, counts = encode(batch.column("text"))
            windows, end = [], 0
            for doc, count in zip(batch.column("doc_id").to_pylist(), counts.tolist()):
                ids = np.append(flat[end : end + count], np.uint32(end_id))
                end += count
                whole = len(ids) - len(ids) % capacity
                windows += [[(doc, k, ids[k : k + capacity], len(ids))] for k in range(0, whole, capacity)]
                waiting += [(doc, k, ids[k : k + half], len(ids)) for k in range(whole, len(ids), half)]
            while len(waiting) >= together:
                windows += _balanced(waiting[:together], capacity)
                waiting = waiting[together:]
            if windows:
                yield _rows(windows, next_id)
                next_id += len(windows)
        if waiting:
            yield _rows(_balanced(waiting, capacity), next_id)

    return documents.select("doc_id", "text").mapInArrow(pack, WINDOWS)


def _balanced(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    sizes = np.array([len(ids) for _, _, ids, _ in pieces])
    return [[pieces[k] for k in chain] for chain in balance(sizes, capacity)]
