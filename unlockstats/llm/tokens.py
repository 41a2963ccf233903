"""Token ids of whole texts under a public byte-level BPE vocabulary.

The ``tokenizers`` library spends most of its time merging the bytes of words
it has met before.  ``BpeEncoder`` cuts each text where its split pattern
always cuts, before a space that a visible character follows, has the library
encode each distinct piece once, and joins the stored ids.  The result equals
encoding the whole text at once.
"""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A space that no visible character follows belongs to a longer run of white space.
_INNER_SPACE = re.compile(r" (?:\s|\Z)")
# Pieces that are encoded as one text.
_RUN = 500
# Marks the first piece of a text while Arrow splits it.
_FIRST = "\0"


class _Slots(dict):
    """Numbers the pieces in the order in which they are first looked up."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        slot = self[piece] = len(self)
        self.new.append(piece)
        return slot


class BpeEncoder:
    """Encodes lists of texts with one tokenizer file; keeps the ids of pieces it has seen.

    At most ``max_pieces`` pieces are kept (a batch may go beyond by its own
    pieces); then all are forgotten, which costs time and changes no result.
    """

    def __init__(self, path: str, max_pieces: int = 600_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.model._resize_cache(0)  # pieces are kept here instead
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._widths = np.zeros(max(self._tokenizer.get_vocab().values()) + 1, np.int64)  # bytes of each id
        for token, i in self._tokenizer.get_vocab().items():
            self._widths[i] = len(token)  # a byte-level vocabulary writes each byte as one character
        self._max_pieces = max_pieces
        self._forget()

    def _forget(self) -> None:
        self._slots = _Slots()
        self._ids = np.zeros(0, np.uint32)
        self._starts = np.zeros(1, np.int64)

    def _pieces(self, text: str) -> list[str]:
        """Parts of a text; all but the first stand for themselves after a space.

        The first part is marked by a space in front, which no other part has.
        """
        parts = text.split(" ")
        if _INNER_SPACE.search(text):
            joined = parts[:1]
            for part in parts[1:]:
                if not part or part[0].isspace():
                    joined[-1] += " " + part
                else:
                    joined.append(part)
            parts = joined
        parts[0] = " " + parts[0]
        return parts

    def _learn(self, pieces: list[str]) -> None:
        """Store the ids of new pieces, encoded in long runs: the library is slow on many short texts."""
        runs, alone = [p for p in pieces if p[0] != " "], [p[1:] for p in pieces if p[0] == " "]
        joined = [" " + " ".join(runs[i : i + _RUN]) for i in range(0, len(runs), _RUN)]
        encoded = self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        run_ids = np.array([i for e in encoded for i in e.ids], np.uint32)
        ends = np.cumsum([len(p.encode()) + 1 for p in runs])
        run_ends = np.searchsorted(np.cumsum(self._widths[run_ids]), ends) + 1 if runs else ends.astype(np.int64)
        first = [e.ids for e in self._tokenizer.encode_batch_fast(alone, add_special_tokens=False)]
        lengths = np.empty(len(pieces), np.int64)
        inner = np.fromiter((p[0] != " " for p in pieces), bool, len(pieces))
        lengths[inner] = np.diff(run_ends, prepend=0)
        lengths[~inner] = [len(ids) for ids in first]
        ids = np.empty(lengths.sum(), np.uint32)
        place = np.repeat(inner, lengths)
        ids[place] = run_ids
        ids[~place] = [i for own in first for i in own]
        self._ids = np.concatenate([self._ids, ids])
        self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(lengths)])

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Slots of the texts' pieces in a row, and each text's number of pieces.

        Arrow splits the texts and finds the distinct pieces; texts with runs of
        white space, a special token or the mark itself are cut one by one.
        """
        careful = np.fromiter(
            (bool(t) and (_INNER_SPACE.search(t) is not None or _FIRST in t or any(s in t for s in self._special))
             for t in texts.to_pylist()), bool, len(texts))
        passed = careful | (pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False) == 0)
        plain = texts.take(pa.array(np.arange(len(texts)), mask=passed))
        split = pc.split_pattern(pc.binary_join_element_wise(_FIRST, plain, ""), " ")
        found = split.flatten().dictionary_encode()
        find = self._slots.__getitem__
        known = np.fromiter((find(" " + p[1:] if p[:1] == _FIRST else p) for p in found.dictionary.to_pylist()),
                            np.int64, len(found.dictionary))
        counts = pc.list_value_length(split).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        slots: list[int] = []
        for k in np.flatnonzero(careful).tolist():
            text = texts[k].as_py()
            # A special token ends the text before it, so the text is encoded as a whole.
            pieces = [" " + text] if any(s in text for s in self._special) else self._pieces(text)
            slots.extend(map(find, pieces))
            counts[k] = len(pieces)
        all_slots = np.empty(counts.sum(), np.int64)
        place = np.repeat(careful, counts)
        all_slots[place] = slots
        all_slots[~place] = known[found.indices.to_numpy()]
        return all_slots, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row (uint32), and each text's number of ids; null is empty."""
        if len(self._slots) > self._max_pieces:
            self._forget()
        used, counts = self._look_up(texts)
        if self._slots.new:
            self._learn(self._slots.new)
            self._slots.new = []
        starts = self._starts[used]
        lengths = self._starts[used + 1] - starts
        ends = np.cumsum(lengths)
        ids = self._ids[np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())]
        last = np.cumsum(counts)
        totals = np.concatenate([[0], ends])
        return ids, totals[last] - totals[last - counts]


@lru_cache(maxsize=1)
def encoder(path: str) -> BpeEncoder:
    """This process's encoder for a tokenizer file; reused by the tasks that follow."""
    return BpeEncoder(path)


def release_memory(encoder_too: bool = True) -> None:
    """Give memory that earlier tasks left in this process back to the system, and with it the stored encoder.

    Spark uses its Python processes again, also for jobs that encode nothing.
    """
    if encoder_too:
        encoder.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``max_bytes`` at most, one row at least.

    After the last one, memory that the task no longer needs goes back to the system.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
    release_memory(encoder_too=False)
