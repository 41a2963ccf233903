"""Finds benchmark passages in documents with one Aho-Corasick automaton.

Texts are compared as sequences of words.  Every word of the benchmark gets a
number, every window of consecutive benchmark words becomes one key of the
automaton, and each document's word numbers pass through it once.  Matches are
word positions, which are mapped back to character offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are runs of digits, letters a-z of either case and characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_IN_WORD = bytes(b for b in range(128) if chr(b).isalnum())
_NORMAL = bytes(b if b > 127 else ord(chr(b).lower()) if b in _IN_WORD else 32 for b in range(256))
# The numbers of benchmark words start after the one that stands for all other words.
_OTHER = 0

MATCHES = "n_words bigint, n_hit bigint, items array<string>, spans array<struct<start: int, end: int>>"


def words(text: str | None) -> list[bytes]:
    """The text's words in order, A-Z in lower case, as UTF-8."""
    return text.encode().translate(_NORMAL).split() if text else []


class Passages:
    """The benchmark's windows: ``window`` consecutive words, or a whole item of fewer words.

    Keys of fewer than ``shortest`` words are found only where they fill whole lines.
    """

    def __init__(self, items: list[tuple[object, str | None]], window: int, shortest: int) -> None:
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text))
            if not ids:
                continue
            for k in range(max(1, len(ids) - window + 1)):
                owners.setdefault(ids[k : k + window], set()).update([] if item is None else [str(item)])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, found in owners.items():
            self.automaton.add_word(key, (len(key), found))
        self.automaton.make_automaton()
        self.empty = not owners
        self.shortest = min(map(len, owners), default=0)
        self.anywhere = min(shortest, window)  # words of a key that counts within a line too

    def find(self, text: str | None) -> tuple[int, int, list[str], list[dict[str, int]]]:
        """Number of words, words inside any passage, items found and the passages' character spans."""
        found = words(text)
        if self.empty or not found:
            return len(found), 0, [], []
        number = self.numbers.get
        ids = np.fromiter((number(w, _OTHER) for w in found), np.int64, len(found))
        hit = np.zeros(len(found) + 1, np.int64)  # +1 where an occurrence begins, -1 after its end
        items: set[str] = set()
        edges: set[int] = set()
        for start, end in _runs(ids != _OTHER):
            if end - start < self.shortest:
                continue
            for last, (length, owners) in self.automaton.iter(tuple(ids[start:end].tolist())):
                after = int(start + last + 1)
                if length < self.anywhere:
                    edges = edges or _line_edges(text)
                    if not {after - length, after} <= edges:
                        continue
                hit[after - length] += 1
                hit[after] -= 1
                items |= owners
        inside = np.cumsum(hit[:-1]) > 0
        if not inside.any():
            return len(found), 0, [], []
        places = [m.span() for m in WORD.finditer(text)]
        spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in _runs(inside)]
        return len(found), int(inside.sum()), sorted(items), spans


def _line_edges(text: str) -> set[int]:
    """Numbers of words before each line of the text and after the last."""
    return set(accumulate((len(words(line)) for line in text.split("\n")), initial=0))


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """Starts and ends of the stretches in which the flag is set."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def find_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, shortest: int = 1, max_chars: int = 2_000_000
) -> DataFrame:
    """Add to ``documents`` (with a ``text``) what they share with ``benchmark`` (``item_id``, ``text``).

    New columns: ``n_words``, ``n_hit`` (words inside an occurrence of a
    window), ``items`` (ids of the items found, sorted as strings) and
    ``spans`` (character offsets of the passages).  They replace columns of the
    same names.  Items of fewer than ``shortest`` words (and than a window) may
    occur in any text by chance, so they count only where they fill whole lines.
    Null texts have no words; items without an id mark words but are not listed.
    Repeated rows are searched one by one.  An empty benchmark hits nothing, and an
    empty table gives no rows.

    The automaton is sent to every task, so the benchmark may hold at most
    ``max_chars`` characters (counted first); a larger one raises an error and
    has to be searched in parts.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > max_chars:
        raise ValueError(f"the benchmark holds {size} characters; one automaton takes {max_chars}")
    items = [tuple(row) for row in benchmark.select("item_id", "text").collect()]
    shared = documents.sparkSession.sparkContext.broadcast(items)
    built: list[Passages] = []

    @F.pandas_udf(MATCHES)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if not built:
            built.append(Passages(shared.value, window, shortest))
        for batch in texts:
            yield pd.DataFrame([built[0].find(t) for t in batch], columns=["n_words", "n_hit", "items", "spans"])

    found = documents.withColumn("_found", search("text"))
    return found.withColumns({c: F.col("_found")[c] for c in ("n_words", "n_hit", "items", "spans")}).drop("_found")
