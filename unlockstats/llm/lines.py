"""Removes lines that repeat an earlier line of the corpus, but for one word at most.

Lines are compared by words.  Equal lines meet by a hash of their words, however
short they are; in lines of a few words one other word changes what they say, so
only longer ones are compared for near repeats.

Two lines are within one edit (a word replaced, added or left out) exactly if
leaving out one word of one or both makes them equal.  Every variant with a word
left out becomes a hashed key; lines that meet at a key are compared with the
earliest line there, and the edit distance is verified on their words.

Emitting the variants of all lines would multiply the corpus by its line
length.  An edit leaves either the first or the last words of a line as they
were, so only lines that share such an end with a different line have variants
to offer; all others are passed over without loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from unlockstats.llm.files import stored
from unlockstats.llm.joins import broadcast_if_small
from unlockstats.llm.shingles import mix, word_hashes
from unlockstats.llm.tokens import release_memory, slices

_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 2**64)


class Sequences:
    """Hashes of any stretch of words of many lines, read off running sums."""

    def __init__(self, lines: list[str]) -> None:
        words, self.sizes = word_hashes(lines)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        powers = np.full((2, len(words) + 1), 1, np.uint64)
        powers[0, 1:], powers[1, 1:] = _BASE, _INVERSE
        self._up, self._down = np.multiply.accumulate(powers, axis=1)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self._up[:-1])])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]

    def whole(self) -> np.ndarray:
        """A hash of each line's words."""
        return mix(self.raw(self.starts, self.ends) + self.sizes.astype(np.uint64))

    def without_one(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every word: its line, its place in it, and the hash of the line without it."""
        line = np.repeat(np.arange(len(self.sizes)), self.sizes)
        place = np.arange(len(line)) - self.starts[line]
        word = np.arange(len(line))
        rest = self.raw(word + 1, self.ends[line]) * self._up[place]
        return line, place, mix(self.raw(self.starts[line], word) + rest + (self.sizes[line] - 1).astype(np.uint64))


def _end_length(words: np.ndarray) -> np.ndarray:
    """Words at either end that lines of this length are matched by: half at most, few distinct lengths."""
    half = words // 2
    return np.where(half < 4, half, half - half % 4)


def _row() -> Column:
    """Tells rows of the same id apart by their texts."""
    return F.xxhash64("text")


def _lines(documents: DataFrame, min_words: int, with_text: bool) -> DataFrame:
    """Document, number and hash of lines: with the text of those of ``min_words`` or more, or of all but blank ones.

    The latter come with the keys of their ends, of which lines of fewer words have none.
    """
    schema = "doc_id bigint, row bigint, line int, line_hash bigint, " + ("words string" if with_text else "ends array<bigint>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in slices(batches, "text", 2 << 20):
            split = [t.split("\n") if t else [] for t in batch.column("text").to_pylist()]
            lines = [line for own in split for line in own]
            doc = np.repeat(np.arange(len(split)), [len(own) for own in split])
            number = np.concatenate([np.arange(len(own)) for own in split]) if split else np.zeros(0, int)
            found = Sequences(lines)
            filled = np.array([bool(line.strip()) for line in lines], bool)
            near = filled & (found.sizes >= min_words)
            long = np.flatnonzero(near)
            chosen = long if with_text else np.flatnonzero(filled)
            columns = {"doc_id": batch.column("doc_id").take(pa.array(doc[chosen])), "row": batch.column("row").take(pa.array(doc[chosen])), "line": pa.array(number[chosen], pa.int32()),
                       "line_hash": pa.array(found.whole()[chosen].view(np.int64))}
            if with_text:
                columns["words"] = pa.array([lines[k] for k in long.tolist()], pa.string())
            else:
                start, end, keys = found.starts[long], found.ends[long], []
                for size in (_end_length(found.sizes[long]), _end_length(found.sizes[long] - 1)):
                    for side, (a, b) in enumerate(((start, start + size), (end - size, end))):
                        keys.append(mix(found.raw(a, b) + (2 * size + side).astype(np.uint64)))
                flat = np.stack(keys, axis=1).view(np.int64).reshape(-1)
                limits = np.concatenate([[0], np.cumsum(4 * near[chosen])])
                columns["ends"] = pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(flat))
            yield pa.record_batch(columns)

    return documents.select("doc_id", _row().alias("row"), "text").mapInArrow(run, schema)


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of the lines' variants; ``role`` tells how lines that meet at a key differ.

    0: in the word at the same place; 1: the line has one word more than those
    of role 2, which are whole lines.
    """
    release_memory()
    for batch in slices(batches, "words", 1 << 20):
        found = Sequences(batch.column("words").to_pylist())
        line, place, shorter = found.without_one()
        whole = found.whole()
        keys = np.concatenate([mix(shorter ^ mix(place.astype(np.uint64) + np.uint64(1))), shorter, whole])
        roles = np.repeat([0, 1, 2], [len(line), len(line), len(whole)])
        rows = np.concatenate([line, line, np.arange(len(whole))])
        yield pa.record_batch({"key": pa.array(keys.view(np.int64)), "role": pa.array(roles, pa.int32()),
                               "at": batch.column("at").take(pa.array(rows))})


def within_one_edit(first: list[str], second: list[str]) -> bool:
    """Whether replacing, adding or leaving out one word at most turns one line into the other."""
    if len(first) > len(second):
        first, second = second, first
    if len(second) - len(first) > 1:
        return False
    same = next((k for k, (a, b) in enumerate(zip(first, second)) if a != b), len(first))
    return first[same + (len(first) == len(second)) :] == second[same + 1 :]


def _verified(first: pd.Series, second: pd.Series) -> pd.Series:
    words = lambda line: line.encode().lower().split()
    return pd.Series([within_one_edit(words(a), words(b)) for a, b in zip(first, second)], dtype=bool)


def _without_lines(documents: DataFrame) -> DataFrame:
    """Cut the lines numbered in ``_gone`` out of each text, and count all lines and those cut."""
    kept = [field for field in documents.schema if field.name != "_gone"]
    schema = StructType([*kept, StructField("n_lines", IntegerType()), StructField("n_removed", IntegerType())])

    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in slices(batches, "text", 2 << 20):
            texts, removed, lines = [], [], []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("_gone").to_pylist()):
                own, out = [] if text is None else text.split("\n"), set(gone or ())
                texts.append("\n".join(line for k, line in enumerate(own) if k not in out) if out else text)
                lines.append(len(own))
                removed.append(len(out))
            columns = {name: batch.column(name) for name in names} | {
                "text": pa.array(texts, pa.string()), "n_lines": pa.array(lines, pa.int32()), "n_removed": pa.array(removed, pa.int32())}
            yield pa.record_batch(columns)

    return documents.mapInArrow(run, schema)


def _near_lines(documents: DataFrame, lines: DataFrame, min_words: int) -> DataFrame:
    """Hashes of the lines that come after a different line within one edit."""
    ends = lines.select("line_hash", F.explode(F.array_distinct("ends")).alias("end"))
    shared = ends.groupBy("end").agg(F.min("line_hash").alias("a"), F.max("line_hash").alias("b")).where("a < b")
    shared = broadcast_if_small(stored(shared.select("end"), "shared-ends"))
    offering = stored(ends.join(shared, "end", "left_semi").select("line_hash").distinct(), "lines-with-shared-ends")

    text = _lines(documents, min_words, with_text=True).join(broadcast_if_small(offering), "line_hash", "left_semi")
    at = F.struct("doc_id", "row", "line", "line_hash")
    distinct = stored(text.groupBy("line_hash").agg(F.min(at).alias("at"), F.min("words").alias("words")), "lines-to-compare")
    variants = distinct.select("at", "words").mapInArrow(_variants, "key bigint, role int, at struct<doc_id: bigint, row: bigint, line: int, line_hash: bigint>")

    earliest = variants.groupBy("key").agg(*(F.min(F.when(F.col("role") == r, F.col("at"))).alias(f"least{r}") for r in (0, 1, 2)),
                                           F.min("at.line_hash").alias("a"), F.max("at.line_hash").alias("b"))
    other = F.when(F.col("role") == 0, F.col("least0")).when(F.col("role") == 1, F.col("least2")).otherwise(F.col("least1"))
    pairs = variants.join(earliest.where("a < b"), "key").select("at", other.alias("other")).where("other < at")
    pairs = pairs.select("at.line_hash", F.col("other.line_hash").alias("earlier")).distinct()
    words = distinct.select("line_hash", "words")
    pairs = pairs.join(words, "line_hash").join(words.toDF("earlier", "earlier_words"), "earlier")
    return pairs.where(F.pandas_udf(_verified, "boolean")("words", "earlier_words")).select("line_hash").distinct()


def remove_repeated_lines(documents: DataFrame, min_words: int = 5) -> DataFrame:
    """Remove from ``documents`` (``doc_id``, ``text``) every line that has an earlier equal or near-equal line.

    Earlier is by ``doc_id``, then by place in the text.  Lines are equal if
    their words are (separated by white space, A-Z as lower case) and near-equal
    within one word replaced, added or left out; the earlier line counts even if
    it goes itself because of a still earlier one.  Lines of fewer than
    ``min_words`` words go only if they are equal, and blank lines always stay.
    All columns are kept; ``n_lines`` and ``n_removed`` are added, replacing
    columns of these names.  Null texts stay null, with no lines; rows without an
    id stay as they are; equal rows with the same id count as one document, and
    different texts with the same id come in an order of their own.
    """
    lines = stored(_lines(documents, min_words, with_text=False), "lines")
    at = F.struct("doc_id", "row", "line")
    repeated = lines.groupBy("line_hash").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first < last")
    near = _near_lines(documents, lines, min_words).withColumn("near", F.lit(True))
    gone = broadcast_if_small(stored(repeated.drop("last").join(near, "line_hash", "full"), "lines-to-remove"))
    gone = lines.select("line_hash", "doc_id", "row", "line").join(gone, "line_hash").where(F.col("near") | (at > F.col("first")))
    gone = gone.groupBy("doc_id", F.col("row").alias("_row")).agg(F.collect_set("line").alias("_gone"))

    documents = documents.drop("n_lines", "n_removed")
    joined = documents.withColumn("_row", _row()).join(broadcast_if_small(stored(gone, "repeated-lines")), ["doc_id", "_row"], "left")
    return _without_lines(joined.select(*documents.columns, "_gone"))
