"""Document quality by co-training two classifiers that see different things.

One classifier sees the text: its characters, words and repetitions.  The other
sees what is known about the page without reading it: language, source and
length.  Over some rounds each labels the unlabelled documents that it is most
sure of, for the other to learn from.  Both are then calibrated together on
labelled documents that neither has learned from.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from unlockstats.llm import logistic
from unlockstats.llm.joins import hashed_sample
from unlockstats.llm.shingles import word_hashes
from unlockstats.llm.tokens import release_memory, slices
from unlockstats.llm.vectors import matrix

_BUCKETS = 64  # hashed languages and sources
_WORDS = 256  # hashed words
_FIGURES = 20  # other features of the text
# Classes of bytes: capital, small, digit, white space, full stop or comma, any other sign, beyond ASCII.
_CLASS = np.array([6 if b > 127 else 0 if 65 <= b <= 90 else 1 if 97 <= b <= 122 else 2 if 48 <= b <= 57
                   else 3 if b in b" \t\n\r" else 4 if b in b".,'" else 5 for b in range(256)])


@dataclass
class Judges:
    """Weights of the text view, of the page view, and of their combination."""

    text: np.ndarray
    page: np.ndarray
    both: np.ndarray


def text_view(texts: list[str | None]) -> np.ndarray:
    """Features of whole texts, a row each; texts without words are all zeros."""
    hashes, counts = word_hashes(texts)
    ends, out = np.cumsum(counts), np.zeros((len(texts), _FIGURES + _WORDS))
    for k, text in enumerate(texts):
        if counts[k]:
            data = np.frombuffer(text.encode(), np.uint8)
            share = np.bincount(_CLASS[data], minlength=7) / len(data)
            words = hashes[ends[k] - counts[k] : ends[k]]
            again = np.count_nonzero(words[1:] == words[:-1]) / len(words)
            again_after_one = np.count_nonzero(words[2:] == words[:-2]) / len(words)
            distinct = len(np.unique(words)) / len(words) ** 0.9
            own = np.array([*share, again, again_after_one, distinct])
            shares = np.bincount((words & np.uint64(_WORDS - 1)).astype(np.int64), minlength=_WORDS) / len(words)
            out[k] = np.concatenate([own, np.sqrt(own), np.sqrt(shares)])
    return out


def page_view(langs: list[str | None], sources: list[str | None], lengths: list[int | None]) -> np.ndarray:
    """Features of what is known about the pages; unknown values are a value of their own."""
    out = np.zeros((len(langs), _BUCKETS + 3))
    rows = np.arange(len(langs))
    for name, values in (("lang", langs), ("source", sources)):
        out[rows, [zlib.crc32(f"{name}={v}".encode()) % _BUCKETS for v in values]] += 1
    size = np.log1p(np.array([max(0, n or 0) for n in lengths], float)) / 10
    out[:, _BUCKETS:] = np.column_stack([size, size**2, [n is None for n in lengths]])
    return out


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, rounds: int = 3, share: float = 0.1) -> Judges:
    """Learn from both views of the same documents; labels are 0, 1, or -1 where unknown.

    In each round a view labels up to ``share`` of the unlabelled documents for
    the other: those it gives at least 95 % for either label, surest first.
    """
    known = np.random.default_rng(0).permutation(np.flatnonzero(labels >= 0))
    held, first = known[::4], np.setdiff1d(known, known[::4])
    pool = np.flatnonzero(labels < 0)
    taught = [labels.copy(), labels.copy()]  # what each view learns from
    for own in taught:
        own[held] = -1
    for turn in range(rounds + 1):
        weights = [logistic.fit(view[own >= 0], own[own >= 0].astype(float)) for view, own in zip(views, taught)]
        if turn < rounds:
            for teacher, pupil in ((0, 1), (1, 0)):
                chance = logistic.sigmoid(logistic.logit(views[teacher][pool], weights[teacher]))
                sure = np.argsort(-np.abs(chance - 0.5), kind="stable")[: int(share * len(pool))]
                sure = sure[np.abs(chance[sure] - 0.5) >= 0.45]
                taught[pupil][pool[sure]] = chance[sure] > 0.5
    held = held if len(held) else first
    seen = np.column_stack([logistic.logit(v[held], w) for v, w in zip(views, weights)])
    return Judges(weights[0], weights[1], logistic.fit(seen, labels[held].astype(float)))


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    values = [batch.column(c).to_pylist() for c in ("text", "lang", "source", "n_chars")]
    return text_view(values[0]), page_view(*values[1:])


def learn_quality(documents: DataFrame, labels: DataFrame, labelled: int = 12_000, unlabelled: int = 12_000) -> Judges:
    """Co-train on ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``labelled`` and ``unlabelled`` documents are used, taken by a hash
    of their ids; only their features leave the executors.  Without labels, or on
    an empty table, every document is judged to be as likely good as not.
    """
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = hashed_sample(known, labelled)
    others = hashed_sample(documents.select("doc_id").join(known, "doc_id", "left_anti"), unlabelled)
    chosen = chosen.unionByName(others.distinct().withColumn("quality", F.lit(-1)))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in slices(batches, "text", 2 << 20):
            text, page = _views(batch)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "quality": batch.column("quality"),
                                   "text": pa.array(list(text.astype(np.float32)), pa.list_(pa.float32())),
                                   "page": pa.array(list(page.astype(np.float32)), pa.list_(pa.float32()))})

    sample = documents.select("doc_id", "text", "lang", "source", "n_chars").join(F.broadcast(chosen), "doc_id")
    table = sample.mapInArrow(extract, "doc_id bigint, quality int, text array<float>, page array<float>").toArrow().sort_by("doc_id")
    views = matrix(table["text"], _FIGURES + _WORDS).astype(float), matrix(table["page"], _BUCKETS + 3).astype(float)
    return co_train(views, table["quality"].to_numpy())


def score_quality(documents: DataFrame, judges: Judges) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to all ``documents``, replacing a column of that name.

    Null texts and texts without words are judged by what is known about the page
    alone.  Repeated rows are scored one by one; an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(judges)
    documents = documents.drop("quality_score")
    schema = StructType([*documents.schema.fields, StructField("quality_score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in slices(batches, "text", 4 << 20):
            judge = shared.value
            seen = np.column_stack([logistic.logit(v, w) for v, w in zip(_views(batch), (judge.text, judge.page))])
            yield batch.append_column("quality_score", pa.array(logistic.sigmoid(logistic.logit(seen, judge.both))))

    return documents.mapInArrow(score, schema)
