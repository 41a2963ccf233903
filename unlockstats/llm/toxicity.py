"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents.  Words, and beginnings of words, that occur almost
only in toxic documents give the tags of single words there; the field then
learns from these tagged words how single words and their neighbours speak for
a toxic span.  Forward and backward passes over whole texts give every word's
probability of lying in one; their sum and maximum, calibrated on labelled
documents that the field has not seen, give the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unlockstats.llm import logistic
from unlockstats.llm.decontamination import WORD, _runs
from unlockstats.llm.joins import hashed_sample
from unlockstats.llm.shingles import PUNCTUATION, word_hashes
from unlockstats.llm.tokens import slices

BEGINNINGS = (5, 6, 7, 8)  # bytes
_SIZE = 1 << 20  # hashed features
_TRAINED = 200  # words of a training sequence
_TOGETHER = 500  # texts handled at once


@dataclass
class Field:
    """Weights of features for the toxic tag, scores of tag changes (from, to), and the document calibration."""

    weights: np.ndarray
    changes: np.ndarray
    document: np.ndarray


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    found = [(np.zeros((0, 1 + len(BEGINNINGS)), np.int64), np.zeros(0, np.int64))]
    for k in range(0, len(texts), _TOGETHER):
        hashes, counts = word_hashes(texts[k : k + _TOGETHER], PUNCTUATION, BEGINNINGS)
        found.append(((hashes & np.uint64(_SIZE - 1)).astype(np.int64), counts))
    return np.concatenate([f for f, _ in found]), np.concatenate([c for _, c in found])


def _steps(counts: np.ndarray) -> Iterator[np.ndarray]:
    """For each place in a sequence, the rows of all sequences' words at that place."""
    starts = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    starts, left = starts[order], np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    for place, many in enumerate(left.tolist()):
        yield starts[:many] + place


def passes(scores: np.ndarray, counts: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of the toxic tag for each word from the words up to it, and from those after it."""
    (t00, t01), (t10, t11) = np.exp(changes)
    before, after = np.zeros(len(scores)), np.zeros(len(scores))
    steps = list(_steps(counts))
    for place, rows in enumerate(steps):
        if place:
            r = np.exp(before[rows - 1])
            before[rows] = np.log((t01 + r * t11) / (t00 + r * t10))
        before[rows] = np.clip(before[rows] + scores[rows], -30, 30)
    for rows in reversed(steps[1:]):
        s = np.exp(np.clip(after[rows] + scores[rows], -30, 30))
        after[rows - 1] = np.log((t10 + t11 * s) / (t00 + t01 * s))
    return before, after


def _tags(features: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words of toxic documents have a feature that hardly occurs in others."""
    doc = np.repeat(np.arange(len(counts)), counts)
    ends, found = np.cumsum(counts), np.zeros((2, _SIZE))  # harmless and toxic documents with each feature
    for k in range(0, len(counts), _TOGETHER):
        rows = slice(ends[k] - counts[k], ends[k : k + _TOGETHER][-1])
        seen = np.unique(features[rows] + doc[rows, None] * _SIZE)  # a document and its feature in one number
        marked, seen = toxic[seen // _SIZE], seen % _SIZE
        found += [np.bincount(seen[~marked], minlength=_SIZE), np.bincount(seen[marked], minlength=_SIZE)]
    outside, inside = found[0] / max(1, (~toxic).sum()), found[1] / max(1, toxic.sum())
    cue = (inside * toxic.sum() >= 4) & (inside > 12 * outside)
    return cue[features].any(axis=1) & toxic[doc]


def fit_field(texts: list[str], toxic: np.ndarray, rounds: int = 60) -> Field:
    """Learn from labelled texts: two thirds train the field, the rest calibrate the documents' scores."""
    rest = np.random.default_rng(0).permutation(len(texts)) % 3 == 2
    features, counts = _features([t for t, r in zip(texts, rest) if not r])
    tags = _tags(features, counts, toxic[~rest]).astype(float)
    kinds = [features[:, k].astype(np.int32) for k in range(features.shape[1])]  # one kind at a time takes less memory
    del features
    pieces = [min(_TRAINED, n - k) for n in counts.tolist() for k in range(0, n, _TRAINED)]
    counts = np.array(pieces, np.int64)
    inner = np.ones(len(tags), bool)  # words that follow another one of their sequence
    inner[(np.cumsum(counts) - counts)[counts > 0]] = False
    follow = np.flatnonzero(inner)

    weights, changes = np.zeros(_SIZE), np.zeros((2, 2))
    weights_scale, changes_scale = np.full(_SIZE, 1e-6), np.full((2, 2), 1e-6)
    wanted = np.bincount((2 * tags[follow - 1] + tags[follow]).astype(int), minlength=4).reshape(2, 2)
    for _ in range(rounds if len(tags) else 0):
        scores = sum(weights[kind] for kind in kinds)
        before, after = passes(scores, counts, changes)
        error = tags - logistic.sigmoid(before + after)
        gradient = sum(np.bincount(kind, error, _SIZE) for kind in kinds) - 0.05 * weights
        left, right = before[follow - 1], scores[follow] + after[follow]
        joint = np.stack([0 * left, right, left, left + right])
        joint += changes.reshape(4, 1)
        np.exp(joint, out=joint)
        joint /= joint.sum(axis=0)
        joint_error = wanted - joint.sum(axis=1).reshape(2, 2) - 0.05 * changes
        weights_scale += gradient**2
        changes_scale += joint_error**2
        weights += 0.5 * gradient / np.sqrt(weights_scale)
        changes += 0.2 * joint_error / np.sqrt(changes_scale)

    field = Field(weights.astype(np.float32), changes, np.zeros(3))
    _, summary, _ = _summaries([t for t, r in zip(texts, rest) if r], field)
    field.document = logistic.fit(summary, toxic[rest].astype(float)) if toxic.any() else np.array([0.0, 0.0, -5.0])
    return field


def _summaries(texts: list[str | None], field: Field) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's toxic probability, each text's summary of them, and its number of words."""
    features, counts = _features(texts)
    before, after = passes(field.weights[features].sum(axis=1, dtype=np.float64), counts, field.changes)
    chances, full = logistic.sigmoid(before + after), counts > 0
    summary = np.zeros((len(texts), 2))
    if full.any():
        starts = (np.cumsum(counts) - counts)[full]
        summary[full, 0] = np.maximum.reduceat(chances, starts)
        summary[full, 1] = np.log1p(np.add.reduceat(np.where(chances > 0.1, chances, 0), starts))
    return chances, summary, counts


def learn_toxicity(labelled: DataFrame, most: int = 6000) -> Field:
    """Fit a field on ``labelled`` (``doc_id``, ``text``, ``toxic`` 0 or 1), at most so many rows.

    Rows are taken by a hash of their ids, whatever their label, so that the share of
    toxic ones stays what it is; rows without a text or label are passed over.
    Without toxic rows the field marks nothing.
    """
    chosen = hashed_sample(labelled.where("text IS NOT NULL AND toxic IN (0, 1)").select("doc_id"), most)
    sample = labelled.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").select("doc_id", "text", "toxic")
    rows = sorted(sample.where("text IS NOT NULL AND toxic IN (0, 1)").collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    return fit_field([r.text for r in rows], np.array([r.toxic == 1 for r in rows], bool))


def score_toxicity(documents: DataFrame, field: Field) -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` (0 to 1) and ``spans`` (character offsets of toxic words).

    Null texts and texts without words get the score that no toxic word earns, and
    no spans.  Repeated rows are scored one by one; an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(field)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            texts = batch.column("text").to_pylist()
            chances, summary, counts = _summaries(texts, shared.value)
            spans: list[list[dict]] = [[] for _ in texts]
            ends = np.cumsum(counts)
            for k in np.flatnonzero(summary[:, 0] > 0.5).tolist():
                places = [m.span() for m in WORD.finditer(texts[k])]
                spans[k] = [{"start": places[a][0], "end": places[b - 1][1]}
                            for a, b in _runs(chances[ends[k] - counts[k] : ends[k]] > 0.5)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "score": pa.array(logistic.sigmoid(logistic.logit(summary, shared.value.document))),
                "spans": pa.array(spans, pa.list_(span))})

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double, spans array<struct<start: int, end: int>>")
