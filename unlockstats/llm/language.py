"""Language identification by unigram models of word pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, which a
forward pass over its characters computes for many words at once.  The
probabilities are fitted by expectation-maximisation on a bounded sample of
texts per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unlockstats.llm.joins import broadcast_if_small
from unlockstats.llm.tokens import slices

LONGEST = 64  # characters; longer words are scored part by part, which changes no sum, and learned from in such parts
_BASE, _INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 2**64)
# Keeps sums of products of piece probabilities near one for words of any length.
_PER_CHARACTER = 20.0
_START = "▁"


class Pieces:
    """The vocabulary's pieces, found by hashes of stretches of characters."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())
                  if not (model.is_control(k) or model.is_byte(k) or model.is_unknown(k))]
        self.count = len(pieces)
        self.lengths = sorted({len(p) for p in pieces})
        joined = np.zeros((len(pieces), max(self.lengths)), np.uint64)
        for row, piece in zip(joined, pieces):
            row[: len(piece)] = [ord(c) for c in piece]
        sums = self._sums(joined)
        hashes = sums[np.arange(len(pieces)), [len(p) for p in pieces]]
        self._order = np.argsort(hashes)
        self._hashes = hashes[self._order]
        self._seen = np.zeros(1 << 22, bool)  # a quick no for most stretches
        self._seen[hashes >> np.uint64(42)] = True

    @staticmethod
    def _sums(codes: np.ndarray) -> np.ndarray:
        powers = np.full(codes.shape[1], _BASE, np.uint64)
        terms = (codes * np.uint64(0xBF58476D1CE4E5B9) ^ codes) * np.multiply.accumulate(powers)
        return np.concatenate([np.zeros((len(codes), 1), np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)], axis=1)

    def matches(self, codes: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """For every end and length of a stretch: the words in which it is a piece, and which.

        A single character that is no piece matches the number after the last piece.
        """
        sums, found = self._sums(codes), {}
        back = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(codes.shape[1], _INVERSE, np.uint64)]))
        for end in range(1, codes.shape[1] + 1):
            for length in self.lengths:
                if length <= end:
                    hashes = (sums[:, end] - sums[:, end - length]) * back[end - length]
                    rows = np.flatnonzero(self._seen[hashes >> np.uint64(42)])
                    at = np.minimum(np.searchsorted(self._hashes, hashes[rows]), self.count - 1)
                    same = self._hashes[at] == hashes[rows]
                    rows, ids = rows[same], self._order[at[same]]
                    if length == 1:
                        every = np.full(len(codes), self.count)
                        every[rows] = ids
                        rows, ids = np.arange(len(codes)), every
                    if len(rows):
                        found[end, length] = rows, ids
        return found


@lru_cache(maxsize=1)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their numbers, and their characters after a mark for the beginning."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        for k in range(0, len(rows), 20_000):
            part = rows[k : k + 20_000]
            text = "".join(_START + words[r] for r in part.tolist())
            yield part, np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(len(part), -1).astype(np.uint64)


def _forward(matches: dict, shape: tuple[int, int], chances: np.ndarray) -> np.ndarray:
    """Sums over all segmentations of each word's first characters, for each language; scaled per character."""
    sums = np.zeros((shape[1] + 1, shape[0], chances.shape[1]))
    sums[0] = 1
    for (end, length), (rows, ids) in matches.items():
        sums[end, rows] += sums[end - length, rows] * chances[ids] * _PER_CHARACTER**length
    return sums


def _long_word_score(word: str, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log probability of a long word in each language.

    The sums at a part's end are linear in the sums before it, as far back as the
    longest piece reaches.  So the parts' factors are found for many parts at once,
    and only their products follow the word.
    """
    reach, codes = max(pieces.lengths), np.frombuffer((_START + word).encode("utf-32-le"), "<u4").astype(np.uint64)
    padded = np.concatenate([np.zeros(reach, np.uint64), codes, np.zeros(-len(codes) % LONGEST, np.uint64)])
    parts = np.lib.stride_tricks.sliding_window_view(padded, reach + LONGEST)[::LONGEST]
    state, log_scale = np.zeros((reach, chances.shape[1])), np.zeros(chances.shape[1])
    state[-1] = 1
    for k in range(0, len(parts), 256):
        some = parts[k : k + 256]
        factors = np.zeros((reach + LONGEST + 1, len(some), reach, chances.shape[1]))
        factors[np.arange(1, reach + 1), :, np.arange(reach)] = 1
        for (end, length), (rows, ids) in pieces.matches(some).items():
            if end > reach:
                factors[end, rows] += factors[end - length, rows] * chances[ids][:, None] * _PER_CHARACTER**length
        for j in range(len(some)):
            left = min(LONGEST, len(codes) - (k + j) * LONGEST)  # characters of this part
            state = np.einsum("pil,il->pl", factors[left + 1 : left + reach + 1, j], state)
            scale = np.maximum(state.max(axis=0), 1e-300)
            state, log_scale = state / scale, log_scale + np.log(scale)
    return np.log(np.maximum(state[-1], 1e-300)) + log_scale - len(codes) * np.log(_PER_CHARACTER)


def word_scores(words: list[str], pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language."""
    out = np.zeros((len(words), chances.shape[1]))
    long = [k for k, word in enumerate(words) if len(word) > LONGEST]
    for k in long:
        out[k] = _long_word_score(words[k], pieces, chances)
    for rows, codes in _by_length(["" if len(word) > LONGEST else word for word in words] if long else words):
        if long:
            keep = ~np.isin(rows, long)
            rows, codes = rows[keep], codes[keep]
        sums = _forward(pieces.matches(codes), codes.shape, chances)[-1]
        out[rows] = np.log(np.maximum(sums, 1e-300)) - codes.shape[1] * np.log(_PER_CHARACTER)
    return out


def fit_pieces(words: dict[str, int], pieces: Pieces, rounds: int) -> np.ndarray:
    """Piece probabilities of one language from its words' counts, by expectation-maximisation."""
    groups = [(np.array([words[w] for w in np.array(list(words), object)[rows]]), codes.shape, pieces.matches(codes))
              for rows, codes in _by_length(list(words))]
    chances = np.full((pieces.count + 1, 1), 1 / pieces.count)
    for _ in range(rounds):
        expected = np.full(pieces.count + 1, 0.1)
        for counts, shape, matches in groups:
            before = _forward(matches, shape, chances)[..., 0]
            after = np.zeros_like(before)
            after[-1] = counts / np.maximum(before[-1], 1e-300)
            for (end, length), (rows, ids) in reversed(matches.items()):
                step = after[end, rows] * chances[ids, 0] * _PER_CHARACTER**length
                after[end - length, rows] += step
                expected += np.bincount(ids, step * before[end - length, rows], len(expected))
        chances = (expected / expected.sum())[:, None]
    return chances[:, 0]


def _words(texts: pa.Array, in_parts: bool = False) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The texts' distinct words, each place's word, and each text's number of places; long words may come in parts."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    if in_parts and (pc.max(pc.utf8_length(split.flatten())).as_py() or 0) > LONGEST:
        parts = [[w[k : k + LONGEST] for w in own for k in range(0, len(w), LONGEST)] for own in split.to_pylist()]
        split = pa.array(parts, pa.list_(pa.string()))
    found = pc.fill_null(split.flatten(), "").dictionary_encode()
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    return found.dictionary.to_pylist(), found.indices.to_numpy(), counts


def learn_languages(texts: DataFrame, vocabulary: str, texts_per_language: int = 1000, rounds: int = 3) -> tuple[list[str], np.ndarray]:
    """Languages and piece probabilities (pieces by languages) from ``texts`` (``doc_id``, ``text``, ``lang``).

    Each language is fitted in a task of its own on at most ``texts_per_language``
    texts, taken by a hash of their ids.  Rows without a text or language are passed over.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = texts.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang")
    # About twice as many texts as wanted are sorted for each language, however many there are.
    share = chosen.groupBy("lang").agg((2 * texts_per_language / F.count("*")).alias("share"))
    chosen = chosen.join(broadcast_if_small(share), "lang").where(F.xxhash64("doc_id") / 2.0**64 + 0.5 < F.col("share"))
    chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts_per_language)
    sample = texts.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").select("lang", "text")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        words, places, _ = _words(pa.array(group["text"], pa.string()), in_parts=True)
        counts = dict(zip(words, np.bincount(places, minlength=len(words)).tolist()))
        counts.pop("", None)
        chances = fit_pieces(counts, _pieces(vocabulary), rounds) if counts else np.zeros(0)
        return pd.DataFrame({"lang": [group["lang"].iloc[0]], "chances": [chances]})

    fitted = sample.groupBy("lang").applyInPandas(fit, "lang string, chances array<double>").where(F.size("chances") > 0)
    rows = sorted(tuple(r) for r in fitted.collect())  # as long as the vocabulary, once per language
    return [lang for lang, _ in rows], np.array([c for _, c in rows]).T


def identify_language(documents: DataFrame, languages: list[str], chances: np.ndarray, vocabulary: str) -> DataFrame:
    """The likeliest language of each whole text: the documents' ``doc_id``, ``lang_pred`` and ``score`` (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if no language was learned.  Of equally likely languages the first
    by name is taken.  An empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(chances)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            texts = batch.column("text")
            named = np.array([bool(languages and t and any(map(str.isalpha, t))) for t in texts.to_pylist()])
            best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            if named.any():
                words, places, counts = _words(texts)
                totals = np.concatenate([np.zeros((1, len(languages))), np.cumsum(word_scores(words, _pieces(vocabulary), shared.value)[places], axis=0)])
                ends = np.cumsum(counts)
                sums = (totals[ends] - totals[ends - counts]) / np.maximum(1, counts / 20)[:, None]
                sums = np.exp(sums - sums.max(axis=1, keepdims=True))
                best, score = sums.argmax(axis=1), sums.max(axis=1) / sums.sum(axis=1)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "lang_pred": pa.array([languages[b] if ok else "und" for b, ok in zip(best, named)], pa.string()),
                "score": pa.array(np.where(named, score, 0.0))})

    return documents.select("doc_id", "text").mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
