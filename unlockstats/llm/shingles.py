"""Hashed word shingles and MinHash signatures of many texts at once."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20_240_517))
_BYTES = _RANDOM.integers(1, 2**63, 256, np.uint64)  # a random number for each byte value
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
# All ASCII characters but letters and digits, for words without their punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(
    texts: list[str | None], separators: np.ndarray = _IS_SPACE, prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of the texts in a row, and each text's number of words.

    With ``prefixes``, a row per word: the word, then its beginnings of so many
    bytes.  Words are separated by ASCII white space or by the bytes that
    ``separators`` marks (a line feed must be one); A-Z count as lower case.  Equal
    words have equal hashes everywhere: the hash is a polynomial of the bytes,
    read off running sums.
    """
    data = b"\n".join((t or "").encode() for t in texts) + b"\n"
    codes = np.frombuffer(data, np.uint8)
    space = separators[codes]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[codes] * _powers(_BASE, len(codes)))])
    scale = _powers(_INVERSE, len(codes))[starts]
    hashes = mix((sums[ends] - sums[starts]) * scale)
    if prefixes:
        beginnings = [mix((sums[np.minimum(starts + n, ends)] - sums[starts]) * scale + np.uint64(n)) for n in prefixes]
        hashes = np.stack([hashes, *beginnings], axis=1)
    limits = np.cumsum([len((t or "").encode()) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, limits), prepend=0)


def shingle_sets(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashed shingles in ascending order, in a row, and their numbers.

    A shingle is ``width`` consecutive words; a text of fewer words is one
    shingle, a text without words has none.
    """
    hashes, counts = word_hashes(texts)
    found, sizes, end = [], np.zeros(len(texts), np.int64), 0
    for k, count in enumerate(counts.tolist()):
        own = hashes[end : end + count]
        end += count
        if count:
            joined = own[: max(1, count - width + 1)].copy()
            for i in range(1, min(width, count)):
                joined = mix(joined) + own[i : i + len(joined)]
            found.append(np.unique(joined))
            sizes[k] = len(found[-1])
    return np.concatenate(found) if found else np.zeros(0, np.uint64), sizes


def minhashes(shingles: np.ndarray, sizes: np.ndarray, functions: int) -> np.ndarray:
    """For each set, the least value of its shingles under each hash function; all ones for empty sets."""
    factors = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, (functions, 2), np.uint64)
    out = np.full((len(sizes), functions), 2**64 - 1, np.uint64)
    full = sizes > 0
    if full.any():
        starts = (np.cumsum(sizes) - sizes)[full]
        for k, (mask, factor) in enumerate(factors):
            out[full, k] = np.minimum.reduceat((shingles ^ mask) * (factor | np.uint64(1)), starts)
    return out
