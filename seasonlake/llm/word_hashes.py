"""Hash the words of whole batches of texts at once.

A word is a run of bytes other than the ASCII blanks. Its 64-bit hash is a sum
of random numbers for its bytes times powers for their places, so all words of
a batch take a few array operations and no Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd multipliers: for the places in a word, and for the places in a phrase.
WORD_STEP = 0x9E3779B97F4A7C15
PHRASE_STEP = 0xD6E8FEB86659FD93
#: Bytes hashed at once, about.
CHUNK = 1 << 20

_random = np.random.default_rng(42).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_lowered = _random.copy()
_lowered[ord("A") : ord("Z") + 1] = _random[ord("a") : ord("z") + 1]
_blank = np.zeros(256, bool)
_blank[[0x20, *range(0x09, 0x0E)]] = True


def portions(batches: Iterator[pa.RecordBatch], text: str = "text", characters: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about so many bytes of text, to bound what is hashed at once."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy().astype(np.int64)
            cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // characters)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                yield batch.slice(a, b - a)


def powers(step: int, n: int) -> np.ndarray:
    factors = np.full(n, step, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.StringArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words in order, and where each text's words begin (one more entry for the end).

    ``lower`` takes A-Z for a-z. A null text has no words.
    """
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    bounds = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if not len(texts) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    solid = ~_blank[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = bounds[1:-1][bounds[1:-1] < len(data)]
    begins[inner] = solid[inner]  # a text's first word begins there, whatever the text before it ends with
    starts = np.flatnonzero(begins)
    values = _lowered if lower else _random
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK)))
        end = starts[to] if to < len(starts) else len(data)
        first = starts[at:to] - starts[at]
        sizes = np.diff(first, append=end - starts[at])
        place = np.arange(end - starts[at]) - np.repeat(first, sizes)
        part = slice(starts[at], end)
        terms = np.where(solid[part], values[data[part]], np.uint64(0)) * powers(WORD_STEP, int(sizes.max()))[place]
        hashes[at:to] = np.add.reduceat(terms, first)
        at = to
    return scrambled(hashes), np.searchsorted(starts, bounds)


def phrases(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive words; those that cross into another text are the caller's to drop."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for factor, k in zip(powers(PHRASE_STEP, n + 1)[1:], range(n)):
        total += words[k : len(words) - n + 1 + k] * factor
    return scrambled(total)


def whole(words: np.ndarray) -> np.ndarray:
    """One hash of a whole run of words."""
    total = (words * powers(PHRASE_STEP, len(words) + 1)[1:]).sum(dtype=np.uint64)
    return scrambled(np.array([total + np.uint64(len(words))], np.uint64))
