"""Words, word runs and their hashes for a whole Arrow batch of texts at once.

Texts stay in Arrow's one byte buffer; numpy finds the words of all of them
and hashes them in a few passes, so no Python object is made for a word.

Hashes are 64 bit.  A run of words hashes the same wherever it stands and
whatever white space lies between its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in pieces of about this many bytes, which bounds a
# worker's memory; a longer text is a piece of its own.
CHUNK_BYTES = 1 << 21
# The same where workers hold much besides.
SMALL_CHUNK_BYTES = 1 << 18

# Odd factors of the two rolling hashes, and their inverses modulo 2^64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93

# Powers that a worker keeps for the next texts, at most so many of each factor.
KNOWN_POWERS = 1 << 20
known_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i from 0, not to be written to."""
    out = known_powers.get(base)
    if out is None or len(out) < count:
        out = np.full(count, base, dtype=np.uint64)
        out[:1] = 1
        np.multiply.accumulate(out, out=out)
        if count <= KNOWN_POWERS:
            known_powers[base] = out
    return out[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, bytes, offsets)`` of slices of ``texts``; null is empty.

    Document ``first + i`` is ``bytes[offsets[i]:offsets[i + 1]]``.
    """
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(bounds, starts, ends)``: words are runs of bytes that are not ASCII
    white space (space and 0x09-0x0D); document i has words
    ``bounds[i]:bounds[i + 1]``, word j is ``data[starts[j]:ends[j]]``."""
    inside = np.ones(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    inside[-1] = False
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    closes = inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return np.searchsorted(starts, offsets), starts, np.flatnonzero(closes) + 1


def run_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Rolling hash of ``values[start:end]`` for every start and end."""
    with np.errstate(over="ignore"):
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(base, len(values)), out=sums[1:])
        inverse = powers(pow(base, -1, 1 << 64), len(values) + 1)
        return (sums[ends] - sums[starts]) * inverse[starts]


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix(run_sums(data.astype(np.uint64) + np.uint64(1), starts, ends, BYTE_BASE))


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on, where so many
    follow; callers leave out runs that cross into the next document."""
    starts = np.arange(max(0, len(words) - length + 1))
    return mix(run_sums(words, starts, starts + length, WORD_BASE))


def run_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Whether a run of ``length`` words from each word on stays in its document."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(bounds[-1]) + length <= ends
