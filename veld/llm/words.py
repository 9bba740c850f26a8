"""Vectorised word hashing for whole columns of text.

Texts are read as UTF-8 bytes.  A word is a maximal run of word bytes, and its
64-bit hash comes from prefix sums of a polynomial, so a batch costs a few
array passes instead of a Python step per word.  ASCII capitals count as their
lower-case letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT_BYTES = 1 << 18  # bytes hashed at a time; bounds the working memory whatever a text's length

_BASE = 0x9E3779B97F4A7C15 | 1


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Random value of each byte (capitals share their lower-case letter's) for the polynomial."""
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


BYTE_VALUE = _tables()
_powers: tuple[np.ndarray, np.ndarray] | None = None


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for ``i < n``."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, SEGMENT_BYTES + 1)
        up, down = (np.full(size, b, np.uint64) for b in (_BASE, pow(_BASE, -1, 2**64)))
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    return _powers


def word_bytes(separators: bytes) -> np.ndarray:
    """Boolean table over byte values: true where the byte belongs to a word."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    return table


#: Words end at white space only.
SPACE_SEPARATED = word_bytes(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
LETTERS_AND_DIGITS = word_bytes(bytes(c for c in range(128) if not chr(c).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each text's bounds in them; null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), offsets


def _hash_segment(data: np.ndarray, is_word: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of ``data``; words never run over a position in ``breaks``."""
    inside = is_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[breaks] = inside[breaks]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    before = breaks[breaks > 0] - 1
    last[before] = inside[before]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * up[:len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * down[starts])


def hash_words(texts: pa.Array, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: text ``i`` has the words ``hashes[bounds[i]:bounds[i + 1]]`` in order."""
    data, offsets = text_buffer(texts)
    at, end = int(offsets[0]), int(offsets[-1])
    starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    while at < end:
        stop = min(end, at + SEGMENT_BYTES)
        while stop < end and is_word[data[stop]] and is_word[data[stop - 1]]:  # do not cut a word
            gap = np.flatnonzero(~is_word[data[stop:stop + SEGMENT_BYTES]])
            stop = stop + int(gap[0]) if len(gap) else min(end, stop + SEGMENT_BYTES)
        low, high = np.searchsorted(offsets, (at, stop))
        found, values = _hash_segment(data[at:stop], is_word, offsets[low:high] - at)
        starts.append(found + at)
        hashes.append(values)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words; a shorter text is one run of all its words."""
    if not len(words):
        return words
    width = min(width, len(words))
    out = words[:len(words) - width + 1]
    for i in range(1, width):
        out = mix(out * np.uint64(_BASE) + words[i:len(words) - width + 1 + i])
    return out


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``column``, one row at least."""
    for batch in batches:
        texts = batch.column(column)
        _, offsets = text_buffer(texts)
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop
