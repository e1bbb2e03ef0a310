"""Vectorised word and n-gram hashing over Arrow string columns.

Words are runs of characters other than the six ASCII white-space characters, compared with
ASCII letters in lower case. Everything here works on whole record batches as byte buffers, so no
Python code runs per document or per word. Null texts are treated as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE_BASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """The words of one chunk of documents: ``hashes[first[i]:first[i + 1]]`` belong to document i."""

    hashes: np.ndarray
    first: np.ndarray


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        have = np.ones(size, np.uint64)
        have[1:] = base
        have = np.cumprod(have, dtype=np.uint64)
        if size <= 1 << 23:
            _powers[int(base)] = have
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that any of them can be used on their own."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column and the n + 1 offsets of its rows."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def chunks(batch: pa.RecordBatch, column: str = "text",
           max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole documents of about ``max_bytes`` of text.

    Yields (first row, row after the last, bytes, offsets). Only a single longer document makes a
    larger chunk, so memory follows the longest text and not the batch.
    """
    if not batch.num_rows:
        return
    raw, at = buffers(batch.column(batch.schema.get_field_index(column)))
    row, n = 0, batch.num_rows
    while row < n:
        end = max(row + 1, int(np.searchsorted(at, at[row] + max_bytes, "right")) - 1)
        yield row, end, raw[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def word_bounds(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of all words; a document's end also ends its last word."""
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = ~_SPACE[raw]
    opens = word.copy()
    opens[1:] &= ~word[:-1]
    edge = at[(at > 0) & (at < len(raw))]
    opens[edge] = word[edge]
    closes = word.copy()
    closes[:-1] &= ~word[1:]
    closes[edge - 1] = word[edge - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hash_words(raw: np.ndarray, at: np.ndarray) -> Words:
    """64-bit hash of every word, from one running polynomial sum over the whole chunk."""
    start, end = word_bounds(raw, at)
    if not len(start):
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((_LOWER[raw] + np.uint64(1)) * powers(BASE, len(raw)), out=total[1:])
    hashes = mix((total[end] - total[start]) * powers(INVERSE_BASE, len(raw))[start])
    return Words(hashes, np.searchsorted(start, at))


def shingles(words: Words, n: int) -> Words:
    """Hashes of all runs of ``n`` words; a document of fewer words has one run of all it has."""
    counts = np.diff(words.first)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    doc = np.repeat(np.arange(len(counts)), runs)
    start = words.first[doc] + np.arange(first[-1]) - first[doc]
    stop = words.first[doc + 1]
    out = np.zeros(len(start), np.uint64)
    padded = np.append(words.hashes, np.uint64(0))
    for k in range(n):
        at = start + k
        inside = at < stop
        out = out * BASE + np.where(inside, padded[np.minimum(at, len(words.hashes))], np.uint64(0))
    return Words(mix(out), first)
