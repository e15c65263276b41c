"""Word positions and word hashes of a batch of texts, computed on whole buffers.

A text column arrives from Spark as Arrow: one byte buffer plus offsets. Words are
maximal runs of bytes that are not separators, ASCII letters count in lower case, and
every word gets a 64-bit hash that depends on its bytes only, so equal words of
different documents, batches and machines have equal hashes. All steps are numpy
operations over the buffer; nothing loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer single text is handled alone.
CHUNK_BYTES = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Separators that leave words of digits, ASCII letters and everything beyond ASCII.
NON_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
SPACE = _SPACE


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


class Words(NamedTuple):
    """Words of consecutive texts: ``text`` is the row a word belongs to, ``hash`` its
    hash, ``start`` and ``end`` its byte positions in ``data`` (lower-cased)."""

    rows: slice
    text: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


_cache: dict = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _cache.get("n", 0) < n:
        size = max(n, CHUNK_BYTES + 1)
        _cache.update(n=size, up=_powers(_BASE, size), down=_powers(_INVERSE, size))
    return _cache["up"][:n], _cache["down"]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; nulls count as empty texts."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data, offsets


def hashed_words(column: pa.Array, separators: np.ndarray = SPACE) -> Iterator[Words]:
    """The words of a text column, in chunks of whole texts of about ``CHUNK_BYTES``."""
    if len(column) == 0:
        return
    data, offsets = text_buffers(column)
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        own = offsets[first : last + 1] - offsets[first]
        yield _chunk(_LOWER[data[offsets[first] : offsets[last]]], own, slice(first, last), separators)
        first = last


def _chunk(data: np.ndarray, offsets: np.ndarray, rows: slice, separators: np.ndarray) -> Words:
    n = len(data)
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[1:-1][offsets[1:-1] < n]
    begins[cuts] = inside[cuts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    before = cuts[cuts > 0] - 1
    ends[before] = inside[before]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _power_tables(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(rows, text, hashes, start, end, data, offsets)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all runs of ``width`` words: (text, hash), sorted. A text of
    fewer words has its whole sequence as its only run; one without words has none."""
    n = len(words.hash)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    count = np.bincount(words.text, minlength=len(words.offsets) - 1)
    run = np.zeros(n, dtype=np.uint64)
    length = np.minimum(count[words.text], width)
    for k in range(width):
        here = np.arange(n - k) if k else np.arange(n)
        here = here[length[: n - k] > k]
        run[here] = mix(run[here] * _BASE + words.hash[here + k])
    left = np.cumsum(count)[words.text] - np.arange(n)
    keep = left >= length
    text, run = words.text[keep], run[keep]
    order = np.lexsort((run, text))
    text, run = text[order], run[order]
    new = np.ones(len(run), dtype=bool)
    new[1:] = (run[1:] != run[:-1]) | (text[1:] != text[:-1])
    return text[new], run[new]
