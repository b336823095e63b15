"""Vectorised word splitting of Arrow text columns, shared by the operators that read words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SLICE_BYTES = 8 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words made of ASCII letters and every character beyond ASCII.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Bytes of words that ASCII white space separates.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of digits, ASCII letters and every character beyond ASCII.
ALNUM = np.zeros(256, dtype=bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Words(NamedTuple):
    """Words of some texts in reading order; `doc` counts texts from the first of the column."""

    first: int          # index of the chunk's first text
    texts: int          # number of texts in the chunk
    data: np.ndarray    # the chunk's bytes, lower-cased
    start: np.ndarray   # byte offsets into data
    end: np.ndarray
    doc: np.ndarray
    key: np.ndarray     # 64-bit hash of each word's lower-cased bytes


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    base = 0x5851F42D4C957F2D
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(n, b, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null reads as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def chunks(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of texts of about `size` bytes together; a longer text is a run by itself."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def sliced(batches: Iterator[pa.RecordBatch], name: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of the text or binary column `name`.

    After the last one, Arrow gives back memory that it holds in reserve, as the next task may run elsewhere.
    """
    for batch in batches:
        length = pc.binary_length(batch.column(batch.schema.get_field_index(name))).fill_null(0)
        for first, last in chunks(np.concatenate([[0], np.cumsum(length.to_numpy(zero_copy_only=False), dtype=np.int64)]), size):
            yield batch.slice(first, last - first)
    pa.default_memory_pool().release_unused()


def split_words(column: pa.Array, kind: np.ndarray = ALNUM, longest: int | None = None) -> Iterator[Words]:
    """Words of every text, a chunk of texts at a time, so memory follows the chunk or longest text.

    `kind` says which bytes belong to words. Words of over `longest` bytes are cut into pieces.
    Null and empty texts have no words.
    """
    raw, offsets = text_bytes(column)
    for first, last in chunks(offsets):
        low, high = int(offsets[first]), int(offsets[last])
        data = LOWER[raw[low:high]]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = kind[data]
        cuts = offsets[first:last + 1] - low
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        inner = cuts[(cuts > 0) & (cuts < len(data))]
        begins[inner] = inside[inner + 1]
        ends[inner - 1] = inside[inner]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        if longest and len(start) and (end - start).max() > longest:
            pieces = -(-(end - start) // longest)
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start, end = np.repeat(start, pieces) + nth * longest, np.repeat(end, pieces)
            end = np.minimum(end, start + longest)
        up, down = _powers(max(CHUNK_BYTES + 1, 1 << int(len(data)).bit_length()))
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODE[data] * up[:len(data)], out=total[1:])
        key = mix((total[end] - total[start]) * down[start])
        doc = np.searchsorted(cuts, start, side="right") - 1 + first
        yield Words(first, last - first, data, start, end, doc, key)
