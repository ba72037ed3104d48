"""Word and shingle hashing over whole Arrow text batches.

Texts are hashed as bytes, a few hundred kilobytes at a time, with numpy: a
prefix sum of a polynomial gives the hash of every word of a chunk at once.
Words are runs of bytes other than the space and the ASCII controls 9 to 13;
the letters A-Z count as a-z.  Hashes are 64 bits wide, so two different words
or shingles of one comparison practically never share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
#: Shingles take many times the memory of their texts, so fewer texts are hashed at once.
SHINGLED_BYTES = 1 << 18
SHINGLE_WORDS = 5

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.arange(256, dtype=np.uint8)
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
FOLDED_CODES = BYTE_CODES[_FOLDED]
_SHINGLE_CODES = mix(np.arange(1001, 1001 + SHINGLE_WORDS + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


class Powers:
    """Powers of the hash base and of its inverse, grown to the longest chunk seen."""

    base = 0x5851F42D4C957F2D
    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SHINGLED_BYTES + 1, 2 * len(cls.up))
            for name, factor in (("up", cls.base), ("down", pow(cls.base, -1, 1 << 64))):
                table = np.full(size, factor, np.uint64)
                table[0] = 1
                setattr(cls, name, np.cumprod(table, dtype=np.uint64))
        return cls.up, cls.down


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of consecutive texts as (first row, their bytes, offsets of each text in those bytes).

    NULL counts as the empty text.  A text longer than ``chunk_bytes`` comes as
    a chunk of its own, whole.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Hash of each byte span of ``data``; equal bytes give equal hashes wherever they stand."""
    up, down = Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (one more entry at the end)."""
    space = np.ones(len(data) + 1, bool)
    space[: len(data)] = IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~space[:-1] & (np.concatenate(([True], space[:-2])) | edge[:-1])) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(~space[:-1] & (space[1:] | edge[1:])) + 1 if len(data) else np.zeros(0, np.int64)
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct word-shingle hashes of each text, in row order.

    A text with fewer than five words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    for _, data, offsets in text_chunks(column, SHINGLED_BYTES):
        starts, ends, firsts = word_spans(data, offsets)
        words = span_hashes(data, starts, ends, FOLDED_CODES)
        whole = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for j in range(SHINGLE_WORDS):
            whole += words[j : j + len(whole)] * _SHINGLE_CODES[j]
        whole = mix(whole)
        for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            n = last - first
            if n >= SHINGLE_WORDS:
                found = np.sort(whole[first : last - SHINGLE_WORDS + 1])
                keep = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            elif n:
                short = (words[first:last] * _SHINGLE_CODES[:n]).sum(dtype=np.uint64, keepdims=True)
                yield mix((short + np.uint64(n)) * _SHINGLE_CODES[-1])
            else:
                yield np.zeros(0, np.uint64)
