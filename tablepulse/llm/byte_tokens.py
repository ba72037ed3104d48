"""Byte-level BPE token ids of whole text batches.

Texts are cut before every single space between two visible characters, where
the vocabulary's split pattern always ends a token.  Equal pieces have equal
ids, so a batch encodes each distinct piece once and copies its ids to every
place where it stands.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

from tablepulse.llm.words import IS_SPACE, span_hashes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: First bytes of the UTF-8 characters among which white space outside ASCII lies.
_WIDE_SPACE = np.isin(np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3))


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The vocabulary of a rank file and the byte length of each of its tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def _visible_before(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends before each position is surely not white space."""
    return ~IS_SPACE[data[at - 1]] & (data[np.maximum(at - 2, 0)] != 0xC2) & ~_WIDE_SPACE[data[np.maximum(at - 3, 0)]]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices starts[0] .. starts[0] + lengths[0] - 1, then those of the next run, and so on."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def encode_texts(data: np.ndarray, offsets: np.ndarray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and the number of ids of each text."""
    if not len(data):
        return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
    encoding, token_bytes = load_encoding(path)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    cuts = np.flatnonzero(data == 32)
    cuts = cuts[~edge[cuts] & ~edge[cuts + 1]]
    cuts = cuts[_visible_before(data, cuts) & ~IS_SPACE[data[cuts + 1]] & ~_WIDE_SPACE[data[cuts + 1]]]
    starts = np.sort(np.concatenate([offsets[:-1][np.diff(offsets) > 0], cuts]))
    ends = np.append(starts[1:], len(data))
    _, place, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    first, last = starts[place], ends[place]
    second = data[np.minimum(first + 1, len(data) - 1)]
    joins = (last - first > 1) & (data[first] == 32) & ~IS_SPACE[second] & ~_WIDE_SPACE[second] & _visible_before(data, last)
    counts = np.zeros(len(place), np.int64)
    # Pieces that start with a space and end visibly keep their ids when put in a row.
    together = data[ragged(first[joins], (last - first)[joins])].tobytes().decode("utf-8")
    ids = np.array(encoding.encode_ordinary(together), np.uint32)
    until = np.searchsorted(np.cumsum(token_bytes[ids]), np.cumsum((last - first)[joins]), "left") + 1
    counts[joins] = np.diff(until, prepend=0)
    alone = [encoding.encode_ordinary(data[a:b].tobytes().decode("utf-8")) for a, b in zip(first[~joins].tolist(), last[~joins].tolist(), strict=True)]
    counts[~joins] = [len(x) for x in alone]
    ids = np.concatenate([ids, np.array([i for x in alone for i in x], np.uint32)])
    begins = np.zeros(len(place), np.int64)
    begins[joins] = np.cumsum(counts[joins]) - counts[joins]
    begins[~joins] = int(counts[joins].sum()) + np.cumsum(counts[~joins]) - counts[~joins]
    per_piece = counts[which]
    total = np.concatenate(([0], np.cumsum(per_piece)))
    return ids[ragged(begins[which], per_piece)], np.diff(total[np.searchsorted(starts, offsets)])
