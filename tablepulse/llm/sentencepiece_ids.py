"""SentencePiece encoding and decoding of whole text batches with a suffix array.

The distinct words of a batch are written one after the other and indexed by a
suffix array.  A binary search finds for every piece of the vocabulary the range
of suffixes that start with it, which gives all places where it could stand.
These edges, filed by position and length, hold the rank of each piece; all
words are then relaxed together: every round merges in each word the adjacent
pair of best rank, leftmost first, until no edge spans two neighbours.

Words are runs of spaces with the visible characters after them; no piece of the
vocabulary reaches over such a start, so words can be encoded by themselves.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablepulse.llm.byte_tokens import ragged
from tablepulse.llm.words import span_hashes, text_chunks

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
_NONE = np.int32(2**31 - 1)


@dataclass(frozen=True)
class Pieces:
    """The vocabulary: code points and lengths of ordinary pieces in order of their text, and bytes of every id."""

    chars: np.ndarray
    lengths: np.ndarray
    ranks: np.ndarray
    id_of_rank: np.ndarray
    first_byte_id: int
    blob: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@lru_cache(maxsize=2)
def load_pieces(path: str) -> Pieces:
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    plain.sort(key=lambda i: (-model.get_score(i), i))
    texts = {model.id_to_piece(i): rank for rank, i in enumerate(plain)}
    ordered = sorted(texts)
    longest = max(map(len, ordered))
    chars = np.zeros((len(ordered), longest), np.uint32)
    for row, text in enumerate(ordered):
        chars[row, : len(text)] = _points(text)
    raw = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
    sizes = np.array([len(x) for x in raw])
    return Pieces(
        chars,
        np.array([len(t) for t in ordered]),
        np.array([texts[t] for t in ordered], np.int32),
        np.array(plain, np.int32),
        model.piece_to_id("<0x00>"),
        np.frombuffer(b"".join(raw), np.uint8),
        np.cumsum(sizes) - sizes,
        sizes,
    )


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in order of their first ``depth`` characters, by doubling the compared length."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        # As many blocks of ``length`` characters as fit one number are compared at a time.
        base = int(rank.max()) + 2
        blocks = max(2, int(62 // np.log2(base)))
        key = rank + 1
        for i in range(1, blocks):
            ahead = np.zeros_like(rank)
            ahead[: max(0, len(rank) - i * length)] = rank[i * length :] + 1
            key = key * base + ahead
        order = np.argsort(key)
        length *= blocks
        if length >= depth:
            return order
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty_like(rank)
        rank[order] = new


def piece_ranges(text: np.ndarray, order: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) suffix of ``order`` that start with each piece, by binary search of all pieces at once."""
    padded = np.concatenate([text, np.zeros(pieces.chars.shape[1], np.uint32)])

    def search(after: bool) -> np.ndarray:
        low, high = np.zeros(len(pieces.lengths), np.int64), np.full(len(pieces.lengths), len(order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            at, side, same = order[middle], np.zeros(len(open_), np.int8), np.arange(len(open_))
            for i in range(pieces.chars.shape[1]):
                same = same[pieces.lengths[open_[same]] > i]
                if not same.size:
                    break
                a, b = padded[at[same] + i], pieces.chars[open_[same], i]
                side[same] = np.where(a < b, -1, np.where(a > b, 1, 0))
                same = same[a == b]
            right = (side < 0) | (after & (side == 0))
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return low

    return search(False), search(True)


def _merge(text: np.ndarray, words: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Starts of the final tokens; ``words`` has the start of each word and the end of the text."""
    depth = edges.shape[1]
    starts = np.arange(len(text))
    settled = []
    word = np.repeat(np.arange(len(words) - 1), np.diff(words))
    while starts.size:
        ends = np.append(starts[1:], len(text))
        ends[np.flatnonzero(np.diff(word))] = words[word[:-1][np.diff(word) > 0] + 1]
        ends[-1] = words[word[-1] + 1]
        joined = np.append(word[1:] == word[:-1], False)
        reach = np.append(ends[1:], 0) - starts
        usable = joined & (reach < depth)
        cost = np.where(usable, edges[starts, np.where(usable, reach, 0)], _NONE)
        heads = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        best = np.minimum.reduceat(cost, heads)
        counts = np.diff(np.append(heads, len(word)))
        hit = (cost == np.repeat(best, counts)) & (cost != _NONE)
        place = np.where(hit, np.arange(len(cost)), len(cost))
        first = np.minimum.reduceat(place, heads)
        done = np.repeat(best == _NONE, counts)
        settled.append(starts[done])
        keep = ~done
        keep[first[best != _NONE] + 1] = False
        starts, word = starts[keep], word[keep]
    return np.sort(np.concatenate(settled)) if settled else starts


def encode(column: pa.Array, path: str) -> pa.Array:
    """Piece ids of each text, as the vocabulary's own processor gives them; NULL and empty texts have none."""
    pieces = load_pieces(path)
    parts, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for _, data, offsets in text_chunks(column, 2 << 20):
        # A space in front of every text, as the vocabulary expects.
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 32)
        offsets = offsets + np.concatenate(([0], np.cumsum(filled)))
        if not len(data):
            counts.append(np.zeros(len(offsets) - 1, np.int64))
            continue
        starts = data == 32
        starts[1:] &= data[:-1] != 32
        starts[offsets[:-1][filled]] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], len(data))
        _, place, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        taken = data[ragged(starts[place], (ends - starts)[place])]
        points = _points(taken.tobytes().decode("utf-8"))
        # Word starts in characters: bytes that continue a character do not count.
        before = np.concatenate(([0], np.cumsum((taken & 0xC0) != 0x80)))
        words = before[np.concatenate(([0], np.cumsum((ends - starts)[place])))]
        text = np.where(points == 32, np.uint32(ord(SPACE)), points)
        order = suffix_array(text, pieces.chars.shape[1])
        low, high = piece_ranges(text, order, pieces)
        found = order[ragged(low, high - low)]
        edges = np.full((len(text), pieces.chars.shape[1] + 1), _NONE, np.int32)
        edges[found, np.repeat(pieces.lengths, high - low)] = np.repeat(pieces.ranks, high - low)
        tokens = _merge(text, words, edges)
        # Tokens never span words: each ends where the next starts.
        ranks = edges[tokens, np.minimum(np.diff(np.append(tokens, len(text))), edges.shape[1] - 1)]
        size = np.ones(len(tokens), np.int64)
        ids = np.where(ranks == _NONE, 0, pieces.id_of_rank[np.where(ranks == _NONE, 0, ranks)])
        strange = np.flatnonzero(ranks == _NONE)
        if strange.size:  # characters outside the vocabulary are spelt in bytes
            spelt = [chr(points[tokens[i]]).encode("utf-8") for i in strange.tolist()]
            size[strange] = [len(x) for x in spelt]
            ids = np.repeat(ids, size)
            ids[ragged((np.cumsum(size) - size)[strange], size[strange])] = np.frombuffer(b"".join(spelt), np.uint8) + np.int32(pieces.first_byte_id)
        total = np.concatenate(([0], np.cumsum(size)))
        bounds = total[np.searchsorted(tokens, words)]
        per_word = np.diff(bounds)[which]
        parts.append(ids[ragged(bounds[:-1][which], per_word)].astype(np.int32))
        until = np.concatenate(([0], np.cumsum(per_word)))
        counts.append(np.diff(until[np.searchsorted(starts, offsets)]))
    ends = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(parts)))


def decode(column: pa.Array, path: str) -> pa.Array:
    """Texts of lists of piece ids; bytes that form no character become U+FFFD, NULL lists and ids are empty."""
    pieces = load_pieces(path)
    out = []
    for ids in column:
        known = ids.values.drop_null().to_numpy() if ids.is_valid else np.zeros(0, np.int32)
        raw = pieces.blob[ragged(pieces.begins[known], pieces.sizes[known])].tobytes()
        out.append(raw.removeprefix(b" ").decode("utf-8", "replace"))
    return pa.array(out, pa.string())


def _path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)


def piece_ids(text: str | Column, tokenizer_dir: str | None = None) -> Column:
    """Column of piece ids, none for a NULL or empty text; the vocabulary's folder defaults to the one that ``TOKENIZER_DIR`` names."""
    path = _path(tokenizer_dir)
    return F.arrow_udf(lambda texts: encode(texts, path), "array<int>")(text)


def piece_text(ids: str | Column, tokenizer_dir: str | None = None) -> Column:
    """Column of texts spelt by piece ids, the inverse of ``piece_ids``; NULL lists give empty texts."""
    path = _path(tokenizer_dir)
    return F.arrow_udf(lambda lists: decode(lists, path), "string")(ids)


def pieces_and_text(text: str | Column, tokenizer_dir: str | None = None) -> Column:
    """Column with the ``ids`` of a text and the ``text`` that they spell, from one encoding; NULL counts as empty."""
    path = _path(tokenizer_dir)

    @F.arrow_udf("ids array<int>, text string")
    def both(texts: pa.Array) -> pa.Array:
        ids = encode(texts, path)
        return pa.StructArray.from_arrays([ids, decode(ids, path)], ["ids", "text"])

    return both(text)
