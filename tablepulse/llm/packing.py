"""Packing of tokenised texts into fixed-length training sequences along a Hilbert curve.

Texts get a vector of hashed character trigrams, projected to four dimensions
by fixed random signs.  Their order along a Hilbert curve through that space
puts texts that are written alike next to each other.  Spark range-partitions
and sorts by that order; each task then tokenises its stretch of the curve and
lays the ids end to end, so neighbours share sequences and no gap arises.

Sequences hold 1,024 ids.  What is left at the end of a task's stretch is cut
into sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.llm.byte_tokens import encode_texts
from tablepulse.llm.hilbert import hilbert_index
from tablepulse.llm.words import mix, text_chunks

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
DIMENSIONS, AXIS_BITS = 4, 15
_LANE = 16
#: For each hashed trigram a sign (0 or 1) per dimension, packed into 16-bit lanes.
_SIGNS = (mix(np.arange(1 << 16, dtype=np.uint64) + np.uint64(77))[:, None] >> np.arange(DIMENSIONS, dtype=np.uint64)) & np.uint64(1)
_SIGNS = (_SIGNS << (np.arange(DIMENSIONS, dtype=np.uint64) * np.uint64(_LANE))).sum(axis=1, dtype=np.uint64)

PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def curve_keys(column: pa.Array) -> np.ndarray:
    """Hilbert position of each text's projected trigram vector."""
    keys = []
    for _, data, offsets in text_chunks(column):
        padded = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
        grams = ((padded[:-2] | padded[1:-1] << np.uint32(8) | padded[2:] << np.uint32(16)) * np.uint32(0x9E3779B1)) >> np.uint32(16)
        # Lanes are summed over stretches too short to overflow, then text by text.
        cuts = np.unique(np.concatenate([offsets, np.arange(0, len(data), (1 << _LANE) - 1)]))[:-1]
        sums = np.zeros((len(offsets), DIMENSIONS))
        if len(cuts):
            lanes = np.add.reduceat(_SIGNS[grams], cuts)
            text = np.searchsorted(offsets, cuts, "right") - 1
            for i in range(DIMENSIONS):
                lane = (lanes >> np.uint64(i * _LANE)) & np.uint64((1 << _LANE) - 1)
                sums[:, i] = np.bincount(text, lane.astype(float), len(offsets))
        lengths = np.diff(offsets)[:, None]
        lean = 2 * sums[:-1] / np.maximum(lengths, 1) - 1
        place = np.where(lengths > 0, 0.5 + 0.5 * lean / (np.abs(lean) + 0.05), 0.5)
        keys.append(hilbert_index((place * ((1 << AXIS_BITS) - 1)).astype(np.uint64), AXIS_BITS))
    return np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)


class _Packer:
    """Lays texts end to end and hands out pieces once their sequence is settled."""

    def __init__(self, task: int, length: int):
        self.length, self.sequence, self.filled = length, task << 40, 0
        self.waiting: list[tuple] = []  # pieces of the open sequence: key, start, doc_tokens, ids

    def add(self, keys: list, counts: np.ndarray, ids: np.ndarray) -> Iterator[tuple]:
        ends = np.cumsum(counts)
        cuts = np.arange(self.length - self.filled, len(ids), self.length)
        edges = np.unique(np.concatenate([[0], ends, cuts]))
        owner = np.searchsorted(ends, edges[:-1], "right")
        begins = ends - counts
        for a, b, t in zip(edges[:-1].tolist(), edges[1:].tolist(), owner.tolist(), strict=True):
            self.waiting.append((keys[t], a - int(begins[t]), int(counts[t]), ids[a:b]))
            self.filled += b - a
            if self.filled == self.length:
                yield from self.settle(self.length)
        self.waiting = [(*x[:3], x[3].copy()) for x in self.waiting]

    def settle(self, room: int) -> Iterator[tuple]:
        """Close the first ``room`` ids of the open sequence as a sequence of their own."""
        offset = 0
        while offset < room:
            key, start, total, ids = self.waiting.pop(0)
            now = ids[: room - offset]
            if len(now) < len(ids):
                self.waiting.insert(0, (key, start + len(now), total, ids[len(now) :]))
            yield key, start, len(now), total, self.sequence, offset, now.tobytes()
            offset += len(now)
        self.filled -= room
        self.sequence += 1

    def finish(self) -> Iterator[tuple]:
        while self.filled:
            yield from self.settle(1 << (self.filled.bit_length() - 1))


def pack_documents(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_dir: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """One row per piece of a text: ``(<id_col>, start, length, doc_tokens, sequence_id, offset, ids)``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers; ``start`` counts the text's ids before the piece, ``offset`` those
    of the sequence.  Every text ends with id 0, so a NULL or empty text is one
    piece of one id.  Rows that repeat an id or have none are packed one by
    one like all others.  ``tokenizer_dir`` defaults to the folder that the
    environment variable ``TOKENIZER_DIR`` names.  Other columns are ignored.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)

    @F.arrow_udf("long")
    def curve(texts: pa.Array) -> pa.Array:
        return pa.array(curve_keys(texts))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(TaskContext.get().partitionId(), sequence_tokens)

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            types = [pa.int64()] * 6 + [pa.binary()]
            names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, data, offsets in text_chunks(batch.column(1), 4 << 20):
                ids, counts = encode_texts(data, offsets, path)
                ids = np.insert(ids, np.cumsum(counts), END_OF_TEXT).astype("<u4")
                yield table(list(packer.add(keys[first : first + len(counts)], counts + 1, ids)))
        yield table(list(packer.finish()))

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = texts.withColumn("curve", curve("text")).repartitionByRange("curve", "id").sortWithinPartitions("curve", "id")
    return ordered.select("id", "text").mapInArrow(pack, f"id long, {PIECE}").withColumnRenamed("id", id_col)
