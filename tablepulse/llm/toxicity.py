"""Toxicity scores from subword embeddings averaged into a linear softmax.

A text is read in passages of eight words.  Every passage is the average of
the embeddings of its character n-grams (4 to 6 bytes, word edges included),
which a linear layer turns into class scores; the text's log-odds are the
softmax-weighted sum over its passages, so length does not dilute a short
insult.  Embeddings and layer are trained jointly in numpy.  A misspelt or
inflected word never seen in training shares most n-grams with known ones.

Training reads a bounded sample: at most ``SAMPLE_ROWS`` toxic and twice as many
clean labelled texts, chosen by a hash of their ids, of at most ``LONGEST_BYTES``
each and ``SAMPLE_BYTES`` in all per label.  Scoring reads every text whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.llm.words import FOLDED_CODES, IS_SPACE, text_chunks, word_spans

SAMPLE_ROWS = 800
#: Longest text to learn from, and all texts of one label together.
LONGEST_BYTES, SAMPLE_BYTES = 1 << 16, 3 << 20
PASSAGE_WORDS = 8
GRAM_BYTES = (4, 5, 6)
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 4
STEPS = 24
_BYTE = np.where(IS_SPACE, 0, FOLDED_CODES >> np.uint64(32)).astype(np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per n-gram bucket (its embedding times the linear layer) and the intercept."""

    weights: np.ndarray
    intercept: float


def _grams(data: np.ndarray) -> np.ndarray:
    """Buckets of the n-grams that start at the byte before each byte; ``BUCKETS`` where a word edge cuts one."""
    n, longest = len(data) + 1, max(GRAM_BYTES)
    codes, space = np.zeros(n + longest, np.uint32), np.ones(n + longest, bool)
    codes[1:n], space[1:n] = _BYTE[data], IS_SPACE[data]
    hashed, inside, out = codes[:n] + np.uint32(1), np.ones(n, bool), []
    for k in range(1, longest):
        hashed = (hashed ^ codes[k : k + n]) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        if k + 1 in GRAM_BYTES:
            out.append(np.where(inside, (hashed * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKET_BITS), np.uint32(BUCKETS)))
        inside = inside & ~space[k : k + n]
    return np.stack(out)


def _passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each passage (and the end of the last), and the text it belongs to."""
    starts, _, firsts = word_spans(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    heads = np.flatnonzero((np.arange(len(starts)) - firsts[text]) % PASSAGE_WORDS == 0)
    return np.append(starts[heads], len(data) + 1), text[heads]


def _pool(odds: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each text from those of its passages, and each passage's share in them."""
    most = np.full(texts, -30.0)
    np.maximum.at(most, text, odds)
    parts = np.exp(odds - most[text])
    total = np.bincount(text, parts, texts)
    return most + np.log(np.maximum(total, 1e-12)), parts / np.maximum(total, 1e-12)[text]


def train(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Fit embeddings and linear layer by gradient descent on the texts' 0/1 labels.

    Without both labels there is nothing to learn; the model then gives every
    text the share of toxic labels, or 0 without any.
    """
    toxic = np.asarray(toxic, float)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(BUCKETS + 1, np.float32), 30.0 if toxic.sum() else -30.0)
    # N-grams are kept for one chunk of texts at a time; what a step needs beyond them is made anew for each chunk.
    chunks: list[tuple[np.ndarray, np.ndarray]] = []
    owner = []
    for first, data, offsets in text_chunks(pa.array(texts, pa.string())):
        edges, text = _passages(data, offsets)
        found = _grams(data).T
        passage = np.searchsorted(edges, np.arange(len(found)), "right") - 1
        kept = (found < BUCKETS) & (passage >= 0)[:, None]
        chunks.append((found[kept].astype(np.int32), np.bincount(np.repeat(passage, kept.sum(axis=1) * (passage >= 0)), minlength=len(text))))
        owner.append(text + first)
    owner = np.concatenate(owner)
    even = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (len(toxic) - toxic.sum()))
    random = np.random.default_rng(1)
    embeddings, layer, intercept = random.normal(0, 0.01, (BUCKETS, DIMENSIONS)), random.normal(0, 1, DIMENSIONS), -3.0
    moved = [np.zeros_like(embeddings), np.zeros_like(layer)]
    for _ in range(STEPS):
        weights = embeddings @ layer
        odds = np.concatenate([np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights[grams], len(sizes)) / np.maximum(sizes, 1) for grams, sizes in chunks])
        pooled, part = _pool(intercept + odds, owner, len(toxic))
        error = (1 / (1 + np.exp(-pooled)) - toxic) * even
        slope, at = np.zeros(BUCKETS), 0
        for grams, sizes in chunks:
            passages = slice(at, at + len(sizes))
            slope += np.bincount(grams, np.repeat(error[owner[passages]] * part[passages] / np.maximum(sizes, 1), sizes), BUCKETS)
            at += len(sizes)
        # Steps are scaled by the largest slope: n-grams seen in many texts move, chance ones hardly.
        for values, step, past, rate in ((embeddings, slope[:, None] * layer, moved[0], 1.0), (layer, embeddings.T @ slope, moved[1], 0.02)):
            past *= 0.8
            past += step / max(np.abs(step).max(), 1e-12)
            values -= rate * past
        intercept -= error.sum()
    return ToxicityModel(np.append(embeddings @ layer, 0).astype(np.float32), float(intercept))


def scores(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """Probability that each text is toxic; texts without words get the lowest one."""
    out = [np.zeros(0)]
    for _, data, offsets in text_chunks(column):
        edges, text = _passages(data, offsets)
        grams = _grams(data)
        sums = np.concatenate(([0.0], np.cumsum(model.weights[grams].sum(axis=0), dtype=float)))
        counts = np.concatenate(([0], np.cumsum((grams < BUCKETS).sum(axis=0))))
        odds = model.intercept + np.diff(sums[edges]) / np.maximum(np.diff(counts[edges]), 1)
        out.append(1 / (1 + np.exp(-_pool(odds, text, len(offsets) - 1)[0])))
    return np.concatenate(out)


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on the labelled texts; rows whose id or label is NULL are left out."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")).where("id is not null and toxic in (0, 1)")
    order = [F.xxhash64("id"), F.col("id")]
    chosen = known.where("toxic = 1").orderBy(*order).limit(SAMPLE_ROWS).union(known.where("toxic = 0").orderBy(*order).limit(2 * SAMPLE_ROWS))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.coalesce(F.octet_length("text"), F.lit(0)) <= LONGEST_BYTES)
    # At most 3 * SAMPLE_ROWS ids, so the broadcast does not grow with the data.
    upto = F.sum(F.octet_length("text")).over(Window.partitionBy("toxic").orderBy(*order, "text"))
    found = texts.join(F.broadcast(chosen), "id").withColumn("upto", F.coalesce(upto, F.lit(0))).where(F.col("upto") <= SAMPLE_BYTES)
    rows = found.select("id", "text", "toxic").orderBy("id", "text").toArrow()
    return train(rows["text"].to_pylist(), rows["toxic"].to_numpy())


def toxicity_score(model: ToxicityModel, documents: DataFrame, text_col: str = "text") -> Column:
    """Column with the model's score (0 to 1) for ``documents[text_col]``; NULL counts as the empty text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scores(shared.value, texts))

    return score(F.col(text_col))
