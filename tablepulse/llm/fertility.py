"""Quality rules from how public tokenisers cut a text.

A vocabulary learnt on ordinary prose cuts ordinary prose into few, long and
varied tokens.  Markup, tables and junk come out in short tokens, in single
bytes of characters, or in few different ones.  How far that goes depends on the
language and on the length of a text, so every text is held against the others
of its language and length: each measure has a band around their median, as
many quartile distances wide as ``BANDS`` says, and a text outside one is
rejected.  Texts whose language is unknown or rare are held against their
script, and those of a rare script against all texts of their length.

A few plain counts reject first: too few words, and too many repeated ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.llm.byte_tokens import encode_texts, load_encoding
from tablepulse.llm.components import ensure_checkpoint_dir
from tablepulse.llm.words import BYTE_CODES, IS_SPACE, mix, span_hashes, text_chunks, word_spans

WINDOW_WORDS = 5
LEAST_WORDS, MOST_REPEATED_PCT = 10, 20
#: Files of the vocabularies that measure a text, below the tokenizer folder.
VOCABULARIES = {"multilingual": "byte_bpe_multi_50k.tiktoken", "english": "byte_bpe_50k.tiktoken"}
#: Per measure: how many spreads below and above the median a text may lie, and the least spread.
BANDS = {"chars_per_token": (3.5, 6.0, 0.03), "part_share": (99.0, 6.0, 0.02), "entropy": (3.5, 6.0, 0.05)}
#: Texts that a language, script or length needs for bands of its own: a share of all, so that there are few, and a number.
GROUP_SHARE, GROUP_TEXTS = 0.001, 30
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
#: First bytes of the UTF-8 characters of each script.
_SCRIPTS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": range(0xD0, 0xD4),
    "semitic": range(0xD6, 0xDC),
    "indic": [0xE0],
    "han_kana": range(0xE3, 0xEA),
    "hangul": range(0xEA, 0xEE),
}
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` over each text."""
    return np.diff(np.concatenate(([0], np.cumsum(marks)))[offsets])


def _times_seen(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether it is the first of its kind in its text, and how often that kind occurs there."""
    _, first, kind, times = np.unique(mix(hashes + text.astype(np.uint64) * BYTE_CODES[1]), return_index=True, return_inverse=True, return_counts=True)
    opening = np.zeros(len(hashes), bool)
    opening[first] = True
    return opening, times[kind]


def word_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and repeated words of each text."""
    starts, ends, firsts = word_spans(data, offsets)
    texts = np.arange(len(offsets) - 1)
    text = np.repeat(texts, np.diff(firsts))
    counts = {
        "n_words": np.diff(firsts),
        "word_chars": _per_text(_STARTS_CHARACTER[data] & ~IS_SPACE[data], offsets),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
    }

    breaks = np.flatnonzero(data == 10)
    owner = np.concatenate([texts, np.searchsorted(offsets, breaks, "right") - 1])
    opens = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((opens, owner))
    owner, opens = owner[order], opens[order]
    closes = np.where(np.append(owner[1:] == owner[:-1], False), np.append(opens[1:], 0) - 1, offsets[owner + 1])
    worded = np.searchsorted(starts, closes) > np.searchsorted(starts, opens)
    owner, opens, closes = owner[worded], opens[worded], closes[worded]
    opening, _ = _times_seen(span_hashes(data, opens, closes), owner)
    counts["n_dup_lines"] = np.bincount(owner[~opening], minlength=len(texts))

    words = span_hashes(data, starts, ends)
    windows = np.zeros(max(0, len(words) - WINDOW_WORDS + 1), np.uint64)
    for j in range(WINDOW_WORDS):
        windows = mix(windows + words[j : j + len(windows)])
    inside = np.flatnonzero(text[: len(windows)] == text[WINDOW_WORDS - 1 :][: len(windows)])
    again = inside[_times_seen(windows[inside], text[inside])[1] > 1]
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + WINDOW_WORDS, -1)
    counts["n_repeat_words"] = np.bincount(text[np.cumsum(covered[:-1]) > 0], minlength=len(texts))
    return counts


@lru_cache(maxsize=8)
def character_parts(path: str) -> np.ndarray:
    """For each token id of a vocabulary, whether the token is only a part of a character."""
    encoding, lengths = load_encoding(path)
    parts = np.zeros(len(lengths), bool)
    for token in encoding.token_byte_values():
        try:
            token.decode("utf-8")
        except UnicodeDecodeError:
            parts[encoding.encode_single_token(token)] = True
    return parts


def token_measures(data: np.ndarray, offsets: np.ndarray, path: str) -> dict[str, np.ndarray]:
    """Number of tokens of each text, characters per token, share of parts of characters, and entropy in bits."""
    ids, counts = encode_texts(data, offsets, path)
    texts, some = len(counts), np.maximum(counts, 1)
    text = np.repeat(np.arange(texts), counts)
    kinds, times = np.unique(text << 32 | ids, return_counts=True)
    share = times / counts[kinds >> 32]
    return {
        "n_tokens": counts,
        "chars_per_token": _per_text(_STARTS_CHARACTER[data], offsets) / some,
        "part_share": np.bincount(text[character_parts(path)[ids]], minlength=texts) / some,
        "entropy": np.bincount(kinds >> 32, -share * np.log2(share), texts),
    }


def scripts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The script that most letters of each text belong to; ``latin`` without letters."""
    letters = [_per_text(np.isin(np.arange(256), list(first))[data], offsets) for first in _SCRIPTS.values()]
    return np.array(list(_SCRIPTS))[np.argmax(letters, axis=0)]


def measure(documents: DataFrame, id_col: str, text_col: str, language_col: str | None, folder: str) -> DataFrame:
    """One row per document: its id, language, script, counts, and measures under each vocabulary."""
    language = F.col(language_col).cast("string") if language_col else F.lit(None).cast("string")
    rows = documents.select(F.col(id_col).alias("id"), language.alias("language"), F.col(text_col).alias("text"))
    counted = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
    measured = [f"{name}_{vocabulary}" for vocabulary in VOCABULARIES for name in BANDS]
    schema = f"id {rows.schema['id'].dataType.simpleString()}, language string, script string, "
    schema += ", ".join([f"{name} long" for name in counted] + [f"{name} double" for name in measured])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(2)):
                found = word_counts(data, offsets)
                for vocabulary, file in VOCABULARIES.items():
                    tokens = token_measures(data, offsets, os.path.join(folder, file))
                    found.setdefault("n_tokens", tokens["n_tokens"])
                    found |= {f"{name}_{vocabulary}": tokens[name] for name in BANDS}
                part = batch.slice(first, len(offsets) - 1)
                columns = [part.column(0), part.column(1), pa.array(scripts(data, offsets).tolist()), *(pa.array(found[name]) for name in counted + measured)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "language", "script", *counted, *measured])

    return rows.mapInArrow(count, schema)


def _bands(rows: DataFrame, keys: list[str], least: float, name: str) -> DataFrame:
    """Lowest and highest accepted value of every measure for each group of ``keys`` with at least ``least`` texts.

    Quartiles are exact over measures rounded to a thousandth, so a group's
    memory is bounded by the distinct rounded values.
    """
    measured = [(f"{measure}_{vocabulary}", BANDS[measure]) for vocabulary in VOCABULARIES for measure in BANDS]
    quartiles = [F.percentile(F.round(column, 3), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(column) for column, _ in measured]
    limits = []
    for column, (below, above, least_spread) in measured:
        low, middle, high = (F.col(column)[i] for i in range(3))
        spread = F.greatest((high - low) / 1.349, F.lit(least_spread))
        limits.append(F.struct((middle - below * spread).alias("low"), (middle + above * spread).alias("high")).alias(column))
    groups = rows.groupBy(*keys).agg(F.count("*").alias("texts"), *quartiles).where(F.col("texts") >= least)
    return groups.select(*keys, F.struct(*limits).alias(name))


def quality_rules(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str | None = "lang", folder: str | None = None
) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept`` and the measures that lie ``outside`` their bands.

    ``base_failed`` texts have fewer than ten words, or more than a fifth of
    their words in repeated five-word windows; they take no part in the bands.
    NULL texts count as empty, which fails.  Repeated rows each get their own.
    A table too small for any group has no bands, so the counts alone decide.
    ``folder`` holds the vocabulary files; ``TOKENIZER_DIR`` names it by default.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PCT * F.col("n_words"))
    rows = measure(documents, id_col, text_col, language_col, folder or os.environ["TOKENIZER_DIR"])
    rows = rows.withColumn("base_failed", failed).withColumn("length_class", F.floor(F.log2(F.greatest("n_tokens", F.lit(1))))).checkpoint()
    sound = rows.where(~F.col("base_failed"))
    least = max(GROUP_TEXTS, GROUP_SHARE * sound.count())
    names = []
    for key in ("language", "script", None):
        keys, name = [key, "length_class"] if key else ["length_class"], f"bands_of_{key}"
        # At most 1 / GROUP_SHARE groups hold that share of all texts, so the broadcast does not grow with the data.
        rows = rows.join(F.broadcast(_bands(sound, keys, least, name)), keys, "left")
        names.append(name)
    bands = F.coalesce(*names)
    measured = [f"{measure}_{vocabulary}" for vocabulary in VOCABULARIES for measure in BANDS]
    outside = F.array_compact(F.array(*[F.when(~F.col(column).between(bands[column]["low"], bands[column]["high"]), F.lit(column)) for column in measured]))
    rows = rows.withColumn("outside", F.when(~F.col("base_failed"), outside).otherwise(F.array().cast("array<string>")))
    kept = ~F.col("base_failed") & (F.size("outside") == 0)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
    return rows.select(F.col("id").alias(id_col), *counts, *measured, "base_failed", kept.alias("kept"), "outside")
