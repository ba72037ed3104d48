"""Spelling variants compared with edits tried one by one, on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablepulse.llm.spelling import ROWS_AT_ONCE, _in_slices, one_edit_pairs, spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@settings(max_examples=150, deadline=None)
@given(st.sets(st.text("abé", max_size=6), max_size=20))
def test_composition_accepts_exactly_the_near_pairs(words):
    words = sorted(words)
    found = [tuple(sorted(pair)) for pair in one_edit_pairs(words)]
    assert sorted(found) == [(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if one_edit_apart(a, b)]


def variants_by_hand(texts: list[str | None]) -> dict:
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), word) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in words if one_edit_apart(word, other)] for word in words}
    best = {word: min(found, key=lambda w: (-words[w], w)) if found else None for word, found in near.items()}
    form = {word: other if other and words[other] >= 5 * words[word] else None for word, other in best.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {word: (n, len(near[word]), form[word], words.get(form[word]), root(word)) for word, n in words.items()}


def test_variants_equal_those_found_by_hand(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abÉé") for _ in range(rng.randint(5, 9))) for _ in range(250)]
    texts = [" ".join(word for word in rng.sample(words, 60) for _ in range(rng.choice((1, 1, 2, 9)))) for _ in range(40)]
    # A chain of forms, each five times as frequent as the one before; ties; a very long word; odd rows.
    texts += ["qqqqqq " * 5, "Qqqqqqw-" * 25, "qqqqqqww " * 125, "qqqqqqwww\n" * 625, "wwwwww1" * 25, "wwwwwx wwwwwy " * 125]
    texts += [("z" * 20_000 + " ") * 5, ("z" * 20_001 + " ") * 30, None, "", "×÷×÷×÷ " * 7]
    frame = spark.createDataFrame([(text, "x") for text in texts], "text string, word string").repartition(4)
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling_variants(frame).collect()}
    assert found == variants_by_hand(texts)
    assert found["qqqqqq"][4] == "qqqqqqwww" and found["wwwwww"][2] == "wwwwwx"


def test_no_texts_have_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_batches_are_taken_a_few_rows_at_a_time():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(n))}) for n in (0, 3 * ROWS_AT_ONCE + 1, 1)]
    parts = list(_in_slices(iter(batches)))
    assert max(part.num_rows for part in parts) == ROWS_AT_ONCE
    assert [n for part in parts for n in part["n"].to_pylist()] == [*range(3 * ROWS_AT_ONCE + 1), 0]
