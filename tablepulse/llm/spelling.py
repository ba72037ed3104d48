"""Spelling variants by composing automata.

The frequent words of a corpus form an acceptor.  Composed with a transducer
that makes exactly one edit, and with the acceptor again, it accepts just the
pairs of words that are one inserted, deleted or replaced letter apart, so no
word is compared with all others.

The composition is cut at its initial states.  An edit lies either behind the
first half of a word or inside it; words that share their first half meet in
the state behind that half, and words that share their second half in the
state before it.  Spark brings the words of each such state together, and a
task builds the state's own minimal acceptor and walks the composition.  Every
pair is found in exactly one of them.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.llm.components import ensure_checkpoint_dir

#: Letters that make up words: A to Z and the accented letters of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS, LEAST_TIMES = 6, 5
#: A near word is a word's usual form if it occurs at least this many times as often.
USUAL = 5
#: Distinct words that a task counts before it hands them over.
COUNTED_AT_ONCE = 100_000
#: Rows of an Arrow batch that a task turns into Python values at a time.
ROWS_AT_ONCE = 500

State = tuple[bool, dict[str, int]]


def _in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(first, ROWS_AT_ONCE) for batch in batches for first in range(0, batch.num_rows, ROWS_AT_ONCE))


def frequent_words(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: words of at least six letters that occur at least five times in all texts, with A-Z as a-z."""
    letters = re.compile(f"[{LETTERS}]{{{LEAST_LETTERS},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        counts: Counter[str] = Counter()
        for batch in _in_slices(batches):
            for text in pc.ascii_lower(batch.column(0)):
                counts.update(letters.findall(text.as_py() or ""))
                if len(counts) > COUNTED_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    counts = documents.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TIMES)


def minimal_acceptor(words: list[str]) -> list[State]:
    """States (whether a word ends there, next state by letter) of the smallest acceptor of sorted words; the last one is the start."""
    states: dict[tuple[bool, tuple[tuple[str, int], ...]], int] = {}
    path: list[list] = [[False, {}]]
    before = ""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, arcs = path.pop()
            path[-1][1][before[len(path) - 1]] = states.setdefault((ends, tuple(arcs.items())), len(states))

    for word in words:
        shared = len(os.path.commonprefix([before, word]))
        close(shared)
        path += [[False, {}] for _ in word[shared:]]
        path[-1][0] = True
        before = word
    close(0)
    return [(ends, dict(arcs)) for ends, arcs in states] + [(path[0][0], path[0][1])]


def one_edit_pairs(words: list[str], edit_at_end: bool = True) -> Iterator[tuple[str, str]]:
    """Pairs of sorted words that one replaced or inserted letter turns into each other, each pair once.

    An inserted letter counts as the last of a run of equal ones.  Without
    ``edit_at_end``, pairs whose inserted letter is the last of all are left out.
    """
    states = minimal_acceptor(words)
    agree: dict[tuple[int, int], bool] = {}

    def share_an_end(pair: tuple[int, int]) -> bool:
        """Whether some letters lead from both states to the end of a word."""
        stack = [pair]
        while stack:
            (one_ends, one), (two_ends, two) = (states[i] for i in stack[-1])
            if stack[-1][0] == stack[-1][1] or (one_ends and two_ends):
                agree[stack.pop()] = True
                continue
            steps = [(one[a], two[a]) for a in one.keys() & two.keys()]
            unknown = [step for step in steps if step not in agree]
            if unknown and not any(agree.get(step) for step in steps):
                stack.append(unknown[0])
            else:
                agree[stack.pop()] = any(agree.get(step) for step in steps)
        return agree[pair]

    # (state of either word, whether the edit is made, a letter that may not follow, letters so far)
    stack: list = [(len(states) - 1, len(states) - 1, False, "", None)]
    while stack:
        i, j, edited, barred, trail = stack.pop()
        (one_ends, one), (two_ends, two) = states[i], states[j]
        if edited:
            if one_ends and two_ends and (edit_at_end or not barred):
                yield _spell(trail)
            for a in one.keys() & two.keys():
                if a != barred and share_an_end((one[a], two[a])):
                    stack.append((one[a], two[a], True, "", (trail, a, a)))
            continue
        for b, state in one.items():
            stack.append((state, state, False, "", (trail, b, b)))
            if share_an_end((i, state)):
                stack.append((i, state, True, b, (trail, "", b)))
            for a, other in one.items():
                if a < b and share_an_end((other, state)):
                    stack.append((other, state, True, "", (trail, a, b)))


def _spell(trail: tuple | None) -> tuple[str, str]:
    letters = []
    while trail:
        trail, *pair = trail
        letters.append(pair)
    one, two = zip(*reversed(letters), strict=True)
    return "".join(one), "".join(two)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for all words of ``words(word, n)`` that are one edit apart, in both directions."""
    length = F.length("word")
    shared = []
    for shorter in (length, length - 1):
        half = F.floor(shorter / 2).cast("int")
        rest = shorter - half
        front = F.struct(
            F.lit(True).alias("front"), shorter.alias("shorter"), F.substring("word", F.lit(1), half).alias("part"), F.substring("word", half + 1, length).alias("open")
        )
        back = F.struct(
            F.lit(False).alias("front"), shorter.alias("shorter"), F.substring("word", length - rest + 1, rest).alias("part"), F.substring("word", F.lit(1), length - rest).alias("open")
        )
        shared += [front, back]
    states = words.select("n", F.explode(F.array(*shared)).alias("at")).select("n", "at.*").groupBy("front", "shorter", "part")
    # A state holds words with half of their letters in common and one of two lengths.
    states = states.agg(F.sort_array(F.collect_list(F.struct("open", "n"))).alias("words")).where(F.size("words") > 1)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_slices(batches):
            found: tuple[list, list, list] = ([], [], [])
            for front, shorter, part, group in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                times = {word["open"]: word["n"] for word in group}
                for pair in one_edit_pairs(list(times), edit_at_end=front):
                    if min(map(len, pair)) + len(part) > shorter:  # two longer words meet again where they are the shorter ones
                        continue
                    for word, near in (pair, pair[::-1]):
                        found[0].append(part + word if front else word + part)
                        found[1].append(part + near if front else near + part)
                        found[2].append(times[near])
            yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.string()), pa.array(found[1], pa.string()), pa.array(found[2], pa.int64())], ["word", "near", "near_n"])

    return states.select("front", "shorter", "part", "words").mapInArrow(walk, "word string, near string, near_n long")


def spelling_variants(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n, n_near, form, form_n, root)``: frequent words with the usual form that each is a variant of.

    Two words are near if exactly one letter is inserted, deleted or replaced
    between them.  A word's ``form`` is its most frequent near word (of equal
    ones the first in code-point order), if that occurs at least five times as
    often as the word, otherwise NULL; ``root`` follows forms to the last one.
    NULL and empty texts have no words; repeated rows count each time.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    words = frequent_words(documents, text_col).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.n") >= USUAL * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"),
        F.when(usual, -F.col("best.n")).alias("form_n"),
    )
    rows = forms.withColumn("root", F.coalesce("form", "word")).checkpoint()
    # Each round doubles the steps taken; forms grow fivefold at every step, so there are few.
    while True:
        onward = rows.where("root <> word").select(F.col("word").alias("root"), F.col("root").alias("further"))
        if not onward.join(rows.where("root <> word").select("root").distinct(), "root").limit(1).count():
            return rows
        rows = rows.join(onward, "root", "left").withColumn("root", F.coalesce("further", "root")).drop("further").checkpoint()
