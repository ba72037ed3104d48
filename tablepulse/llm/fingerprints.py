"""Document fingerprints by winnowing.

Words are hashed in runs of five; of every sixteen successive runs the one with
the smallest hash is kept, the rightmost of equal ones, together with its
position.  Texts that share a passage of at least twenty words therefore share
a fingerprint entry of it, wherever the passage stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.llm.components import ensure_checkpoint_dir

RUN_WORDS, WINDOW_RUNS = 5, 16
#: Scripts written without spaces count each character as a word.
_WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[^\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]+"
_PLACES = (1 << 31) - 1


def _ahead(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0)))


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _placed(run: Column, i: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(run, 32), 31).bitwiseOR(F.lit(_PLACES) - i.cast("long"))


def _hashes(marks: Column) -> Column:
    return F.array_distinct(F.transform(marks, lambda x: F.shiftrightunsigned(x, 31)))


def winnow(text: Column) -> Column:
    """Fingerprint of a text: longs of a 32-bit hash and, below it, the position counted down from 2**31 - 1.

    The smallest of such longs is the smallest hash, and among equal hashes the
    rightmost.  A text of fewer than five words is one run, one of fewer than
    sixteen runs is one window; a text without words has no entries.
    """

    def runs(words: Column) -> Column:
        def pair(x: Column, by: int) -> Column:
            return F.zip_with(x, _ahead(x, by), lambda a, b: F.xxhash64(a, b))

        four = _let(pair(words, 1), lambda two: pair(two, 2))
        five = F.zip_with(four, _ahead(words, RUN_WORDS - 1), lambda a, b: F.xxhash64(a, b))
        return F.slice(five, 1, F.greatest(F.size(words) - RUN_WORDS + 1, F.least(F.size(words), F.lit(1))))

    def windows(placed: Column) -> Column:
        def halved(width: int) -> Column:
            """Smallest entry of every ``width`` successive ones, from those of half the width."""
            if width == 1:
                return placed
            return _let(halved(width // 2), lambda x: F.zip_with(x, _ahead(x, width // 2), lambda a, b: F.least(a, b)))

        least = halved(WINDOW_RUNS)
        return F.array_distinct(F.slice(least, 1, F.greatest(F.size(placed) - WINDOW_RUNS + 1, F.least(F.size(placed), F.lit(1)))))

    words = F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), lambda w: F.xxhash64(w))
    return _let(F.transform(_let(words, runs), _placed), windows)


def fingerprint_text(marks: Column) -> Column:
    """The fingerprint as ``position:hash`` entries joined by commas."""

    def entry(x: Column) -> Column:
        place = F.lit(_PLACES) - x.bitwiseAND(F.lit(_PLACES))
        return F.concat(place.cast("string"), F.lit(":"), F.hex(F.shiftrightunsigned(x, 31)))

    return F.array_join(F.transform(marks, entry), ",")


def likeness(a: Column, b: Column) -> Column:
    """Twice the number of hashes in both fingerprints over the number in each: 1 for equal ones, 0 for strangers."""

    def of(x: Column) -> Column:
        total = F.size(x["a"]) + F.size(x["b"])
        return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(x["a"], x["b"])) / total)

    return _let(F.struct(_hashes(a).alias("a"), _hashes(b).alias("b")), of)


def next_ids(ids: DataFrame) -> DataFrame:
    """``(id, chars, next_id)``: each distinct id of ``ids(id, chars)`` with the following one, the last with the first.

    Works on sorted stretches and joins them at their ends, so no task sees all ids.
    """
    ensure_checkpoint_dir(ids.sparkSession)
    rows = ids.where("id is not null").groupBy("id").agg(F.max("chars").alias("chars"))
    rows = rows.repartitionByRange("id").withColumn("stretch", F.spark_partition_id()).checkpoint()
    every = Window.orderBy("stretch")
    ends = rows.groupBy("stretch").agg(F.min("id").alias("first"))
    ends = ends.select("stretch", F.coalesce(F.lead("first").over(every), F.first("first").over(every)).alias("after"))
    within = Window.partitionBy("stretch").orderBy("id")
    # One row per task of the sort, whatever the number of ids.
    rows = rows.withColumn("following", F.lead("id").over(within)).join(F.broadcast(ends), "stretch")
    return rows.select("id", "chars", F.coalesce("following", "after").alias("next_id"))


def fingerprints_with_edits(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all documents, and how much of them an edit of half the text leaves.

    The edited text has its last half replaced by the beginning of the next
    document's.  Returns ``(<id_col>, n_chars, edited_text, marks, edited_marks,
    near_edited, near_next)``.  NULL texts are empty; of documents that repeat an
    id the smallest text counts as the next one's; a NULL id has no next document.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    following = next_ids(texts.select("id", F.length("text").alias("chars")))
    marked = texts.withColumn("marks", winnow(F.col("text")))
    # One shuffle by id serves both the texts and the beginnings that they lend to others.
    keyed = marked.where("id is not null").repartition("id")
    lends = following.select(F.col("next_id").alias("id"), F.col("id").alias("to"), F.expr("chars div 2").cast("int").alias("take"))
    donors = keyed.join(lends, "id").select(F.col("to").alias("id"), F.struct(F.left("text", "take").alias("text"), "marks").alias("next"))
    donors = donors.groupBy("id").agg(F.min("next").alias("next"))
    nothing = F.lit(None).cast("struct<text:string,marks:array<bigint>>").alias("next")
    both = keyed.join(donors, "id", "left").select("id", "text", "marks", "next")
    both = both.unionByName(marked.where("id is null").select("id", "text", "marks", nothing))
    chars = F.length("text")
    half = F.floor(chars / 2).cast("int")
    edited = F.concat(F.left("text", chars - half), F.left(F.coalesce("next.text", F.lit("")), half))
    both = both.select("id", chars.cast("long").alias("n_chars"), edited.alias("edited_text"), "marks", F.coalesce("next.marks", F.array().cast("array<bigint>")).alias("next_marks"))
    both = both.withColumn("edited_marks", winnow(F.col("edited_text")))
    return both.select(
        F.col("id").alias(id_col),
        "n_chars",
        "edited_text",
        "marks",
        "edited_marks",
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )
