"""Values that stand out: by the shape of a text, or by their distance from the others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions import cells
from tablepulse.operators.columns import join_null_safe, positional
from tablepulse.operators.ranks import nearest_rank_quantiles


def text_pattern(text: Column) -> Column:
    """Shape of a text: runs of capitals as ``A``, runs of other letters as ``a``, every digit as ``9``, the rest as it is."""
    text = F.regexp_replace(text, r"[\p{Lu}\p{Lt}]+", "A")
    text = F.regexp_replace(text, r"[\p{L}&&[^\p{Lu}\p{Lt}]]+", "a")
    return F.regexp_replace(text, r"\p{Nd}", "9")


def text_patterns(df: DataFrame) -> DataFrame:
    """``(column_name, pattern, row_count, distinct_count, example)`` for every shape in every text column.

    ``example`` is the smallest value of that shape.  NULLs are left out; an empty
    text has the empty pattern.  Each distinct value is turned into its shape once.
    """
    pdf, fields = positional(df)
    texts = [F.struct(F.lit(f.name).alias("column_name"), f.col.cast("string").alias("value")) for f in fields if cells.kind(f.dtype) == "string"]
    if not texts:
        raise ValueError("the table has no text column")
    values = pdf.select(F.inline(F.array(*texts))).where("value is not null").groupBy("column_name", "value").agg(F.count("*").alias("n"))
    return values.groupBy("column_name", text_pattern(F.col("value")).alias("pattern")).agg(
        F.sum("n").alias("row_count"), F.count("*").alias("distinct_count"), F.min("value").alias("example")
    )


def outliers(df: DataFrame, column: str, by: Sequence[str], reach: float = 3.0) -> DataFrame:
    """The rows whose ``column`` lies far off that of the other rows of their group, with ``lower_limit`` and ``upper_limit``.

    The limits lie ``reach`` times the distance between the quartiles below the
    first and above the third one, which are values of the group (nearest rank).
    Only finite numbers count.  NULL in a column of ``by`` is a group of its own.
    """
    number = F.col(column).cast("double")
    finite = df.where(number.isNotNull() & ~F.isnan(number) & (F.abs(number) < float("inf")))
    counts = finite.groupBy(*by, (number + F.lit(0.0)).alias("x")).agg(F.count("*").alias("n"))
    quartiles = nearest_rank_quantiles(counts, by, (0.25, 0.75)).groupBy(*by).agg(F.min("x").alias("q1"), F.max("x").alias("q3"))
    margin = F.lit(reach) * (F.col("q3") - F.col("q1"))
    limits = quartiles.select(*by, (F.col("q1") - margin).alias("lower_limit"), (F.col("q3") + margin).alias("upper_limit"))
    beyond = F.greatest(F.col("lower_limit") - number, number - F.col("upper_limit")) > 1e-9
    return join_null_safe(finite, limits, by, "inner").where(beyond)
