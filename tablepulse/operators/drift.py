"""How far each column's fill and distinct count move from one day to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.operators.columns import join_null_safe, positional
from tablepulse.operators.health import missing_count_aggs
from tablepulse.operators.profile import dup_distinct_of, value_counts_of

TIE = 1e-9


def profile_drift(df: DataFrame, day: str) -> DataFrame:
    """Per value of ``day`` but the first, and column: fill, distinct count, their change and its rank within the day.

    Rank 1 moved most; changes within ``TIE`` of each other share a rank.
    """
    pdf, fields = positional(df)
    tagged = pdf.select(next(f for f in fields if f.name == day).col.alias("day"), *[f.col for f in fields])
    counts = tagged.groupBy("day").agg(*missing_count_aggs(fields))
    fill = [
        F.struct(
            F.lit(f.ordinal).alias("ordinal"),
            F.lit(f.name).alias("column_name"),
            ((F.col("N") - F.col(f"m{f.ordinal}")) * F.lit(100.0) / F.col("N")).alias("fill_pct"),
        )
        for f in fields
    ]
    distinct = dup_distinct_of(value_counts_of(tagged, fields, ["day"]), ["day"])
    rows = join_null_safe(counts.select("day", F.inline(F.array(*fill))), distinct, ["day", "ordinal"])
    rows = rows.withColumn("distinct_count", F.coalesce("distinct_count", F.lit(0)).cast("bigint"))
    # From here on there is one row per day and column.
    days = Window.partitionBy("ordinal").orderBy("day")
    before = F.lag("distinct_count").over(days)
    change = (F.col("distinct_count") - before) * F.lit(100.0) / F.greatest("distinct_count", before)
    rows = rows.select(
        "*",
        F.row_number().over(days).alias("nth"),
        (F.col("fill_pct") - F.lag("fill_pct").over(days)).alias("fill_change"),
        F.when(F.greatest("distinct_count", before) == 0, 0.0).otherwise(change).alias("distinct_change_pct"),
    ).where("nth > 1")

    def rank(name: str) -> Column:
        moves = F.collect_list(F.abs(name)).over(Window.partitionBy("day"))
        return (F.size(F.filter(moves, lambda m: m > F.abs(name) + TIE)) + 1).cast("int")

    return rows.select(
        F.col("day").alias(day), "column_name", "fill_pct", "fill_change", "distinct_count", "distinct_change_pct",
        rank("fill_change").alias("fill_rank"), rank("distinct_change_pct").alias("distinct_rank"),
    )
