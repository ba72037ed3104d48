"""Column profiles per group (per ticker, per load cut-off) and their comparison.

The same passes as the whole-table profile run with the group columns added
to every grouping key: pass A becomes ``groupBy(group).agg(...)``, pass B
counts ``(group, ordinal, value)`` and pass C selects ranks per
``(group, ordinal)``.  A hot group is no problem for passes A and B (partial
aggregation) and pass C splits it into value ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions import cells
from tablepulse.operators import ranks
from tablepulse.operators.columns import join_null_safe, materialize, positional
from tablepulse.operators.profile import (
    dup_distinct_of,
    medians_of,
    scalar_metrics_of,
    value_counts_of,
)


def column_profile_by(
    df: DataFrame,
    group: Sequence[str],
    *,
    bucket_rows: int = ranks.DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Per (group, column): the fourteen metrics of the column profile.

    The group columns themselves are not profiled.  Groups compare exactly as
    stored (NULL is a group of its own).
    """
    pdf, fields = positional(df)
    by_name = {f.name: f for f in fields}
    gcols = [by_name[g].col_name for g in group]
    profiled = [f for f in fields if f.name not in group]
    vc = materialize(value_counts_of(pdf, profiled, gcols))
    reuse = bool(df.sparkSession.sparkContext.getCheckpointDir())
    a = scalar_metrics_of(pdf, profiled, group=gcols, counts=vc if reuse else None)
    b = dup_distinct_of(vc, gcols)
    out = join_null_safe(a, b, [*gcols, "ordinal"])
    if any(cells.is_numeric(f.dtype) for f in profiled):
        med = medians_of(vc, profiled, gcols, bucket_rows=bucket_rows)
        out = join_null_safe(out, med, [*gcols, "ordinal"])
    else:
        out = out.withColumn("median", F.lit(None).cast("double"))
    return out.select(
        *[F.col(c).alias(g) for c, g in zip(gcols, group)],
        "ordinal",
        "column_name",
        "data_type",
        F.try_divide((F.col("row_count") - F.col("missing_count")) * F.lit(100.0), F.col("row_count")).alias("fill_pct"),
        (F.col("row_count") - F.col("missing_count")).cast("bigint").alias("present_count"),
        F.col("missing_count").cast("bigint").alias("missing_count"),
        F.coalesce("distinct_count", F.lit(0).cast("bigint")).alias("distinct_count"),
        F.coalesce("duplicate_count", F.lit(0).cast("bigint")).alias("duplicate_count"),
        "min_value",
        "max_value",
        "min_length",
        "max_length",
        "stddev",
        "variance",
        "mean",
        F.col("median").cast("double").alias("median"),
    )


def compare_profiles(df: DataFrame, in_a: Column) -> DataFrame:
    """Fill, duplicate and distinct counts of two versions of a table, side by side.

    Version B is every row; version A the rows where ``in_a`` holds.  One scan
    feeds both: each row is counted for B and, when it belongs to A, again for
    A (an ``explode`` of one or two side labels), and the grouped passes run
    once with the side as group.
    """
    pdf, fields = positional(df)
    side = F.explode(
        F.when(F.coalesce(in_a, F.lit(False)), F.array(F.lit("a"), F.lit("b"))).otherwise(
            F.array(F.lit("b"))
        )
    ).alias("side")
    # The condition refers to stored names, so evaluate it before renaming.
    tagged = df.select(side, *[F.col(f"`{f.name}`").alias(f.col_name) for f in fields])
    a = tagged.groupBy("side").agg(
        F.count(F.lit(1)).alias("N"),
        *[F.count_if(cells.missing(f.col, f.dtype)).alias(f"m{f.ordinal}") for f in fields],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.ordinal).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.try_divide(
                    (F.col("N") - F.col(f"m{f.ordinal}")).cast("double") * F.lit(100.0),
                    F.col("N").cast("double"),
                ).alias("fill_pct"),
            )
            for f in fields
        ]
    )
    fill = a.select("side", F.inline(rows))
    dd = dup_distinct_of(value_counts_of(tagged, fields, ["side"]), ["side"])
    per_side = fill.join(dd, ["side", "ordinal"], "left")
    sides = ["a", "b"]
    pivot = per_side.groupBy("ordinal", "column_name").pivot("side", sides).agg(
        F.first("fill_pct").alias("fill_pct"),
        F.first("duplicate_count").alias("duplicate_count"),
        F.first("distinct_count").alias("distinct_count"),
    )
    zero = F.lit(0).cast("bigint")
    return pivot.select(
        "ordinal",
        "column_name",
        F.col("a_fill_pct").alias("fill_pct_a"),
        F.col("b_fill_pct").alias("fill_pct_b"),
        (F.col("b_fill_pct") - F.col("a_fill_pct")).alias("fill_delta"),
        F.coalesce("a_duplicate_count", zero).alias("duplicate_count_a"),
        F.coalesce("b_duplicate_count", zero).alias("duplicate_count_b"),
        F.coalesce("a_distinct_count", zero).alias("distinct_count_a"),
        F.coalesce("b_distinct_count", zero).alias("distinct_count_b"),
    ).orderBy("ordinal")
