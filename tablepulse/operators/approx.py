"""Estimated metrics for tables too large for exact distinct counts or ranks.

Every cell is unpivoted into ``(ordinal, missing, h, x)``: its missing flag, a
64-bit hash of its normalised value (equal values hash alike: NaN one value,
``-0.0`` equal to ``0.0``, nested values by content) and, for numeric columns,
its present value as a double.  One ``groupBy(ordinal)`` then holds one
HyperLogLog++ sketch and one quantile sketch per column.  The only shuffle is
of per-task sketches (a few per column), never of values, and the generated
aggregation code stays the same size however wide the table is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.functions import cells
from tablepulse.operators.columns import Field, parse_key, positional

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Uniqueness is one figure per table, so it can afford a larger sketch.
UNIQUENESS_RSD = 0.004
# Rank error of quantile sketches is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def value_hash(f: Field) -> F.Column:
    """64-bit hash of the cell's normalised value; NULL for a NULL cell."""
    return F.when(f.col.isNotNull(), F.xxhash64(cells.grouping_form(f.col, f.dtype)))


def _long(df: DataFrame, numeric_only: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(ordinal, missing, h, x)`` per cell, and ``(ordinal, column_name, numeric)`` per column."""
    pdf, fields = positional(df)
    if numeric_only:
        fields = [f for f in fields if cells.is_numeric(f.dtype)]
    spark = df.sparkSession
    names = spark.createDataFrame(
        [(f.ordinal, f.name, cells.is_numeric(f.dtype)) for f in fields],
        "ordinal int, column_name string, numeric boolean",
    )
    if not fields:
        return spark.createDataFrame([], "ordinal int, missing boolean, h bigint, x double"), names
    entries = F.array(
        *[
            F.struct(
                F.lit(f.ordinal).alias("ordinal"),
                cells.missing(f.col, f.dtype).alias("missing"),
                value_hash(f).alias("h"),
                (
                    F.when(~cells.missing(f.col, f.dtype), cells.as_double(f.col, f.dtype))
                    if cells.is_numeric(f.dtype)
                    else F.lit(None).cast("double")
                ).alias("x"),
            )
            for f in fields
        ]
    )
    return pdf.select(F.inline(entries)), names


def approx_distinct_count(df: DataFrame) -> DataFrame:
    """``(ordinal, column_name, approx_distinct_count)``: distinct non-NULL values, estimated."""
    cells_df, names = _long(df)
    est = cells_df.groupBy("ordinal").agg(F.approx_count_distinct("h", DISTINCT_RSD).alias("d"))
    return (
        names.join(est, "ordinal", "left")
        .select(
            "ordinal",
            "column_name",
            F.coalesce(F.col("d"), F.lit(0)).cast("double").alias("approx_distinct_count"),
        )
        .orderBy("ordinal")
    )


def approx_quantiles(df: DataFrame, fractions: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(column_name, q, value)`` for every numeric column; rank error at most n/accuracy.

    Each value is one of the column's present values; NULL when none is present.
    """
    fr = [float(q) for q in fractions]
    cells_df, names = _long(df, numeric_only=True)
    sketch = cells_df.groupBy("ordinal").agg(F.percentile_approx("x", fr, accuracy).alias("v"))
    qs = F.array(*[F.lit(q) for q in fr])
    grid = names.select("ordinal", "column_name", F.posexplode(qs).alias("pos", "q"))
    return (
        grid.join(sketch, "ordinal", "left")
        .select(
            "ordinal",
            "column_name",
            "q",
            F.element_at(F.col("v"), F.col("pos") + 1).cast("double").alias("value"),
        )
        .orderBy("ordinal", "q")
        .select("column_name", "q", "value")
    )


def approx_median(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``(column_name, median)`` of every numeric column, estimated."""
    return approx_quantiles(df, [0.5], accuracy).select(
        "column_name", F.col("value").alias("median")
    )


def approx_row_uniqueness(df: DataFrame, key: str | Sequence[str] | None = None) -> DataFrame:
    """``(row_count, uniqueness_pct)`` with distinct non-key rows estimated by HyperLogLog++.

    Rows are reduced to a 64-bit hash of their normalised non-key values first,
    so the sketch sees one long per row whatever the row's width.
    """
    keys = parse_key(key, df.columns)
    pdf, fields = positional(df)
    non_key = [f for f in fields if f.name not in keys]
    if non_key:
        row_hash = F.xxhash64(*[cells.grouping_form(f.col, f.dtype) for f in non_key])
        est = F.approx_count_distinct(row_hash, UNIQUENESS_RSD)
    else:
        est = F.least(F.count(F.lit(1)), F.lit(1))
    agg = pdf.agg(F.count(F.lit(1)).alias("row_count"), est.alias("d"))
    pct = F.try_divide(F.col("d").cast("double") * F.lit(100.0), F.col("row_count").cast("double"))
    return agg.select(
        F.col("row_count").cast("bigint").alias("row_count"),
        F.least(pct, F.lit(100.0)).alias("uniqueness_pct"),
    )


def approx_column_profile(df: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact counts and mean with estimated distinct counts and medians, in one aggregate."""
    cells_df, names = _long(df)
    per_col = cells_df.groupBy("ordinal").agg(
        F.count(F.lit(1)).alias("N"),
        F.count_if("missing").alias("m"),
        F.approx_count_distinct("h", DISTINCT_RSD).alias("d"),
        F.avg("x").alias("mean"),
        F.percentile_approx("x", 0.5, accuracy).alias("med"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        names.join(per_col, "ordinal", "left")
        .select(
            "ordinal",
            "column_name",
            (F.coalesce("N", zero) - F.coalesce("m", zero)).cast("bigint").alias("present_count"),
            F.coalesce("m", zero).cast("bigint").alias("missing_count"),
            F.when(F.col("numeric"), F.col("mean")).cast("double").alias("mean"),
            F.coalesce(F.col("d"), F.lit(0)).cast("double").alias("approx_distinct_count"),
            F.when(F.col("numeric"), F.col("med")).cast("double").alias("approx_median"),
        )
        .orderBy("ordinal")
    )
