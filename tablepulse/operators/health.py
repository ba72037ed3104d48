"""Table-level health: shape, missing cells, completeness, uniqueness, score.

Two passes over the input serve all seven figures:

* one global aggregate counts rows and the missing cells of every column
  (partial aggregation on every task, a single tiny final merge);
* one distinct over the non-key columns counts distinct records (hash
  shuffle on the non-key row, in which digests stand for long texts and for
  records of many columns;
  partial aggregation absorbs repeated records such as replayed files before
  the shuffle).

Both are one-row DataFrames joined by a broadcast nested-loop join of two
single rows.  Nothing reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablepulse.functions import cells
from tablepulse.operators.columns import Field, parse_key, positional

HEALTH_COLUMNS = [
    "column_count",
    "row_count",
    "empty_column_count",
    "completeness_pct",
    "completeness_excl_empty_pct",
    "uniqueness_pct",
    "health_score",
]

#: Records of more columns than this are told apart by digests, which are shorter.
WIDE_RECORD = 8


def _pct(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def missing_count_aggs(fields: Sequence[Field]) -> list[Column]:
    """``N`` and one missing count ``m<i>`` per column, for one ``agg``."""
    aggs = [F.count(F.lit(1)).alias("N")]
    aggs += [
        F.count_if(cells.missing(f.col, f.dtype)).alias(f"m{f.ordinal}") for f in fields
    ]
    return aggs


def _distinct_row_count(pdf: DataFrame, non_key: Sequence[Field], group: Sequence[str] = ()) -> DataFrame:
    """Distinct rows over ``non_key`` (NULL equal to NULL, NaN to NaN, maps by content).

    With no non-key column every non-empty group has exactly one distinct row.
    """
    if not non_key:
        base = pdf.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
        return base.select(*group, F.when(F.col("_n") > 0, 1).otherwise(0).cast("bigint").alias("D"))
    if len(non_key) > WIDE_RECORD:
        forms = [cells.record_digest([cells.value_key(f.col, f.dtype) for f in non_key]).alias("record")]
    else:
        forms = [cells.short_form(f.col, f.dtype).alias(f.col_name) for f in non_key]
    distinct = pdf.select(*[F.col(g) for g in group], *forms).distinct()
    return distinct.groupBy(*group).agg(F.count(F.lit(1)).alias("D"))


def health_from_counts(counts: DataFrame, fields: Sequence[Field], group: Sequence[str] = ()) -> DataFrame:
    C = len(fields)
    N = F.col("N")
    ms = [F.col(f"m{f.ordinal}") for f in fields]
    present = sum((N - m for m in ms), F.lit(0)) if ms else F.lit(0)
    empty = sum(((m == N).cast("bigint") for m in ms), F.lit(0)) if ms else F.lit(0)
    return counts.select(
        *[F.col(g) for g in group],
        F.lit(C).cast("bigint").alias("column_count"),
        N.cast("bigint").alias("row_count"),
        empty.cast("bigint").alias("empty_column_count"),
        _pct(present, N * F.lit(C)).alias("completeness_pct"),
        _pct(present, N * (F.lit(C) - empty)).alias("completeness_excl_empty_pct"),
        _pct(F.col("D"), N).alias("uniqueness_pct"),
    ).withColumn(
        "health_score", (F.col("completeness_pct") + F.col("uniqueness_pct")) / F.lit(2.0)
    )


def table_health(df: DataFrame, key: str | Sequence[str] | None = None) -> DataFrame:
    """The seven table-level health figures in one row, in report order.

    ``key`` columns are left out of uniqueness only, so a record stored again
    under a new key counts as a repeat.  Percentages are unrounded and NULL
    where a denominator is zero.
    """
    keys = parse_key(key, df.columns)
    pdf, fields = positional(df)
    non_key = [f for f in fields if f.name not in keys]
    counts = pdf.agg(*missing_count_aggs(fields))
    distinct = _distinct_row_count(pdf, non_key)
    return health_from_counts(counts.crossJoin(F.broadcast(distinct)), fields).select(*HEALTH_COLUMNS)


def table_health_by(
    df: DataFrame, group: Sequence[str], key: str | Sequence[str] | None = None
) -> DataFrame:
    """Table health per group (for example per trading day).

    All columns, the group columns included, count towards completeness;
    uniqueness compares the non-key columns within each group.  Both sides are
    aggregated by group and joined on it (null-safe).
    """
    keys = parse_key(key, df.columns)
    pdf, fields = positional(df)
    by_name = {f.name: f for f in fields}
    gcols = [f"g{i}" for i in range(len(group))]
    pdf = pdf.select(
        *[by_name[g].col.alias(gcols[i]) for i, g in enumerate(group)], *[f.col for f in fields]
    )
    non_key = [f for f in fields if f.name not in keys]
    counts = pdf.groupBy(*gcols).agg(*missing_count_aggs(fields))
    distinct = _distinct_row_count(pdf, non_key, gcols).select(
        *[F.col(g).alias(f"r{g}") for g in gcols], "D"
    )
    cond = [F.col(g).eqNullSafe(F.col(f"r{g}")) for g in gcols]
    joined = counts.join(distinct, cond, "left").drop(*[f"r{g}" for g in gcols])
    out = health_from_counts(joined.fillna(0, subset=["D"]), fields, gcols)
    return out.select(
        *[F.col(g).alias(group[i]) for i, g in enumerate(gcols)], *HEALTH_COLUMNS
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Row count, column count and cell count."""
    C = len(df.columns)
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count",
        F.lit(C).cast("bigint").alias("column_count"),
        (F.col("row_count") * F.lit(C)).cast("bigint").alias("cell_count"),
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """``(ordinal, column_name, missing_count)`` for every column, from one aggregate."""
    pdf, fields = positional(df)
    counts = pdf.agg(*missing_count_aggs(fields))
    rows = [
        F.struct(
            F.lit(f.ordinal).alias("ordinal"),
            F.lit(f.name).alias("column_name"),
            F.col(f"m{f.ordinal}").cast("bigint").alias("missing_count"),
        )
        for f in fields
    ]
    return counts.select(F.inline(F.array(*rows)))


def empty_columns(df: DataFrame) -> DataFrame:
    """Number of columns whose every cell is missing (all of them when there are no rows)."""
    return _cells_only(df).select("empty_column_count")


def completeness(df: DataFrame) -> DataFrame:
    """Percentage of present cells over all cells."""
    return _cells_only(df).select("completeness_pct")


def completeness_excl_empty(df: DataFrame) -> DataFrame:
    """Percentage of present cells with entirely missing columns left out of the denominator."""
    return _cells_only(df).select("completeness_excl_empty_pct")


def _cells_only(df: DataFrame) -> DataFrame:
    pdf, fields = positional(df)
    counts = pdf.agg(*missing_count_aggs(fields)).withColumn("D", F.lit(None).cast("bigint"))
    return health_from_counts(counts, fields)


def row_uniqueness(df: DataFrame, key: str | Sequence[str] | None = None) -> DataFrame:
    """``(row_count, distinct_rows, uniqueness_pct)`` over the non-key columns."""
    keys = parse_key(key, df.columns)
    pdf, fields = positional(df)
    non_key = [f for f in fields if f.name not in keys]
    n = pdf.agg(F.count(F.lit(1)).alias("row_count"))
    d = _distinct_row_count(pdf, non_key).withColumnRenamed("D", "distinct_rows")
    return n.crossJoin(F.broadcast(d)).select(
        "row_count",
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        _pct(F.col("distinct_rows"), F.col("row_count")).alias("uniqueness_pct"),
    )


def health_score(df: DataFrame, key: str | Sequence[str] | None = None) -> DataFrame:
    """Completeness (empty columns included), key-blind uniqueness and their mean."""
    return table_health(df, key).select("completeness_pct", "uniqueness_pct", "health_score")
