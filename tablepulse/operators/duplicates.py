"""Where repeats come from: hot values per column and records under several keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.functions import cells
from tablepulse.operators.columns import parse_key, positional
from tablepulse.operators.profile import value_counts


def top_duplicate_values(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most repeated values of each column: ``(column_name, rank, value, n)``.

    Only values held by more than one row; ties broken by value text ascending,
    NULL first.  The ``row_number() <= k`` filter lets Spark keep only the
    top ``k`` per column on each task before the shuffle (window group limit),
    so a column with billions of repeated values moves a handful of rows.
    """
    vc = value_counts(df).where(F.col("n") > 1)
    w = Window.partitionBy("ordinal").orderBy(F.col("n").desc(), F.col("value").asc_nulls_first())
    ranked = vc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "n")


def duplicate_records_under_new_keys(
    df: DataFrame, key: str | Sequence[str], key_column: str | None = None
) -> DataFrame:
    """Groups of equal non-key records stored under more than one key value.

    Returns ``(first_<key>, <key>s, n_ids)`` named after the single key column:
    the smallest key, all keys ascending, and their number (at least 2).
    Records compare on every non-key column, NULL equal to NULL and maps by
    content.
    """
    keys = parse_key(key, df.columns)
    if len(keys) != 1:
        raise ValueError("duplicate_records_under_new_keys needs exactly one key column")
    kname = key_column or keys[0]
    pdf, fields = positional(df)
    kf = next(f for f in fields if f.name == keys[0])
    non_key = [f for f in fields if f.name != keys[0]]
    forms = [cells.grouping_form(f.col, f.dtype).alias(f.col_name) for f in non_key]
    grouped = (
        pdf.select(kf.col.alias("k"), *forms)
        .groupBy(*[f.col_name for f in non_key])
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("k").alias("n_ids"),
            F.min("k").alias("first"),
            F.array_sort(F.collect_set("k")).alias("ids"),
        )
        .where(F.col("n_ids") > 1)
    )
    return grouped.select(
        F.col("first").alias(f"first_{kname}"),
        F.col("ids").alias(f"{kname}s"),
        F.col("n_ids").cast("bigint").alias("n_ids"),
    )


def key_conflicts(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with how their rows differ.

    Returns the key columns, ``rows`` (rows with that key), ``distinct_records``
    (distinct values of the other columns among them, NULL equal to NULL, NaN
    to NaN, maps by content) and ``kind``: ``'repeat'`` when every row of the
    key is the same record, ``'conflict'`` when the rows disagree (a revised
    value loaded again under the same key).  One aggregation by key; a hot
    key is pre-aggregated on every task before the shuffle.
    """
    keys = parse_key(key, df.columns)
    if not keys:
        raise ValueError("key_conflicts needs at least one key column")
    pdf, fields = positional(df)
    key_fields = [next(f for f in fields if f.name == k) for k in keys]
    others = [f for f in fields if f.name not in keys]
    record = F.struct(*[cells.grouping_form(f.col, f.dtype).alias(f.col_name) for f in others]) if others else F.lit(0)
    per_key = pdf.groupBy(*[f.col_name for f in key_fields]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(record).alias("distinct_records"),
    ).where(F.col("rows") > 1)
    return per_key.select(
        *[F.col(f.col_name).alias(f.name) for f in key_fields],
        F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_records").cast("bigint").alias("distinct_records"),
        F.when(F.col("distinct_records") > 1, F.lit("conflict")).otherwise(F.lit("repeat")).alias("kind"),
    )
