"""How columns relate: which determine another, and which refer to another table."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablepulse.functions import cells
from tablepulse.operators.columns import Field, positional


def _bounded_key(f: Field) -> Column:
    """Text that is equal for equal cells of a column and short however long they are; NULL stays NULL."""
    return cells.short_form(cells.value_key(f.col, f.dtype), T.StringType())


def column_dependencies(df: DataFrame) -> DataFrame:
    """``(determinant, dependent, distinct_count, conflict_count, violating_rows, violating_pct)`` per ordered pair of columns.

    ``conflict_count`` is the number of determinant values that occur with more
    than one value of the dependent, ``violating_rows`` the smallest number of rows
    to leave out so that none does.  NULL is a value like any other, maps compare
    by content.  A table without rows has no result rows.
    """
    pdf, fields = positional(df)
    rows = pdf.select(*[_bounded_key(f).alias(f.col_name) for f in fields])
    pairs = [
        F.struct(F.lit(a.ordinal).alias("i"), F.lit(b.ordinal).alias("j"), a.col.alias("v"), b.col.alias("w"))
        for a, b in combinations(fields, 2)
    ]
    counts = rows.select(F.inline(F.array(*pairs))).groupBy("i", "j", "v", "w").agg(F.count("*").alias("n"))
    # Counts of a pair of columns serve both directions.
    ways = F.array(F.struct("i", "j", "v"), F.struct(F.col("j").alias("i"), F.col("i").alias("j"), F.col("w").alias("v")))
    values = counts.select("n", F.inline(ways)).groupBy("i", "j", "v").agg(
        F.count("*").alias("partners"), F.sum("n").alias("rows"), F.max("n").alias("most")
    )
    violating = F.sum(F.col("rows") - F.col("most"))
    found = values.groupBy("i", "j").agg(
        F.count("*").alias("distinct_count"),
        F.count_if(F.col("partners") > 1).alias("conflict_count"),
        violating.alias("violating_rows"),
        (violating * F.lit(100.0) / F.sum("rows")).alias("violating_pct"),
    )
    names = F.array(*[F.lit(f.name) for f in fields])
    return found.select(names[F.col("i") - 1].alias("determinant"), names[F.col("j") - 1].alias("dependent"), *found.columns[2:])


def foreign_key_candidates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns of the named tables that have values in common with a column of another one.

    Text columns are compared with text columns, exactly, and whole numbers with
    whole numbers of any width.  ``found_count`` of the ``distinct_count`` values of
    ``table_name.column_name`` occur in ``to_table.to_column``; ``orphan_rows`` rows
    hold one that does not.  ``to_unique`` tells whether the column referred to
    holds no value twice.  NULLs are left out.

    Every table is read once.  Values meet in one aggregation, where each brings
    at most one entry a column, so a frequent value is no larger than a rare one.
    """
    values = None
    for table, df in tables.items():
        pdf, fields = positional(df)
        kept = [f for f in fields if cells.kind(f.dtype) in ("string", "integral")]
        if not kept:
            continue
        held = [
            F.struct(
                F.struct(F.lit(table).alias("table"), F.lit(f.name).alias("column")).alias("at"),
                F.lit(cells.kind(f.dtype)).alias("kind"),
                _bounded_key(f).alias("value"),
            )
            for f in kept
        ]
        part = pdf.select(F.inline(F.array(*held))).where("value is not null").groupBy("at", "kind", "value").agg(F.count("*").alias("n"))
        values = part if values is None else values.union(part)
    if values is None:
        raise ValueError("no table has a text or whole-number column")
    columns = values.groupBy("at").agg(F.count("*").alias("distinct_count"), F.sum("n").alias("rows"), (F.max("n") == 1).alias("unique"))
    holders = values.groupBy("kind", "value").agg(F.collect_list(F.struct("at", "n")).alias("holders")).where(F.size("holders") > 1)
    pairs = holders.select("holders", F.explode("holders").alias("holder")).select("holder", F.explode("holders.at").alias("to"))
    pairs = pairs.where(F.col("holder.at.table") != F.col("to.table")).groupBy(F.col("holder.at").alias("at"), "to")
    found = pairs.agg(F.count("*").alias("found_count"), F.sum("holder.n").alias("found_rows"))
    return (
        found.join(columns.select("at", "distinct_count", "rows"), "at")
        .join(columns.select(F.col("at").alias("to"), F.col("unique").alias("to_unique")), "to")
        .select(
            F.col("at.table").alias("table_name"),
            F.col("at.column").alias("column_name"),
            F.col("to.table").alias("to_table"),
            F.col("to.column").alias("to_column"),
            "distinct_count",
            "found_count",
            (F.col("found_count") * F.lit(100.0) / F.col("distinct_count")).alias("found_pct"),
            (F.col("rows") - F.col("found_rows")).alias("orphan_rows"),
            "to_unique",
        )
    )
