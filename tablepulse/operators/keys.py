"""Which columns, or pairs of columns, identify a row."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.functions import cells
from tablepulse.operators.columns import positional


def key_candidates(df: DataFrame) -> DataFrame:
    """``(primary_key, distinct_count, distinct_pct, missing_count)`` per column and pair of columns.

    Exact copies of a row count once.  A key with 100 percent distinct values
    and no missing cell identifies every record.
    """
    pdf, fields = positional(df)
    rows = pdf.select(*[cells.grouping_form(f.col, f.dtype).alias(f.col_name) for f in fields]).distinct()
    # Every cell is described once per row, however many pairs it is part of.
    rows = rows.select(
        *[F.struct(cells.value_key(f.col, f.dtype).alias("value"), cells.missing(f.col, f.dtype).alias("missing")).alias(f.col_name) for f in fields]
    )
    keys = []
    for parts in [*combinations(fields, 1), *combinations(fields, 2)]:
        missing = F.lit(False)
        for f in parts:
            missing = missing | f.col["missing"]
        values = F.array(*[f.col["value"] for f in parts])
        keys.append(F.struct(F.lit(",".join(f.name for f in parts)).alias("primary_key"), values.alias("values"), missing.alias("missing")))
    counts = rows.select(F.inline(F.array(*keys))).groupBy("primary_key", "values").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("missing").alias("missing")
    )
    found = counts.groupBy("primary_key").agg(
        F.count(F.lit(1)).alias("distinct_count"), F.sum("n").alias("n"), F.sum("missing").alias("missing_count")
    )
    return found.select("primary_key", "distinct_count", (F.col("distinct_count") * F.lit(100.0) / F.col("n")).alias("distinct_pct"), "missing_count")
