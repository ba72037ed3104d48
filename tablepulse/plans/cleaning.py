"""Remove repeated deliveries of a record and keep account of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablepulse.functions import cells
from tablepulse.operators.health import table_health
from tablepulse.sinks import files


def remove_repeats(df: DataFrame, key: str, arrival: str, out: str) -> DataFrame:
    """Write ``clean``, ``removed`` and ``health`` below the new folder ``out``; return the clean table.

    Rows that agree in every column but ``key`` and ``arrival`` are one record,
    of which the earliest arrival stays, then the smallest key.  Clean and
    removed rows together are the input.  ``health`` has the table health
    ``before`` and ``after``.
    """
    spark = df.sparkSession
    # Row numbers are written down, so that every pass sees the same ones.
    numbered = f"{out}/_numbered"
    df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.monotonically_increasing_id().alias("n")).write.parquet(numbered)
    rows = spark.read.parquet(numbered)
    record = cells.record_digest([cells.value_key(F.col("row")[f.name], f.dataType) for f in df.schema.fields if f.name not in (key, arrival)])
    first = F.min(F.struct(F.col("row")[arrival], F.col("row")[key], "n"))
    kept = rows.groupBy(record.alias("record")).agg(first.alias("first")).select(F.col("first.n").alias("n"), F.lit(True).alias("kept"))
    # Both tables are written in one go, told apart by a column whose name is longer than any of the table's.
    mark = "kept" + "_" * max(map(len, df.columns))
    marked = rows.join(kept, "n", "left").select("row.*", F.coalesce("kept", F.lit(False)).alias(mark))
    marked.write.partitionBy(mark).parquet(f"{out}/_marked")
    for name, value in (("clean", "true"), ("removed", "false")):
        if files.exists(spark, f"{out}/_marked/{mark}={value}"):
            files.rename(spark, f"{out}/_marked/{mark}={value}", f"{out}/{name}")
        else:
            df.limit(0).write.parquet(f"{out}/{name}")
    files.remove_own(spark, f"{out}/_marked")
    clean = spark.read.parquet(f"{out}/clean")
    before = table_health(rows.select("row.*"), key).select(F.lit("before").alias("state"), "*")
    before.union(table_health(clean, key).select(F.lit("after").alias("state"), "*")).write.parquet(f"{out}/health")
    files.remove_own(spark, numbered)
    return clean
