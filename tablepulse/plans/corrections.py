"""Tell what a second delivery of a table changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablepulse.functions import cells
from tablepulse.sinks import files


def compare_deliveries(first: DataFrame, second: DataFrame, key: str, arrival: str, out: str) -> DataFrame:
    """``(<key>, status, changed_columns)`` for every key whose records differ between two deliveries of one table.

    The records of a key are its distinct rows without the column ``arrival``, so
    repeats don't count.  ``status`` is ``added``, ``withdrawn`` or ``corrected``;
    only a corrected key has ``changed_columns``, those whose values differ, in table
    order.  The new folder ``out`` receives the result as ``differences`` and, as
    ``replaced``, the first delivery's rows of corrected and withdrawn keys as they
    are.  Rows with a NULL key take no part.
    """
    fields = [f for f in first.schema.fields if f.name not in (key, arrival)]
    values = [cells.short_form(cells.value_key(F.col(f"`{f.name}`"), f.dataType), T.StringType()) for f in fields]

    def both(one: DataFrame, two: DataFrame, what: Column) -> DataFrame:
        sides = [df.select(F.col(f"`{key}`").alias("key"), what, F.lit(i).alias("side")) for i, df in ((1, one), (2, two))]
        return sides[0].union(sides[1]).where("key is not null")

    span = [F.min("side").alias("low"), F.max("side").alias("high")]
    records = both(first, second, cells.record_digest(values).alias("record")).groupBy("key", "record").agg(*span)

    # What only one delivery holds, be it a record or a value, makes the difference.
    keys = records.groupBy("key").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max(F.col("low") == F.col("high")).alias("differs")).where("differs")
    status = F.when(F.col("low") == 2, "added").when(F.col("high") == 1, "withdrawn").otherwise("corrected")
    # Written down, so that the records of all keys are compared once only.
    keys.select("key", status.alias("status")).write.parquet(f"{out}/_keys")
    keys = first.sparkSession.read.parquet(f"{out}/_keys")
    corrected = keys.where("status = 'corrected'").select(F.col("key").alias(key))
    held = both(*(df.join(corrected, key, "left_semi") for df in (first, second)), F.posexplode(F.array(*values)).alias("at", "value"))
    changed = held.groupBy("key", "at", "value").agg(*span).where("low = high").groupBy("key").agg(F.array_sort(F.collect_set("at")).alias("at"))
    names = F.array(*[F.lit(f.name) for f in fields])
    # Records can differ although every column has the same values in both.
    at = F.when(F.col("status") == "corrected", F.coalesce("at", F.array().cast("array<int>")))
    found = keys.join(changed, "key", "left").select(F.col("key").alias(key), "status", F.transform(at, lambda i: names[i]).alias("changed_columns"))
    found.write.parquet(f"{out}/differences")
    files.remove_own(first.sparkSession, f"{out}/_keys")

    found = first.sparkSession.read.parquet(f"{out}/differences")
    first.join(found.where("status <> 'added'").select(key), key, "left_semi").select(*first.columns).write.parquet(f"{out}/replaced")
    return found
