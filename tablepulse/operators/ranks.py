"""Exact order statistics without a single-task sort.

``F.median`` and an unpartitioned ``row_number`` window both pull a whole
column into one task.  Here a rank is selected from value counts
``(keys..., x, n)`` - one row per distinct value of a group (a column, or a
column within a ticker) with its multiplicity - in steps that stay
distributed:

1. **Bands.**  A value's magnitude gives its band by arithmetic alone, so no
   value is searched for or compared with others.  A running sum over the small
   table of band totals tells which band holds a wanted rank.
2. **Parts.**  Values that lie close together may share one band.  A wanted
   band is cut into even parts between its smallest and largest value, more of
   them the more values it holds, and the same is done once more.
3. **Selection.**  A running sum over the values of the wanted part alone finds
   the value at the rank.

Bands and parts depend on the values only, never on partitioning or task order,
so a recomputation after a lost executor gives the same ones.

Everything is one lazy plan; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablepulse.operators.columns import join_null_safe

# Distinct values that one task sorts, about; the number of parts grows with the data.
DEFAULT_BUCKET_ROWS = 4_000_000
#: Value ranges per doubling of the magnitude.
BANDS = 64
_LARGEST = 1.7976931348623157e308


def counts_of(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., x, n)`` from one row per value ``(keys..., x)``."""
    return values.groupBy(*keys, "x").agg(F.count(F.lit(1)).alias("n"))


def band(x: Column) -> Column:
    """Number of a value's range: ``BANDS`` of them for every doubling of the magnitude, in the order of the values."""
    size = F.lit(70_000) + F.floor(F.log2(F.least(F.abs(x), F.lit(_LARGEST))) * BANDS)
    return F.when(x == 0, 0).when(x > 0, size).otherwise(-size).cast("int")


def _attach(rows: DataFrame, facts: DataFrame, keys: list[str], groups: list[str]) -> DataFrame:
    """Join facts about groups to the groups' rows.

    For a whole-table profile the only group key is the column's ordinal, so
    ``facts`` has a few rows per column and is broadcast: the rows stay where
    they are.  Groups by data values can be many; Spark then picks the join by
    size.
    """
    return join_null_safe(rows, F.broadcast(facts) if groups == ["ordinal"] else facts, keys, "inner")


def _with_start(ranges: DataFrame, groups: list[str], order: str) -> DataFrame:
    """How many values lie before each range of a group (``start``) and up to its end (``end``)."""
    running = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return ranges.withColumn("end", F.sum("cnt").over(running)).withColumn("start", F.col("end") - F.col("cnt"))


def rank_select(
    counts: DataFrame,
    keys: Sequence[str],
    targets: Callable[[DataFrame], DataFrame],
    *,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Value at 1-based ascending ranks within each group of ``keys``.

    ``counts`` holds ``(keys..., x, n)``; rows whose ``x`` is NULL or NaN
    weigh nothing.  (They are weighed, not filtered, so that a caller's value
    counts can feed several consumers through one shared shuffle: a filter on
    a grouping column would be pushed below that shuffle and split it.)
    ``targets`` receives the group totals ``(keys..., total)`` and returns
    ``(keys..., rank, ...)``; extra columns are carried through.  A rank
    outside ``1..total`` yields no row.  Returns ``(keys..., rank, ..., x)``.

    The counts are read three times: for the totals of all bands, for those of
    even parts of the wanted bands, and for the values of the wanted parts.
    """
    keys = list(keys)
    n = F.when(F.col("x").isNotNull() & ~F.isnan("x"), F.col("n")).otherwise(F.lit(0)).cast("bigint")
    counts = counts.select(*keys, "x", n.alias("n")).withColumn("b", band(F.col("x")))
    x = F.when(F.col("n") > 0, F.col("x"))
    bands = counts.groupBy(*keys, "b").agg(F.sum("n").alias("cnt"), F.min(x).alias("low"), F.max(x).alias("high"), F.count(x).alias("held"))
    bands = _with_start(bands, keys, "b")
    wanted = targets(bands.groupBy(*keys).agg(F.max("end").alias("total")))
    same = [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    # Small x small: the band holding each wanted rank.
    hits = wanted.select(*keys, "rank").distinct().alias("t").join(bands.alias("s"), [*same, F.col("t.rank") > F.col("s.start"), F.col("t.rank") <= F.col("s.end")])
    hits = hits.select(*[F.col(f"t.{k}").alias(k) for k in keys], "t.rank", "s.b", "s.start", "s.low", "s.high", "s.held")
    near = _attach(counts.where(F.col("n") > 0), hits, [*keys, "b"], keys)
    # Even parts of a band, as many as its distinct values need.
    share = F.try_divide(F.col("x") - F.col("low"), F.col("high") - F.col("low"))
    part = F.when(share.between(0, 1), F.floor(share * F.ceil(4 * F.col("held") / bucket_rows))).otherwise(0).cast("bigint")
    near = near.select(*keys, "rank", "x", "n", "start", part.alias("part"))
    parts = near.groupBy(*keys, "rank", "part").agg(F.sum("n").alias("cnt"), F.first("start").alias("before"))
    parts = _with_start(parts, [*keys, "rank"], "part").withColumn("start", F.col("before") + F.col("start"))
    parts = parts.where((F.col("start") < F.col("rank")) & (F.col("rank") <= F.col("before") + F.col("end"))).select(*keys, "rank", "part", F.col("start").alias("from"))
    # The explicit partition count keeps one part per task instead of letting
    # small shuffles be coalesced into a single sorting task.
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    last = _attach(near, parts, [*keys, "rank", "part"], keys).repartition(tasks, *keys, "rank")
    inside = Window.partitionBy(*keys, "rank").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    last = last.withColumn("upto", F.col("from") + F.sum("n").over(inside))
    picked = last.where((F.col("upto") - F.col("n") < F.col("rank")) & (F.col("rank") <= F.col("upto"))).select(*keys, "rank", "x")
    extra = [c for c in wanted.columns if c not in keys and c != "rank"]
    if not extra:
        return picked
    return join_null_safe(wanted, picked, [*keys, "rank"], "inner").select(*keys, "rank", *extra, "x")


def median_targets(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The one or two middle ranks of every group."""
    n = F.col("total")
    lo = F.floor((n + 1) / 2).cast("bigint")
    hi = (F.floor(n / 2) + 1).cast("bigint")
    return totals.select(*keys, F.explode(F.array_distinct(F.array(lo, hi))).alias("rank"))


def exact_median(counts: DataFrame, keys: Sequence[str], *, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle values."""
    keys = list(keys)
    picked = rank_select(counts, keys, lambda t: median_targets(t, keys), bucket_rows=bucket_rows)
    return picked.groupBy(*keys).agg(F.avg("x").alias("median"))


def nearest_rank_quantiles(
    counts: DataFrame, keys: Sequence[str], fractions: Sequence[float], *,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Value at 1-based position ``ceil(q * n)`` for each fraction ``q`` (nearest rank).

    The product is taken in decimal arithmetic so ``0.07 * 100`` is exactly 7.
    """
    keys = list(keys)
    qs = F.array(*[F.lit(str(q)).cast("decimal(12,10)") for q in fractions])

    def targets(totals: DataFrame) -> DataFrame:
        with_q = totals.select(*keys, "total", F.explode(qs).alias("qd"))
        return with_q.select(
            *keys,
            F.greatest(F.ceil(F.col("qd") * F.col("total")), F.lit(1)).cast("bigint").alias("rank"),
            F.col("qd").cast("double").alias("q"),
        )

    return rank_select(counts, keys, targets, bucket_rows=bucket_rows).select(*keys, "q", "x")
