"""Health checks kept current while rows stream in.

Progress and running totals live under the query's checkpoint, so a stopped
query resumes where it left off.  Results are written per micro-batch by
:mod:`tablepulse.streaming.epochs`, once per batch id, and read back with
:meth:`result`.  What grows with the number of different records or values is
kept in those outputs, one part a batch, and not in the state store, which
would hold all of it in memory and go through it at every batch.  Nothing is dropped for arriving late:
no watermark is set; per-day state is bounded by the number of calendar days.

* :class:`StreamingTableHealth` - one global aggregate (rows and missing cells
  per column, complete mode) and the digests of each batch's distinct records
  over the non-key columns, counted by the result.
* :class:`StreamingColumnProfile` - one global aggregate (counts, mean,
  variance per column) and each batch's counts per ``(column, value)``, which
  the result adds up; :meth:`StreamingColumnProfile.compact` folds them into a
  snapshot that later reads start from.
* :class:`StreamingMissingByDay` - rows and missing cells per UTC day of an
  event-time column, update mode.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablepulse.functions import cells
from tablepulse.operators.columns import Field, parse_key, positional
from tablepulse.operators.health import HEALTH_COLUMNS, health_from_counts, missing_count_aggs
from tablepulse.operators.profile import unpivot_keys
from tablepulse.streaming.epochs import compact, epoch_writer, latest_snapshot, read_epochs, read_totals, sum_per_key


class _Streaming:
    """Common start/stop plumbing: one streaming query per named output."""

    def __init__(self, stream: DataFrame, checkpoint: str, output: str):
        if not stream.isStreaming:
            raise ValueError("expected a streaming DataFrame (spark.readStream...)")
        self.spark: SparkSession = stream.sparkSession
        self.checkpoint = checkpoint.rstrip("/")
        self.output = output.rstrip("/")
        self.queries: list[StreamingQuery] = []

    def _start(self, name: str, df: DataFrame, mode: str, trigger: dict | None,
               transform: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
        writer = (
            df.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{self.checkpoint}/{name}")
            .foreachBatch(epoch_writer(f"{self.output}/{name}", transform))
        )
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        q = writer.start()
        self.queries.append(q)
        return q

    def await_all(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


class StreamingTableHealth(_Streaming):
    """The seven table-health figures over every row seen so far."""

    def __init__(self, stream: DataFrame, key: str | Sequence[str] | None, checkpoint: str, output: str):
        super().__init__(stream, checkpoint, output)
        keys = parse_key(key, stream.columns)
        self.pdf, self.fields = positional(stream)
        self.non_key = [f for f in self.fields if f.name not in keys]

    def start(self, trigger: dict | None = None) -> list[StreamingQuery]:
        counts = self.pdf.agg(*missing_count_aggs(self.fields))
        keys = F.struct(*[cells.value_key(f.col, f.dtype).alias(f.col_name) for f in self.non_key]) if self.non_key else F.struct(F.lit("").alias("none"))
        records = self.pdf.select(F.unhex(F.sha2(F.to_json(keys), 256)).alias("record"))
        self._start("counts", counts, "complete", trigger)
        self._start("records", records, "append", trigger, lambda batch: batch.distinct())
        return self.queries

    def result(self) -> DataFrame:
        schema = ", ".join(["N bigint"] + [f"m{f.ordinal} bigint" for f in self.fields])
        counts = latest_snapshot(self.spark, f"{self.output}/counts", schema)
        records = read_epochs(self.spark, f"{self.output}/records", "record binary")
        distinct = records.select("record").distinct().agg(F.count(F.lit(1)).alias("D"))
        return health_from_counts(counts.crossJoin(distinct), self.fields).select(*HEALTH_COLUMNS)


class StreamingColumnProfile(_Streaming):
    """Per column: present, missing, distinct and duplicate counts, mean and variance."""

    def __init__(self, stream: DataFrame, checkpoint: str, output: str):
        super().__init__(stream, checkpoint, output)
        self.pdf, self.fields = positional(stream)

    def _moment_aggs(self, f: Field) -> list:
        x = F.when(~cells.missing(f.col, f.dtype), cells.as_double(f.col, f.dtype))
        return [F.avg(x).alias(f"mean{f.ordinal}"), F.var_samp(x).alias(f"var{f.ordinal}")]

    def start(self, trigger: dict | None = None) -> list[StreamingQuery]:
        aggs = missing_count_aggs(self.fields)
        for f in self.fields:
            if cells.is_numeric(f.dtype):
                aggs += self._moment_aggs(f)
        scalars = self.pdf.agg(*aggs)
        self._start("scalars", scalars, "complete", trigger)
        self._start("value-counts", unpivot_keys(self.pdf, self.fields), "append", trigger,
                    lambda batch: batch.groupBy("ordinal", "value").agg(F.count(F.lit(1)).alias("n")))
        return self.queries

    def compact(self) -> None:
        """Fold the value counts written so far into one snapshot."""
        compact(self.spark, f"{self.output}/value-counts", ["ordinal", "value"], "ordinal int, value string, n bigint", sum_per_key)

    def result(self) -> DataFrame:
        cols = ["N bigint"] + [f"m{f.ordinal} bigint" for f in self.fields]
        for f in self.fields:
            if cells.is_numeric(f.dtype):
                cols += [f"mean{f.ordinal} double", f"var{f.ordinal} double"]
        scalars = latest_snapshot(self.spark, f"{self.output}/scalars", ", ".join(cols))
        null = F.lit(None).cast("double")
        rows = F.array(
            *[
                F.struct(
                    F.lit(f.ordinal).alias("ordinal"),
                    F.lit(f.name).alias("column_name"),
                    (F.col("N") - F.col(f"m{f.ordinal}")).cast("bigint").alias("present_count"),
                    F.col(f"m{f.ordinal}").cast("bigint").alias("missing_count"),
                    (F.col(f"mean{f.ordinal}") if cells.is_numeric(f.dtype) else null).alias("mean"),
                    (F.col(f"var{f.ordinal}") if cells.is_numeric(f.dtype) else null).alias("variance"),
                )
                for f in self.fields
            ]
        )
        per_col = scalars.select(F.inline(rows))
        totals = read_totals(self.spark, f"{self.output}/value-counts", ["ordinal", "value"],
                             "ordinal int, value string, n bigint", sum_per_key)
        dd = totals.groupBy("ordinal").agg(
            F.count("value").cast("bigint").alias("distinct_count"),
            F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).cast("bigint").alias("duplicate_count"),
        )
        zero = F.lit(0).cast("bigint")
        return (
            per_col.join(dd, "ordinal", "left")
            .select(
                "ordinal", "column_name", "present_count", "missing_count",
                F.coalesce("distinct_count", zero).alias("distinct_count"),
                F.coalesce("duplicate_count", zero).alias("duplicate_count"),
                "mean", "variance",
            )
            .orderBy("ordinal")
        )


def utc_day(c) -> F.Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


class StreamingMissingByDay(_Streaming):
    """Rows and missing cells per column for each UTC day of ``day_of`` (late rows included)."""

    def __init__(self, stream: DataFrame, day_of: str, checkpoint: str, output: str):
        super().__init__(stream, checkpoint, output)
        self.day_of = day_of
        self.pdf, fields = positional(stream)
        self.day_field = next(f for f in fields if f.name == day_of)
        self.fields = [f for f in fields if f.name != day_of]

    def start(self, trigger: dict | None = None) -> list[StreamingQuery]:
        day = self.day_field.col
        if cells.kind(self.day_field.dtype) == "timestamp":
            day = utc_day(day)
        by_day = self.pdf.groupBy(F.to_date(day).alias("day")).agg(*missing_count_aggs(self.fields))
        self._start("by_day", by_day, "update", trigger)
        return self.queries

    def result(self) -> DataFrame:
        schema = ", ".join(["day date", "N bigint"] + [f"m{f.ordinal} bigint" for f in self.fields])
        totals = read_totals(self.spark, f"{self.output}/by_day", ["day"], schema)
        rows = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col("N").cast("bigint").alias("rows"),
                    F.col(f"m{f.ordinal}").cast("bigint").alias("missing_count"),
                )
                for f in self.fields
            ]
        )
        return totals.select("day", F.inline(rows))
